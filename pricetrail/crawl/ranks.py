"""Compute listing ranks per search term and rank changes between crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.crawl.cards import records
from pricetrail.functions.times import date_of
from pricetrail.operators.ordered import asc_nulls_last, add_row_number


def compute_rank_changes(cards: DataFrame) -> DataFrame:
    """Rank listings by best position per term and day, and compare with their previous rank."""
    # Pack the page and card numbers into one bigint: min is cheaper on a number than on a struct.
    position = F.shiftleft(F.col("page_no").cast("bigint"), 32) + F.col("card_no")
    best_positions_df = (
        records(cards, "page_no")
        .groupBy("search_term", date_of("scraped_at").alias("crawl_date"), "asin")
        .agg(F.min(position).alias("place"))
    )
    ranked_df = add_row_number(
        best_positions_df,
        ["search_term", "crawl_date"],
        [F.col("place")],
        asc_nulls_last("place", "asin"),
        "rank",
    )
    rank = F.col("rank").cast("int")
    listing_window = Window.partitionBy("search_term", "asin").orderBy("crawl_date")
    return ranked_df.select(
        "search_term",
        "crawl_date",
        "asin",
        rank.alias("search_rank"),
        F.lag("crawl_date").over(listing_window).alias("prev_date"),
        F.lag(rank).over(listing_window).alias("prev_rank"),
    ).withColumn("places_gained", F.col("prev_rank") - F.col("search_rank"))
