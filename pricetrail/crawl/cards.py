"""Parse stored search pages into typed product records and track rejected cards and pages."""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pricetrail.crawl.markup import CARD_FIELDS, find_cards
from pricetrail.functions.amounts import parse_decimal, parse_integer
from pricetrail.functions.text import first_word, strip_whitespace
from pricetrail.functions.times import date_of
from pricetrail.schemas import LISTING_COLUMNS
from pricetrail.session import apply_default_conf, with_settings
from pricetrail.sources.inputs import read_input

log = logging.getLogger(__name__)

MARKETPLACE = "marketplace"

FETCH_FAILED = "fetch_failed"
NO_CARDS = "no_cards"
NO_ID = "no_id"
NO_TITLE = "no_title"
REJECT_REASONS = (FETCH_FAILED, NO_CARDS, NO_ID, NO_TITLE)

# Limit memory use: a worker holds up to two batches of pages, each up to 64 MB by default.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}
# Cards are several times larger as Python objects, so convert them to Arrow after this much HTML.
_SLICE_CHARS = 512 * 1024


def _iter_slices(pages: pa.Array) -> Iterator[list[str]]:
    """Yield decoded pages in order, in chunks of about `_SLICE_CHARS`. Pages are never split."""
    chunk, char_count = [], 0
    for page in pages:
        if char_count >= _SLICE_CHARS:
            yield chunk
            chunk, char_count = [], 0
        chunk.append((page.as_py() or b"").decode(errors="replace"))
        char_count += len(chunk[-1])
    yield chunk


@F.arrow_udf(
    ArrayType(StructType([StructField(name, StringType()) for name in CARD_FIELDS]))
)
def _cards_of(pages: pa.Array) -> pa.Array:
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in CARD_FIELDS]))
    return pa.concat_arrays(
        [pa.array(find_cards(chunk), arrow_type) for chunk in _iter_slices(pages)]
    )


def _null_if_missing(text: Column) -> Column:
    return F.when(~text.isin("", "N/A"), text)


def _null_if_zero(number: Column) -> Column:
    return F.nullif(number, F.lit(0))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to 4 MB, overriding the session config.

    Evaluation is lazy, so write or `materialize` the result inside the block for this to apply.
    """
    return with_settings(spark, _SMALL_BATCH_CONF)


def extract_cards(pages: DataFrame) -> DataFrame:
    """Return one row per product card, numbered from 1, or a `card_no` 0 row if a page has none.

    `reason` is null for valid records and one of `REJECT_REASONS` otherwise. The title is the
    card's heading, falling back to the label or text of its product link. Missing, unparseable or
    zero numbers become null without rejecting the record. Pages are parsed independently, so no
    shuffle is needed.

    Spark reads the Arrow batch size at execution time, so run the action inside
    `limit_arrow_batch_size`. Outside that block, if the session has no batch size configured, this
    function sets a small one that stays in effect afterwards.
    """
    apply_default_conf(pages.sparkSession, _SMALL_BATCH_CONF)
    # Cast to binary so that a page with invalid UTF-8 can't fail the job.
    exploded_cards = F.posexplode_outer(_cards_of(F.col("html").cast("binary"))).alias(
        "place", "card"
    )
    card = F.col("card")
    price_whole = strip_whitespace(F.translate(card["price_whole"], ",$", ""))
    parsed_df = pages.select(
        "page_id",
        "url",
        "page_no",
        "search_term",
        "fetched_at",
        F.col("html").isNull().alias("failed"),
        exploded_cards,
    ).withColumns(
        {
            "heading": strip_whitespace(card["heading"]),
            "link": F.coalesce(card["link_label"], strip_whitespace(card["link_text"])),
            "price": F.concat(
                price_whole,
                F.coalesce(strip_whitespace(card["price_fraction"]), F.lit("")),
            ),
            "rating": first_word(card["rating"]),
            "reviews": strip_whitespace(F.replace(card["reviews"], F.lit(","))),
        }
    )
    asin = _null_if_missing(card["asin"])
    title = F.coalesce(
        _null_if_missing(F.col("heading")), _null_if_missing(F.col("link"))
    )
    reason = (
        F.when(F.col("failed"), FETCH_FAILED)
        .when(card.isNull(), NO_CARDS)
        .when(asin.isNull(), NO_ID)
        .when(title.isNull(), NO_TITLE)
    )
    return parsed_df.select(
        "page_id",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("card_no"),
        "url",
        "page_no",
        reason.alias("reason"),
        asin.alias("asin"),
        title.alias("title"),
        _null_if_zero(parse_decimal(F.col("price"))).alias("price"),
        _null_if_zero(parse_decimal(F.col("rating"))).alias("rating"),
        _null_if_zero(parse_integer(F.col("reviews"))).alias("review_count"),
        "search_term",
        F.col("fetched_at").alias("scraped_at"),
        F.lit(MARKETPLACE).alias("source"),
    )


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `extract_cards` on the search pages stored in `data_dir`."""
    return extract_cards(read_input(spark, data_dir, "search_pages", spread=True))


def records(cards: DataFrame, *extra_columns: str) -> DataFrame:
    """Return cards that have an ID and a title as product records, with any `extra_columns`."""
    valid_df = cards.filter(F.col("reason").isNull())
    return valid_df.select("page_id", "card_no", *LISTING_COLUMNS, *extra_columns)


def get_rejected_cards(cards: DataFrame) -> DataFrame:
    """Return rejected cards and pages with the reason and any extracted ID or title."""
    rejected_df = cards.filter(F.col("reason").isNotNull())
    return rejected_df.select("page_id", "card_no", "url", "reason", "asin", "title")


def report_rejects(cards: DataFrame) -> dict[str, int]:
    """Count and log the rejected cards and pages by reason."""
    count_exprs = (
        F.count_if(F.col("reason") == reason).alias(reason) for reason in REJECT_REASONS
    )
    reject_counts = cards.agg(*count_exprs).first().asDict()
    log.info("Skipped cards and pages: %s", reject_counts)
    return reject_counts


def compute_daily_yield(cards: DataFrame) -> DataFrame:
    """Count pages, cards and non-null fields per day.

    A sudden drop indicates that the crawler was blocked or the markup changed.
    """
    reason = F.col("reason")
    is_valid = reason.isNull()
    metric_conditions = {
        "page_count": F.col("card_no") <= 1,
        "failed_pages": reason == FETCH_FAILED,
        "cardless_pages": reason == NO_CARDS,
        "card_count": F.col("card_no") >= 1,
        "record_count": is_valid,
        "no_id_cards": reason == NO_ID,
        "no_title_cards": reason == NO_TITLE,
        "priced_records": is_valid & F.col("price").isNotNull(),
        "rated_records": is_valid & F.col("rating").isNotNull(),
        "reviewed_records": is_valid & F.col("review_count").isNotNull(),
    }
    return cards.groupBy(date_of("scraped_at").alias("fetch_date")).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
