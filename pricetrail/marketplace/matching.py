"""Fuzzy matching on titles, since listings share no join key with each other or the catalog.

Texts are compared by the Jaccard similarity of their word sets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.marketplace.listings import clean_listings
from pricetrail.models.staging import all_not_null
from pricetrail.operators.components import find_connected_components
from pricetrail.operators.joins import tiled_join, add_group_aggregates
from pricetrail.operators.ordered import first_per_group
from pricetrail.operators.similarity import (
    find_best_matches,
    find_connecting_edges,
    set_id,
    find_similar_sets,
    word_set,
)
from pricetrail.sources.workspace import materialize

CATALOG_THRESHOLD = Fraction(3, 5)
DUPLICATE_THRESHOLD = Fraction(4, 5)


def _add_word_sets(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("words", word_set(F.col(text_col))).withColumn(
        "set", set_id(F.col("words"))
    )


def match_catalog(
    listings: DataFrame,
    tracked_products: DataFrame,
    threshold: Fraction = CATALOG_THRESHOLD,
) -> DataFrame:
    """Match each distinct id and title to the closest product name, if any reaches `threshold`."""
    titles = materialize(
        _add_word_sets(listings.select("asin", "title").distinct(), "title")
    )
    product_names = tracked_products.filter(all_not_null("product_name")).select(
        F.col("product_name").alias("label")
    )
    best_matches = materialize(
        find_best_matches(titles, _add_word_sets(product_names, "label"), threshold)
    )
    return titles.join(best_matches, "set", "left").select(
        "asin", "title", F.col("label").alias("matched_name"), "similarity"
    )


def get_latest_titles(listings: DataFrame) -> DataFrame:
    """Return each listing's id and the title from its latest record."""
    sort_keys = [F.desc("scraped_at"), F.asc("title")]
    return first_per_group(clean_listings(listings), ["asin"], sort_keys).select(
        "asin", "title"
    )


def find_similar_pairs(
    listings: DataFrame, threshold: Fraction = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return all listing pairs whose latest titles have a similarity of at least `threshold`.

    The search runs on distinct word sets, and a tiled join then expands the matches to listings.
    The output is quadratic in the number of listings sharing a title, unlike that of
    `find_duplicate_groups`.
    """
    titles = materialize(
        _add_word_sets(get_latest_titles(listings), "title").drop("title")
    )
    set_pairs = materialize(find_similar_sets(titles, threshold))
    left_df = titles.selectExpr("set AS left_set", "asin AS one").join(
        set_pairs, "left_set"
    )
    right_df = titles.selectExpr("set AS right_set", "asin AS other")
    return (
        tiled_join(left_df, right_df, ["right_set"])
        .filter(
            (F.col("left_set") != F.col("right_set")) | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("asin_a"),
            F.greatest("one", "other").alias("asin_b"),
            "similarity",
        )
    )


def find_duplicate_groups(
    listings: DataFrame, threshold: Fraction = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return each listing with the minimum id and size of its near-duplicate group.

    Groups are the connected components of `find_similar_pairs`. They are computed on distinct word
    sets, so no listing pairs are generated.
    """
    titles = materialize(_add_word_sets(get_latest_titles(listings), "title"))
    edges = find_connecting_edges(titles, threshold)
    # A title with no words matches nothing, not even another such title.
    singleton_key = F.when(F.size("words") == 0, F.col("asin"))
    members = titles.join(
        find_connected_components(edges).toDF("set", "root"), "set", "left"
    ).select(
        "asin",
        "title",
        F.struct(F.coalesce("root", "set"), singleton_key).alias("group"),
    )
    aggregates = (F.min("asin").alias("group_asin"), F.count("*").alias("group_size"))
    return add_group_aggregates(members, ["group"], *aggregates).drop("group")
