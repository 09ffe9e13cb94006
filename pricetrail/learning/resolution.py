"""Entity resolution between marketplace listings and store products, for price comparison.

There are no labelled pairs, but many titles and names contain a model code like `QS50063`, and
comparing codes shows whether two similar texts refer to the same product. Those pairs train a
classifier on everything except the codes: the other words, prices, ratings and review counts. It
then matches the listings that codes can't resolve, and is evaluated on held-out listings with their
codes masked.

A code identifies a product only if it is unique to that product; a shared code is treated as an
ordinary word. Titles with conflicting codes fall back to the classifier.
"""

import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.amounts import finite_or_null
from pricetrail.learning.logistic import LogisticModel
from pricetrail.marketplace.listings import clean_listings
from pricetrail.models.staging import all_not_null
from pricetrail.operators.joins import tiled_join, semi_join_null_safe
from pricetrail.operators.ordered import first_per_group
from pricetrail.operators.similarity import set_id, find_similar_families, word_set
from pricetrail.session import run_concurrently
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import materialize

log = logging.getLogger(__name__)

# A word of at least five characters with a letter and a digit, excluding quantities like `128gb`.
MODEL_CODE_PATTERN = r"\A(?!\p{Nd}++\p{L}++\z)(?=.*\p{L})(?=.*\p{Nd}).{5}"
CANDIDATE_THRESHOLD = Fraction(3, 5)
MATCH_THRESHOLD = 0.5
HELD_OUT_MODULUS = 5
MAX_LABELLED_LISTINGS = 100_000

# The value at which each measure's gap is clipped. Null gaps are imputed as half the limit.
_GAP_LIMITS = {"price": 0.7, "rating": 0.5, "reviews": 1.0}
FEATURES = (
    "similarity",
    "name_covered",
    *(f"{measure}_gap" for measure in _GAP_LIMITS),
)


@dataclass(frozen=True)
class ResolutionMetrics:
    """Precision and recall on held-out listings with their model codes masked."""

    precision: float | None
    recall: float | None


def _profile_aggregates(prefix: str) -> list[Column]:
    """Aggregate a profile, using the median as a few prices are placeholders or lack a decimal point."""
    return [
        F.expr(
            f"percentile_approx(price, 0.5, 1000) FILTER (WHERE price > 0) AS {prefix}_price"
        ),
        F.expr(f"avg(rating) AS {prefix}_rating"),
        F.expr(
            f"avg(review_count) FILTER (WHERE review_count > 0) AS {prefix}_reviews"
        ),
    ]


def _filter_model_codes(column: str) -> Column:
    return F.filter(column, lambda word: word.rlike(MODEL_CODE_PATTERN))


def build_listing_profiles(listings_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return one row per listing with its latest title and typical price, rating and review count.

    `words` is restricted to the product vocabulary, which filters out marketing terms.
    `listing_codes` holds the remaining title words that match the model code pattern.
    """
    latest_title = F.max(F.struct("scraped_at", "title"))["title"].alias("title")
    profiles_df = (
        clean_listings(listings_df)
        .groupBy("asin")
        .agg(latest_title, *_profile_aggregates("listing"))
    )
    profiles_df = materialize(profiles_df.withColumn("said", word_set(F.col("title"))))
    title_words_df = profiles_df.select("asin", F.explode("said").alias("word"))
    known_words_df = (
        semi_join_null_safe(
            title_words_df,
            products_df.select(F.explode("words").alias("word")),
            ["word"],
        )
        .groupBy("asin")
        .agg(F.sort_array(F.collect_list("word")).alias("words"))
    )
    return (
        profiles_df.join(known_words_df, "asin", "left")
        .withColumn("words", F.coalesce("words", F.array()))
        .withColumn(
            "listing_codes", F.array_except(_filter_model_codes("said"), "words")
        )
        .drop("said")
    )


def build_product_profiles(staged_df: DataFrame, tracked_df: DataFrame) -> DataFrame:
    """Return one row per store product with its most frequent name variant and that variant's latest id.

    Tracked products with no observations fall back to their catalog values.
    """
    latest = F.max(
        F.when(all_not_null("product_id"), F.struct("scraped_at", "product_id"))
    )
    observed_df = staged_df.groupBy("product_name").agg(
        latest["product_id"].alias("product_id"),
        F.count("*").alias("observations"),
        *_profile_aggregates("store"),
    )
    catalog_df = (
        tracked_df.withColumns(
            {"price": finite_or_null("base_price"), "rating": finite_or_null("rating")}
        )
        .groupBy("product_name")
        .agg(F.lit(0).alias("observations"), *_profile_aggregates("store"))
    )
    names_df = observed_df.unionByName(catalog_df, allowMissingColumns=True).filter(
        all_not_null("product_name")
    )
    variants_df = names_df.withColumn("words", word_set(F.col("product_name")))
    frequency_order = [F.desc("observations"), F.asc("product_name")]
    return _extract_unique_codes(
        materialize(first_per_group(variants_df, ["words"], frequency_order))
    )


def _extract_unique_codes(products_df: DataFrame) -> DataFrame:
    """Move codes that are unique to a product from its `words` to its `store_codes`."""
    unique_codes_df = (
        products_df.select(
            "product_name", F.explode(_filter_model_codes("words")).alias("code")
        )
        .groupBy("code")
        .agg(
            F.count("*").alias("products"), F.min("product_name").alias("product_name")
        )
        .filter("products = 1")
        .groupBy("product_name")
        .agg(F.sort_array(F.collect_list("code")).alias("store_codes"))
    )
    return (
        products_df.join(unique_codes_df, "product_name", "left")
        .withColumn("store_codes", F.coalesce("store_codes", F.array()))
        .withColumn("words", F.array_except("words", "store_codes"))
    )


def _same_code() -> Column:
    """Return true if all listing codes match, false if none do, null for partial or missing codes."""
    listing_codes = F.col("listing_codes")
    store_codes = F.col("store_codes")
    return F.when(
        (F.size(listing_codes) > 0) & (F.size(store_codes) > 0),
        F.when(F.size(F.array_except(listing_codes, store_codes)) == 0, True).when(
            ~F.arrays_overlap(listing_codes, store_codes), False
        ),
    )


def generate_candidate_pairs(
    listings_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Pair each listing with every similarly named product, adding `FEATURES` and `same_code`.

    A name with many variants produces a large block of pairs, which is spread across tasks. The
    result may contain duplicate pairs. Filter and aggregate it rather than materializing it.
    """

    def assign_families(
        df: DataFrame, families_df: DataFrame, words_col: str
    ) -> DataFrame:
        members_df = df.withColumn("set", set_id(F.col("words"))).join(
            families_df, "set"
        )
        return materialize(
            members_df.drop("set", "title").withColumnRenamed("words", words_col)
        )

    title_families_df, name_families_df = find_similar_families(
        listings_df, products_df, CANDIDATE_THRESHOLD
    )
    join_inputs = run_concurrently(
        listings_df.sparkSession,
        lambda: assign_families(listings_df, title_families_df, "title_words"),
        lambda: assign_families(products_df, name_families_df, "name_words"),
    )
    pairs_df = tiled_join(*join_inputs, ["family"]).drop("family")
    num_shared_words = F.size(F.array_intersect("title_words", "name_words"))
    gaps = {
        "price": F.log("listing_price") - F.log("store_price"),
        "rating": F.col("listing_rating") - F.col("store_rating"),
        "reviews": F.log("listing_reviews") - F.log("store_reviews"),
    }
    scaled_gaps = {
        name: F.coalesce(F.abs(gap) / _GAP_LIMITS[name], F.lit(0.5))
        for name, gap in gaps.items()
    }
    return pairs_df.withColumns(
        {
            "same_code": _same_code(),
            "similarity": num_shared_words
            / F.size(F.array_union("title_words", "name_words")),
            "name_covered": num_shared_words / F.size("name_words"),
            **{
                f"{name}_gap": F.sqrt(F.least(gap, F.lit(1.0)))
                for name, gap in scaled_gaps.items()
            },
        }
    ).drop("title_words", "name_words")


def predict_matches(candidates_df: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each listing's most probable candidate, if it scores above `MATCH_THRESHOLD`."""
    scored_df = candidates_df.withColumn("match_probability", model.probability())
    accepted_df = scored_df.filter(F.col("match_probability") > MATCH_THRESHOLD)
    return first_per_group(
        accepted_df, ["asin"], [F.desc("match_probability"), F.asc("product_name")]
    )


def match_by_code(listings_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Join each listing to the product that all of its codes identify, dropping unmatched listings."""
    product_codes_df = products_df.drop("words").withColumn(
        "code", F.explode("store_codes")
    )
    keyed_listings_df = listings_df.drop("words").withColumn(
        "code", F.get("listing_codes", 0)
    )
    return keyed_listings_df.join(product_codes_df, "code").filter(_same_code())


def _evaluate_matches(
    predictions_df: DataFrame, code_matches_df: DataFrame
) -> ResolutionMetrics:
    true_positives = F.count_if("same_code")
    actual_positives = code_matches_df.select(F.count("*")).scalar()
    counts_df = predictions_df.agg(
        true_positives.alias("right"), F.count("same_code").alias("made")
    )
    return ResolutionMetrics(
        *counts_df.select(
            F.try_divide("right", "made"), F.try_divide("right", actual_positives)
        ).first()
    )


def resolve_listings(
    listings_df: DataFrame,
    staged_df: DataFrame,
    tracked_df: DataFrame,
    model_table: Table,
    max_labelled_listings: int = MAX_LABELLED_LISTINGS,
) -> tuple[DataFrame, ResolutionMetrics]:
    """Return one row per listing with its matched product, if any, plus the held-out metrics.

    `matched_by` is `model_code` or `learned`, and `price_gap_pct` is the listing's typical premium
    over the store price. The model is trained and evaluated on pairs from at most about
    `max_labelled_listings` listings, and saved to `model_table`. It then scores every candidate of
    every listing that codes left unresolved.
    """
    products_df = materialize(build_product_profiles(staged_df, tracked_df))
    listings_df = materialize(build_listing_profiles(listings_df, products_df))
    candidates_df = generate_candidate_pairs(listings_df, products_df)
    code_matches_df = materialize(match_by_code(listings_df, products_df))

    # Sample by code hash so that no product leaks across the train/test split.
    code_hash = F.xxhash64("listing_codes")
    stride = 1 + listings_df.count() // max_labelled_listings
    is_held_out = F.pmod(code_hash, F.lit(stride * HELD_OUT_MODULUS)) == 0
    sampled_df = candidates_df.filter(
        all_not_null("same_code") & (F.pmod(code_hash, F.lit(stride)) == 0)
    )
    labelled_df = materialize(sampled_df.distinct())
    model = LogisticModel.fit(labelled_df.filter(~is_held_out), FEATURES, "same_code")
    model.save(model_table)
    metrics = _evaluate_matches(
        predict_matches(labelled_df.filter(is_held_out), model),
        code_matches_df.filter(is_held_out),
    )
    log.info("Listing resolution on held-out listings: %s", metrics)

    match_cols = (
        "product_id",
        "product_name",
        "matched_by",
        "match_probability",
        "store_price",
    )
    exact_matches_df = code_matches_df.selectExpr(
        "*", "'model_code' AS matched_by", "1D AS match_probability"
    )
    unresolved_df = candidates_df.filter(F.col("same_code").isNull()).join(
        code_matches_df, "asin", "left_anti"
    )
    predictions_df = predict_matches(unresolved_df, model).withColumn(
        "matched_by", F.lit("learned")
    )
    matches_df = exact_matches_df.select("asin", *match_cols).unionByName(
        predictions_df.select("asin", *match_cols)
    )
    price_gap_pct = 100 * (F.col("listing_price") / F.col("store_price") - 1)
    resolved_df = listings_df.join(matches_df, "asin", "left").select(
        "asin",
        "title",
        *match_cols,
        "listing_price",
        price_gap_pct.alias("price_gap_pct"),
    )
    return resolved_df, metrics
