"""Distinct products, short product keys and attribute history derived from observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.models.staging import filter_identified, all_not_null
from pricetrail.operators.ordered import asc_nulls_last, first_per_group

KEY_DIGITS = 4
VERSIONED_COLUMNS = ("product_name", "category", "base_price")


def get_distinct_products(df: DataFrame) -> DataFrame:
    """Return distinct name and category pairs, treating null as a value in both columns."""
    return df.select("product_name", "category").distinct()


def count_names_per_category(df: DataFrame) -> DataFrame:
    """Count distinct product names per non-null category."""
    by_category = df.filter(all_not_null("category")).groupBy("category")
    return by_category.agg(F.count_distinct("product_name").alias("product_count"))


def product_key(category: Column, name: Column) -> Column:
    """Return a short deterministic key such as 'KET--4409', or null if category or name is null."""
    digest = F.conv(F.substring(F.md5(name), 1, 8), 16, 10).cast("bigint")
    suffix = F.lpad((digest % 10**KEY_DIGITS).cast("string"), KEY_DIGITS, "0")
    return F.concat(F.upper(F.substring(category, 1, 3)), F.lit("--"), suffix)


def assign_product_keys(tracked: DataFrame) -> DataFrame:
    """Assign a `product_key` to each distinct product."""
    key = product_key(F.col("category"), F.col("product_name"))
    return get_distinct_products(tracked).select(
        "category", "product_name", key.alias("product_key")
    )


def find_key_collisions(keyed_products: DataFrame) -> DataFrame:
    """Find keys shared by multiple product names, which would mix their price histories."""
    return (
        keyed_products.filter(all_not_null("product_key"))
        .groupBy("product_key")
        .agg(
            F.count_distinct("product_name").alias("name_count"),
            F.count_distinct("category").alias("category_count"),
            F.min("product_name").alias("first_name"),
            F.max("product_name").alias("last_name"),
        )
        .filter(F.col("name_count") > 1)
    )


def build_product_versions(staged: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of name, category and base price per product id.

    Each day's state comes from its latest observation. `valid_from` is inclusive and `valid_to`
    is exclusive. Reverting to an earlier state creates a new version.
    """
    latest_first = [F.desc("scraped_at"), *asc_nulls_last(*VERSIONED_COLUMNS)]
    daily_snapshots = first_per_group(
        filter_identified(staged), ["product_id", "price_date"], latest_first
    )
    product_window = Window.partitionBy("product_id").orderBy("price_date")
    state = F.struct(*VERSIONED_COLUMNS)
    return (
        daily_snapshots.withColumn(
            "is_new", ~state.eqNullSafe(F.lag(state).over(product_window))
        )
        .filter("is_new")
        .select(
            "product_id",
            F.row_number().over(product_window).alias("version_no"),
            *VERSIONED_COLUMNS,
            F.col("price_date").alias("valid_from"),
            F.lead("price_date").over(product_window).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
