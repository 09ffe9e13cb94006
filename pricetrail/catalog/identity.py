"""Product identity resolution across id and name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.amounts import total_aggregates
from pricetrail.models.history import (
    CHANGE_STEPS,
    COMPARISON_COLUMNS,
    PRICE_TOTAL_COLUMNS,
    add_columns,
)
from pricetrail.models.staging import filter_identified, all_not_null
from pricetrail.operators.components import find_connected_components
from pricetrail.operators.joins import add_group_aggregates
from pricetrail.sources.workspace import materialize


def build_identity_groups(df: DataFrame) -> DataFrame:
    """Group product ids into connected components by shared name.

    Returns each id with its component's `group_id` (the minimum id) and `group_size`. Ids sharing
    a name are linked to their minimum id rather than pairwise, so the edge count stays linear.
    """
    id_names = df.filter(all_not_null("product_id")).select(
        "product_id", "product_name"
    )
    id_names = materialize(id_names.distinct())
    edges = add_group_aggregates(
        id_names.filter("product_name <> ''"),
        ["product_name"],
        F.min("product_id").alias("least"),
    )
    components = find_connected_components(edges.select("product_id", "least")).toDF(
        "product_id", "root"
    )
    members = (
        id_names.select("product_id")
        .distinct()
        .join(components, "product_id", "left")
        .select("product_id", F.coalesce("root", "product_id").alias("group_id"))
    )
    with_sizes = add_group_aggregates(
        members, ["group_id"], F.count("*").alias("group_size")
    )
    return with_sizes.select("product_id", "group_id", "group_size")


def build_group_history(staged: DataFrame, groups: DataFrame) -> DataFrame:
    """Build a daily price history per identity group, using exact means like the base history."""
    product_totals = (
        filter_identified(staged)
        .groupBy("product_id", "price_date")
        .agg(*total_aggregates("price"))
    )
    group_totals = (
        product_totals.join(groups, "product_id")
        .groupBy("group_id", "price_date")
        .agg(
            F.count("*").alias("id_count"),
            *(F.sum(name).alias(name) for name in PRICE_TOTAL_COLUMNS),
        )
    )
    window_sql = "OVER (PARTITION BY group_id ORDER BY price_date)"
    lag_exprs = tuple(
        f"lag({name}) {window_sql} AS _previous_{name}" for name in PRICE_TOTAL_COLUMNS
    )
    return add_columns(group_totals, (lag_exprs, *CHANGE_STEPS)).select(
        "group_id", "price_date", "id_count", "avg_price", *COMPARISON_COLUMNS
    )
