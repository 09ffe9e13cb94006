"""Catalog queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.catalog import coverage, identity, products
from pricetrail.models.queries import stg_products
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import new_job_folder, scratch_scope


def _read_tracked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "tracked_products")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct observed products by name and category."""
    return products.get_distinct_products(stg_products(spark, data_dir))


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct product names observed in each category."""
    return products.count_names_per_category(stg_products(spark, data_dir))


def product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short deterministic key for each tracked product."""
    return products.assign_product_keys(_read_tracked_products(spark, data_dir))


def product_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product keys shared by multiple tracked names."""
    return products.find_key_collisions(product_keys(spark, data_dir))


def product_versions_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the version history of each product's name, category and base price."""
    versions = Table(
        spark, output or new_job_folder(spark, "product_versions_snapshot")
    )
    versions.replace(products.build_product_versions(stg_products(spark, data_dir)))
    return versions.read()


def product_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked product's observation count for every day of the tracking period."""
    return coverage.build_date_spine(
        _read_tracked_products(spark, data_dir), stg_products(spark, data_dir)
    )


def unobserved_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a product has no observations."""
    return coverage.find_date_gaps(stg_products(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tracked and observed names, marking each observed, never observed or untracked."""
    return coverage.reconcile_names(
        _read_tracked_products(spark, data_dir), stg_products(spark, data_dir)
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that belong to the same product, connected through shared names."""
    return identity.build_identity_groups(stg_products(spark, data_dir))


def stitched_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a price history that is continuous across id and name changes."""
    output = output or new_job_folder(spark, "stitched_price_history")
    staged = stg_products(spark, data_dir)
    groups = Table(spark, f"{output}/groups")
    history = Table(spark, f"{output}/history")
    with scratch_scope():
        groups.replace(identity.build_identity_groups(staged))
    history.replace(identity.build_group_history(staged, groups.read()))
    return history.read()
