"""Data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.dashboard.panels import biggest_drops
from pricetrail.models.history import build_price_history
from pricetrail.models.queries import stg_products
from pricetrail.quality import observations
from pricetrail.quality.expectations import run_data_tests
from pricetrail.sources.inputs import read_input
from pricetrail.sources.workspace import new_job_folder, materialize

SAMPLE_ROWS = 5


def raw_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows from the raw table to spot-check a load."""
    return read_input(spark, data_dir, "raw_products").limit(SAMPLE_ROWS)


def observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count and price range."""
    return observations.summarize_observations(stg_products(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's freshness and number of days without data."""
    return observations.compute_freshness(stg_products(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed prices that are likely errors or placeholders."""
    return observations.find_price_outliers(stg_products(spark, data_dir))


def plausible_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten biggest price drops, excluding outliers that would dominate the ranking."""
    plausible_df = observations.filter_plausible_prices(stg_products(spark, data_dir))
    return biggest_drops(build_price_history(materialize(plausible_df)))


def model_data_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the staging and history data tests, store the failing rows and return the results."""
    staged_df = stg_products(spark, data_dir)
    output_dir = output_dir or new_job_folder(spark, "model_data_tests")
    return run_data_tests(staged_df, build_price_history(staged_df), output_dir)
