"""Data tests for the staging and history models. Failures are reported but never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.models.history import HISTORY_KEY, SUMMARY_COLUMNS
from pricetrail.operators.joins import add_group_aggregates
from pricetrail.session import run_concurrently
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import materialize

# The condition under which a staged row fails each test.
ROW_TESTS = {
    "id_present": "product_id IS NULL",
    "time_present": "scraped_at IS NULL",
    "price_present": "price IS NULL",
    "price_positive": "price <= 0",
    "base_price_positive": "base_price <= 0",
    "rating_in_range": "rating NOT BETWEEN 0 AND 5",
    "reviews_not_negative": "review_count < 0",
}
OBSERVATION_UNIQUE = "observation_unique"
HISTORY_DAY_UNIQUE = "history_day_unique"


def _find_duplicates(
    df: DataFrame, key_columns: list[str], test_name: str
) -> DataFrame:
    counted_df = add_group_aggregates(df, key_columns, F.count("*").alias("copies"))
    return counted_df.filter(F.col("copies") > 1).select(
        F.lit(test_name).alias("test_name"), *df.columns
    )


def staging_failures(staged_df: DataFrame) -> DataFrame:
    """Return each staged row once per failed test, labeled with `test_name`."""
    failed_tests = F.array(
        *(F.when(F.expr(condition), name) for name, condition in ROW_TESTS.items())
    )
    invalid_df = staged_df.filter(" OR ".join(ROW_TESTS.values())).select(
        F.explode(F.array_compact(failed_tests)).alias("test_name"), "*"
    )
    duplicates_df = _find_duplicates(
        staged_df, ["product_id", "source", "scraped_at"], OBSERVATION_UNIQUE
    )
    return invalid_df.unionByName(duplicates_df)


def history_failures(history_df: DataFrame) -> DataFrame:
    """Return the history rows with a duplicate product ID and date, labeled with `test_name`."""
    return _find_duplicates(
        history_df, ["product_id", "price_date"], HISTORY_DAY_UNIQUE
    )


def _summarize_test_results(
    df: DataFrame, failures_df: DataFrame, test_names: list[str]
) -> DataFrame:
    def build_result_struct(test_name: str) -> Column:
        failure_count = F.count_if(F.col("test_name") == test_name)
        return F.struct(
            F.lit(test_name).alias("test_name"), failure_count.alias("failing_rows")
        )

    row_count = df.select(F.count("*")).scalar()
    return (
        failures_df.agg(
            F.array(*map(build_result_struct, test_names)).alias("outcomes")
        )
        .select(F.inline("outcomes"))
        .select("test_name", row_count.alias("checked_rows"), "failing_rows")
        .withColumn("passed", F.col("failing_rows") == 0)
    )


def run_data_tests(
    staged_df: DataFrame, history_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write each model's failing rows under `output_dir` and return one summary row per test."""
    spark = staged_df.sparkSession
    staging_failures_table = Table(spark, f"{output_dir}/staging_failures")
    history_failures_table = Table(spark, f"{output_dir}/history_failures")

    def run_staging_tests() -> DataFrame:
        staging_failures_table.replace(staging_failures(staged_df))
        return _summarize_test_results(
            staged_df, staging_failures_table.read(), [*ROW_TESTS, OBSERVATION_UNIQUE]
        )

    def run_history_tests() -> DataFrame:
        daily_df = materialize(history_df.select(*HISTORY_KEY, *SUMMARY_COLUMNS))
        history_failures_table.replace(history_failures(daily_df))
        return _summarize_test_results(
            daily_df, history_failures_table.read(), [HISTORY_DAY_UNIQUE]
        )

    return DataFrame.unionByName(
        *run_concurrently(spark, run_staging_tests, run_history_tests)
    )
