"""Feed jobs that run on a data directory, whose `feed_lines` table archives delivered files."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.feed.audit import audit_files
from pricetrail.feed.export import export_observations
from pricetrail.feed.loading import store_records
from pricetrail.feed.records import validate_records
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import new_job_folder, materialize, scratch_scope


def feed_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return records that would break loading or staging; store the valid ones."""
    output = output or new_job_folder(spark, "feed_quarantine")
    quarantine = Table(spark, f"{output}/quarantine")
    with scratch_scope():
        validated = materialize(
            validate_records(read_input(spark, data_dir, "feed_lines"))
        )
        store_records(validated, Table(spark, f"{output}/accepted"), quarantine)
    return quarantine.read()


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns and accepted and rejected record counts per feed file."""
    return audit_files(read_input(spark, data_dir, "feed_lines"))


def observation_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw observations as CSV and return the rows read back by the loader."""
    output = output or new_job_folder(spark, "observation_csv_export")
    return export_observations(read_input(spark, data_dir, "raw_products"), output)
