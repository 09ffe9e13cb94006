"""Per-file feed audit of header schema drift and record counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.feed.records import validate_records, parse_header
from pricetrail.schemas import OBSERVATION_COLUMNS
from pricetrail.sources.workspace import materialize


def audit_files(lines: DataFrame) -> DataFrame:
    """Audit each file in `(file_id, line_no, line)` rows, even if it has no header or records."""
    header = F.when(F.col("line_no") == 1, F.col("line")).alias("line")
    headers = lines.select("file_id", header).distinct()
    files = materialize(headers.groupBy("file_id").agg(F.max("line").alias("line")))
    counts = (
        validate_records(lines, files)
        .groupBy("file_id")
        .agg(F.count("*").alias("records"), F.count("reason").alias("faulty"))
    )
    actual_cols = F.col("names")
    expected_cols = F.lit(OBSERVATION_COLUMNS)
    extra_cols = F.filter(actual_cols, lambda name: ~name.isin(OBSERVATION_COLUMNS))
    return (
        files.withColumn("names", parse_header(F.col("line")))
        .join(counts, "file_id", "left")
        .fillna(0, ["records", "faulty"])
        .select(
            "file_id",
            (actual_cols == expected_cols).alias("header_matches"),
            F.array_join(F.array_except(expected_cols, actual_cols), ",").alias(
                "missing_columns"
            ),
            F.array_join(extra_cols, ",").alias("extra_columns"),
            F.col("records").alias("record_count"),
            F.col("faulty").alias("rejected_count"),
            (F.col("records") - F.col("faulty")).alias("accepted_count"),
        )
    )
