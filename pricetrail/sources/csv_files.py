"""RFC 4180 CSV support: doubled quotes, literal backslashes and multi-line fields.

Spark's CSV source suits files with a known schema, such as our own exports. Feed deliveries have
extra requirements: each file has its own header, rejected records must be preserved verbatim, an
unclosed quote must not consume later records, and a large file must not be read by a single task,
as it is in multi-line mode. `csv_lines` therefore builds on Spark's splittable text source.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pricetrail.operators.ordered import so_far
from pricetrail.session import with_defaults
from pricetrail.sources.workspace import materialize

RECORDS_PER_FILE = 1_000_000
# Broadcast threshold for the file split metadata, enough for about a million splits.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LEAVES_RECORD_OPEN = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_ENDS_OPEN_RECORD = rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z'
_KEEPS_RECORD_OPEN = rf'\A{_QUOTED_CONTENT}(?:",(?:{_FIELD},)*+"{_QUOTED_CONTENT})?\z'
_RECORD_ON_DISK = re.compile(rf"{_RECORD}\r?")
_RECORD_COLUMNS = ["file_id", "line_no", "line"]


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write row-limited CSV files with headers. Null is an empty field, an empty string `""`."""
    rows.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folder)


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` back losslessly."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        timestampNTZFormat=_TIME_FORMAT,
        # The default nullValue reads empty strings as null, so use a sentinel that never occurs.
        nullValue=uuid4().hex,
    )
    return reader.csv(folder)


def split_fields(line: Column) -> Column:
    """Split a CSV record into an array of fields, or return null if its quoting is malformed."""
    is_plain = ~line.contains('"') & ~line.contains("\n")
    field_pattern = rf'\G"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+,'
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(field_pattern))
    unescaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(rf"\A{_RECORD}\z"), unescaped
    )


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read the physical lines of all files in `folder`, as a batch or a stream."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


@contextmanager
def csv_lines(text: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield CSV records and headers from `read_text_lines` output, for use inside the block.

    Records are `(file_id, line_no, line)`, numbered by their first line; headers are
    `(file_id, line)`. Lines are merged only if they form a validly quoted record, so an unclosed
    quote affects only its own line, unless the next quote in the file happens to close it properly.

    An initial scan finds the few splits where a record may cross a split boundary. Only those are
    shuffled; the rest are processed in place. The scan also finds splits that may contain
    multi-line records. Unless those contain most of the lines, the others never leave the JVM.
    """
    spark, line = text.sparkSession, F.col("line")
    # Only a line with an odd number of quotes can enter or leave a quoted field.
    has_odd_quotes = F.expr(_has_odd_quotes_sql("line"))
    # Any other line that is invalid inside a quoted field is a barrier: it neither opens nor ends
    # a multi-line record, and no record can span it.
    is_barrier = line.contains('"') & ~line.rlike(_KEEPS_RECORD_OPEN)
    lines = text.withColumns(
        {
            "serial": F.monotonically_increasing_id(),
            "opens": F.when(has_odd_quotes, line.rlike(_LEAVES_RECORD_OPEN)).when(
                is_barrier, False
            ),
            "ends": F.when(has_odd_quotes, line.rlike(_ENDS_OPEN_RECORD)).when(
                is_barrier, False
            ),
        }
    )
    # Both scans must use the same file splits, even if the executor count changes in between.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with with_defaults(spark, {"spark.sql.files.minPartitionNum": parallelism}):
        splits = materialize(_plan_segments(lines))
        estimated_bytes, unclosed_header_count, *line_counts = splits.selectExpr(
            "ifnull(sum(64 + octet_length(concat_ws('', file_id, header))), 0)",
            f"count_if({_has_odd_quotes_sql('header')})",
            *(
                f"zeroifnull(sum(lines) FILTER (WHERE {predicate}))"
                for predicate in (
                    "is_cut",
                    "NOT is_cut AND spans",
                    "NOT is_cut AND NOT spans",
                )
            ),
        ).first()
        if estimated_bytes <= MAX_BROADCAST_BYTES:
            splits = F.broadcast(splits)
        records = _assemble_records(lines, splits, *line_counts)
        headers = splits.filter("header IS NOT NULL").withColumnRenamed(
            "header", "line"
        )
        headers = _strip_carriage_return(headers).select("file_id", "line")
        if unclosed_header_count:
            # A column name may contain a line break, so take headers from the assembled records.
            headers = materialize(
                records.filter("line_no = 1").select("file_id", "line")
            )
        yield records, headers


def _has_odd_quotes_sql(text: str) -> str:
    return f"""(octet_length({text}) - octet_length(replace({text}, '"'))) % 2 = 1"""


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    strip_sql = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return lines.withColumn("line", F.expr(strip_sql))


def _plan_segments(lines: DataFrame) -> DataFrame:
    """Return each file split's segment, line range and header, if any.

    Two splits share a segment if the nearest lines with odd quote counts on either side could
    belong to one record, with no barrier between them. `spans` is true if a multi-line record
    could start and end within the split.
    """
    splits = lines.groupBy("file_id", "split").agg(
        F.expr("count(*) AS lines"),
        F.expr("min(serial) AS first_serial"),
        F.expr("min_by(ends, nvl2(ends, serial, NULL)) AS first_ends"),
        F.expr("max_by(opens, nvl2(opens, serial, NULL)) AS last_opens"),
        F.expr(
            "(min(IF(opens, serial, NULL)) < max(IF(ends, serial, NULL))) IS TRUE AS spans"
        ),
        # collect_set makes Spark use hash aggregation for the string, which avoids sorting lines.
        F.expr("IF(collect_set(split)[0] = 0, min_by(line, serial), NULL) AS header"),
    )
    window_asc = Window.partitionBy("file_id").orderBy("split")
    window_desc = Window.partitionBy("file_id").orderBy(F.desc("split"))
    preceding_window = window_asc.rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.last("last_opens", ignorenulls=True).over(preceding_window)
    ends_after = F.last("first_ends", ignorenulls=True).over(so_far(window_desc))
    segment_start = F.expr("IF(continues, NULL, first_serial)")
    return splits.withColumn(
        "continues", (open_before & ends_after).eqNullSafe(True)
    ).select(
        "file_id",
        "split",
        "header",
        "lines",
        "first_serial",
        "spans",
        F.last(segment_start, ignorenulls=True)
        .over(so_far(window_asc))
        .alias("segment"),
        F.bool_or("continues").over(window_asc.rowsBetween(0, 1)).alias("is_cut"),
        F.zeroifnull(F.sum("lines").over(preceding_window)).alias("lines_before"),
    )


def _assemble_records(
    lines: DataFrame,
    splits: DataFrame,
    num_cross_split: int,
    num_multiline: int,
    num_plain: int,
) -> DataFrame:
    """Assign line numbers, co-locate each segment in order, and assemble its multi-line records.

    `num_cross_split`, `num_multiline` and `num_plain` are the line counts for each type of split.
    They affect only the query plan.
    """
    index = "serial - first_serial"
    error_sql = (
        "raise_error(concat('This file changed while it was being read: ', file_id))"
    )
    line_no = (
        f"IF({index} BETWEEN 0 AND lines - 1, lines_before + {index} + 1, {error_sql})"
    )
    numbered = lines.join(splits, ["file_id", "split"], "left").selectExpr(
        "file_id", f"{line_no} AS line_no", "line", "segment", "opens", "ends", "is_cut"
    )

    def merge_lines(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            _join_quoted_lines, "file_id string, line_no bigint, line string"
        )

    unshuffled = numbered.filter("is_cut IS NOT TRUE")
    # Each branch costs a scan, so plain splits get their own only if they are the larger share.
    if num_multiline > num_plain:
        branches = [merge_lines(unshuffled)]
    else:
        branches = [unshuffled.filter("spans IS NOT TRUE").select(_RECORD_COLUMNS)]
        if num_multiline:
            branches.append(merge_lines(unshuffled.filter("spans")))
    if num_cross_split:
        shuffled = numbered.filter("is_cut").repartition("segment")
        branches.append(
            merge_lines(shuffled.sortWithinPartitions("segment", "line_no"))
        )
    return _strip_carriage_return(reduce(DataFrame.union, branches))


def _find_multiline_records(lines: pa.Table) -> tuple[dict[range, str], int]:
    """Return multi-line records keyed by row range, and the start of any trailing open record.

    The start index is `len(lines)` if no record is still open.
    """
    segment = lines["segment"].to_numpy()
    opens, ends = (
        lines[flag].fill_null(False).to_numpy() for flag in ("opens", "ends")
    )
    # A record cannot cross a segment boundary or a barrier.
    is_barrier = lines["opens"].is_valid().to_numpy() & ~opens & ~ends
    group_ids = np.cumsum(is_barrier | (segment != np.roll(segment, 1)))
    records, start = {}, None
    for row in np.flatnonzero(opens | ends).tolist():
        if start is not None and ends[row] and group_ids[start] == group_ids[row]:
            raw_lines = lines["line"][start : row + 1].cast(pa.binary()).to_pylist()
            text = b"\n".join(raw_lines).decode(errors="replace")
            if _RECORD_ON_DISK.fullmatch(text):
                records[range(start, row + 1)], start = text, None
                continue
        start = row if opens[row] else None
    is_open = start is not None and group_ids[start] == group_ids[-1]
    return records, start if is_open else len(lines)


def _join_quoted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the lines of multi-line records. All other lines pass through as Arrow buffers."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        lines = pa.Table.from_batches([*pending, batch])
        records, pending_start = _find_multiline_records(lines)
        resolved = lines[:pending_start].select(_RECORD_COLUMNS)
        pending = lines[pending_start:].to_batches()
        single_line_mask = np.ones(pending_start, dtype=bool)
        for row_range in records:
            single_line_mask[row_range] = False
        yield from resolved.filter(single_line_mask).to_batches()
        if records:
            first_lines = resolved.take([row_range.start for row_range in records])
            texts = pa.array(records.values(), resolved["line"].type)
            yield from first_lines.set_column(
                2, resolved.field("line"), texts
            ).to_batches()
    yield from (batch.select(_RECORD_COLUMNS) for batch in pending)
