"""Export observations as a CSV feed that another installation can load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.errors import VerificationError
from pricetrail.feed.records import (
    get_accepted_records,
    accept_invalid_timestamps,
    read_feed,
)
from pricetrail.functions.amounts import finite_or_null
from pricetrail.schemas import OBSERVATION_COLUMNS
from pricetrail.sources.csv_files import write_csv
from pricetrail.sources.versions import replacing


def export_observations(raw: DataFrame, path: str) -> DataFrame:
    """Write raw observations as CSV and return the rows read back by the loader.

    An existing export at `path` is replaced only after the loader has accepted every row.
    Values round-trip unchanged, except that non-finite numbers and strings matching one of the
    loader's null markers become null.
    """
    finite_cols = {
        name: finite_or_null(name) for name in ("price", "base_price", "rating")
    }
    with replacing(raw.sparkSession, path) as folder:
        write_csv(raw.withColumns(finite_cols).select(*OBSERVATION_COLUMNS), folder)
        validated = accept_invalid_timestamps(read_feed(raw.sparkSession, folder))
        num_read, num_rejected = validated.agg(F.count("*"), F.count("reason")).first()
        num_written = raw.count()
        if num_rejected or num_read != num_written:
            raise VerificationError(
                f"Exported {num_written} rows, but {num_read - num_rejected} read back."
            )
    return get_accepted_records(validated)
