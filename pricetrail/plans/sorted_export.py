"""Export of the full price history in two sort orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.ordered import asc_nulls_last
from pricetrail.sources.sorted_files import write_sorted
from pricetrail.sources.versions import replacing


def export_history(history_df: DataFrame, path: str) -> DataFrame:
    """Publish the `by_product` and `newest_first` exports; return rows with their position in each.

    Reading an export's files in filename order preserves its sort order. `newest_first` also stores
    each row's `product_position`, which links the two exports and avoids a join.
    """
    product_asc = F.asc_nulls_last("product_id")
    date_desc = F.desc_nulls_last("price_date")
    tiebreakers = asc_nulls_last("product_name", "category")
    with replacing(history_df.sparkSession, path) as version_dir:
        by_product_df = write_sorted(
            history_df,
            [product_asc, date_desc, *tiebreakers],
            f"{version_dir}/by_product",
            "product_position",
        )
        return write_sorted(
            by_product_df,
            [date_desc, product_asc, *tiebreakers],
            f"{version_dir}/newest_first",
            "newest_position",
        )
