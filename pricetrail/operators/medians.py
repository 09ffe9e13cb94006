"""Exact medians without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.ordered import asc_nulls_last, add_running_total


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], amount_column: str
) -> DataFrame:
    """Return the `lower_middle` and `upper_middle` of each group's non-null amounts.

    They are equal for an odd count, and the median is their mean. Equal amounts are counted
    before the shuffle, and the counts are accumulated in buckets one currency unit wide.
    """
    counts_df = (
        df.filter(F.col(amount_column).isNotNull())
        .groupBy(*keys, amount_column)
        .count()
    )
    cumulative_df = add_running_total(
        counts_df,
        keys,
        [F.rint(amount_column)],
        asc_nulls_last(amount_column),
        F.col("count"),
    )
    running_count = F.col("running")
    total_count = F.col("overall")
    return (
        cumulative_df.filter(
            (2 * running_count >= total_count)
            & (2 * (running_count - F.col("count")) <= total_count)
        )
        .groupBy(*keys)
        .agg(
            F.min(amount_column).alias("lower_middle"),
            F.max(amount_column).alias("upper_middle"),
        )
    )
