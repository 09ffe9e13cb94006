"""Publish all panels atomically, so that readers always see a consistent snapshot."""

from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.dashboard.panels import biggest_drops, category_stats, key_figures
from pricetrail.dashboard.series import get_preselected_names, get_price_series
from pricetrail.session import run_concurrently
from pricetrail.sources.versions import Batch, get_current_folder, replacing

KEY_METRICS = ("total_products", "price_drops", "avg_price_drop", "categories")


@dataclass(frozen=True)
class Dashboard:
    """The four dashboard panels, each stored in a subfolder named after its field."""

    kpi: DataFrame
    series: DataFrame
    drops: DataFrame
    categories: DataFrame

    @classmethod
    def of(cls, history: DataFrame) -> "Dashboard":
        """Build the panels from `history`, which should be materialized as each panel reads it."""
        return cls(
            kpi=key_figures(history),
            series=get_price_series(history, get_preselected_names(history)),
            drops=biggest_drops(history),
            categories=category_stats(history),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Dashboard":
        """Read the latest published panels from `path`."""
        folder = get_current_folder(spark, path)
        return cls(
            *(spark.read.parquet(f"{folder}/{panel.name}") for panel in fields(cls))
        )

    def publish(self, path: str, batch: Batch | None = None) -> None:
        """Write every panel, then atomically replace the previous version."""
        spark = self.kpi.sparkSession
        with replacing(spark, path, batch) as folder:
            panels = vars(self).items()
            write_tasks = (
                partial(df.write.parquet, f"{folder}/{name}") for name, df in panels
            )
            run_concurrently(spark, *write_tasks)

    def long_form(self) -> DataFrame:
        """Return all panels as `(panel, label, price_date, value)` rows for charting tools."""

        def to_long_form(
            df: DataFrame, panel: str, label_col: str, date: Column, value_col: str
        ) -> DataFrame:
            return df.select(
                F.lit(panel).alias("panel"),
                F.col(label_col).alias("label"),
                date.cast("date").alias("price_date"),
                F.col(value_col).alias("value"),
            )

        metrics_df = self.kpi.unpivot([], list(KEY_METRICS), "figure", "value")
        panel_dfs = [
            to_long_form(metrics_df, "kpi", "figure", F.lit(None), "value"),
            to_long_form(
                self.series, "series", "product_name", F.col("price_time"), "avg_price"
            ),
            to_long_form(
                self.drops, "drops", "product_name", F.col("price_date"), "price_change"
            ),
            to_long_form(
                self.categories, "categories", "category", F.lit(None), "avg_price"
            ),
        ]
        return reduce(DataFrame.unionByName, panel_dfs)
