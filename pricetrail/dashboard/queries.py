"""Dashboard queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.dashboard import panels, series
from pricetrail.dashboard.refresh import Dashboard
from pricetrail.models.history import build_price_history
from pricetrail.models.queries import product_price_history, stg_products
from pricetrail.sources.inputs import read_input
from pricetrail.sources.workspace import new_job_folder, materialize, scratch_scope


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all four panels from a single read of the source and return them in long format."""
    output = output or new_job_folder(spark, "dashboard_refresh")
    with scratch_scope():
        Dashboard.of(materialize(product_price_history(spark, data_dir))).publish(
            output
        )
    return Dashboard.read(spark, output).long_form()


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs: product count, price drop count, mean drop and category count."""
    return panels.key_figures(product_price_history(spark, data_dir))


def biggest_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten biggest price drops of all time, by absolute amount."""
    return panels.biggest_drops(product_price_history(spark, data_dir))


def price_drop_display(
    spark: SparkSession, data_dir: str, headings: bool = False
) -> DataFrame:
    """Return the ten biggest drops rounded to cents, formatted for display if `headings` is set."""
    drops = biggest_price_drops(spark, data_dir)
    return panels.format_drop_table(drops) if headings else panels.round_drops(drops)


def category_price_stats(
    spark: SparkSession, data_dir: str, headings: bool = False
) -> DataFrame:
    """Return price and product stats per category, formatted for display if `headings` is set."""
    stats = panels.category_stats(product_price_history(spark, data_dir))
    return panels.format_category_table(stats) if headings else stats


def product_picker_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered product names for the picker, flagging the three preselected ones."""
    return series.build_picker_options(stg_products(spark, data_dir))


def default_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series for the three preselected products."""
    staged = stg_products(spark, data_dir)
    return series.get_price_series(
        build_price_history(staged), series.get_preselected_names(staged)
    )


def selected_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series for every saved selection."""
    selections = read_input(spark, data_dir, "product_selections")
    return series.get_selection_series(
        product_price_history(spark, data_dir), selections
    )


def prices_at_selection_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected product's price as of its selection time, and the change since then."""
    selections = read_input(spark, data_dir, "product_selections")
    return series.get_prices_as_of_selection(stg_products(spark, data_dir), selections)
