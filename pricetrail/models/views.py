"""Expose the models to SQL users, as catalog views or as CTEs within a single query.

A view is stored as SQL text and resolved on each use, so it reflects reloads of its source.
"""

from functools import reduce
from uuid import uuid4

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.errors import MissingSourceError, PricetrailError
from pricetrail.models import history, staging
from pricetrail.sources.inputs import conform_to_schema
from pricetrail.sources.tables import Table

SOURCE_TABLE = "raw_products"
STAGING_VIEW = "stg_products"
HISTORY_VIEW = "product_price_history"


def _staging_sql(source: str) -> str:
    return f"SELECT {', '.join(staging.STAGED_EXPRESSIONS)} FROM {source}"


def _history_sql(staging_view: str) -> str:
    select_list = ", ".join([*history.KEY_EXPRESSIONS, *history.TOTAL_EXPRESSIONS])
    statement = f"SELECT {select_list} FROM {staging_view} GROUP BY ALL"
    for step in history.COMPARISON_STEPS:
        statement = f"SELECT *, {', '.join(step)} FROM ({statement})"
    return f"SELECT {', '.join(history.HISTORY_COLUMNS)} FROM ({statement})"


def register_source(raw_table: Table, database: str) -> None:
    """Register `raw_table` as the source table of `database`. Later loads are visible there too."""
    raw_table.register(f"{database}.{SOURCE_TABLE}")


def publish_models(spark: SparkSession, database: str) -> None:
    """Create or replace the staging view, then the history view, over the source in `database`."""
    source = f"{database}.{SOURCE_TABLE}"
    if not spark.catalog.tableExists(source):
        raise MissingSourceError(
            f"The source {source} is not in the catalog; load it first."
        )
    conform_to_schema(spark.table(source), SOURCE_TABLE)
    definitions = {
        STAGING_VIEW: _staging_sql(source),
        HISTORY_VIEW: _history_sql(f"{database}.{STAGING_VIEW}"),
    }
    for name, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")


def describe_models(spark: SparkSession, database: str) -> DataFrame:
    """Return row counts and columns for the source and views, and the history's price drop count."""

    def describe_model(model: str, table_name: str) -> DataFrame:
        df = spark.table(f"{database}.{table_name}")
        is_drop = F.col("price_trend") == history.PRICE_DROP
        drop_count = (
            F.count_if(is_drop)
            if table_name == HISTORY_VIEW
            else F.lit(None).cast("bigint")
        )
        return df.select(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
            drop_count.alias("drop_count"),
        )

    summaries = [
        describe_model("source", SOURCE_TABLE),
        describe_model(STAGING_VIEW, STAGING_VIEW),
        describe_model(HISTORY_VIEW, HISTORY_VIEW),
    ]
    return reduce(DataFrame.unionByName, summaries)


def query_models(staged_df: DataFrame, query: str) -> DataFrame:
    """Answer a SQL query over staged rows as `stg_products`, and their `product_price_history`.

    The question runs as a subquery, where Spark accepts no statement that writes or drops data.
    The two names exist only inside it, so views of the same name in the session are left alone.
    """
    spark = staged_df.sparkSession
    temp_view = f"{STAGING_VIEW}_{uuid4().hex}"
    ctes = f"{STAGING_VIEW} AS (SELECT * FROM {temp_view}), {HISTORY_VIEW} AS ({_history_sql(STAGING_VIEW)})"
    staged_df.createTempView(temp_view)
    try:
        return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query.strip().rstrip(';')}\n)")
    except ParseException as error:
        reason = str(error).strip().splitlines()[0]
        raise PricetrailError(
            f"The question must be a single SQL query. {reason}"
        ) from None
    finally:
        spark.catalog.dropTempView(temp_view)
