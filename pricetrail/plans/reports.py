"""On-demand reports, served from one history table that is rebuilt only when stale.

The history is published together with the state of its source. Comparing states detects staleness
without scanning observations, works across sessions, and never treats a partial build as complete.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import deals, movements
from pricetrail.dashboard import panels
from pricetrail.errors import PricetrailError
from pricetrail.models.history import HISTORY_COLUMNS, build_price_history
from pricetrail.models.queries import stg_products
from pricetrail.plans.corrections import sync_history
from pricetrail.sources.inputs import fingerprint_input
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import Version

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "price_drops_today": deals.drops_of_last_day,
    "weekly_top_drops_per_category": deals.weekly_top_drops,
    "price_trend_streaks": movements.trend_streaks,
    "dashboard_kpis": panels.key_figures,
    "biggest_price_drops": panels.biggest_drops,
    "category_price_stats": panels.category_stats,
}


def get_or_build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `history` table in `data_dir`, first building or updating it if its source changed.

    The source is the `observations` table if it exists, and `raw_products` otherwise.
    """
    history = Table(spark, f"{data_dir}/history")
    observations = Table(spark, f"{data_dir}/observations")
    if observations.exists():
        sync_history(observations, history)
    elif not history.holds(
        fingerprint := fingerprint_input(spark, data_dir, "raw_products")
    ):
        log.info("Building %s for %s", history.path, fingerprint)
        history.replace(build_price_history(stg_products(spark, data_dir)), fingerprint)
    return history.read().select(*HISTORY_COLUMNS)


def count_history_builds(spark: SparkSession, data_dir: str) -> int:
    """Return how many times the history table in `data_dir` has been built or updated."""
    return Version.latest(spark, f"{data_dir}/history").number


def report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run the named report from `REPORTS` on the result of `get_or_build_history`."""
    if name not in REPORTS:
        raise PricetrailError(
            f"There is no report {name}; choose from {', '.join(REPORTS)}."
        )
    return REPORTS[name](get_or_build_history(spark, data_dir))
