"""Store price comparisons: per-product spreads and overall levels adjusted for product mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.errors import NotConvergedError
from pricetrail.functions.amounts import exact_mean
from pricetrail.models.staging import filter_valid_offers, all_not_null
from pricetrail.operators.joins import add_group_aggregates
from pricetrail.sources.workspace import materialize

# Convergence takes about ten iterations when stores share many products, or one per store when
# they are only connected in a chain.
MAX_ITERATIONS = 1_000
RELATIVE_TOLERANCE = 1e-11


def compute_daily_spreads(staged: DataFrame) -> DataFrame:
    """Compute the cheapest store and price spread for each product-day with multiple stores."""
    min_price = F.min("price")
    max_price = F.max("price")
    return (
        filter_valid_offers(staged)
        .filter(all_not_null("source"))
        .groupBy("product_id", "price_date", "source")
        .agg(exact_mean("price").alias("price"))
        .groupBy("product_id", "price_date")
        .agg(
            F.count("*").alias("source_count"),
            F.min(F.struct("price", "source"))["source"].alias("cheapest_source"),
            min_price.alias("lowest_price"),
            max_price.alias("highest_price"),
            F.try_divide(100 * (max_price - min_price), min_price).alias("spread_pct"),
        )
        .filter(F.col("source_count") > 1)
    )


def fit_price_levels(staged: DataFrame, max_steps: int = MAX_ITERATIONS) -> DataFrame:
    """Estimate each store's like-for-like price level, where 100 is the geometric mean.

    Fits log price = product effect + store effect by least squares. Demeaning by product removes
    the product effects and leaves one linear equation per store. The minimum-norm solution is
    used, so effects average zero within each connected component of stores. Each iteration scans
    the product-store pairs. Raises `NotConvergedError` if more than `max_steps` are needed.
    """
    priced = staged.filter(all_not_null("product_id", "source") & (F.col("price") > 0))
    pairs = priced.groupBy("product_id", "source").agg(
        F.avg(F.log("price")).alias("value")
    )
    effects = _solve_conjugate_gradient(materialize(pairs), max_steps)
    return effects.select(
        "source", "product_count", (100 * F.exp("effect")).alias("price_level")
    )


def _sum_deviations_by_store(pairs: DataFrame) -> DataFrame:
    """Sum the deviations of `value` from each product's mean, grouped by store."""
    with_means = add_group_aggregates(
        pairs, ["product_id"], F.avg("value").alias("mean")
    )
    deviation_sum = F.sum(F.col("value") - F.col("mean"))
    return with_means.groupBy("source").agg(
        deviation_sum.alias("excess"), F.count("*").alias("product_count")
    )


def _solve_conjugate_gradient(pairs: DataFrame, max_steps: int) -> DataFrame:
    """Solve for store effects using the conjugate gradient method.

    The state is distributed, with one row per store, so it scales to any number of stores.
    """

    def collect_sum(df: DataFrame, term: Column) -> float:
        return df.agg(F.sum(term)).first()[0] or 0.0

    residual = F.col("residual")
    direction = F.col("direction")
    deviation_sum = F.col("excess")
    initial_columns = {
        "effect": F.lit(0.0),
        "residual": deviation_sum,
        "direction": deviation_sum,
    }
    state = materialize(_sum_deviations_by_store(pairs).withColumns(initial_columns))
    error = collect_sum(state, residual * residual)
    # Error below this level is floating-point rounding, which further iterations can't reduce.
    noise_floor = collect_sum(state, F.pow(F.col("product_count") * 1e-13, 2))
    tolerance = max(error * RELATIVE_TOLERANCE**2, noise_floor)
    iteration = 0
    while not error <= tolerance:
        if (iteration := iteration + 1) > max_steps:
            raise NotConvergedError(
                f"The stores' price levels didn't settle in {max_steps} steps."
            )
        direction_pairs = pairs.drop("value").join(
            state.select("source", direction.alias("value")), "source"
        )
        state = state.drop("excess", "product_count").join(
            _sum_deviations_by_store(direction_pairs), "source"
        )
        state = materialize(state)
        step_size = error / collect_sum(state, direction * deviation_sum)
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * deviation_sum,
            }
        )
        prev_error = error
        error = collect_sum(state, residual * residual)
        state = state.withColumn("direction", residual + error / prev_error * direction)
    return state
