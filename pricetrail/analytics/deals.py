"""Deal analytics: current offers, top discounts and recent price drops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.dashboard.panels import DROP_ORDER, TOP_DROPS
from pricetrail.functions.times import start_of_week
from pricetrail.models.history import (
    HISTORY_KEY,
    compare_days,
    aggregate_daily_totals,
    price_drops,
)
from pricetrail.models.staging import latest_date, filter_valid_offers, all_not_null
from pricetrail.operators.ordered import (
    asc_nulls_last,
    first_per_group,
    top_n_per_group,
)

TOP_DEALS = 10
CURRENT_DAYS = 7
CLAIM_LOOKBACK_DAYS = 30

_PRICE_COLUMNS = ("price", "base_price", "discount_pct")


def get_current_offers(staged: DataFrame) -> DataFrame:
    """Return the latest offer per product and store, breaking ties by lowest price."""
    order = [
        F.desc("scraped_at"),
        *asc_nulls_last("price", "base_price", "product_name", "category"),
    ]
    return first_per_group(
        filter_valid_offers(staged), ["product_id", "source"], order
    ).select(
        "product_id",
        "source",
        "product_name",
        "category",
        *_PRICE_COLUMNS,
        "scraped_at"
    )


def get_top_discounts(staged: DataFrame, count: int = TOP_DEALS) -> DataFrame:
    """Return the most heavily discounted current offers per category from the last week."""
    week_start = F.date_sub(latest_date(staged), CURRENT_DAYS - 1).cast("timestamp_ntz")
    # Older rows can't supersede an offer from the last week, so filter them before the shuffle.
    recent_offers = get_current_offers(staged.filter(F.col("scraped_at") >= week_start))
    order = [F.desc("discount_pct"), *asc_nulls_last("product_id", "source")]
    discounted = recent_offers.filter(F.col("discount_pct") > 0)
    return top_n_per_group(discounted, ["category"], order, count, "deal_rank").select(
        "category", "deal_rank", "product_id", "source", "product_name", *_PRICE_COLUMNS
    )


def _get_drops_with_pct(history: DataFrame) -> DataFrame:
    prev_price = F.col("prev_price")
    return (
        price_drops(history)
        .select(*HISTORY_KEY, "avg_price", "prev_price", "price_change")
        .withColumn(
            "drop_pct",
            F.when(prev_price > 0, -100 * F.col("price_change") / prev_price),
        )
    )


def drops_of_last_day(history: DataFrame) -> DataFrame:
    """Return the price drops, with percentages, on the latest date of a materialized history."""
    max_date = history.select(F.max("price_date")).scalar()
    return _get_drops_with_pct(history.filter(F.col("price_date") == max_date))


def get_latest_drops(staged: DataFrame) -> DataFrame:
    """Compute `drops_of_last_day` directly from observations, without building the full history.

    The comparison only needs each product's last row before the latest date, so older rows are
    skipped.
    """
    is_latest_date = F.col("price_date") == latest_date(staged)
    totals = aggregate_daily_totals(
        staged.filter(all_not_null("scraped_at"))
    ).withColumn(
        "todays_row", F.when(is_latest_date, F.struct("product_name", "category"))
    )
    latest_first = [
        F.desc_nulls_first(name) for name in ("price_date", "product_name", "category")
    ]
    latest_totals = first_per_group(totals, ["product_id", "todays_row"], latest_first)
    return _get_drops_with_pct(
        compare_days(latest_totals).filter(all_not_null("todays_row"))
    )


def weekly_top_drops(history: DataFrame, count: int = TOP_DROPS) -> DataFrame:
    """Return the largest price drops per category and week. Weeks start on Monday."""
    drops = price_drops(history).filter(all_not_null("price_date"))
    drops = drops.withColumn("week_start", start_of_week("price_date"))
    group_keys = ["category", "week_start"]
    return top_n_per_group(
        drops, group_keys, asc_nulls_last(*DROP_ORDER), count, "drop_rank"
    ).select(
        *group_keys,
        "drop_rank",
        "product_id",
        "product_name",
        "price_date",
        "avg_price",
        "price_change"
    )


def audit_discount_claims(
    staged: DataFrame, lookback_days: int = CLAIM_LOOKBACK_DAYS
) -> DataFrame:
    """Count how many of each store's advertised discounts were real price reductions.

    A claim is a product-day with a price below the base price. It is real if the day's minimum
    price is below all of the store's prices for that product in the lookback window, and unjudged
    if there are none. Its base price is unfounded if the store has offered the product on any
    earlier date, but always below the day's minimum advertised base price. Stores without claims
    get zero counts.
    """
    offer_window = Window.partitionBy("source", "product_id").orderBy("day")
    lookback_window = offer_window.rangeBetween(-lookback_days, -1)
    all_prior_window = offer_window.rowsBetween(Window.unboundedPreceding, -1)
    is_claim = all_not_null("base")
    return (
        filter_valid_offers(staged)
        .groupBy("source", "product_id", F.unix_date("price_date").alias("day"))
        .agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.expr("min(base_price) FILTER (WHERE price < base_price) AS base"),
        )
        .withColumns(
            {
                "is_real": F.col("low") < F.min("low").over(lookback_window),
                "is_unfounded": F.col("base") > F.max("high").over(all_prior_window),
            }
        )
        .groupBy("source")
        .agg(
            F.count_if(is_claim).alias("claims"),
            F.count_if(is_claim & F.isnull("is_real")).alias("unjudged_claims"),
            F.count_if(is_claim & F.col("is_real")).alias("real_reductions"),
            F.count_if("is_unfounded").alias("unfounded_base_prices"),
        )
    )
