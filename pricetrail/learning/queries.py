"""Machine learning jobs over the tables in a data directory. Each logs its held-out metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.analytics.queries import product_price_profile
from pricetrail.crawl.cards import read_cards, records, limit_arrow_batch_size
from pricetrail.learning import behaviour, categories, drop_chance, forecast, resolution
from pricetrail.models.history import daily_prices
from pricetrail.models.queries import stg_products
from pricetrail.models.staging import filter_valid_offers
from pricetrail.schemas import LISTING_COLUMNS
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import new_job_folder, materialize


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's price for the last observed week, which is held out."""
    staged_df = stg_products(spark, data_dir)
    cutoff = forecast.last_week_cutoff(filter_valid_offers(staged_df))
    predictions_df = materialize(
        forecast.forecast_week(daily_prices(staged_df), cutoff)
    )
    forecast.evaluate_forecast(predictions_df)
    return predictions_df


def price_drop_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the drop probability of each daily price in the last two weeks and save the model."""
    model_table = Table(spark, output or new_job_folder(spark, "price_drop_prediction"))
    scored_df, _ = drop_chance.train_and_score(
        daily_prices(stg_products(spark, data_dir)), model_table
    )
    return scored_df


def category_from_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict categories for listings and held-out or uncategorised names, and save the model."""
    model_table = Table(spark, output or new_job_folder(spark, "category_from_name"))
    names_df = categories.build_labelled_names(
        read_input(spark, data_dir, "tracked_products")
    )
    model_table.replace(
        categories.train_word_votes(
            names_df.filter(F.col("origin") == categories.TRAINING)
        )
    )
    texts_df = categories.get_texts_to_categorize(
        names_df, read_input(spark, data_dir, "scraped_listings")
    )
    predictions_df = materialize(
        categories.predict_categories(texts_df, model_table.read())
    )
    categories.evaluate_held_out_accuracy(predictions_df)
    return predictions_df


def price_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four groups by the frequency and magnitude of their price changes."""
    features_df = behaviour.build_behaviour_features(
        product_price_profile(spark, data_dir)
    )
    clustered_df = behaviour.cluster_points(features_df)
    behaviour.describe_clusters(clustered_df)
    return clustered_df


def listing_product_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each marketplace listing to its store product and compute the price gap."""
    with limit_arrow_batch_size(spark):
        crawled_listings_df = records(read_cards(spark, data_dir)).select(
            LISTING_COLUMNS
        )
        resolved_df, _ = resolution.resolve_listings(
            read_input(spark, data_dir, "scraped_listings").unionByName(
                crawled_listings_df
            ),
            stg_products(spark, data_dir),
            read_input(spark, data_dir, "tracked_products"),
            Table(spark, output or new_job_folder(spark, "listing_product_resolution")),
        )
    return resolved_df
