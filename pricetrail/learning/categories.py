"""Predict a product's category from the words in its name.

Each word votes for its most frequent category, weighted by the square of its smoothed share in
that category. A word specific to one category therefore outweighs many ambiguous words, which works
better than naive Bayes on short names. The model is a table with one row per word, so it does not
need to fit in memory, and scoring cost is independent of the number of categories.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import words
from pricetrail.models.staging import all_not_null
from pricetrail.operators.ordered import first_per_group

log = logging.getLogger(__name__)

TRAINING = "training"
HELD_OUT = "held_out"
UNLABELLED = "unlabelled"
LISTING = "listing"

# A labelled name is held out if its MD5 digest starts with one of these.
HELD_OUT_DIGITS = ("0", "1", "2")
# Scale votes to integers so that their sum is independent of summation order.
VOTE_SCALE = 10**12


def build_labelled_names(tracked: DataFrame) -> DataFrame:
    """Return distinct names as `product_text`, with their minimum category and split (`origin`)."""
    origin = (
        F.when(F.col("actual_category").isNull(), UNLABELLED)
        .when(F.substring(F.md5("product_text"), 1, 1).isin(*HELD_OUT_DIGITS), HELD_OUT)
        .otherwise(TRAINING)
    )
    return (
        tracked.filter(all_not_null("product_name"))
        .groupBy(F.col("product_name").alias("product_text"))
        .agg(F.min("category").alias("actual_category"))
        .select(origin.alias("origin"), "*")
    )


def train_word_votes(training: DataFrame) -> DataFrame:
    """Train a `(word, predicted_category, vote)` model on `product_text` and `actual_category`.

    The row with a null word holds the majority class, the fallback for texts with no known words.
    """
    tokens = F.array_append(words(F.col("product_text")), F.lit(None).cast("string"))
    occurrences = training.select(F.explode(tokens).alias("word"), "actual_category")
    occurrences = occurrences.groupBy("word", "actual_category").count()
    top_category = F.min(F.struct(-F.col("count"), "actual_category"))[
        "actual_category"
    ]
    share = F.max("count") / (F.sum("count") + 1)
    vote = F.when(F.isnull("word"), 0).otherwise(F.ceil(share * share * VOTE_SCALE))
    return occurrences.groupBy("word").agg(
        top_category.alias("predicted_category"), vote.alias("vote")
    )


def predict_categories(texts: DataFrame, word_votes: DataFrame) -> DataFrame:
    """Add `predicted_category` for each `product_text`; null only if the model is empty."""
    keyed = texts.withColumn("text_id", F.unhex(F.md5(F.lower("product_text"))))
    distinct_texts = keyed.select(
        "text_id", F.lower("product_text").alias("text")
    ).distinct()
    scores = (
        distinct_texts.select("text_id", F.explode(words(F.col("text"))).alias("word"))
        .join(word_votes, "word")
        .groupBy("text_id", "predicted_category")
        .agg(F.sum("vote").alias("votes"))
    )
    top_categories = first_per_group(
        scores, ["text_id"], [F.desc("votes"), F.asc("predicted_category")]
    )
    majority_class = (
        word_votes.filter(F.isnull("word")).select("predicted_category").scalar()
    )
    prediction = F.coalesce("predicted_category", majority_class).alias(
        "predicted_category"
    )
    return keyed.join(top_categories, "text_id", "left").select(
        *texts.columns, prediction
    )


def get_texts_to_categorize(names: DataFrame, listings: DataFrame) -> DataFrame:
    """Union the non-training rows from `build_labelled_names` with the distinct listing titles."""
    titles = listings.select(
        F.lit(LISTING).alias("origin"), F.col("title").alias("product_text")
    )
    unseen_names = names.filter(F.col("origin") != TRAINING)
    return unseen_names.unionByName(titles.distinct(), allowMissingColumns=True)


def evaluate_held_out_accuracy(predictions: DataFrame) -> float | None:
    """Compute and log classification accuracy on the held-out names."""
    is_correct = (F.col("predicted_category") == F.col("actual_category")).cast(
        "double"
    )
    held_out = predictions.filter(F.col("origin") == HELD_OUT)
    num_names, accuracy = held_out.agg(F.count("*"), F.avg(is_correct)).first()
    log.info("Category accuracy on %d held-out names: %s", num_names, accuracy)
    return accuracy
