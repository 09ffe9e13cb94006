"""Queries that run each corpus operator with standard settings on the tables in a data directory.

The tables are `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id, text) and
`pages` (page_id, url, html). Every query returns one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.columns import with_struct_fields
from pricetrail.llm.decontamination import find_contamination
from pricetrail.llm.digests import list_digest, piece_summary, secret_summary
from pricetrail.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    get_tokenizer_path,
)
from pricetrail.llm.main_text import extract_main_text, train_labeller
from pricetrail.llm.piece_codec import PieceCodec
from pricetrail.llm.quality import QUALITY_SIGNALS, score_quality, add_quality_signals
from pricetrail.llm.secret_scan import REPORT_RULES, find_secrets
from pricetrail.llm.simhash import find_near_duplicate_groups
from pricetrail.llm.token_counts import count_tokens, load_unigram_scores
from pricetrail.llm.token_files import read_token_files, write_token_files
from pricetrail.llm.toxicity import score_toxicity, train_toxicity
from pricetrail.sources.workspace import new_job_folder

# Documents are hashed into this many folds, one of which is held out from training.
NUM_FOLDS = 5

# End-of-document token id used in the token files.
EOD_TOKEN_ID = 1


def _read_documents(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread).select("doc_id", "text")


def _is_holdout() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Locate credentials in each document. Reuse a `ledger_path` to scan incrementally."""
    ledger_path = ledger_path or new_job_folder(spark, "secret-ledger")
    secrets_df = find_secrets(
        _read_documents(spark, data_dir), ledger_path, rules=REPORT_RULES
    )
    return secrets_df.select("doc_id", *secret_summary())


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    round_trip_df = with_struct_fields(
        _read_documents(spark, data_dir), codec.round_trip()
    )
    return round_trip_df.select("doc_id", *piece_summary())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the non-holdout labels and score every document."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    model = train_toxicity(_read_documents(spark, data_dir, spread=False), train_labels)
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length."""
    labeller = train_labeller(read_table(spark, data_dir, "pages"))
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages", spread=True), labeller
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts and a digest of the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination_df = find_contamination(_read_documents(spark, data_dir), benchmark)
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        list_digest(F.col("items"), ",").alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality signals, filter decision and quality probability."""
    scored_df = score_quality(
        add_quality_signals(_read_documents(spark, data_dir)).select(
            "doc_id", *QUALITY_SIGNALS
        )
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's pre-tokens and unigram tokens using the SentencePiece vocabulary."""
    scores = load_unigram_scores(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(_read_documents(spark, data_dir), scores).drop("text")


def seekable_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and CRC-32."""
    output_dir = output_dir or new_job_folder(spark, "token-files")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        _read_documents(spark, data_dir, spread=False),
        tokenizer_path,
        EOD_TOKEN_ID,
        output_dir,
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
