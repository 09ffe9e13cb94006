"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the data directory. All stages except the last preserve the input columns, regardless
of their names. Only `doc_id` and `text` are required, and both are nullable. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.columns import with_struct_fields
from pricetrail.llm.decontamination import find_contamination
from pricetrail.llm.digests import piece_summary
from pricetrail.llm.inputs import PIECE_MODEL, read_table, get_tokenizer_path
from pricetrail.llm.piece_codec import PieceCodec
from pricetrail.llm.quality import score_quality, add_quality_signals
from pricetrail.llm.secret_scan import find_secrets, redacted
from pricetrail.llm.simhash import drop_near_duplicates
from pricetrail.sources.workspace import materialize, new_scratch_path


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, packing non-text columns into a struct to avoid name clashes."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def _unpack_documents(packed: DataFrame, original: DataFrame) -> DataFrame:
    return packed.select(
        *(
            name if name == "text" else F.col("rest")[name].alias(name)
            for name in original.columns
        )
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return _unpack_documents(
        score_quality(add_quality_signals(_pack_documents(docs))).filter("kept"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the `benchmark` table in `sf_dir`."""
    flagged = find_contamination(
        _pack_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_documents(flagged.filter("NOT contaminated"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars` if present. No rows are dropped."""
    redacted_docs = find_secrets(
        _pack_documents(docs), new_scratch_path(spark)
    ).withColumn("text", redacted())
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("secrets") > 0, length).otherwise(F.col("rest.n_chars"))
        redacted_docs = redacted_docs.withColumn(
            "rest", F.col("rest").withField("n_chars", n_chars)
        )
    return _unpack_documents(redacted_docs, docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning `ids`, the token count, and id and text digests."""
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL))
    encoded = with_struct_fields(docs.select("doc_id", "text"), codec.round_trip())
    return encoded.select("doc_id", *piece_summary(), "ids")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
