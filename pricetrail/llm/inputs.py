"""Locate input tables and tokenizer files for the built-in jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from pricetrail.errors import MissingSourceError
from pricetrail.sources.inputs import input_path, repartition_if_small

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, applying `repartition_if_small` if `spread` is set."""
    path = input_path(spark, data_dir, name)
    df = spark.read.parquet(path)
    return repartition_if_small(df, path) if spread else df


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a file's path in `directory` (default: TOKENIZER_DIR). Only the driver needs the file."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise MissingSourceError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)
