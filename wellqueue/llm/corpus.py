"""Locate the corpus tables and tokenizer files used by the built-in queries and pipeline stages."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``<name>.parquet`` from the corpus directory, selecting only ``columns`` if given."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the third of the corpus held out from language model training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
