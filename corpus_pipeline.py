"""Turn a folder's raw documents into token ids for training.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Every stage
processes texts without truncation, passes extra columns through and returns an empty result for empty input. Ties are
broken by the lowest ``doc_id``. Duplicate rows are removed along with near-duplicates; a row with a null id is never
treated as a duplicate.

All stages share the executors, which retain much of the memory allocated for large batches, so each stage limits the
session's Arrow batch size. Stages are evaluated lazily, so the limit stays set after they return; `run` restores the
original setting at the end.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from wellqueue.llm.batches import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    limit_arrow_batch_size,
)
from wellqueue.llm.byte_bpe import POOL_BYTES, encode
from wellqueue.llm.corpus import ENCODING_RANKS, is_held_out, read_table, tokenizer_file
from wellqueue.llm.decontamination import drop_contaminated
from wellqueue.llm.language_id import drop_unidentified, fit_languages
from wellqueue.llm.simhash import drop_near_duplicates
from wellqueue.llm.substring_dedup import remove_repeats
from wellqueue.scratch import materialize, release
from wellqueue.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the corpus's labelled languages."""
    spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    return drop_unidentified(docs, fit_languages(docs.filter(~is_held_out())))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each group."""
    spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, drop blank results and update ``n_chars``."""
    spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``; null and empty texts are kept."""
    spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null and empty texts produce no tokens."""
    spark.conf.set(BATCH_BYTES_SETTING, POOL_BYTES)
    encoded = encode(docs, tokenizer_file(ENCODING_RANKS))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with limit_arrow_batch_size(spark):
        for _, stage in STAGES:
            docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to create for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
