"""Select the documents that most resemble a target set, by importance resampling.

The method is from Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two bags of
hashed unigrams and bigrams model the target and the raw text. A document's weight is its likelihood ratio. Taking
the top *k* log weights after adding Gumbel noise gives a weighted sample without replacement.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from wellqueue.llm.arrays import mix_bits
from wellqueue.llm.batches import balanced_ranges, with_arrow_columns
from wellqueue.llm.texts import WHITE_SPACE, Texts, byte_lookup_table
from wellqueue.operators.ranking import number_rows
from wellqueue.scratch import materialize

BUCKETS = 2**17
MAX_TARGETS = 100_000

# Interpolation weight of the raw model when smoothing the target model. Caps the penalty for an unseen n-gram.
RAW_SHARE = 0.01

# Tokens are runs of punctuation (2) or of other visible characters (1). Case is preserved as a quality signal.
TOKEN_KINDS = (~byte_lookup_table(WHITE_SPACE)).astype(np.uint8) + byte_lookup_table(
    string.punctuation.encode()
)


def fit_log_ratios(
    docs: DataFrame,
    targets: DataFrame,
    buckets: int = BUCKETS,
    max_targets: int = MAX_TARGETS,
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in the target text to that in all of ``docs``.

    ``targets`` lists the ``doc_id`` of each target document. It is sampled by hash down to ``max_targets``, which
    bounds the broadcast size and lets one scan fit both models. With no target text, all log ratios are zero.
    """
    ids = (
        targets.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_targets)
    )
    flagged = docs.select("doc_id", "text").join(
        broadcast(ids.withColumn("target", lit(True))), "doc_id", "left"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for chunk in balanced_ranges(batch["text"]):
                features, text_indices = hash_ngrams(batch["text"][chunk], buckets)
                is_target = (
                    batch["target"][chunk].is_valid().to_numpy(zero_copy_only=False)
                )
                raw_counts += np.bincount(features, minlength=buckets)
                target_counts += np.bincount(
                    features[is_target[text_indices]], minlength=buckets
                )
        observed = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": observed,
                "raw": raw_counts[observed],
                "target": target_counts[observed],
            }
        )

    partial_counts = flagged.select("text", "target").mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    observed, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    log_ratios = np.zeros(buckets)
    if target_counts.any():
        # Add-one smoothing of the numerator and denominator keeps the ratio of rare buckets close to one.
        expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
        log_ratios[observed] = np.log(
            RAW_SHARE + (1 - RAW_SHARE) * (target_counts + 1) / (expected_counts + 1)
        )
    return log_ratios


def with_log_weight(
    docs: DataFrame, log_ratios: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add ``log_weight``, the sum of the log ratios of all n-grams in the text; zero for null or empty text."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        features, text_indices = hash_ngrams(texts, len(broadcast_ratios.value))
        return [np.bincount(text_indices, broadcast_ratios.value[features], len(texts))]

    return with_arrow_columns(docs, [text], compute_log_weights, "log_weight double")


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents, returning ``doc_id``, ``log_weight``, the rank ``draw`` and ``selected`` for every row.

    The noise is a hash of ``doc_id`` and ``seed``, so the sample is stable across retries and partitionings. Null and
    empty texts have weight one. Ties go to the smaller id, duplicate rows are ranked separately, and all rows are
    selected if there are at most ``k``. Other columns are ignored, and empty input gives an empty result.
    """
    weights = materialize(
        with_log_weight(docs.select("doc_id", "text"), log_ratios).drop("text")
    )
    perturbed = weights.withColumn(
        "key", col("log_weight") + gumbel_noise(col("doc_id"), seed)
    )
    ranked = number_rows(perturbed, [desc("key"), "doc_id"], "draw")
    return ranked.select(
        "doc_id", "log_weight", "draw", (col("draw") <= k).alias("selected")
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return a standard Gumbel variate that depends only on ``key`` and ``seed``."""
    uniform = (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram in a batch."""
    tokens = Texts.of(texts).runs(TOKEN_KINDS)
    unigrams = tokens.hashes()
    text_indices = tokens.owners()
    same_text = text_indices[1:] == text_indices[:-1]
    # Hashing the difference maps all adjacent duplicate tokens to one bucket, capturing repetition even of rare words.
    bigrams = mix_bits(unigrams[1:] - unigrams[:-1])[same_text]
    features = np.concatenate([unigrams, bigrams]) % np.uint64(buckets)
    return features.astype(np.intp), np.concatenate(
        [text_indices, text_indices[1:][same_text]]
    )
