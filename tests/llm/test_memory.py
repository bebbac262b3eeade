"""Tests for the text operators' executor memory overhead (memory used outside the JVM heap)."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, repeat

import corpus_pipeline
from tests.llm.support import generate_text
from tests.llm.test_pipeline import write_corpus
from tests.support import create_df, physical_plan, collect_sorted_rows
from wellqueue.llm import batches, packed, shared_passages
from wellqueue.llm.arrays import dense_ranks, hash_columns
from wellqueue.llm.byte_bpe import POOL_BYTES
from wellqueue.llm.language_id import fit_languages
from wellqueue.llm.prefix_doubling import PAIR_DTYPE, rerank
from wellqueue.llm.simhash import near_duplicate_groups
from wellqueue.llm.substring_dedup import find_repeats

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def large_batches(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "64m")
    yield "64m"
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture(scope="module")
def pairs():
    """Return ``RECORDS_PER_TASK`` pair records in which every key appears twice."""
    positions = np.arange(packed.RECORDS_PER_TASK)
    keys = np.frombuffer(
        np.random.default_rng(0).bytes(8 * len(positions)) * 2, PAIR_DTYPE["key"]
    )
    return packed.make_records(
        PAIR_DTYPE,
        positions,
        doc_id=positions // 1000,
        variant=0,
        offset=positions % 1000,
        key=keys,
    )


def measure_peak_memory(func, *args):
    """Return the result and peak memory in bytes of ``func``, after a warm-up call that may import modules."""
    func(*args)
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def count_batches(spark, monkeypatch, module, max_bytes):
    """Patch ``module`` and return accumulators counting all batches its tasks receive and those over ``max_bytes``."""
    original_balanced_ranges = batches.balanced_ranges
    n_batches = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def balanced_ranges_spy(values, budget):
        n_batches.add(1)
        n_oversized.add(int(values.nbytes > max_bytes))
        return original_balanced_ranges(values, budget)

    monkeypatch.setattr(module, "balanced_ranges", balanced_ranges_spy)
    return n_batches, n_oversized


def test_shuffle_send_avoids_full_copy_of_records(pairs):
    shuffle = packed.RecordShuffle(
        PAIR_DTYPE, 50, lambda records: hash_columns(records["doc_id"]) % 50
    )
    blocks, peak_bytes = measure_peak_memory(shuffle.send, pairs)
    assert np.array_equal(
        packed.unpack(blocks, PAIR_DTYPE),
        pairs[np.argsort(shuffle.route(pairs), kind="stable")],
    )
    assert peak_bytes < pairs.nbytes


def test_rerank_peak_memory_is_under_twice_input_size(pairs):
    ranked, peak_bytes = measure_peak_memory(
        rerank, pairs, packed.KeyRanges(pairs["key"][:0])
    )
    assert np.array_equal(
        ranked["rank"], np.unique(pairs["key"], return_inverse=True)[1]
    )
    assert peak_bytes < 2 * pairs.nbytes


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 2**16 - 1, 2**16, 2**16 + 1])
def test_dense_ranks_do_not_overflow_at_dtype_boundaries(size):
    ranks = np.random.default_rng(size).permutation(size)
    assert np.array_equal(dense_ranks(3 * ranks - 100), ranks)


@pytest.mark.parametrize(
    ("operator", "module"),
    [(find_repeats, shared_passages), (near_duplicate_groups, batches)],
)
def test_texts_are_scanned_in_small_batches(
    spark, monkeypatch, large_batches, operator, module
):
    n_batches, n_oversized = count_batches(
        spark, monkeypatch, module, 2 * batches.SLICE_BYTES
    )
    text = expr(
        "array_join(transform(sequence(1, 1000), part -> md5(concat(id, ' ', part))), '')"
    )
    docs = spark.range(0, 200, 1, 1).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    assert collect_sorted_rows(operator(docs), "doc_id") == collect_sorted_rows(
        docs, "doc_id"
    )
    assert n_batches.value > 0
    assert n_oversized.value == 0
    assert spark.conf.get(BATCH_BYTES_SETTING) == large_batches


def test_stage_batch_limit_applies_under_lazy_evaluation(
    spark, monkeypatch, large_batches, tmp_path
):
    n_batches, n_oversized = count_batches(
        spark, monkeypatch, batches, 1.1 * POOL_BYTES
    )
    docs = spark.range(0, 600, 1, 1).select(
        col("id").alias("doc_id"), repeat(lit(" word"), 4000).alias("text")
    )
    encoded = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    assert collect_sorted_rows(encoded, "doc_id") == collect_sorted_rows(docs, "doc_id")
    assert (n_batches.value, n_oversized.value) == (2, 0)


def test_pipeline_restores_arrow_batch_size(spark, large_batches, tmp_path):
    corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert spark.conf.get(BATCH_BYTES_SETTING) == large_batches


def test_fit_languages_avoids_python_rdd_scan(spark, monkeypatch):
    examples = create_df(
        spark,
        "lang string, text string",
        [(lang, generate_text(30, 0, lang)) for lang in ("de", "nl")],
    )
    plans = []
    original_to_arrow = type(examples).toArrow
    monkeypatch.setattr(
        type(examples),
        "toArrow",
        lambda df: plans.append(physical_plan(df)) or original_to_arrow(df),
    )
    assert fit_languages(examples)["germanic"].labels == ["de", "nl"]
    assert ["ExistingRDD" in plan for plan in plans] == [False]
