import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, log

from tests.llm.brute_force import WORD, compute_base_metrics, find_repeated_word_indices
from tests.llm.support import create_documents_df, make_edge_case_docs
from tests.support import create_df, collect_sorted_rows, sample_dir, sort_key
from wellqueue.llm import importance
from wellqueue.llm.corpus import is_held_out, read_table
from wellqueue.llm.repetition import (
    with_repetition_metrics,
    measure,
    build_suffix_array,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_suffixes_and_computes_lcp(symbols):
    symbols = [*symbols, 3]
    suffixes, lcp = build_suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for prev_start, start, prefix_length in zip(
        suffixes, suffixes[1:], lcp[1:], strict=False
    ):
        assert symbols[prev_start:][:prefix_length] == symbols[start:][:prefix_length]
        assert symbols[prev_start + prefix_length] != symbols[start + prefix_length]


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é#\n", "a b c ", " ", "b"]), max_size=50).map(
            "".join
        ),
        min_size=1,
    )
)
def test_repetition_metrics_match_brute_force(texts):
    for text, actual in zip(
        texts, zip(*measure(pa.array(texts), 5), strict=True), strict=True
    ):
        words = WORD.findall(text)
        repeated_chars = sum(
            len(words[index]) for index in find_repeated_word_indices(words, 5)
        )
        longest_repeat = sum(
            bool(find_repeated_word_indices(words, size))
            for size in range(1, len(words))
        )
        assert actual == (*compute_base_metrics(text), repeated_chars, longest_repeat)


def test_repetition_metrics_handle_edge_cases(spark):
    docs = make_edge_case_docs()
    expected = sorted(
        ((doc_id, *compute_base_metrics(text)) for doc_id, text in docs), key=sort_key
    )
    assert (
        collect_sorted_rows(
            with_repetition_metrics(create_documents_df(spark, docs)),
            "doc_id",
            *BASE_METRIC_COLUMNS,
        )
        == expected
    )
    assert (
        collect_sorted_rows(with_repetition_metrics(create_documents_df(spark, [])))
        == []
    )


def test_quality_thresholds_are_inclusive(spark):
    def make_text(n_repeated, n_words):
        words = [f"w{index:04}" for index in range(n_words - n_repeated)]
        return " ".join(words + words[:n_repeated])

    word_counts = [
        (0, 49),
        (0, 50),
        (15, 100),
        (16, 100),
        (25, 100),
        (26, 100),
        (100, 1000),
        (101, 1000),
    ]
    metrics_df = with_repetition_metrics(
        create_documents_df(
            spark,
            [(doc_id, make_text(*counts)) for doc_id, counts in enumerate(word_counts)],
        )
    )
    _, base_failed, kept = zip(
        *collect_sorted_rows(metrics_df, "doc_id", "base_failed", "kept"), strict=True
    )
    assert base_failed == (True, False, False, False, False, True, False, False)
    assert kept == (False, True, True, False, False, False, True, False)


def test_resampling_separates_held_out_documents_by_quality(spark):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    log_ratios = importance.fit_log_ratios(
        docs_df, labels_df.filter("quality = 1").filter(~is_held_out())
    )
    resampled_df = importance.resample(docs_df, log_ratios, 8600)
    held_out_df = resampled_df.join(labels_df.filter(is_held_out()), "doc_id")
    selection_rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("quality").agg(expr("avg(int(selected))"))
        )
    )
    assert resampled_df.filter("selected").count() == 8600
    assert selection_rates[1] > 0.97
    assert selection_rates[0] < 0.1


def test_gumbel_max_sampling_is_proportional_to_weights(spark):
    keyed_df = spark.range(60_000).withColumn(
        "key", log(col("id") % 3 + 1) + importance.gumbel_noise(col("id"), 0)
    )
    selected_df = keyed_df.groupBy(expr("id DIV 3")).agg(
        expr("max_by(id % 3, key) AS winner")
    )
    selection_rates = [
        count / 20_000
        for _, count in collect_sorted_rows(selected_df.groupBy("winner").count())
    ]
    assert selection_rates == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.015)


def test_resampling_edge_cases_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, make_edge_case_docs())
    log_ratios = importance.fit_log_ratios(
        docs_df, create_df(spark, "doc_id long", [(11,), (11,), (None,), (999,)])
    )
    resampled_rows = collect_sorted_rows(importance.resample(docs_df, log_ratios, 5))
    assert sorted(draw_rank for _, _, draw_rank, _ in resampled_rows) == list(
        range(1, len(make_edge_case_docs()) + 1)
    )
    assert all(
        math.isfinite(weight) and selected == (draw_rank <= 5)
        for _, weight, draw_rank, selected in resampled_rows
    )
    assert [
        weight for doc_id, weight, _, _ in resampled_rows if doc_id in (0, 1, 2)
    ] == [0, 0, 0]
    assert (
        collect_sorted_rows(
            importance.resample(docs_df.repartition(3, "text"), log_ratios, 5)
        )
        == resampled_rows
    )


def test_importance_sampling_handles_empty_targets_and_documents(spark):
    empty_targets_df = create_df(spark, "doc_id long", [])
    empty_docs_df = create_documents_df(spark, [])
    assert not importance.fit_log_ratios(
        create_documents_df(spark, make_edge_case_docs(9)), empty_targets_df
    ).any()
    assert (
        collect_sorted_rows(
            importance.resample(
                empty_docs_df,
                importance.fit_log_ratios(empty_docs_df, empty_targets_df),
                3,
            )
        )
        == []
    )
