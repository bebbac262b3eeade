import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.support import create_documents_df, make_edge_case_docs, generate_text
from tests.support import create_df, physical_plan, collect_sorted_rows, sort_key
from wellqueue.llm import packed, shared_passages
from wellqueue.llm.arrays import merge_spans, argsort_rows
from wellqueue.llm.prefix_doubling import (
    PAIR_DTYPE,
    POSITION_DTYPE,
    find_repeated_spans,
    rerank,
)
from wellqueue.llm.substring_dedup import find_repeats, remove_repeats


@pytest.fixture
def many_partitions(monkeypatch):
    monkeypatch.setattr(packed, "MIN_RECORDS_PER_TASK", 500)


def generate_overlapping_texts(count, seed):
    """Generate documents from overlapping substrings of a few sources; about a third share a boilerplate notice."""
    rng = random.Random(seed)
    sources = [generate_text(60, seed + i, "es") for i in range(4)] + ["ab" * 150]

    def sample_substring():
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][
            : rng.choice([20, 48, 49, 50, 51, 70, 300])
        ]

    notice = "All rights reserved by whoever made up this test text. "
    doc_ids = rng.sample(range(-50, 1000), count)
    return [
        (
            doc_id,
            sample_substring()
            + generate_text(2, doc_id)
            + notice * (doc_id % 3 == 0)
            + sample_substring()
            + sample_substring(),
        )
        for doc_id in doc_ids
    ]


def assert_matches_brute_force(spark, docs, min_length=50):
    rows = (
        find_repeats(create_documents_df(spark, docs), min_length)
        .select("doc_id", "removed", "kept_bytes")
        .collect()
    )
    actual = [
        (doc_id, list(map(tuple, removed)), bytes(kept_bytes))
        for doc_id, removed, kept_bytes in rows
    ]
    assert sorted(actual, key=sort_key) == sorted(
        remove_repeated_substrings(docs, min_length), key=sort_key
    )


@pytest.mark.parametrize("length", [16, 50, 67])
def test_overlapping_repeats_match_brute_force(spark, many_partitions, length):
    assert_matches_brute_force(spark, generate_overlapping_texts(300, length), length)


def test_edge_cases_and_long_near_duplicate_match_brute_force(spark):
    docs = make_edge_case_docs(long_words=40_000)
    long_text = max((text or "" for _, text in docs), key=len)
    docs += [
        (
            2**62,
            "x".join(
                long_text[start : start + 9001]
                for start in range(0, len(long_text), 9001)
            ),
        )
    ]
    docs += [
        (50, generate_text(60, -3)),
        (50, long_text[:200]),
        (50, generate_text(60, -3) + "!"),
        (None, long_text[:200]),
        (51, "la " * 17),
    ]
    # These two halves would only match if a substring could cross a document boundary.
    docs += [
        (60, generate_text(9, 1)[:30]),
        (61, generate_text(9, 1)[30:]),
        (62, generate_text(9, 1)[:60]),
    ]
    assert_matches_brute_force(spark, docs)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_prefix_doubling_finds_all_repeats_with_hot_key(spark, many_partitions):
    docs = generate_overlapping_texts(60, 0) + [
        (2000 + i, "z" * 500) for i in range(40)
    ]
    docs += [(3000 + i, "é" * i + generate_text(8000, 5)) for i in range(2)]
    rows = [(doc_id, 0, 0, text.encode()) for doc_id, text in docs]
    spans = find_repeated_spans(
        create_df(spark, "doc_id long, variant int, start int, bytes binary", rows), 50
    ).toPandas()
    for doc_id, expected_spans, _ in remove_repeated_substrings(docs):
        doc_spans = spans[spans.doc_id == doc_id]
        assert (
            list(zip(*merge_spans(doc_spans.start, doc_spans.end), strict=True))
            == expected_spans
        )


def test_ranks_preserve_prefix_order_across_range_partitions():
    data = (generate_text(200, 0).encode() + b"\0" * 900) * 2
    pairs = np.array(
        [(0, 0, start, data[start : start + 16]) for start in range(len(data) - 15)],
        PAIR_DTYPE,
    )
    ranges = packed.KeyRanges(np.sort(pairs["key"])[300::300])
    partition_ids = ranges.shuffle(PAIR_DTYPE).route(pairs)
    ranked = np.concatenate(
        [
            rerank(pairs[partition_ids == partition_id], ranges)
            for partition_id in np.unique(partition_ids)
        ]
    )
    assert np.bincount(partition_ids).max() < 700
    prefixes = pairs["key"][ranked["offset"]]
    by_rank, by_prefix = (
        np.unique(key, return_inverse=True)[1] for key in (ranked["rank"], prefixes)
    )
    assert by_rank.tolist() == by_prefix.tolist()


@settings(max_examples=100)
@given(
    st.lists(
        st.tuples(
            st.integers(-2, 2),
            st.integers(-(2**63), 2**63 - 1),
            st.sampled_from([0, 1, 2**64 - 1]),
        )
    )
)
def test_argsort_rows_is_stable_for_mixed_width_columns(rows):
    columns = [
        np.array([row[index] for row in rows * 2], dtype)
        for index, dtype in enumerate(("i4", "i8", "u8"))
    ]
    assert argsort_rows(*columns).tolist() == sorted(
        range(2 * len(rows)), key=(rows * 2).__getitem__
    )


def test_two_stage_shuffle_routes_records_to_target_partitions(spark):
    shuffle = packed.RecordShuffle(
        POSITION_DTYPE, 7, lambda records: records["doc_id"] % 7, fan_out=3
    )

    def generate_records(batch):
        yield packed.make_records(
            POSITION_DTYPE, batch["id"], doc_id=batch["id"], variant=0, offset=0
        )

    def summarize_partition(records):
        return pa.table(
            {"targets": [len(set(records["doc_id"] % 7))], "records": [len(records)]}
        )

    blocks_df = shuffle.send_all(spark.range(0, 700, 1, 2), generate_records)
    assert (
        collect_sorted_rows(
            shuffle.receive(
                blocks_df, summarize_partition, "targets long, records long"
            )
        )
        == [(1, 100)] * 7
    )


def test_remove_repeats_drops_partial_characters_and_newly_blank_documents(spark):
    shared_text = generate_text(20, 0)
    docs = [
        (1, shared_text + "é"),
        (2, "kept " + shared_text + "è end"),
        (3, shared_text + " "),
        (4, None),
        (5, " "),
    ]
    docs_df = create_documents_df(spark, docs)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        docs[0],
        (2, "kept  end"),
        *docs[3:],
    ]


def test_partial_utf8_sequences_do_not_combine_across_removed_span(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    passage = generate_text(20, 0)
    docs = [(1, f"©{passage}ü"), (2, f"left é{passage}ñ right")]
    assert collect_sorted_rows(
        remove_repeats(create_documents_df(spark, docs)), "doc_id", "text"
    ) == [docs[0], (2, "left  right")]


@pytest.mark.parametrize("fan_out", [2, 3])
def test_exchange_limits_records_per_shuffle_round(spark, monkeypatch, fan_out):
    monkeypatch.setattr(packed, "PARTITIONS_PER_TURN", 1)
    records_per_round = []
    original_receive = packed.RecordShuffle.receive

    def count_and_receive(shuffle, blocks_df, *args):
        records_per_round.append(blocks_df.groupBy().sum("size").first()[0])
        return original_receive(shuffle, blocks_df, *args)

    def generate_records(batch):
        yield packed.make_records(
            POSITION_DTYPE, batch["id"], doc_id=batch["id"], variant=0, offset=0
        )

    def summarize_partition(records):
        return pa.table(
            {"targets": [len(set(records["doc_id"] % 11))], "records": [len(records)]}
        )

    monkeypatch.setattr(packed.RecordShuffle, "receive", count_and_receive)
    shuffle = packed.RecordShuffle(
        POSITION_DTYPE, 11, lambda records: records["doc_id"] % 11, fan_out
    )
    received_df = shuffle.exchange(
        spark.range(0, 1100, 1, 2),
        generate_records,
        summarize_partition,
        "targets long, records long",
    )
    assert collect_sorted_rows(received_df) == [(1, 100)] * 11
    assert records_per_round == [300, 300, 300, 200]


def test_repeats_match_brute_force_with_multiple_shuffle_rounds(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(packed, "PARTITIONS_PER_TURN", 3)
    assert_matches_brute_force(spark, generate_overlapping_texts(300, 1))


def test_anchors_and_text_are_shuffled_in_separate_jobs(spark, monkeypatch):
    plans = []
    original_materialize = shared_passages.materialize
    monkeypatch.setattr(
        shared_passages,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or original_materialize(df),
    )
    rows = [(doc_id, 0, 0, generate_text(20, 0).encode()) for doc_id in (1, 2)]
    passages_df = create_df(
        spark, "doc_id long, variant int, start int, bytes binary", rows
    )
    assert (
        collect_sorted_rows(
            shared_passages.find_shared_passages(passages_df, 400, 50, 5)
        )
        == rows
    )
    assert [("Join" in plan, "InArrow" in plan) for plan in plans] == [(True, False)]
