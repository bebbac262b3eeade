import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, make_edge_case_docs, generate_text
from tests.support import create_df, collect_sorted_rows
from wellqueue.llm import decontamination
from wellqueue.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

ITEMS_SCHEMA = "item_id long, text string"


def max_window_matches(text, item, window=13):
    doc_words, item_words = text.split(), item.split()
    matches = {
        (i, j)
        for i, word in enumerate(doc_words)
        for j, item_word in enumerate(item_words)
        if word == item_word
    }
    return max(
        (
            sum((i + offset, j + offset) in matches for offset in range(window))
            for i, j in matches
        ),
        default=0,
    )


def min_required_matches(item):
    length = min(len(item.split()), 13)
    return length - 3 * length // 13


def test_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(size, 1000 + item_id))
        for item_id, size in enumerate((9, 10, 12, 13, 14, 20, 40))
    ]
    docs = []
    for doc_id in range(400):
        # Synthetic contamination: an excerpt of a benchmark item with some words replaced.
        excerpt = rng.choice(items)[1].split()[rng.randrange(3) :][: rng.randint(9, 25)]
        edited = [
            "other" if rng.random() < doc_id % 4 / 10 else word for word in excerpt
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(rng.choice([0, 30]), doc_id),
                        *edited,
                        generate_text(doc_id % 3, -doc_id),
                    ]
                ),
            )
        )
    match_counts = [
        (doc_id, item_id, max_window_matches(text, item))
        for doc_id, text in docs
        for item_id, item in items
    ]
    expected = [
        row for row in match_counts if row[2] >= min_required_matches(items[row[1]][1])
    ]
    assert {row[2] for row in expected} == {7, 8, 9, 10, 11, 12, 13}
    actual = find_overlaps(
        create_documents_df(spark, docs), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert collect_sorted_rows(actual, "doc_id", "item_id", "agreeing") == expected


def test_match_threshold_scales_with_short_item_length(spark):
    rng = random.Random(2)
    # Synthetic items of every short length, and excerpts of them that are truncated or have words replaced.
    items = [
        (20 - size, " ".join(f"w{size}x{position}" for position in range(size)))
        for size in range(1, 15)
    ]
    docs = []
    for doc_id in range(600):
        excerpt = rng.choice(items)[1].split()[
            rng.choice([0, 0, 1, 2]) : rng.choice([None, None, -1, -2])
        ]
        edited = [
            "other" if rng.random() < doc_id % 3 / 10 else word for word in excerpt
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(rng.choice([0, 5]), doc_id),
                        *edited,
                        generate_text(doc_id % 2, -doc_id),
                    ]
                ),
            )
        )
    match_counts = [
        (doc_id, item_id, max_window_matches(text, item))
        for doc_id, text in docs
        for item_id, item in items
    ]
    expected = sorted(
        row
        for row in match_counts
        if row[2] >= min_required_matches(dict(items)[row[1]])
    )
    assert {row[1] for row in expected} == set(dict(items))
    corpus = create_documents_df(spark, docs)
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    assert (
        collect_sorted_rows(
            find_overlaps(corpus, benchmark), "doc_id", "item_id", "agreeing"
        )
        == expected
    )
    first_matches = {doc_id: item_id for doc_id, item_id, _ in reversed(expected)}
    assert collect_sorted_rows(flag_contaminated(corpus, benchmark)) == [
        (doc_id, doc_id in first_matches, first_matches.get(doc_id))
        for doc_id, _ in docs
    ]


def test_short_item_matches_at_correct_offset_and_not_across_documents(spark):
    # A synthetic question, quoted in full in one document and split across two adjacent ones.
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(1, "Which well floods first in spring?"), (2, None), (3, "?!")],
    )
    clean = [
        *make_edge_case_docs(100),
        (100, "which well floods"),
        (101, "first in spring"),
    ]
    contaminated = [
        (102, "Ask: WHICH well floods first, in spring"),
        (103, "well floods first in spring"),
    ]
    docs = create_df(spark, "doc_id long, text string", clean + contaminated).coalesce(
        1
    )
    assert collect_sorted_rows(find_overlaps(docs, benchmark)) == [
        (102, 1, 6, 1),
        (103, 1, 5, 0),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(create_documents_df(spark, clean, clash=False))


@pytest.mark.parametrize("crowd", [0, 8, 1000])
def test_flags_for_templated_items_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    rng = random.Random(1)
    # Synthetic items: one of two instructions, then a question. Only the longer instruction is an overlap by itself.
    instructions = [generate_text(7, 2000), generate_text(16, 2001)]
    items = [
        (
            item_id,
            f"{instructions[item_id % 2]} {generate_text(rng.randint(2, 8), item_id)}",
        )
        for item_id in range(40)
    ]
    docs = []
    for doc_id in range(300):
        excerpt = rng.choice(items)[1].split()[rng.choice([0, 0, 9]) :][
            : rng.randint(7, 20)
        ]
        edited = [
            "other" if rng.random() < doc_id % 3 / 10 else word for word in excerpt
        ]
        prefix = generate_text(doc_id % 2 * 9, 3000 + doc_id)
        suffix = generate_text(doc_id % 5, 4000 + doc_id)
        docs.append((doc_id, " ".join([prefix, *edited, suffix])))
    first_matches = [
        next(
            (
                item_id
                for item_id, item in items
                if max_window_matches(text, item) >= min_required_matches(item)
            ),
            None,
        )
        for _, text in docs
    ]
    assert None in first_matches and len(set(first_matches)) > 20
    flags = flag_contaminated(
        create_documents_df(spark, docs), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert collect_sorted_rows(flags) == [
        (doc_id, item_id is not None, item_id)
        for doc_id, item_id in enumerate(first_matches)
    ]


def test_shared_template_is_not_verified_once_per_item(spark, monkeypatch):
    candidate_counts = []
    original_verify = decontamination._verified

    def verify_spy(training, test, rule):
        candidate_counts.append(training.join(test, "seed").count())
        return original_verify(training, test, rule)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    template = generate_text(20, 2000)
    docs = create_documents_df(
        spark,
        [
            (doc_id, f"{template} {generate_text(20, 3000 + doc_id)}")
            for doc_id in range(50)
        ],
    )
    for size in (20, 500):
        benchmark = create_df(
            spark,
            ITEMS_SCHEMA,
            [(item_id, f"{template} q{item_id} a{item_id}") for item_id in range(size)],
        )
        assert drop_contaminated(docs, benchmark).isEmpty()
    assert candidate_counts[0] == candidate_counts[1]


@pytest.mark.parametrize("crowd", [0, 8])
def test_handles_edge_cases_and_ignores_case_and_punctuation(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    item = generate_text(15, 7, "es")
    cjk_item = "これは試験のために作った文です"
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (2, item), (3, None), (4, ""), (None, cjk_item)],
    )
    contaminated = [
        (
            100,
            f"{generate_text(50_000, 8)} “{item.upper().replace(' ', '—', 5).replace(' ', ', ')}”",
        ),
        (101, cjk_item),
    ]
    docs = create_documents_df(spark, make_edge_case_docs(100) + contaminated * 2)
    flags = collect_sorted_rows(flag_contaminated(docs, benchmark))
    assert len(flags) == len(make_edge_case_docs(100)) + 4
    assert [row for row in flags if row[1]] == [(100, True, 1)] * 2 + [
        (101, True, None)
    ] * 2
    assert collect_sorted_rows(find_overlaps(docs, benchmark), "doc_id", "item_id") == [
        (100, 1),
        (100, 2),
        (101, None),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(create_documents_df(spark, make_edge_case_docs(100)))


def test_empty_tables_flag_nothing(spark):
    rows = [(1, generate_text(20, 0))]
    assert collect_sorted_rows(
        flag_contaminated(
            create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, [])
        )
    ) == [(1, False, None)]
    assert (
        collect_sorted_rows(
            flag_contaminated(
                create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, rows)
            )
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_size_capped_bloom_filter_has_low_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_POWER", 18)
    members, non_members = np.split(
        np.random.default_rng(0).integers(2**64, size=102_000, dtype=np.uint64), [2000]
    )
    bloom_filter = decontamination._build_bloom_filter(
        spark.createDataFrame(pa.table({"seed": members.view(np.int64)}))
    ).value
    assert decontamination._might_contain(bloom_filter, members).all()
    assert (
        decontamination._might_contain(bloom_filter, non_members).mean()
        < 1 / decontamination.BITS_PER_SEED
    )


def test_token_hashes_match_only_for_equal_tokens():
    # Synthetic words that differ in length, in a single byte or in the order of their chunks.
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(26)
        for suffix_len in range(26)
    ]
    words += [
        "a" * 8 + "c" * 8 + "d" * 8,
        "a" * 8 + "d" * 8 + "c" * 8,
        "é" * 5000,
        "é" * 4999 + "è",
    ]
    hashes, offsets = decontamination.hash_tokens(
        pa.array([None, ", ".join(words).upper(), "", *words])
    )
    assert np.diff(offsets).tolist() == [0, len(words), 0] + [1] * len(words)
    assert hashes[: len(words)].tolist() == hashes[len(words) :].tolist()
    assert len(set(hashes)) == len(words)
    assert [
        part.tolist() for part in decontamination.hash_tokens(pa.array([None, ""]))
    ] == [[], [0, 0, 0]]
