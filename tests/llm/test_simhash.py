import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.brute_force import hamming_components, simhash
from tests.llm.support import create_documents_df, make_edge_case_docs, generate_text
from tests.support import create_df, collect_sorted_rows, sort_key
from wellqueue.llm import golay
from wellqueue.llm import simhash as grouping
from wellqueue.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def test_nearby_codewords_match_decodings_of_word_and_one_bit_neighbours():
    words = np.random.default_rng(0).integers(2**23, size=500)
    nearest_codewords = np.stack(
        [golay.nearby_codewords(words ^ (1 << bit) >> 1)[:, 0] for bit in range(24)],
        axis=1,
    )
    assert list(map(set, golay.nearby_codewords(words))) == list(
        map(set, nearest_codewords)
    )
    assert not golay.compute_syndromes(
        words ^ golay.CORRECTIONS[golay.compute_syndromes(words), 0]
    ).any()


@pytest.mark.parametrize("keys_of", [golay.fuzzy_keys, golay.long_fuzzy_keys])
@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_four_share_a_key(seed, keys_of):
    bits = [1 << position for position in range(64)]
    flip_masks = np.array(
        [
            sum(flipped_bits)
            for count in range(5)
            for flipped_bits in combinations(bits, count)
        ],
        np.uint64,
    )
    neighbours = (flip_masks ^ np.uint64(random.Random(seed).getrandbits(64))).view(
        np.int64
    )
    base_keys = keys_of(neighbours[:1])[1]
    for batch in np.array_split(neighbours, 20):
        row_indices, keys = keys_of(batch)
        assert len(np.unique(row_indices[np.isin(keys, base_keys)])) == len(batch)


def test_long_keys_reduce_collisions_between_unrelated_fingerprints():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)

    def count_candidate_pairs(key_func):
        bucket_sizes = np.unique(key_func(fingerprints)[1], return_counts=True)[1]
        return (bucket_sizes * (bucket_sizes - 1) // 2).sum()

    assert 100 * count_candidate_pairs(golay.long_fuzzy_keys) < count_candidate_pairs(
        golay.fuzzy_keys
    )


@pytest.mark.parametrize(
    ("distance", "block_size", "long_keys"),
    [(4, 8, False), (3, 2, False), (2, 1024, False), (4, 8, True)],
)
def test_fingerprint_groups_match_brute_force(
    spark, monkeypatch, distance, block_size, long_keys
):
    if long_keys:
        monkeypatch.setattr(grouping, "LONG_KEYS_FROM", 0)
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        parent = values[0] if rng.random() < 0.33 else rng.choice(values)
        values.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    fingerprints = dict(
        zip(rng.sample(range(10_000), len(values)), values, strict=True)
    )
    fingerprints_df = create_df(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    actual = collect_sorted_rows(
        group_fingerprints(fingerprints_df, distance, block_size),
        "doc_id",
        "component_id",
    )
    assert dict(actual) == hamming_components(fingerprints, distance)


def test_dense_cluster_avoids_pairwise_block_comparison(spark, monkeypatch):
    original_links = grouping._links
    tiled_row_counts = []
    monkeypatch.setattr(
        grouping,
        "_links",
        lambda df, max_distance: tiled_row_counts.append(df.count())
        or original_links(df, max_distance),
    )
    cluster_df = spark.range(2048).selectExpr("id AS doc_id", "id AS fingerprint")
    assert set(
        collect_sorted_rows(
            group_fingerprints(cluster_df, block_size=64), "component_id"
        )
    ) == {(0,)}
    assert sum(tiled_row_counts) <= 33 * 2048


def test_assigns_fingerprints_and_groups_to_edge_cases(spark):
    docs = [*make_edge_case_docs(long_words=70_000), (90, "two\x0bwords"), (91, "ONE")]
    groups = hamming_components(
        {doc_id: simhash(text) for doc_id, text in docs if doc_id is not None}
    )
    expected = [
        (doc_id, to_signed_int64(simhash(text)), groups.get(doc_id))
        for doc_id, text in docs
    ]
    assert [groups[doc_id] for doc_id in (0, 1, 2, 90, 91)] == [0, 0, 0, 5, 3]
    assert collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, docs))
    ) == sorted(expected, key=sort_key)
    assert (
        collect_sorted_rows(near_duplicate_groups(create_documents_df(spark, []))) == []
    )


def test_deduplication_keeps_smallest_id_per_group(spark):
    text = generate_text(3000, 0)
    rows = [
        (7, text),
        (3, text + " end"),
        (9, text.upper()),
        (None, text),
        (5, generate_text(3000, 1)),
    ]
    docs_df = create_documents_df(spark, rows + rows[:2])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (3,), (5,)]
