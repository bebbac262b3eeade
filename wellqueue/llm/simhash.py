"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Only distinct fingerprints are compared, so exact duplicates collapse to one row. Fingerprints that share a fuzzy key
(see `golay`) are verified as candidates, and each task emits a spanning forest of its matches instead of every pair.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, expr, size, struct

from wellqueue.llm.batches import (
    balanced_ranges,
    limit_arrow_batch_size,
    with_arrow_columns,
)
from wellqueue.llm.golay import MAX_DISTANCE, fuzzy_keys, long_fuzzy_keys
from wellqueue.llm.texts import as_bytes
from wellqueue.operators.components import with_component
from wellqueue.operators.joins import skew_safe_lookup
from wellqueue.scratch import materialize

SHINGLE_WORDS = 4
SEED = 42

# Hot keys with more fingerprints than this are split into blocks, which are verified individually and then pairwise.
BLOCK_SIZE = 1024
VERIFIED_PER_STEP = 2**14
HASHES_PER_STEP = 2**16

# With at least this many distinct fingerprints, long keys save enough comparisons to offset their overhead.
# Both key types find every match.
LONG_KEYS_FROM = 2**27


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer. A bit is set if over half of the XXH64 shingle hashes have it set.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one shingle is treated
    as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add a column with the `fingerprint` of each full text, treating null as empty."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(content, shingle_words) for content in as_bytes(texts)]]

    return with_arrow_columns(docs, [text], compute_fingerprints, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and empty texts have fingerprint
    zero and are matched like any other. Duplicate rows are preserved, and ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input gives empty output.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprints_df = materialize(
            with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
        )
    return group_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the minimum id in each near-duplicate group, with all columns.

    Retained rows are also deduplicated on id and text. Rows with a null id are always kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    id_status_df = groups_df.groupBy("doc_id").agg(
        expr("any(doc_id = component_id) AS stays"), count("*").alias("rows")
    )
    affected_df = materialize(id_status_df.filter("NOT stays OR rows > 1"))
    join_condition = docs["doc_id"] == affected_df["doc_id"]
    unaffected_df = docs.join(affected_df, join_condition, "left_anti")
    duplicate_ids_df = affected_df.filter("stays")
    if duplicate_ids_df.isEmpty():
        return unaffected_df
    return unaffected_df.union(
        docs.join(duplicate_ids_df, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the fuzzy keys find every link only for distances from 0 to {MAX_DISTANCE}"
        )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    keyed_df = _with_keys(distinct_df)
    block_counts_df = keyed_df.groupBy("key").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    hot_keys_df = materialize(block_counts_df.filter("blocks > 1"))
    block_id = expr("pmod(xxhash64(key, fingerprint), nvl(blocks, 1))")
    edges_df = _links(
        keyed_df.join(hot_keys_df, "key", "left").withColumn("tile", block_id),
        max_distance,
    )
    components_df = materialize(with_component(distinct_df, "fingerprint", edges_df))

    if not hot_keys_df.isEmpty():
        labels_df = components_df.select("fingerprint", col("component").alias("part"))
        members_df = materialize(
            keyed_df.join(hot_keys_df, "key", "semi").join(labels_df, "fingerprint")
        )
        edges_df = _links(_pairs_of_blocks(members_df, block_size), max_distance)
        for endpoint in edges_df.columns:
            edges_df = edges_df.join(
                labels_df.toDF(endpoint, f"{endpoint}_part"), endpoint
            ).drop(endpoint)
        components_df = materialize(
            with_component(
                components_df.withColumnRenamed("component", "part"), "part", edges_df
            )
        )

    min_ids_df = components_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_ids_df = skew_safe_lookup(
        components_df, min_ids_df, ["component"]
    ).select("fingerprint", "component_id")
    return fingerprints_df.join(component_ids_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _with_keys(distinct_df: DataFrame) -> DataFrame:
    key_fn = long_fuzzy_keys if distinct_df.count() >= LONG_KEYS_FROM else fuzzy_keys

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = key_fn(batch["fingerprint"].to_numpy())
            yield pa.record_batch(
                {"key": keys, "fingerprint": batch["fingerprint"].take(row_indices)}
            )

    num_partitions = max(
        distinct_df.sparkSession.sparkContext.defaultParallelism,
        len(distinct_df.inputFiles()),
    )
    repartitioned_df = distinct_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    return repartitioned_df.mapInArrow(add_keys, "key long, fingerprint long")


def _pairs_of_blocks(members_df: DataFrame, block_size: int) -> DataFrame:
    """Assign fingerprints to tiles of two blocks each for cross-block comparison.

    Any two fingerprints with the same key share a tile, unless both are in that key's largest known component
    (``part``). A large near-duplicate cluster is mostly connected by this stage, so its tile count scales with the
    fingerprints outside that component instead of quadratically with the cluster size.
    """
    component_sizes_df = members_df.groupBy("key", "part").agg(count("*").alias("size"))
    key_stats_df = component_sizes_df.groupBy("key").agg(
        F.max(struct("size", "part")).alias("largest"), F.sum("size").alias("size")
    )
    layouts_df = key_stats_df.filter("size > largest.size").selectExpr(
        "key",
        "largest.part AS core",
        f"ceil((size - largest.size) / {block_size}) AS rim",
        f"rim + ceil(largest.size / {block_size}) AS blocks",
    )
    block_id_expr = "if(part = core, rim + pmod(xxhash64(fingerprint), blocks - rim), pmod(xxhash64(fingerprint), rim))"
    paired_df = members_df.join(materialize(layouts_df), "key").selectExpr(
        "*",
        f"{block_id_expr} AS own",
        "explode(sequence(0, if(part = core, rim, blocks) - 1)) AS other",
    )
    return paired_df.filter("own != other").withColumn(
        "tile", expr("least(own, other) * blocks + greatest(own, other)")
    )


def _links(tiled: DataFrame, max_distance: int) -> DataFrame:
    """Return enough edges to connect all matching fingerprints within each ``key`` and ``tile``."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in balanced_ranges(batch["members"], VERIFIED_PER_STEP):
                yield pa.record_batch(
                    list(_spanning_forest(batch["members"][batch_slice], max_distance)),
                    ["node", "root"],
                )

    grouped = (
        tiled.select("key", "tile", "fingerprint")
        .repartition("key", "tile")
        .groupBy("key", "tile")
    )
    buckets_df = grouped.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return buckets_df.select("members").mapInArrow(
        verify_candidates, "node long, root long"
    )


def _spanning_forest(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprints pairwise within each bucket and return edges from each match to its component's minimum."""
    values = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    nodes, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(values))
    for step in range(1, sizes.max()):
        indices = indices[indices + step < ends[indices]]
        matches = indices[
            np.bitwise_count((values[indices] ^ values[indices + step]).view(np.uint64))
            <= max_distance
        ]
        roots = _unite(roots, node_ids[matches], node_ids[matches + step])
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _unite(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Run union-find on the node pairs, compressing paths so that every node points to the minimum of its set."""
    while (is_disjoint := roots[first] != roots[second]).any():
        first = roots[first[is_disjoint]]
        second = roots[second[is_disjoint]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
