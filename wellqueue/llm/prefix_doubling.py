"""Rank the suffixes of a corpus by distributed prefix doubling, and use the ranks to find repeated substrings.

A suffix's initial rank is the value of its first eight bytes. Each iteration then

1. pairs the rank at every position with the rank *offset* bytes ahead;
2. sorts the pairs across the cluster and assigns new ranks in order, with equal pairs sharing a rank;
3. discards the suffixes whose rank is now unique, since their longer prefixes cannot repeat.

The offset is the prefix length ranked so far, capped in the last iteration to reach the target length exactly: 8, 16
and 18 for 50 bytes. See Manber and Myers (1993) and, for the discarding step, Dementiev et al., "Better External
Memory Suffix Array Construction" (2008).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellqueue.llm.arrays import (
    expand_ranges,
    hash_columns,
    assign_group_ids,
    argsort_rows,
    is_run_start,
)
from wellqueue.llm.batches import balanced_ranges
from wellqueue.llm.packed import (
    BLOCK_SCHEMA,
    RECORDS_PER_BLOCK,
    KeyRanges,
    RecordShuffle,
    RecordSource,
    choose_num_partitions,
    make_records,
    make_filtered_records,
    to_blocks,
    unpack,
)
from wellqueue.llm.texts import Texts
from wellqueue.scratch import release

FIRST_PAIR_BYTES = 16

# Positions are partitioned in chunks of this many bytes, so that a long document cannot overload one task.
CHUNK_BYTES = 2**16

POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i4"), ("offset", "<i4")])
RANKED_DTYPE = np.dtype([*POSITION_DTYPE.descr, ("rank", "<i8")])
PAIR_DTYPE = np.dtype([*POSITION_DTYPE.descr, ("key", "S16")])

# A global rank is a key range index followed by a 32-bit local rank. Pivots get the maximum local rank.
PIVOT_PLACE = 2**32 - 1


class RankPairs(NamedTuple):
    """Positions and their rank pairs, as a materialized table, a record reader and a record count."""

    table: DataFrame
    source: RecordSource
    size: int


def find_repeated_spans(passages: DataFrame, length: int) -> DataFrame:
    """Return the spans covered by ``length``-byte substrings that also occur in a passage with a smaller ``doc_id``.

    ``passages`` is a materialized table as in `shared_passages`. The result has ``doc_id``, ``variant``, ``start``
    and ``end``; its spans may overlap.
    """
    num_pairs = (
        passages.agg(F.sum(F.length("bytes") - FIRST_PAIR_BYTES + 1)).first()[0] or 0
    )
    pairs = RankPairs(passages, _build_initial_pairs, num_pairs)
    prefix_length = FIRST_PAIR_BYTES
    while pairs.size and (offset := min(prefix_length, length - prefix_length)):
        previous_table = pairs.table
        pairs = _double_prefix_length(pairs, offset)
        if previous_table is not passages:
            release(previous_table)
        prefix_length += offset
    spans = _find_duplicate_occurrences(pairs, length)
    if pairs.table is not passages:
        release(pairs.table)
    return spans


def rerank(pairs: np.ndarray, ranges: KeyRanges) -> np.ndarray:
    """Sort the pairs of one key range and return global ranks for the positions that may still be tied."""
    local_ranks, first_range, is_pivot = ranges.classify(pairs["key"])
    global_ranks = first_range << 32 | np.where(
        is_pivot, PIVOT_PLACE, np.arange(len(is_pivot))
    )
    maybe_tied = (is_pivot | (np.bincount(local_ranks) > 1))[local_ranks]
    return make_filtered_records(
        RANKED_DTYPE, pairs, maybe_tied, rank=global_ranks[local_ranks]
    )


def _build_initial_pairs(passages: pa.RecordBatch) -> Iterator[np.ndarray]:
    for row_slice in balanced_ranges(passages["bytes"], CHUNK_BYTES):
        data, offsets = Texts.of(passages["bytes"][row_slice])
        counts = np.diff(offsets) - FIRST_PAIR_BYTES + 1
        windows = np.ndarray(
            len(data) - FIRST_PAIR_BYTES + 1, PAIR_DTYPE["key"], data, strides=1
        )
        keys = windows[expand_ranges(offsets[:-1], counts)]
        id_fields = {
            name: np.repeat(passages[name][row_slice].to_numpy(), counts)
            for name in ("doc_id", "variant")
        }
        positions = expand_ranges(passages["start"][row_slice].to_numpy(), counts)
        yield make_records(PAIR_DTYPE, keys, **id_fields, offset=positions, key=keys)


def _unpack_pairs(blocks: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (unpack(blocks[row : row + 1], PAIR_DTYPE) for row in range(len(blocks)))


def _double_prefix_length(pairs: RankPairs, offset: int) -> RankPairs:
    """Sort and rerank ``pairs``, then pair each new rank with the rank ``offset`` bytes ahead."""
    ranges = KeyRanges.sample(*pairs)
    partitions = choose_num_partitions(pairs.table.sparkSession, pairs.size)

    # Replicate the first positions of each chunk to the previous chunk, marking the replicas with a negative rank.
    def send_ranks(records: np.ndarray) -> pa.Table:
        records = rerank(records, ranges)
        overlap = records.compress(
            (records["offset"] % CHUNK_BYTES < offset)
            & (records["offset"] >= CHUNK_BYTES)
        )
        if len(overlap):
            records = np.concatenate(
                [records, make_records(RANKED_DTYPE, overlap, rank=~overlap["rank"])]
            )
        return by_position.send(records)

    def partition_by_chunk(ranked: np.ndarray) -> np.ndarray:
        return (
            hash_columns(
                ranked["doc_id"], ranked["offset"] // CHUNK_BYTES - (ranked["rank"] < 0)
            )
            % partitions
        )

    def build_pairs(ranked: np.ndarray) -> pa.Table:
        positions = _linearize_positions(ranked, offset) << 1 | (ranked["rank"] < 0)
        order = argsort_rows(positions)
        order = order[is_run_start(positions[order] >> 1)]
        positions, ranks = positions[order] >> 1, ranked["rank"][order]

        def build_block(rows: slice) -> np.ndarray:
            right_positions = positions[rows] + offset
            right_indices = np.minimum(
                np.searchsorted(positions, right_positions), len(positions) - 1
            )
            matched = np.flatnonzero(
                (positions[right_indices] == right_positions) & (ranks[rows] >= 0)
            )
            right_ranks = ranks[right_indices[matched]]
            keys = np.stack(
                [ranks[rows][matched], np.maximum(right_ranks, ~right_ranks)], axis=1
            ).astype(">u8")
            return make_records(
                PAIR_DTYPE,
                ranked.take(order[rows][matched]),
                key=keys.view(PAIR_DTYPE["key"]).ravel(),
            )

        block_starts = range(0, len(positions), RECORDS_PER_BLOCK)
        return to_blocks(
            (0, build_block(slice(start, start + RECORDS_PER_BLOCK)))
            for start in block_starts
        )

    by_key = ranges.shuffle(PAIR_DTYPE)
    by_position = RecordShuffle(RANKED_DTYPE, partitions, partition_by_chunk)
    reranked = by_key.exchange(pairs.table, pairs.source, send_ranks, BLOCK_SCHEMA)
    pair_blocks = by_position.deliver(reranked, build_pairs, BLOCK_SCHEMA)
    return RankPairs(
        pair_blocks, _unpack_pairs, pair_blocks.agg(F.sum("size")).first()[0] or 0
    )


def _find_duplicate_occurrences(pairs: RankPairs, length: int) -> DataFrame:
    """Group the final pairs by key, one per substring, and return each substring's spans outside its first document."""
    ranges = KeyRanges.sample(*pairs)
    pivot_min_doc_ids = _min_doc_id_per_pivot(pairs, ranges)
    partitions = choose_num_partitions(pairs.table.sparkSession, pairs.size)

    def send_duplicates(records: np.ndarray) -> pa.Table:
        local_ranks, first_range, is_pivot = ranges.classify(records["key"])
        min_doc_ids = np.full(len(is_pivot), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, local_ranks, np.ascontiguousarray(records["doc_id"]))
        min_doc_ids[is_pivot] = pivot_min_doc_ids[first_range[is_pivot]]
        records = make_filtered_records(
            POSITION_DTYPE, records, records["doc_id"] > min_doc_ids[local_ranks]
        )
        return by_position.send(records)

    def partition_by_chunk(records: np.ndarray) -> np.ndarray:
        return (
            hash_columns(records["doc_id"], records["offset"] // CHUNK_BYTES)
            % partitions
        )

    def merge_spans(records: np.ndarray) -> pa.Table:
        positions = _linearize_positions(records, length)
        order = argsort_rows(positions)
        gaps = np.flatnonzero(np.diff(positions[order]) > length)
        first = records.take(order[np.append(0, gaps + 1)])
        last = records.take(order[np.append(gaps, -1)])
        id_fields = {name: first[name] for name in ("doc_id", "variant")}
        return pa.table(
            {**id_fields, "start": first["offset"], "end": last["offset"] + length}
        )

    by_key = ranges.shuffle(PAIR_DTYPE)
    by_position = RecordShuffle(POSITION_DTYPE, partitions, partition_by_chunk)
    duplicates = by_key.exchange(
        pairs.table, pairs.source, send_duplicates, BLOCK_SCHEMA
    )
    return by_position.deliver(
        duplicates, merge_spans, "doc_id long, variant int, start int, end int"
    )


def _min_doc_id_per_pivot(pairs: RankPairs, ranges: KeyRanges) -> np.ndarray:
    """Return each pivot's minimum ``doc_id``, indexed by first range. No single sort task sees all of its records."""
    source = pairs.source

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in (records for batch in batches for records in source(batch)):
            first, last = ranges.span(records["key"])
            pivot_rows = pa.table(
                {
                    "pivot": first[last > first],
                    "doc_id": records["doc_id"][last > first],
                }
            )
            yield from pivot_rows.group_by("pivot", use_threads=False).aggregate(
                [("doc_id", "min")]
            ).to_batches()

    min_doc_ids = np.zeros(len(ranges.pivots), np.int64)
    if len(min_doc_ids):
        minima = (
            pairs.table.mapInArrow(pre_aggregate, "pivot long, doc_id_min long")
            .groupBy("pivot")
            .min("doc_id_min")
            .toArrow()
        )
        min_doc_ids[minima[0].to_numpy()] = minima[1].to_numpy()
    return min_doc_ids


def _linearize_positions(records: np.ndarray, gap: int) -> np.ndarray:
    """Map a task's positions to linear offsets, with different texts more than ``gap`` apart."""
    stride = int(records["offset"].max()) + gap + 1
    return (
        assign_group_ids(records["doc_id"], records["variant"]) * stride
        + records["offset"]
    )
