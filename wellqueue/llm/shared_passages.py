"""Prefilter a corpus to the passages that may be duplicated across documents, with no false negatives.

Each window of the target length is represented by its *anchor*, the minimum hash of its slightly shorter substrings
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have identical anchors, so a window whose anchor
occurs in only one document is unique to that document. Adjacent windows usually share an anchor and form one record.

A *passages* DataFrame has the columns ``doc_id``, ``variant``, ``start`` and ``bytes``. Each row holds a slice of a
document and its start offset. ``variant`` distinguishes different texts that have the same id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    sequence,
    struct,
    transform,
    zip_with,
)

from wellqueue.llm.arrays import (
    hash_columns,
    mix_bits,
    assign_group_ids,
    argsort_rows,
    is_run_start,
)
from wellqueue.llm.batches import balanced_ranges
from wellqueue.llm.packed import (
    BLOCK_SCHEMA,
    KeyRanges,
    RecordShuffle,
    choose_num_partitions,
    make_records,
    make_filtered_records,
)
from wellqueue.llm.texts import Texts
from wellqueue.scratch import materialize, release

PASSAGE_KEY = ["doc_id", "variant", "start"]
PASSAGE_BYTES = 2**18

_POSITION_FIELDS = [
    ("doc_id", "<i8"),
    ("variant", "<i4"),
    ("start", "<i4"),
    ("offset", "<i4"),
    ("windows", "<i4"),
]
ANCHOR_DTYPE = np.dtype([*_POSITION_FIELDS, ("key", "S8")])
SHARED_DTYPE = np.dtype([*_POSITION_FIELDS, ("cut", "?")])

# Anchor hashes are truncated to just enough bits for a false positive rate of one in 2**10.
SPARE_BITS = 10


def split_into_passages(docs: DataFrame, length: int) -> DataFrame:
    """Split documents into overlapping passages of bounded size, with each ``length``-byte window in exactly one."""
    eligible_df = docs.select("doc_id", "variant", col("text").cast("binary")).filter(
        F.length("text") >= length
    )
    starts = sequence(lit(0), F.length("text") - length, lit(PASSAGE_BYTES))
    size = lit(PASSAGE_BYTES + length - 1)
    passages = transform(
        starts, lambda start: struct(start, col("text").substr(start + 1, size))
    )
    return eligible_df.select(
        "doc_id", "variant", inline(passages).alias("start", "bytes")
    )


def find_shared_passages(
    passages: DataFrame, total_bytes: int, length: int, choices: int, cut_every: int = 0
) -> DataFrame:
    """Return passages covering every ``length``-byte window shared with another document, with few false positives.

    Each anchor is selected from ``choices`` substrings; larger values give fewer records but less precise boundaries.
    If ``cut_every`` is set, passages are also split about once per that many anchors using content-defined chunking,
    so that copies of a long repeat produce identical passages.

    The result is materialized. Anchor processing finishes before the text is shuffled, so the two never take up disk
    space at the same time.
    """
    estimated_anchors = 2 * total_bytes // (choices + 1)
    key_bits = min(estimated_anchors.bit_length() + SPARE_BITS, 64)

    def generate_anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for batch_slice in balanced_ranges(batch["bytes"], PASSAGE_BYTES // 4):
            yield _select_anchors(batch[batch_slice], length, choices, key_bits)

    key_ranges = KeyRanges.sample(passages, generate_anchors, estimated_anchors)
    num_partitions = choose_num_partitions(passages.sparkSession, estimated_anchors)
    key_shuffle = key_ranges.shuffle(ANCHOR_DTYPE)
    passage_shuffle = RecordShuffle(
        SHARED_DTYPE,
        num_partitions,
        lambda records: hash_columns(records["doc_id"], records["start"])
        % num_partitions,
    )

    def filter_shared_anchors(anchors: np.ndarray) -> pa.Table:
        is_split_point = (
            anchors["key"].view(">u8") % cut_every == 0
            if cut_every
            else np.zeros(len(anchors), bool)
        )
        anchors = make_filtered_records(
            SHARED_DTYPE, anchors, _is_shared(anchors, key_ranges), cut=is_split_point
        )
        return passage_shuffle.send(anchors)

    shared_df = key_shuffle.exchange(
        passages, generate_anchors, filter_shared_anchors, BLOCK_SCHEMA
    )
    schema = (
        "doc_id long, variant int, start int, offsets array<int>, windows array<int>"
    )
    window_ranges_df = passage_shuffle.deliver(shared_df, _merge_window_ranges, schema)
    joined_df = passages.join(window_ranges_df.hint("shuffle_hash"), PASSAGE_KEY)
    segments = zip_with(
        "offsets",
        "windows",
        lambda offset, count: struct(
            col("start") + offset, col("bytes").substr(offset + 1, count + length - 1)
        ),
    )
    result_df = materialize(
        joined_df.select("doc_id", "variant", inline(segments).alias("start", "bytes"))
    )
    release(window_ranges_df)
    return result_df


def _select_anchors(
    passages: pa.RecordBatch, length: int, choices: int, key_bits: int
) -> np.ndarray:
    """Return one record for each run of consecutive windows with the same anchor."""
    data, offsets = Texts.of(passages["bytes"])
    width = length - choices + 1
    words = mix_bits(np.ndarray(len(data) - 7, "<u8", data, strides=1))
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for shift in (*range(0, width - 8, 8), width - 8):
        hashes *= np.uint64(0x100000001B3)
        hashes += words[shift : shift + len(hashes)]
    window_size = 1
    while step := min(window_size, choices - window_size):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size += step

    ends = offsets[1:] - length + 1
    is_boundary = np.append(is_run_start(hashes), True)
    is_boundary[offsets[:-1]] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    passage_indices = np.repeat(
        np.arange(len(ends)), np.diff(np.searchsorted(boundaries[:-1], offsets))
    )
    in_bounds = boundaries[:-1] < ends[passage_indices]
    starts, passage_indices = boundaries[:-1][in_bounds], passage_indices[in_bounds]
    keys = (
        (mix_bits(hashes[starts]) >> np.uint64(64 - key_bits)).astype(">u8").view("S8")
    )
    passage_keys = {
        name: passages[name].to_numpy()[passage_indices] for name in PASSAGE_KEY
    }
    window_counts = np.diff(boundaries)[in_bounds]
    return make_records(
        ANCHOR_DTYPE,
        starts,
        **passage_keys,
        offset=starts - offsets[passage_indices],
        windows=window_counts,
        key=keys,
    )


def _is_shared(anchors: np.ndarray, key_ranges: KeyRanges) -> np.ndarray:
    """Return a mask of the anchors in a key range that may also occur in another document."""
    group_ids, _, is_shared = key_ranges.classify(anchors["key"])
    representative_doc_ids = np.empty(len(is_shared), np.int64)
    representative_doc_ids[group_ids] = anchors["doc_id"]
    is_shared[group_ids[representative_doc_ids[group_ids] != anchors["doc_id"]]] = True
    return is_shared[group_ids]


def _merge_window_ranges(shared: np.ndarray) -> pa.Table:
    """Merge adjacent window ranges, except at split points, and return their offsets and window counts per passage."""
    passage_ids = assign_group_ids(*(shared[name] for name in PASSAGE_KEY))
    order = argsort_rows(passage_ids * PASSAGE_BYTES + shared["offset"])
    shared, is_passage_start = shared.take(order), is_run_start(passage_ids[order])
    is_range_start = is_passage_start | shared["cut"]
    is_range_start[1:] |= (
        shared["offset"][1:] != (shared["offset"] + shared["windows"])[:-1]
    )
    starts = np.flatnonzero(is_range_start)
    list_offsets = np.append(
        np.flatnonzero(is_passage_start[starts]), len(starts)
    ).astype(np.int32)
    return pa.table(
        {
            **{name: shared[name][is_passage_start] for name in PASSAGE_KEY},
            "offsets": pa.ListArray.from_arrays(list_offsets, shared["offset"][starts]),
            "windows": pa.ListArray.from_arrays(
                list_offsets, np.add.reduceat(shared["windows"], starts, dtype=np.int32)
            ),
        }
    )
