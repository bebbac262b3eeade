"""NumPy helpers for ranges, runs and hashing."""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so each output bit depends on many input bits."""
    mixed = values * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each range."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of integers in lexicographic order.

    NumPy's ``sort`` is many times faster than ``argsort``, so each row index is packed into the low bits of its
    value. Columns too wide to pack are sorted in multiple passes, least significant bits first.
    """
    num_rows, order = len(columns[0]), None
    indices = np.arange(num_rows, dtype=np.min_scalar_type(num_rows))
    index_bits = num_rows.bit_length()
    for column in reversed(columns if num_rows else ()):
        min_value = column.min()
        for shift in range(
            0, (int(column.max()) - int(min_value)).bit_length(), 64 - index_bits
        ):
            packed = column if order is None else column.take(order)
            packed = np.subtract(packed, min_value, dtype=np.uint64, casting="unsafe")
            packed >>= shift
            packed <<= index_bits
            packed |= indices
            packed.sort()
            packed &= (1 << index_bits) - 1
            order = (
                packed.view(np.int64)
                if order is None
                else order.take(packed.view(np.int64))
            )
    return indices.astype(np.int64) if order is None else order


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row."""
    order = argsort_rows(*columns)
    is_new_rank = np.logical_or.reduce(
        [is_run_start(column.take(order)) for column in columns]
    )
    is_new_rank[:1] = False
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new_rank, dtype=np.min_scalar_type(len(order)))
    return ranks


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(prefix_sums(values)[offsets])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Return a non-negative hash for each row of integers."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix_bits(hashes + column.astype(np.uint64))
    return (hashes >> np.uint64(1)).view(np.int64)


def assign_group_ids(*columns: np.ndarray) -> np.ndarray:
    """Compute `dense_ranks` for data with many consecutive duplicates, sorting only the first row of each run."""
    is_start = is_run_start(*columns)
    return dense_ranks(*(column[is_start] for column in columns))[
        np.cumsum(is_start) - 1
    ]
