"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its *nearest* codeword. Decoding the word and
its one-bit neighbours gives its *nearby* codewords: six if the word is at distance 3, otherwise only the nearest.

A fingerprint is split into three segments. If up to four bits differ, some pair of segments contains at most two of
them. Each pair is keyed by the nearest codeword of one segment and any nearby codeword of the other, covering both cases:

- one differing bit per segment: each word's nearest codeword is a nearby codeword of the other word;
- both bits in one segment: the two words share a one-bit neighbour, and the other segment is identical.

Fingerprints within Hamming distance 4 therefore always share a key. Each fingerprint has 3 to 33 keys.

These keys have 24 bits, so with billions of fingerprints, unrelated ones collide on every key. *Long* keys (up to 127
per fingerprint, each at least 33 bits) give the same guarantee:

- if one segment is identical, another differs in at most two bits: the key combines the identical segment with a
  nearby codeword of the other;
- otherwise two segments differ in one bit each: all three are keyed by nearby codewords, at least one by its nearest.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
NEARBY_CODEWORDS = 6

# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns of its nearby codewords. The nearest comes first and pads the row."""
    table = np.empty((2**CHECK_BITS, NEARBY_CODEWORDS), np.int64)
    bits = [1 << pos for pos in range(WORD_BITS)]
    errors = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
    )
    table[compute_syndromes(errors)] = errors[:, None]
    errors = np.array([sum(flips) for flips in combinations(bits, 4)])
    errors = errors[np.argsort(compute_syndromes(errors), kind="stable")].reshape(
        -1, NEARBY_CODEWORDS - 1
    )
    table[compute_syndromes(errors[:, 0]), 1:] = errors
    return table


CORRECTIONS = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the 12-bit indices of its nearby codewords, nearest first."""
    return (words[:, None] ^ CORRECTIONS[compute_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of each signed 64-bit fingerprint as parallel arrays of fingerprint indices and keys."""
    nearby = map(nearby_codewords, _split_segments(fingerprints))
    columns = []
    for table_id, (first, second) in enumerate(combinations(nearby, 2)):
        for left, right in ((first[:, :1], second), (first[:, 1:], second[:, :1])):
            columns.append((table_id << INDEX_BITS | left) << INDEX_BITS | right)
    return _distinct_per_row(columns)


def long_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `fuzzy_keys`, but return more and longer keys, with far fewer collisions between unrelated fingerprints."""
    words = _split_segments(fingerprints)
    nearby = list(map(nearby_codewords, words))
    combos = np.array(
        [
            combo
            for combo in product(range(NEARBY_CODEWORDS), repeat=len(SEGMENTS))
            if 0 in combo
        ]
    )
    first, second, third = (
        codewords[:, indices]
        for codewords, indices in zip(nearby, combos.T, strict=True)
    )
    columns = [(first << INDEX_BITS | second) << INDEX_BITS | third]
    for table_id, (exact_index, fuzzy_index) in enumerate(
        permutations(range(len(SEGMENTS)), 2), start=1
    ):
        columns.append(
            (table_id << 2 * INDEX_BITS | words[exact_index][:, None]) << INDEX_BITS
            | nearby[fuzzy_index]
        )
    return _distinct_per_row(columns)


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]


def _distinct_per_row(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(np.hstack(columns), axis=1)
    row_indices, col_indices = np.nonzero(np.diff(keys, axis=1, prepend=-1))
    return row_indices, keys[row_indices, col_indices]
