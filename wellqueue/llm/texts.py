"""Vectorized tokenization and splitting for batches of texts stored in a single UTF-8 buffer."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wellqueue.llm.arrays import expand_ranges, mix_bits, prefix_sums

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Masks that keep the first 0 to 8 bytes of a little-endian word.
_LEADING_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return Texts.of(texts).to_arrow().to_pylist()


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch. Text ``i`` has the tokens ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Tokens":
        """Dictionary-encode an array of tokens."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token. Hashes are stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )[self.ids]


class Texts(NamedTuple):
    """A batch of texts in a contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating null as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def runs(self, class_table: np.ndarray) -> Tokens:
        """Tokenize the texts into maximal runs of bytes of the same class.

        ``class_table`` maps each byte value to its class. Class 0 marks separators, which are dropped.
        """
        boundaries, is_token = self._borders(class_table.take(self.data))
        tokens = Texts(self.data, boundaries).to_arrow().filter(is_token)
        return Tokens.of(
            tokens, np.searchsorted(boundaries[:-1][is_token], self.offsets)
        )

    def hashed_runs(self, is_token_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize like `runs` using a `byte_lookup_table`, and return 64-bit token hashes and per-text offsets.

        Hashes are stable across batches. Whole tokens are hashed directly from the buffer, eight bytes at a time, so
        the cost is independent of vocabulary size.
        """
        raw = self.data.tobytes()
        boundaries, is_token = self._borders(
            np.frombuffer(raw.translate(is_token_byte.tobytes()), np.uint8)
        )
        token_indices = np.flatnonzero(is_token)
        starts = boundaries.take(token_indices)
        ends = boundaries.take(token_indices + 1)
        words = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=1)

        def hash_chunks(chunk_starts: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
            return mix_bits(
                mix_bits(
                    words[chunk_starts]
                    & _LEADING_BYTES.take(token_ends - chunk_starts, mode="clip")
                )
            )

        hashes = hash_chunks(starts, ends)
        long_tokens = np.flatnonzero(ends - starts > 8)
        tail_counts = (ends[long_tokens] - starts[long_tokens] - 1) // 8
        tail_offsets = 8 * expand_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_chunks(
            starts[long_tokens].repeat(tail_counts) + tail_offsets,
            ends[long_tokens].repeat(tail_counts),
        ) + tail_offsets.view(np.uint64)
        hashes[long_tokens] += np.add.reduceat(
            mix_bits(mix_bits(tail_hashes)), prefix_sums(tail_counts)[:-1]
        )
        return hashes, np.searchsorted(starts, self.offsets)

    def _borders(self, byte_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets where the byte class or text changes, and a mask of the resulting runs that are tokens."""
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return boundaries, byte_classes[boundaries[:-1]] != 0

    def word_ends(self, separators: bytes) -> np.ndarray:
        """Return the positions of ``separators`` in a text's interior that follow a known non-whitespace character."""
        is_separator = np.zeros(len(self.data) + 1, bool)
        for separator in separators:
            is_separator[:-1] |= self.data == separator
        is_separator[self.offsets] = is_separator[self.offsets - 1] = False
        positions = np.flatnonzero(is_separator)
        prev1, prev2, prev3 = (
            self.data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
        )
        # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
        is_visible_ascii = (prev1 > 0x20) & (prev1 < 0x7F)
        is_safe_two_byte = (prev2 > 0xC2) & (prev2 < 0xE0)
        is_safe_three_byte = (prev3 == 0xE0) | ((prev3 > 0xE3) & (prev3 < 0xF0))
        return positions[is_visible_ascii | is_safe_two_byte | is_safe_three_byte]

    def cut(self, positions: np.ndarray) -> Tokens:
        """Split the texts into non-empty segments, starting a new segment at each of ``positions``."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[positions] = is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Tokens.of(
            Texts(self.data, boundaries).to_arrow(),
            np.searchsorted(boundaries, self.offsets),
        )

    def split(self, positions: np.ndarray) -> Tokens:
        """Split like `cut`, but drop the bytes at ``positions``, which must be sorted."""
        stripped = Texts(
            np.delete(self.data, positions),
            self.offsets - np.searchsorted(positions, self.offsets),
        )
        return stripped.cut(positions - np.arange(len(positions)))
