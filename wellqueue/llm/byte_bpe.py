"""Byte-level BPE encoding and decoding from a file of merge ranks.

Each pre-token is a linked list of symbols. Mergeable adjacent pairs are queued in buckets by rank, and a two-level
bitmap finds the lowest non-empty bucket. A merge only checks the two pairs it creates, so the cost is roughly
linear in pre-token length, whereas rescanning for the best pair would be quadratic.

All distinct pre-tokens in a batch share one queue, which lets NumPy merge a whole bucket at a time.
"""

import base64
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wellqueue.llm.arrays import prefix_sums, is_run_start
from wellqueue.llm.batches import WorkerCache, balanced_ranges, with_arrow_columns
from wellqueue.llm.texts import Texts, Tokens

# The published GPT-2 pre-tokenisation pattern, also used by vocabularies based on it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per merge batch, and bytes held as Python strings at a time.
POOL_BYTES = 2**23
MATCH_BYTES = 2**18
ID_BYTES = 4


class RankQueue:
    """A bucket priority queue of positions, ordered by ascending merge rank.

    Bit ``r % 256`` of ``words[r // 256]`` is set when bucket ``r`` is non-empty, and ``summary`` has a bit set for
    each non-zero word.
    """

    def __init__(self, num_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * (num_ranks // 256 + 1)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        run_starts = is_run_start(ranks).nonzero()[0]
        for rank, (start, stop) in zip(
            ranks[run_starts].tolist(),
            pairwise([*run_starts.tolist(), None]),
            strict=True,
        ):
            if rank not in self.buckets:
                self.buckets[rank] = []
                self.words[rank >> 8] |= 1 << (rank & 255)
                self.summary |= 1 << (rank >> 8)
            self.buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions. ``summary`` must be non-zero."""
        word_index = _lowest_set_bit(self.summary)
        rank = (word_index << 8) + _lowest_set_bit(self.words[word_index])
        self.words[word_index] ^= 1 << (rank & 255)
        if not self.words[word_index]:
            self.summary ^= 1 << word_index
        return rank, np.concatenate(self.buckets.pop(rank), dtype=np.intp)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class Codec:
    """Batch encoder and decoder for a vocabulary in which each token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # Use the maximum rank plus one as a sentinel for missing tokens and unmergeable pairs.
        self._none = sentinel = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(sentinel)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (sentinel << 32 | sentinel, sentinel)]
        ).T.copy()
        self._byte_pair_ranks = np.array(
            [ranks.get(value.to_bytes(2), sentinel) for value in range(2**16)], np.int32
        )
        self._find_matches = regex.compile(pattern).findall
        # Only the default pattern guarantees that no match extends from a word into whitespace.
        self._separators = b" \n" if pattern == SPLIT_PATTERN else b""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        batch = Texts.of(texts)
        words = batch.cut(batch.word_ends(self._separators))
        pre_tokens = self._pre_tokens(words.vocabulary)
        ids = _joined(_joined(self._merge(pre_tokens.vocabulary), pre_tokens), words)
        return pa.LargeListArray.from_arrays(
            ids.offsets // ID_BYTES, ids.data.view(np.int32)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        texts = [self._tokens[:0]]
        for chunk in balanced_ranges(ids, MATCH_BYTES):
            tokens = self._tokens.take(ids[chunk].flatten())
            if tokens.null_count:
                raise ValueError("a token id is null or not in the vocabulary")
            decoded = Texts.of(tokens)
            list_offsets = prefix_sums(
                pc.list_value_length(ids[chunk]).fill_null(0).to_numpy()
            )
            texts.append(Texts(decoded.data, decoded.offsets[list_offsets]).to_arrow())
        return pa.concat_arrays(texts)

    def _pre_tokens(self, words: pa.Array) -> Tokens:
        words, list_type = words.cast(pa.large_string()), pa.large_list(
            pa.large_string()
        )
        chunks = (
            list(map(self._find_matches, words[chunk].to_pylist()))
            for chunk in balanced_ranges(words, MATCH_BYTES)
        )
        matches = pa.chunked_array(
            [pa.array(chunk, list_type) for chunk in chunks], list_type
        ).combine_chunks()
        return Tokens.of(
            matches.flatten().cast(pa.large_binary()),
            prefix_sums(matches.value_lengths().to_numpy()),
        )

    def _merge(self, pre_tokens: pa.Array) -> Texts:
        """Apply BPE merges to each pre-token and return its token ids as raw bytes."""
        sentinel, (data, offsets) = self._none, Texts.of(pre_tokens)
        # Insert a sentinel before and after each pre-token to prevent merges across boundaries.
        boundaries = offsets + np.arange(len(offsets))
        ids = np.insert(self._byte_ids[data], offsets, sentinel)
        pair_ranks = np.insert(
            self._byte_pair_ranks[data.astype(np.uint16) << 8 | np.roll(data, -1)],
            offsets,
            sentinel,
        )
        pair_ranks[boundaries - 1] = sentinel
        # Emit a pre-token found in the vocabulary as a single token, even if merging would not produce it.
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(sentinel).to_numpy()
        in_vocab = np.repeat(
            np.append(vocab_ids < sentinel, False), np.diff(boundaries, append=len(ids))
        )
        ids[in_vocab] = pair_ranks[in_vocab] = sentinel
        ids[boundaries[:-1][vocab_ids < sentinel] + 1] = vocab_ids[vocab_ids < sentinel]

        prev_pos, next_pos = (
            np.arange(step, len(ids) + step, dtype=np.int32) for step in (-1, 1)
        )
        queue = RankQueue(sentinel)
        queue.push(
            pair_ranks[pair_ranks < sentinel],
            np.flatnonzero(pair_ranks < sentinel).astype(np.int32),
        )
        while queue.summary:
            rank, candidates = queue.pop()
            candidates = candidates[pair_ranks[candidates] == rank]
            if not len(candidates):
                continue
            candidates.sort()
            starts = _drop_overlapping_pairs(candidates, next_pos)
            removed = next_pos[starts]
            successors = next_pos[removed]
            left_ids = ids[prev_pos[starts]].astype(np.int64)
            left_ids[1:][successors[:-1] == starts[1:]] = rank
            pairs = np.concatenate(
                (rank << 32 | ids[successors].astype(np.int64), left_ids << 32 | rank)
            )
            pair_indices = self._pairs.searchsorted(pairs)
            new_ranks = np.where(
                self._pairs[pair_indices] == pairs,
                self._pair_ranks[pair_indices],
                sentinel,
            ).reshape(2, -1)
            if new_ranks.min() < rank:
                # A new pair has a lower rank and must merge first, so defer the remaining merges in its pre-token.
                mask = _mask_through_first_flag(
                    new_ranks.min(axis=0) < rank, boundaries.searchsorted(starts)
                )
                starts = starts[mask]
                removed = removed[mask]
                successors = successors[mask]
                new_ranks = new_ranks[:, mask]
                queue.push(pair_ranks[candidates], candidates)
            ids[removed] = pair_ranks[removed] = sentinel
            ids[starts], next_pos[starts], prev_pos[successors] = (
                rank,
                successors,
                starts,
            )
            changed = np.array((starts, prev_pos[starts]), np.int32)
            pair_ranks[starts], pair_ranks[changed[1]] = new_ranks
            mergeable = new_ranks < sentinel
            queue.push(new_ranks[mergeable], changed[mergeable])
        token_positions = np.flatnonzero(ids < sentinel)
        return Texts(
            ids[token_positions].view(np.uint8),
            token_positions.searchsorted(boundaries) * ID_BYTES,
        )


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, where identical pairs overlap as in ``aaaa``."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    index = np.arange(len(starts))
    return starts[
        (index - np.maximum.accumulate(index * np.append(True, ~overlaps))) % 2 == 0
    ]


def _mask_through_first_flag(flags: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask selecting items up to and including the first flagged one in each run of ``groups``."""
    prior_flag_counts = np.cumsum(flags) - flags
    return prior_flag_counts == np.maximum.accumulate(
        prior_flag_counts * is_run_start(groups)
    )


def _joined(values: Texts, tokens: Tokens) -> Texts:
    """Look up each token id in ``values`` and concatenate the results for each text."""
    token_values = Texts.of(values.to_arrow().take(tokens.ids))
    return Texts(token_values.data, token_values.offsets[tokens.offsets])


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. All 256 single-byte tokens must be present."""
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{ranks_file} lacks some single bytes, so it cannot encode every text"
        )
    return ranks


def encode(
    docs: DataFrame,
    ranks_file: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` in the full text separately, without special tokens.

    Null and empty texts produce an empty list. Duplicate rows are preserved, empty input gives empty output, and an
    existing ``token_ids`` column is replaced. Ties between pairs merge leftmost first. ``pattern`` must have no
    capturing groups; ``ranks_file`` is read on the driver.
    """
    codec = WorkerCache(docs.sparkSession, Codec, read_ranks(ranks_file), pattern)
    return with_arrow_columns(
        docs,
        [text_col],
        lambda texts: [codec.get().encode(texts)],
        "token_ids array<int>",
        POOL_BYTES,
    )


def decode(df: DataFrame, ranks_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is valid UTF-8 unless the list was split mid-character.

    A null list decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    codec = WorkerCache(df.sparkSession, Codec, read_ranks(ranks_file))
    return with_arrow_columns(
        df, [ids_col], lambda ids: [codec.get().decode(ids)], "decoded binary"
    )


def round_trip(
    docs: DataFrame,
    ranks_file: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""
    codec = WorkerCache(docs.sparkSession, Codec, read_ranks(ranks_file), pattern)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        return [ids, codec.get().decode(ids)]

    return with_arrow_columns(
        docs,
        [text_col],
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        POOL_BYTES,
    )
