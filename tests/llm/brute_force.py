"""Brute-force reference implementations of the text operators, for inputs that fit in memory."""

import re
from collections import Counter

import numpy as np
import tiktoken
import xxhash

from tests.support import find_connected_components
from wellqueue.llm.byte_bpe import SPLIT_PATTERN, read_ranks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def build_tiktoken_encoding(
    ranks_file: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain",
        pat_str=pattern,
        mergeable_ranks=read_ranks(ranks_file),
        special_tokens={},
    )


def find_repeated_word_indices(words: list[str], size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n_symbols, n_repeated = len(re.findall(r"[#*$%&|<>]", text)), len(
        find_repeated_word_indices(words, 3)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )


def remove_repeated_substrings(
    docs: list[tuple[int | None, str | None]], length: int = 50
) -> list[tuple]:
    """Return the document id, removed byte spans and remaining bytes for each row."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc = {}
    for doc_id, data in sorted(
        (doc for doc in docs if doc[0] is not None), reverse=True
    ):
        first_doc.update(
            (data[start : start + length], doc_id)
            for start in range(len(data) - length + 1)
        )
    results = []
    for doc_id, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if doc_id is not None and first_doc[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, flag in zip(data, removal_mask, strict=True)
                    if not flag
                ),
            )
        )
    return results


def simhash(text: str | None, size: int = 4) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    """Map each id to the lowest id in its connected component by comparing all pairs of unsigned fingerprints."""
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = (
        ids[np.bitwise_count(values ^ value) <= max_distance].tolist()
        for value in values
    )
    return find_connected_components(
        fingerprints,
        (
            (src, dst)
            for src, neighbours in zip(fingerprints, adjacency, strict=True)
            for dst in neighbours
        ),
    )
