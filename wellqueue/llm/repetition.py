"""Quality filters that reject short or repetitive texts.

Repeats are detected with a word-level suffix array. An interval of the array whose longest common prefixes (LCP) are
all at least *n* lists every occurrence of one repeated *n*-gram, so the deepest interval containing a suffix gives
the longest repeat starting at that position. A repeat is maximal if no earlier repeat contains it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from wellqueue.llm.arrays import merge_spans, prefix_sums, argsort_rows, is_run_start
from wellqueue.llm.batches import with_arrow_columns
from wellqueue.llm.texts import WHITE_SPACE, Texts, Tokens, as_bytes, byte_lookup_table

IS_WORD_BYTE = ~byte_lookup_table(WHITE_SPACE)
IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")
WINDOW_WORDS = 3

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a text must meet to pass the filter. All limits are inclusive."""

    min_words: int = 50
    # Percentage of words covered by trigrams that occur at least twice.
    max_repeat_percent: int = 50
    # Fraction of word characters covered by maximal repeats of at least ``min_repeat_words`` words.
    max_covered_fraction: float = 0.3
    min_repeat_words: int = 5
    # Measured in words.
    max_longest_repeat: int = 100


def with_repetition_metrics(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and two filter flags for each full text. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars``, ``n_symbols``
        counts of words, code points in words, and characters in ``#*$%&|<>``;
    ``n_dup_lines``, ``n_repeat_words``
        counts of non-blank lines that duplicate an earlier line, and of words in any repeated trigram;
    ``covered_chars``, ``covered_fraction``, ``longest_repeat``
        count and fraction of word characters covered by any occurrence of a long maximal repeat, and the length of
        the longest repeat in words; occurrences may overlap;
    ``base_failed``, ``kept``
        whether the text is too short or mostly repeated trigrams, and whether it passes all ``limits``.

    Null and empty texts get zero for every metric and fail. Rows are processed independently, so duplicate rows get
    identical results and empty input gives empty output. Existing columns with these names are overwritten.
    """
    metrics_df = with_arrow_columns(
        docs,
        [text],
        lambda texts: measure(texts, limits.min_repeat_words),
        METRICS_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    coverage = col("covered_chars") / greatest("word_chars", lit(1))
    within_limits = (coverage <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_longest_repeat
    )
    filter_columns = {
        "covered_fraction": coverage,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
    }
    return metrics_df.withColumns(filter_columns)


def measure(texts: pa.Array, min_repeat_words: int) -> list[np.ndarray]:
    """Compute the ``METRICS_SCHEMA`` columns for a batch of texts."""
    batch = Texts.of(texts)
    words = batch.runs(IS_WORD_BYTE)
    char_offsets = prefix_sums(
        pc.utf8_length(words.vocabulary.cast(pa.large_string())).to_numpy()[words.ids]
    )
    starts, lengths = find_maximal_repeats(words)

    def compute_coverage(min_length: int, cumulative_weights: np.ndarray) -> np.ndarray:
        """For each text, sum the weights of the words covered by repeats of at least ``min_length`` words."""
        mask = lengths >= min_length
        # Offset each text by its index so that spans from adjacent texts are not merged.
        span_starts, span_ends = merge_spans(
            (starts + text_indices)[mask], (starts + lengths + text_indices)[mask]
        )
        span_text_indices = (
            np.searchsorted(
                words.offsets + np.arange(len(words.offsets)), span_starts, "right"
            )
            - 1
        )
        weights = (
            cumulative_weights[span_ends - span_text_indices]
            - cumulative_weights[span_starts - span_text_indices]
        )
        return np.bincount(span_text_indices, weights, len(texts)).astype(np.int64)

    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths)
    return [
        np.diff(words.offsets),
        np.diff(char_offsets[words.offsets]),
        np.diff(
            np.searchsorted(np.flatnonzero(IS_SYMBOL.take(batch.data)), batch.offsets)
        ),
        np.fromiter(map(_count_duplicate_lines, as_bytes(texts)), np.int64),
        compute_coverage(WINDOW_WORDS, np.arange(len(char_offsets))),
        compute_coverage(min_repeat_words, char_offsets),
        longest_repeat,
    ]


def find_maximal_repeats(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each repeat occurrence within a text that no longer repeat contains."""
    num_texts = len(words.offsets) - 1
    vocab_size = len(words.vocabulary)
    # Give each text a disjoint alphabet and a terminating sentinel so that matches cannot cross text boundaries.
    sentinels = np.arange(num_texts) * (vocab_size + 1) + vocab_size
    symbols = np.insert(
        words.owners() * (vocab_size + 1) + words.ids, words.offsets[1:], sentinels
    )
    suffixes, lcp = build_suffix_array(symbols)
    max_lcp = np.empty(len(symbols), np.int64)
    max_lcp[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    max_lcp = np.delete(max_lcp, words.offsets[1:] + np.arange(num_texts))
    starts = np.flatnonzero((max_lcp > 0) & (max_lcp >= np.append(0, max_lcp)[:-1]))
    return starts, max_lcp[starts]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor. The last symbol must be unique."""
    suffixes = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int32)
    tied, keys, levels = suffixes.copy(), symbols, []
    while len(tied):
        order = argsort_rows(keys)
        suffixes[tied] = suffixes[tied][order]
        is_group_start = is_run_start(keys[order])
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffixes[tied]].astype(np.int64) * len(rank)
            + rank[suffixes[tied] + 2 ** len(levels)]
        )
        levels.append(rank.copy())

    # Suffixes with equal ranks at level k share their first 2**k symbols, so each LCP can be built bit by bit.
    lcp = np.zeros(len(symbols), np.int64)
    candidates = np.flatnonzero(~is_run_start(symbols[suffixes]))
    pairs_by_level = []
    for level in levels:
        candidates = candidates[
            level[suffixes[candidates]] == level[suffixes[candidates - 1]]
        ]
        pairs_by_level.append(candidates)
    for power, (level, candidates) in reversed(
        list(enumerate(zip(levels, pairs_by_level, strict=True)))
    ):
        is_match = (
            level[suffixes[candidates] + lcp[candidates]]
            == level[suffixes[candidates - 1] + lcp[candidates]]
        )
        lcp[candidates[is_match]] += 2**power
    return suffixes, lcp


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
