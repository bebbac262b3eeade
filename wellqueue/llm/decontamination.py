"""Detect benchmark contamination in training text, tolerating token substitutions.

A *spaced seed* hashes the tokens at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and Li,
"PatternHunter", 2002). Benchmark and document seeds are joined, and each hit is verified against its surrounding
tokens. A Bloom filter of the benchmark seeds discards almost all document seeds during the scan, so no text is
shuffled.

Templated items share seeds with each other and with documents that quote the template, which skews the join. Such a
*hot* seed is verified against its first item only. Unresolved hits are *extended* with every combination of additional
tokens that would complete an overlap, then joined again, so the cost never scales with documents times items.

An item shorter than the window uses its own length as the window, with proportionally fewer substitutions. It is
hashed in full, once per combination of substituted positions. A second scan, run only if there are short items, applies
the same hashes to the document windows that contain a segment of a short item.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from wellqueue.llm.arrays import GOLDEN_RATIO
from wellqueue.llm.batches import balanced_ranges, with_arrow_columns
from wellqueue.llm.texts import Texts, byte_lookup_table
from wellqueue.scratch import materialize, release

# For any 3 substitutions in a 13-token window, at least one of these masks hashes only unchanged tokens.
SEED_MASKS = ("111111", "11110011", "101010111", "1101001011", "110010001011")

IS_TOKEN_BYTE = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

# The Bloom filter uses about this many bits per seed, capped at 128 MB in total.
BITS_PER_SEED = 2**10
MAX_BITMAP_POWER = 30

# Each shift selects the bit range of a seed used for one Bloom filter probe. With a single probe, a large benchmark
# would saturate the filter until false positives produce more data than the text itself.
PROBE_SHIFTS = (0, MAX_BITMAP_POWER)

# Small enough for a batch's arrays to fit in the CPU cache.
SCAN_BATCH_BYTES = 2**18
SEEDS_PER_BATCH = 2**15
EXTENDED_CONTEXT_BYTES = 2**18

# Sentinel hash for positions outside the text; it matches no token.
PADDING_TOKEN = 1

# A seed is hot if it occurs in more benchmark contexts than this. The threshold does not affect results.
CROWD = 8


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if an aligned span of ``window`` tokens has at most ``substitutions`` mismatches.

    For a shorter item, the number of allowed mismatches is scaled to its length and rounded down.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = SEED_MASKS

    def __post_init__(self) -> None:
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            replaced_bits = sum(1 << pos for pos in replaced)
            if all(mask & replaced_bits for mask in shifted_masks):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {replaced}"
                )

    @property
    def context(self) -> np.ndarray:
        """Token offsets, relative to the start of a seed, that a window containing the seed can cover."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)

    def extensions(self, mask: str) -> np.ndarray:
        """Return one row per set of context indices that, if they match, extend a hit of ``mask`` to an overlap."""
        seed_positions = {pos for pos, bit in enumerate(mask) if bit == "1"}
        num_missing = max(self.window - self.substitutions - len(seed_positions), 0)
        windows = (
            set(range(start, start + self.window))
            for start in range(len(mask) - self.window, 1)
        )
        combos = sorted(
            {
                combo
                for window in windows
                for combo in combinations(sorted(window - seed_positions), num_missing)
            }
        )
        return (
            np.array(combos, np.intp).reshape(len(combos), num_missing)
            - self.context[0]
        )

    def short_masks(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment masks and match masks for a short item of ``length`` tokens.

        Every overlap matches at least one segment exactly. Each match mask selects enough positions for an overlap.
        """
        max_substitutions = self.substitutions * length // self.window
        positions = np.arange(length)
        segment_masks = (
            positions * (max_substitutions + 1) // length
            == np.arange(max_substitutions + 1)[:, None]
        )
        combos = (
            replaced
            for count in range(max_substitutions + 1)
            for replaced in combinations(positions, count)
        )
        return segment_masks, np.array(
            [~np.isin(positions, replaced) for replaced in combos]
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping ``doc_id`` and ``item_id`` pair, for auditing `flag_contaminated` results.

    ``agreeing`` is the number of matching tokens in the best window; ``first_token`` is the position of the first
    verified seed in the document. Tokens are lowercased runs of letters and digits, so punctuation is ignored.
    """
    test = materialize(
        _extract_seeds(benchmark, "item_id", rule).drop("place").distinct()
    )
    hits = _verified(
        _extract_seeds(docs, "doc_id", rule, _build_bloom_filter(test)), test, rule
    )
    short = materialize(_extract_short_item_seeds(benchmark, rule))
    if not short.isEmpty():
        short_hits = _extract_short_window_seeds(docs, short, rule).join(short, "seed")
        short_hits = short_hits.selectExpr(
            "doc_id", "item_id", "agreeing", "start + place AS place"
        )
        hits = hits.select(*short_hits.columns).union(short_hits)
    return hits.groupBy("doc_id", "item_id").agg(
        F.max("agreeing").alias("agreeing"), F.min("place").alias("first_token")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``first_item`` (the smallest overlapping item id) per row of ``docs``.

    Full texts are searched for items of any length. Null or empty texts never match, nor do documents with fewer
    tokens than an overlap requires. Rows with the same id, including null, are treated as one document. Other columns
    are ignored; an empty benchmark flags nothing and an empty corpus returns no rows.
    """
    matches = _find_first_matches(docs, benchmark, rule).selectExpr(
        "doc_id AS found", "true AS contaminated", "first_item"
    )
    joined = docs.select("doc_id").join(
        matches, col("doc_id").eqNullSafe(col("found")), "left"
    )
    return joined.drop("found").fillna({"contaminated": False})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``docs`` that `flag_contaminated` does not flag, preserving all columns."""
    matches = _find_first_matches(docs, benchmark, rule)
    return docs.join(matches, docs["doc_id"].eqNullSafe(matches["doc_id"]), "left_anti")


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return a flat array of token hashes and each text's offset into it.

    Tokens are lowercased runs of letters and digits, or single characters in scripts written without spaces.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return Texts.of(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    ).hashed_runs(IS_TOKEN_BYTE)


def _find_first_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return a materialized DataFrame of each ``doc_id`` that overlaps the benchmark and its ``first_item``."""
    by_context = _extract_seeds(benchmark, "item_id", rule).groupBy(
        "seed", "mask", "context"
    )
    test = materialize(by_context.agg(F.min("item_id").alias("item_id")))
    first_row = F.min(
        struct(isnull("item_id").alias("unnamed"), "item_id", "seed", "mask", "context")
    )
    seed_stats = test.groupBy("seed").agg(
        F.count("*").alias("contexts"), first_row.alias("first")
    )
    hot_seeds = materialize(
        seed_stats.filter(col("contexts") > CROWD).select("first.*").drop("unnamed")
    )
    hits = _extract_seeds(docs, "doc_id", rule, _build_bloom_filter(test))
    if hot_seeds.isEmpty():
        matches = _min_item_per_doc(_verified(hits, test, rule))
    else:
        hits = materialize(hits)
        matches = _find_first_matches_with_hot_seeds(hits, test, hot_seeds, rule)
    release(test, hot_seeds, hits)
    return _add_short_item_matches(matches, docs, benchmark, rule)


def _add_short_item_matches(
    matches: DataFrame, docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Merge in matches for items shorter than the window. The materialized result supersedes ``matches``."""
    short = materialize(_extract_short_item_seeds(benchmark, rule))
    if not short.isEmpty():
        min_item_per_seed = short.groupBy("seed").agg(F.min("item_id").alias("item_id"))
        hits = _extract_short_window_seeds(docs, short, rule).join(
            min_item_per_seed, "seed"
        )
        matches, previous_matches = (
            _min_item_per_doc(hits.select("doc_id", "item_id").union(matches)),
            matches,
        )
        release(previous_matches)
    release(short)
    return matches


def _find_first_matches_with_hot_seeds(
    hits: DataFrame, test: DataFrame, hot_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Handle the skewed case of `_find_first_matches`. ``hot_seeds`` holds the first ``test`` row per hot seed."""
    initial_matches = _min_item_per_doc(
        _verified(
            hits, test.join(hot_seeds, "seed", "anti").unionByName(hot_seeds), rule
        )
    )
    hot_hits = hits.join(hot_seeds.select("seed", "item_id"), "seed")
    joined = hot_hits.join(
        initial_matches.toDF("found", "first_item"),
        col("doc_id").eqNullSafe(col("found")),
        "left",
    )
    unresolved_hits = joined.filter("first_item IS NULL OR first_item > item_id")

    item_seeds = _extend_seeds(test.join(hot_seeds, "seed", "semi"), "item_id", rule)
    item_seeds = materialize(
        item_seeds.groupBy("seed").agg(F.min("item_id").alias("item_id"))
    )
    extended_hits = _extend_seeds(
        unresolved_hits, "doc_id", rule, _build_bloom_filter(item_seeds)
    ).join(item_seeds, "seed")
    matches = _min_item_per_doc(
        extended_hits.select("doc_id", "item_id").union(initial_matches)
    )
    release(initial_matches, item_seeds)
    return matches


def _min_item_per_doc(overlaps: DataFrame) -> DataFrame:
    return materialize(
        overlaps.groupBy("doc_id").agg(F.min("item_id").alias("first_item"))
    )


def _verified(training: DataFrame, test: DataFrame, rule: OverlapRule) -> DataFrame:
    """Join on ``seed`` and keep the pairs whose best window has enough matching tokens, counted in ``agreeing``."""

    def count_matching_tokens(
        doc_contexts: pa.Array, item_contexts: pa.Array
    ) -> list[np.ndarray]:
        left = _decode_context_tokens(doc_contexts, rule)
        right = _decode_context_tokens(item_contexts, rule)
        match_cumsum = np.pad(
            np.cumsum((left == right) & (left != 0), axis=1), ((0, 0), (1, 0))
        )
        return [
            (match_cumsum[:, rule.window :] - match_cumsum[:, : -rule.window]).max(
                axis=1
            )
        ]

    # A broadcast join would run the scan and the verification in one task, which would need two Python workers.
    items = test.selectExpr("item_id", "seed", "context AS theirs").hint("merge")
    scored = with_arrow_columns(
        training.drop("mask").join(items, "seed"),
        ["context", "theirs"],
        count_matching_tokens,
        "agreeing int",
    )
    return scored.filter(col("agreeing") >= rule.window - rule.substitutions)


def _extend_seeds(
    seeds: DataFrame,
    id_col: str,
    rule: OverlapRule,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return ``id_col`` and seeds extended to hash enough tokens for an overlap, applying ``bloom_filter`` if given."""
    extensions = list(map(rule.extensions, rule.masks))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask_index, combos in enumerate(extensions):
                rows = batch.filter(pc.equal(batch["mask"], mask_index))
                for chunk in balanced_ranges(rows["context"], EXTENDED_CONTEXT_BYTES):
                    extra_tokens = _decode_context_tokens(rows["context"][chunk], rule)[
                        :, combos
                    ]
                    extended = (
                        rows["seed"][chunk].to_numpy()[:, None] + np.arange(len(combos))
                    ).view(np.uint64)
                    for tokens in np.moveaxis(extra_tokens, 2, 0):
                        extended = (extended * GOLDEN_RATIO + tokens) * GOLDEN_RATIO
                    keep = extra_tokens.all(axis=2) & (
                        True
                        if bloom_filter is None
                        else _might_contain(bloom_filter.value, extended)
                    )
                    ids = rows[id_col][chunk].take(np.nonzero(keep)[0])
                    yield pa.record_batch(
                        {id_col: ids, "seed": extended[keep].view(np.int64)}
                    )

    inputs = seeds.select(id_col, "seed", "mask", "context")
    return inputs.mapInArrow(extend, inputs.select(id_col, "seed").schema)


def _decode_context_tokens(contexts: pa.Array, rule: OverlapRule) -> np.ndarray:
    return Texts.of(contexts).data.view(np.uint32).reshape(-1, len(rule.context))


def _extract_seeds(
    rows: DataFrame,
    id_col: str,
    rule: OverlapRule,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return each ``seed`` with ``id_col``, ``mask``, ``place`` and ``context``, applying ``bloom_filter`` if given."""

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return _extract_batch_seeds(
            batch, rule, bloom_filter.value if bloom_filter else None
        )

    return _scan_text_batches(
        rows, id_col, extract_seeds, "seed long, mask short, place long, context binary"
    )


def _scan_text_batches(
    rows: DataFrame,
    id_col: str,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to size-limited batches of ``id`` and ``text``; return ``id_col`` and the ``schema`` columns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in balanced_ranges(batch["text"], SCAN_BATCH_BYTES):
                yield from func(batch[chunk])

    texts = rows.select(col(id_col).alias("id"), "text")
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {id_type}, {schema}").withColumnRenamed(
        "id", id_col
    )


def _extract_batch_seeds(
    batch: pa.RecordBatch, rule: OverlapRule, bloom_filter: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    hashes, offsets = hash_tokens(batch["text"])
    # Contexts store 32-bit hashes, with zero reserved for positions outside the text.
    truncated_hashes = np.maximum(hashes.astype(np.uint32), 1)
    for mask_index, mask in enumerate(rule.masks):
        seeds = np.full(max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
        for pos in (pos for pos, bit in enumerate(mask) if bit == "1"):
            seeds += hashes[pos : pos + len(seeds)]
            seeds *= GOLDEN_RATIO
        candidates = (
            np.arange(len(seeds))
            if bloom_filter is None
            else np.flatnonzero(_might_contain(bloom_filter, seeds))
        )
        for batch_start in range(0, len(candidates), SEEDS_PER_BATCH):
            starts = candidates[batch_start : batch_start + SEEDS_PER_BATCH]
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            fits_in_text = starts + len(mask) <= offsets[row_indices + 1]
            starts = starts[fits_in_text]
            row_indices = row_indices[fits_in_text]
            positions = starts[:, None] + rule.context
            in_bounds = (positions >= offsets[row_indices, None]) & (
                positions < offsets[row_indices + 1, None]
            )
            context = (truncated_hashes.take(positions, mode="clip") * in_bounds).view(
                np.uint8
            )
            columns = {
                "id": batch["id"].take(row_indices),
                "seed": seeds[starts].view(np.int64),
                "mask": np.full(len(starts), mask_index, np.int16),
                "place": starts - offsets[row_indices],
                "context": Texts(
                    context.ravel(), np.arange(len(starts) + 1) * context.shape[1]
                ).to_arrow(),
            }
            yield pa.record_batch(columns)


def _extract_short_item_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each ``seed`` of the short items with its token count (``agreeing``) and first position (``place``)."""

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, offsets = hash_tokens(batch["text"])
        lengths = np.diff(offsets)
        for length in np.unique(lengths[(lengths > 0) & (lengths < rule.window)]):
            masks = rule.short_masks(length)
            weights = np.hstack(_build_seed_weights(*masks))
            masks = np.vstack(masks)
            for row_indices in _batch_windows(
                np.flatnonzero(lengths == length), len(masks)
            ):
                seeds = hashes[offsets[row_indices, None] + np.arange(length)] @ weights
                columns = {
                    "id": batch["id"].take(row_indices.repeat(len(masks))),
                    "seed": seeds.ravel().view(np.int64),
                    "length": np.full(seeds.size, length, np.int32),
                    "agreeing": np.tile(
                        masks.sum(axis=1, dtype=np.int32), len(row_indices)
                    ),
                    "place": np.tile(masks.argmax(axis=1), len(row_indices)),
                }
                yield pa.record_batch(columns)

    return _scan_text_batches(
        benchmark,
        "item_id",
        extract_seeds,
        "seed long, length int, agreeing int, place long",
    )


def _extract_short_window_seeds(
    docs: DataFrame, short: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``doc_id``, ``seed`` and ``start`` for document windows that may match an entire item in ``short``."""
    lengths = [length for (length,) in short.select("length").distinct().collect()]
    bloom_filter = _build_bloom_filter(short)
    weights = [_build_seed_weights(*rule.short_masks(length)) for length in lengths]
    # A window may extend past its text, but this much padding prevents an overlap from spanning two texts.
    pad_width = rule.substitutions + 1

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, unpadded_offsets = hash_tokens(batch["text"])
        hashes = np.insert(
            hashes, unpadded_offsets[:-1].repeat(pad_width), PADDING_TOKEN
        )
        hashes = np.pad(hashes, (0, rule.window), constant_values=PADDING_TOKEN)
        offsets = unpadded_offsets[:-1] + pad_width * np.arange(1, len(batch) + 1)
        for segment_weights, match_weights in weights:
            windows = np.lib.stride_tricks.sliding_window_view(
                hashes, len(segment_weights)
            )
            candidates = np.flatnonzero(
                _might_contain(bloom_filter.value, windows @ segment_weights).any(
                    axis=1
                )
            )
            for starts in _batch_windows(candidates, match_weights.shape[1]):
                seeds = windows[starts] @ match_weights
                hit_indices = np.nonzero(_might_contain(bloom_filter.value, seeds))
                starts = starts[hit_indices[0]]
                row_indices = np.searchsorted(offsets - pad_width, starts, "right") - 1
                columns = {
                    "seed": seeds[hit_indices].view(np.int64),
                    "start": starts - offsets[row_indices],
                }
                yield pa.record_batch({"id": batch["id"].take(row_indices), **columns})

    return _scan_text_batches(docs, "doc_id", extract_seeds, "seed long, start long")


def _build_seed_weights(
    segment_masks: np.ndarray, match_masks: np.ndarray
) -> list[np.ndarray]:
    """Build weight matrices that map a window's hashes to one seed per mask. Deterministic across tasks."""
    rng = np.random.default_rng(segment_masks.shape[1])
    return [
        ((rng.integers(2**64, size=masks.shape, dtype=np.uint64) | 1) * masks).T
        for masks in (segment_masks, match_masks)
    ]


def _batch_windows(windows: np.ndarray, seeds_per_window: int) -> Iterator[np.ndarray]:
    batch_size = SEEDS_PER_BATCH // seeds_per_window + 1
    return (
        windows[start : start + batch_size]
        for start in range(0, len(windows), batch_size)
    )


def _build_bloom_filter(test: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the benchmark seeds, using bit ranges of each seed as its indices."""
    index_bits = min(
        ((test.count() + 1) * BITS_PER_SEED).bit_length(), MAX_BITMAP_POWER
    )
    probes = (
        shiftrightunsigned(shiftleft("seed", shift), 64 - index_bits)
        for shift in PROBE_SHIFTS
    )
    bits = test.select(explode(array(*probes)).alias("bit"))
    words = (
        bits.groupBy(expr("int(bit DIV 32)"))
        .agg(expr("bit_or(shiftleft(1, int(bit % 32)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**index_bits // 32, "<i4")
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return test.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    def probe(values: np.ndarray, shift: int) -> np.ndarray:
        bits = (
            values
            << np.uint64(shift)
            >> np.uint64(65 - (8 * len(bloom_filter)).bit_length())
        ).view(np.int64)
        return (bloom_filter.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1).view(
            bool
        )

    first_shift, *other_shifts = PROBE_SHIFTS
    is_candidate = probe(seeds, first_shift)
    for shift in other_shifts:
        remaining = np.nonzero(is_candidate)
        is_candidate[remaining] = probe(seeds[remaining], shift)
    return is_candidate
