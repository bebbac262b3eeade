"""Exact substring deduplication: remove long substrings that already occur in an earlier document.

Duplicates are detected from suffix ranks (`prefix_doubling`). Ranking every byte would shuffle about 50 times the
corpus size, so two kinds of suffixes are pruned first, without affecting the result:

- those that provably occur in no other document (`shared_passages`);
- those in a later duplicate of a passage, which would rank the same as the first occurrence in every pass.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from wellqueue.llm.arrays import merge_spans
from wellqueue.llm.batches import (
    limit_arrow_batch_size,
    make_temp_column_name,
    with_arrow_columns,
)
from wellqueue.llm.prefix_doubling import (
    FIRST_PAIR_BYTES,
    CHUNK_BYTES,
    find_repeated_spans,
)
from wellqueue.llm.shared_passages import split_into_passages, find_shared_passages
from wellqueue.llm.texts import as_bytes
from wellqueue.operators.joins import skew_safe_lookup
from wellqueue.scratch import materialize, release, eager_shuffle_cleanup

MIN_BYTES = 50

# Candidate substrings per anchor for the coarse prefilter (whole corpus) and the fine prefilter (distinct passages).
COARSE_CHOICES, FINE_CHOICES = 15, 5
ANCHORS_PER_PASSAGE = 8


def find_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add the spans of each full text that duplicate a document with a smaller ``doc_id``, and the remaining bytes.

    A byte is removed if it is part of a ``min_bytes``-byte substring that occurs in such a document's original text.
    ``removed`` lists the merged, half-open byte spans, and ``kept_bytes`` holds the rest of the text.

    Null text is treated as empty. Rows with a null id are excluded from matching. Rows with the same id are not
    matched against each other, so duplicate rows get identical results. Empty input gives empty output, and existing
    columns with the output names are overwritten.
    """

    def apply_spans(texts: pa.Array, spans: pa.Array) -> list[list]:
        removed_spans, kept_segments = _remove_spans(texts, spans)
        return [removed_spans, list(map(b"".join, kept_segments))]

    output_schema = "removed array<struct<start: int, end: int>>, kept_bytes binary"
    annotated_df, spans_col = _with_duplicate_spans(docs, min_bytes)
    return with_arrow_columns(
        annotated_df, ["text", spans_col], apply_spans, output_schema
    ).drop(spans_col)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeats` from ``text``, along with any multi-byte characters they split.

    Documents left empty or whitespace-only by the removal are dropped. Documents without duplicate spans, including
    those with null text, are unchanged.
    """

    def deduplicate_texts(texts: pa.Array, spans: pa.Array) -> list[list]:
        removed_spans, kept_segments = _remove_spans(texts, spans)
        # Decode segments separately: partial UTF-8 sequences around a removed span could combine into a new character.
        deduped_texts = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in kept_segments
        ]
        return [
            [
                text if text.strip() or not removed else None
                for text, removed in zip(deduped_texts, removed_spans, strict=True)
            ]
        ]

    annotated_df, temp_col = _with_duplicate_spans(docs, min_bytes)
    deduped_df = with_arrow_columns(
        annotated_df, ["text", temp_col], deduplicate_texts, f"{temp_col} string"
    )
    remaining_df = deduped_df.filter(col(temp_col).isNotNull())
    return remaining_df.withColumn(
        "text", when(col("text").isNotNull(), col(temp_col))
    ).drop(temp_col)


def _with_duplicate_spans(docs: DataFrame, min_bytes: int) -> tuple[DataFrame, str]:
    """Add a temporary column of possibly overlapping spans to remove, and return the DataFrame and column name."""
    if not FIRST_PAIR_BYTES <= min_bytes <= CHUNK_BYTES:
        raise ValueError(f"min_bytes must be from {FIRST_PAIR_BYTES} to {CHUNK_BYTES}")
    valid_df = docs.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    num_rows, num_ids, total_bytes = valid_df.agg(
        F.count("*"), count_distinct("doc_id"), F.sum(octet_length("text"))
    ).first()
    variant = lit(0) if num_rows == num_ids else F.hash("text")
    texts_df = (valid_df if num_rows == num_ids else valid_df.distinct()).withColumn(
        "variant", variant
    )
    with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        spans_df = _find_spans_per_text(texts_df, total_bytes or 0, min_bytes)

    spans_col = make_temp_column_name(docs)
    id_col = f"{spans_col}id"
    variant_col = f"{spans_col}variant"
    join_condition = (col("doc_id") == col(id_col)) & (variant == col(variant_col))
    joined_df = docs.join(
        spans_df.toDF(id_col, variant_col, spans_col).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    return joined_df.drop(id_col, variant_col), spans_col


def _find_spans_per_text(
    texts_df: DataFrame, total_bytes: int, min_bytes: int
) -> DataFrame:
    coarse_choices = min(COARSE_CHOICES, min_bytes // 2)
    shared_df = find_shared_passages(
        split_into_passages(texts_df, min_bytes),
        total_bytes,
        min_bytes,
        coarse_choices,
        ANCHORS_PER_PASSAGE,
    )
    first_docs_df = shared_df.groupBy("bytes").agg(F.min("doc_id").alias("first_doc"))
    occurrences_df = skew_safe_lookup(shared_df, first_docs_df, ["bytes"]).selectExpr(
        "doc_id",
        "variant",
        "start",
        "start + length(bytes) AS end",
        "if(doc_id = first_doc, bytes, NULL) AS bytes",
    )
    occurrences_df = materialize(occurrences_df)
    release(shared_df)

    first_occurrences_df = occurrences_df.filter("bytes IS NOT NULL").drop("end")
    num_windows = (
        first_occurrences_df.agg(F.sum(length("bytes") - min_bytes + 1)).first()[0] or 0
    )
    candidates_df = find_shared_passages(
        first_occurrences_df, num_windows, min_bytes, FINE_CHOICES
    )
    repeated_spans_df = find_repeated_spans(candidates_df, min_bytes)
    spans_df = repeated_spans_df.unionByName(
        occurrences_df.filter("bytes IS NULL").drop("bytes")
    )
    spans_agg = collect_list(struct("start", "end")).alias("spans")
    result_df = materialize(spans_df.groupBy("doc_id", "variant").agg(spans_agg))
    release(occurrences_df, candidates_df, repeated_spans_df)
    return result_df


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray
) -> tuple[list[list[tuple[int, int]]], list[list[bytes]]]:
    """Return each text's merged spans and the segments that remain after removing them."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    counts = spans.value_lengths().fill_null(0).to_pylist()
    removed_spans, kept_segments, offset = [], [], 0
    for text, count in zip(as_bytes(texts), counts, strict=True):
        span_slice = slice(offset, offset + count)
        span_starts, span_ends = (
            (
                bounds.tolist()
                for bounds in merge_spans(starts[span_slice], ends[span_slice])
            )
            if count
            else ([], [])
        )
        removed_spans.append(list(zip(span_starts, span_ends, strict=True)))
        kept_segments.append(
            [
                text[start:stop]
                for start, stop in zip(
                    [0, *span_ends], [*span_starts, len(text)], strict=True
                )
            ]
        )
        offset += count
    return removed_spans, kept_segments
