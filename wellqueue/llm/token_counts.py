"""Count tokens with a pretrained tokenizer, without returning the tokens themselves to Spark.

Long texts are split at the tokenizer's own token boundaries, so the segment counts sum to the count for the full
text. Segments are deduplicated and then encoded in batches of roughly equal byte size.
"""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from wellqueue.llm.arrays import segment_sums
from wellqueue.llm.batches import WorkerCache, balanced_ranges
from wellqueue.llm.texts import Texts, Tokens

# Bytes of text whose segments are deduplicated together, and bytes of distinct segments per tokenizer call.
POOL_BYTES = 2**23
CALL_BYTES = 2**16

# Covers the character classes that tokenizers treat specially before or after whitespace.
PROBE_TEXT = " It's one  of the\n\n 12 345 (tests) ,\tin the U.S.A.\nÉté  à 東京 ;\r\n    of the end.\n\nOK \n"


class TokenCounter(NamedTuple):
    """A tokenizer's batch counting function and the separators at which texts can safely be split."""

    measure: Callable[[list[str]], list[int]]
    separators: bytes
    restores_separator: bool = False

    def count(self, texts: pa.Array, split_threshold: int) -> np.ndarray:
        """Return the token count of each text. Texts over ``split_threshold`` bytes are counted in segments."""
        segments = self._pieces(Texts.of(texts), split_threshold)
        distinct_segments = segments.vocabulary.cast(pa.large_string())
        counts = np.zeros(len(distinct_segments), np.int32)
        for batch_slice in balanced_ranges(distinct_segments, CALL_BYTES):
            counts[batch_slice] = self.measure(
                distinct_segments[batch_slice].to_pylist()
            )
        return segment_sums(counts[segments.ids], segments.offsets)

    def _pieces(self, texts: Texts, split_threshold: int) -> Tokens:
        positions = texts.word_ends(self.separators)
        positions = positions[
            np.repeat(
                np.diff(texts.offsets) > split_threshold,
                np.diff(np.searchsorted(positions, texts.offsets)),
            )
        ]
        return (
            texts.split(positions) if self.restores_separator else texts.cut(positions)
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    split_threshold: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, without truncating or adding special tokens.

    ``tokenizer_file`` is a ``tokenizers`` .json or SentencePiece .model file, read on the driver.
    Null text is treated as empty and has zero tokens. Duplicate rows are each counted, empty input gives empty output,
    and existing columns with the output names are overwritten. ``split_threshold`` affects only speed and memory use.
    """
    path = Path(tokenizer_file)
    if path.suffix not in LOADERS:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(LOADERS)}: {path.name}"
        )
    counter_cache = WorkerCache(
        docs.sparkSession, load_counter, path.suffix, path.read_bytes()
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in balanced_ranges(texts, POOL_BYTES):
            counts[batch_slice] = counter_cache.get().count(
                texts[batch_slice], split_threshold
            )
        return pa.array(counts)

    n_bytes = coalesce(octet_length(text_col), lit(0)).cast("long")
    return docs.withColumn("n_bytes", n_bytes).withColumn(
        "n_tokens", token_count.asNondeterministic()(text_col)
    )


def load_counter(suffix: str, content: bytes) -> TokenCounter:
    """Load a counter from a tokenizer file. Splitting is disabled if it changes the token count of ``PROBE_TEXT``."""
    counter = LOADERS[suffix](content)
    splits_safely = counter.count(
        pa.array([PROBE_TEXT]), 0
    ).tolist() == counter.measure([PROBE_TEXT])
    return counter if splits_safely else counter._replace(separators=b"")


def _load_json(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenCounter(
        lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ),
        b" \n",
    )


def _load_sentencepiece(content: bytes) -> TokenCounter:
    # SentencePiece prepends a space to every input, which restores the separator dropped by splitting.
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
    return TokenCounter(
        lambda texts: list(map(len, tokenizer.encode(texts, num_threads=1))),
        b" ",
        restores_separator=True,
    )


LOADERS = {".json": _load_json, ".model": _load_sentencepiece}
