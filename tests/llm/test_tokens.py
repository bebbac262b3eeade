import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, make_edge_case_docs
from tests.support import create_df, collect_sorted_rows, sort_key
from wellqueue.llm import byte_bpe
from wellqueue.llm.batches import balanced_ranges
from wellqueue.llm.corpus import COUNTING_TOKENIZER, ENCODING_RANKS, tokenizer_file
from wellqueue.llm.token_counts import count_tokens, load_counter

TEXT_FRAGMENTS = [*"aab  \n\t.1'sé東 　\x85▁", "<|endoftext|>", "'ll", "the"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    | st.text(st.characters(max_codepoint=0x7FF))
)


def make_reference_token_counter(filename):
    if filename.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(filename)
        )
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(
    scope="module",
    params=[COUNTING_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def counters(request):
    with open(tokenizer_file(request.param), "rb") as file:
        return load_counter(
            "." + request.param.split(".")[-1], file.read()
        ), make_reference_token_counter(request.param)


@pytest.fixture(scope="module")
def ranks_file():
    return tokenizer_file(ENCODING_RANKS)


@pytest.fixture(scope="module")
def codec(ranks_file):
    return byte_bpe.Codec(byte_bpe.read_ranks(ranks_file))


@pytest.fixture(scope="module")
def library(ranks_file):
    return build_tiktoken_encoding(ranks_file)


@settings(max_examples=150)
@given(TRICKY_TEXTS)
def test_splitting_preserves_token_counts(counters, texts):
    counter, reference_counter = counters
    assert counter.separators
    assert counter.count(pa.array(texts + EDGE_CASE_TEXTS), 0).tolist() == list(
        map(reference_counter, texts + EDGE_CASE_TEXTS)
    )


def test_splitting_is_disabled_for_incompatible_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert load_counter(".json", tokenizer.to_str().encode()).separators == b""


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 99] * 10 + [None] * 5 + ["x" * 994])
    assert list(balanced_ranges(texts, 1500)) == [slice(0, 10), slice(10, 16)]
    assert list(balanced_ranges(texts[:0])) == []


def test_count_tokens_handles_edge_cases(spark):
    docs = make_edge_case_docs()
    reference_counter = make_reference_token_counter(COUNTING_TOKENIZER)
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER)
    expected = sorted(
        (
            (doc_id, len((text or "").encode()), reference_counter(text))
            for doc_id, text in docs
        ),
        key=sort_key,
    )
    assert (
        collect_sorted_rows(
            count_tokens(create_documents_df(spark, docs), tokenizer_path),
            "doc_id",
            "n_bytes",
            "n_tokens",
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            count_tokens(create_documents_df(spark, []), tokenizer_path)
        )
        == []
    )


def test_rank_queue_pops_whole_buckets_in_rank_order():
    rng = random.Random(0)
    queue = byte_bpe.RankQueue(70_000)
    entries = [
        (rng.choice([0, 255, 256, 69_999, rng.randrange(70_000)]), position)
        for position in range(999)
    ]
    for batch in np.array_split(entries, 3):
        queue.push(*batch.T)
    buckets = [queue.pop() for _ in dict(entries)]
    assert [
        (rank, position)
        for rank, positions in buckets
        for position in sorted(positions)
    ] == sorted(entries)
    assert queue.summary == 0


@settings(max_examples=25)
@given(st.randoms(use_true_random=False))
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(rng):
    # Use a synthetic vocabulary in which a merge often creates a pair with a lower rank than its own.
    tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    vocabulary = [bytes([value]) for value in range(256)] + rng.sample(tokens, 45)
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    text_rng = random.Random(0)
    texts = ["".join(text_rng.choices("ab ", (9, 6, 1), k=size)) for size in range(80)]
    reference_encoding = tiktoken.Encoding(
        "mixed",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    assert byte_bpe.Codec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(reference_encoding.encode_ordinary, texts)
    )


@settings(max_examples=200)
@given(TRICKY_TEXTS)
def test_token_ids_match_tiktoken_and_round_trip(codec, library, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("alphabet", ["a", "ab", " ", "etaoinshr", "東京都"])
def test_long_pre_token_is_merged_in_rank_order(codec, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_001))
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


def test_single_text_batches_match_tiktoken_with_default_and_custom_patterns(
    ranks_file,
):
    texts = [text or "" for _, text in make_edge_case_docs(300)] * 2
    for pattern in (byte_bpe.SPLIT_PATTERN, r"\p{L}+ \p{L}+|[\s\S]"):
        codec = byte_bpe.Codec(byte_bpe.read_ranks(ranks_file), pattern)
        reference_encoding = build_tiktoken_encoding(ranks_file, pattern)
        for text in texts:
            assert codec.encode(pa.array([text])).to_pylist() == [
                reference_encoding.encode_ordinary(text)
            ]


def test_edge_case_documents_round_trip(spark, ranks_file, library):
    docs = make_edge_case_docs()
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(create_documents_df(spark, docs), ranks_file), ranks_file
    )
    for result_df in (
        decoded_df,
        byte_bpe.round_trip(create_documents_df(spark, docs), ranks_file),
    ):
        assert collect_sorted_rows(
            result_df, "doc_id", "token_ids", "decoded"
        ) == sorted(expected, key=sort_key)
    assert (
        collect_sorted_rows(
            byte_bpe.round_trip(create_documents_df(spark, []), ranks_file)
        )
        == []
    )
    assert collect_sorted_rows(
        byte_bpe.decode(create_df(spark, "token_ids array<int>", [(None,)]), ranks_file)
    ) == [(None, b"")]


def test_decode_rejects_unknown_token_ids(codec):
    for token_ids in ([10**6], [None]):
        with pytest.raises((IndexError, ValueError)):
            codec.decode(pa.array([token_ids], pa.list_(pa.int32())))
