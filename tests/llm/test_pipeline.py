import inspect

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.support import CONFLICTING_COLUMNS, generate_text
from tests.support import (
    create_arrow_table,
    physical_plan,
    collect_sorted_rows,
    sample_dir,
)
from wellqueue.llm import queries
from wellqueue.llm.corpus import ENCODING_RANKS, read_table, tokenizer_file
from wellqueue.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


def write_corpus(data_dir, docs, benchmark_items):
    pq.write_table(
        create_arrow_table(StructType.fromDDL(DOCUMENTS_SCHEMA), docs),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table(
            StructType.fromDDL("item_id long, text string"), benchmark_items
        ),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    def get_lang(doc_id):
        return "es" if doc_id in range(20, 40) else "de"

    benchmark_text = generate_text(25, 900)
    unique_prefix = generate_text(30, 901) + "!"
    clean_texts = {
        doc_id: generate_text(20_000 if doc_id == 0 else 120, doc_id, get_lang(doc_id))
        for doc_id in range(40)
    }
    clean_texts[None] = generate_text(50, 902)
    removed_by_stage = {
        "language_id": {100: None, 101: "", 102: "12 34"},
        "simhash_dedup": {103: clean_texts[1], 104: clean_texts[0] + " tail"},
        "suffix_array_dedup": {105: clean_texts[2][100:300]},
        "benchmark_decontamination": {
            106: f"{generate_text(40, 903)} {benchmark_text}"
        },
        "byte_bpe": {},
    }
    texts = clean_texts | {107: unique_prefix + clean_texts[3][:400]}
    texts |= {
        doc_id: text
        for cases in removed_by_stage.values()
        for doc_id, text in cases.items()
    }
    rows = [
        (doc_id, text, None if doc_id == 5 else get_lang(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, [*rows, rows[9]], [(1, benchmark_text)])

    docs_df = read_table(spark, data_dir, "documents").withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, data_dir)
        ), remaining_ids - set(removed_by_stage[name])
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        } == remaining_ids
    reference_encoding = build_tiktoken_encoding(tokenizer_file(ENCODING_RANKS))
    expected = clean_texts | {107: unique_prefix}
    for doc_id, n_chars, token_ids in collect_sorted_rows(
        docs_df, "doc_id", "n_chars", "token_ids"
    ):
        assert (n_chars, token_ids) == (
            len(expected[doc_id]),
            reference_encoding.encode_ordinary(expected[doc_id]),
        )


def test_empty_corpus_returns_empty_dataframe(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result_df.isEmpty()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(spark, query):
    result_df = query(spark, sample_dir("sf0.001"))
    key_column = result_df.columns[0]
    input_df = read_table(
        spark,
        sample_dir("sf0.001"),
        {"doc_id": "documents", "page_id": "pages"}[key_column],
        key_column,
    )
    assert collect_sorted_rows(result_df, key_column) == collect_sorted_rows(input_df)
    plan = physical_plan(result_df)
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if operator in plan
    ]
