import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows
from wellqueue.llm import language_id
from wellqueue.llm.language_id import (
    drop_unidentified,
    fit_languages,
    identify_languages,
)

EXAMPLES_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_text(30, seed, lang))
        for lang in SYLLABLES
        for seed in range(200 if lang == "de" else 40)
    ]
    edge_cases = [
        ("de", None),
        ("xx", "123"),
        (None, "unlabelled"),
        *[examples[0]] * 150,
    ]
    return fit_languages(
        create_df(spark, EXAMPLES_SCHEMA, examples + edge_cases), sample_per_language=60
    )


def test_model_groups_languages_by_family(model):
    labels = {name: classifier.labels for name, classifier in model.items()}
    assert labels == {
        "*": ["germanic", "romance"],
        "germanic": ["de", "nl"],
        "romance": ["es", "pt"],
    }


def test_distinguishes_similar_languages_on_short_held_out_texts(spark, model):
    held_out = [
        (lang, generate_text(5, seed, lang).upper())
        for lang in SYLLABLES
        for seed in range(1000, 1100)
    ]
    results = collect_sorted_rows(
        identify_languages(create_df(spark, EXAMPLES_SCHEMA, held_out), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert sum(lang == predicted for lang, predicted, _ in results) >= 0.98 * len(
        held_out
    )
    assert all(0 < score <= 1 for _, _, score in results)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_text(2000, 0, "de") + generate_text(150_000, 0, "pt"))] * 2,
    ]
    results = collect_sorted_rows(
        identify_languages(create_documents_df(spark, docs), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert results[0] == results[1]
    assert results[0][1] == "pt"
    assert [(doc_id, score) for doc_id, lang, score in results if lang == "und"] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (4, 0),
    ]
    assert (
        collect_sorted_rows(identify_languages(create_documents_df(spark, []), model))
        == []
    )


def test_features_are_independent_of_chunk_size(monkeypatch):
    expected = language_id.features(generate_text(50, 0, "es"))
    monkeypatch.setattr(language_id, "BYTES_PER_STEP", 7)
    assert (
        language_id.features(generate_text(50, 0, "es")).tolist() == expected.tolist()
    )


def test_drops_texts_in_unknown_languages(spark, model):
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(20, 500)),
            (2, "привет, это выдуманный текст"),
            (3, None),
            (4, "42"),
        ],
    )
    assert collect_sorted_rows(drop_unidentified(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id = 1")
    )


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([("tlh", "qapla")], ("tlh", 1))]
)
def test_model_with_zero_or_one_language(spark, examples, expected):
    docs = create_documents_df(spark, [(1, "word")])
    minimal_model = fit_languages(create_df(spark, EXAMPLES_SCHEMA, examples))
    assert collect_sorted_rows(
        identify_languages(docs, minimal_model), "lang_pred", "score"
    ) == [expected]
    assert drop_unidentified(docs, minimal_model).count() == 1
