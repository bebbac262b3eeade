"""Identify the language of a text in two stages: its family first, then the language within that family.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte n-grams. Each pair of
related languages is thus separated by an SVM trained on just that pair, and other families' SVMs are never evaluated.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from wellqueue.llm.batches import make_temp_column_name, with_arrow_columns

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels are grouped under OTHER_FAMILY.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}
OTHER_FAMILY = "other"
ALL_FAMILIES = "*"

SAMPLE_PER_LANGUAGE = 1000
FEATURE_BITS = 15
LONGEST_NGRAM = 4
BYTES_PER_STEP = 2**20

# Caps the broadcast model at 256 MB.
MAX_CLASSIFIERS = 2048

# Each training example is augmented with a snippet of this many words, since short texts are hardest to classify.
SNIPPET_WORDS = 3
SVM_COST = 1.0
EPOCHS = 12

# Maps a margin of one, the training target, to a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0
MIN_SCORE = 0.5

_NON_LETTERS = (string.punctuation + string.digits).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_FEATURE = np.dtype([("index", "<u2"), ("value", "<f4")])
_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "machine": pa.int32(),
        "sign": pa.int32(),
        "quota": pa.int32(),
    }
)


class OneVsOneClassifier(NamedTuple):
    """A multiclass linear SVM with one weight column per pair of labels, in `combinations` order."""

    labels: list[str]
    weights: np.ndarray

    def choose(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the top-voted label, with ties broken by total margin, and a confidence from its minimum margin."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        pair_margins = (
            vector["value"] @ self.weights.take(vector["index"], axis=0)
        ).tolist()
        margins = {label: [] for label in self.labels}
        for (positive, negative), margin in zip(
            combinations(self.labels, 2), pair_margins, strict=True
        ):
            margins[positive].append(margin)
            margins[negative].append(-margin)
        best = max(
            margins,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                sum(margins[label]),
            ),
        )
        return best, (1 + np.tanh(CONFIDENCE_SLOPE * min(margins[best]) / 2)) / 2


def fit_languages(
    examples: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> dict[str, OneVsOneClassifier]:
    """Train a family classifier and per-family language classifiers on the ``text`` and ``lang`` of ``examples``.

    Each class of a binary SVM gets at most ``sample_per_language`` distinct full texts, sampled by hash. The SVMs
    are trained in parallel on the executors. Rows with no label or no letters are ignored.
    """
    valid_examples = examples.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed = valid_examples.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    counts = dict(
        hashed.groupBy("lang")
        .agg(count_distinct("draw"))
        .limit(MAX_CLASSIFIERS + 2)
        .collect()
    )
    if not counts:
        return {}
    groups = _build_label_groups(sorted(counts), families)
    class_pairs = [
        (name, pair)
        for name, group in groups.items()
        for pair in combinations(group.values(), 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need over {MAX_CLASSIFIERS} machines; divide them into more families"
        )

    assignments = [
        {
            "lang": lang,
            "machine": svm_id,
            "sign": sign,
            "quota": max(sample_per_language // len(class_langs), 1),
        }
        for svm_id, (_, pair) in enumerate(class_pairs)
        for sign, class_langs in zip((1, -1), pair, strict=True)
        for lang in class_langs
    ]
    # Use an Arrow table: a plain list would start a second pool of Python workers that stays alive on every executor.
    assignments_df = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments, _ASSIGNMENT_SCHEMA)
    )
    sample = with_arrow_columns(
        _sample_per_language(hashed, counts, sample_per_language),
        ["text"],
        _featurize_texts_and_snippets,
        "whole binary, snippet binary",
    )
    training_df = (
        sample.drop("text")
        .join(broadcast(assignments_df), "lang")
        .filter("place <= quota")
    )
    weights_df = training_df.groupBy("machine").applyInArrow(
        _train_svm, "machine int, weights binary"
    )
    serialized_weights = weights_df.toArrow().sort_by("machine")["weights"].to_pylist()
    weights = np.frombuffer(b"".join(serialized_weights), np.float32).reshape(
        len(class_pairs), 2**FEATURE_BITS
    )
    names = np.array([name for name, _ in class_pairs], str)
    return {
        name: OneVsOneClassifier(list(group), weights[names == name].T.copy())
        for name, group in groups.items()
    }


def identify_languages(
    docs: DataFrame, model: Mapping[str, OneVsOneClassifier], text: str = "text"
) -> DataFrame:
    """Classify each full text, adding ``lang_family``, ``lang_pred`` and ``score`` (the product of both confidences).

    Null texts and texts with no letters get ``und`` and score 0, as does every text if the model is empty. Ties go
    to the first label in sorted order. Duplicate rows get identical results, empty input gives an empty result, and
    existing columns with these names are replaced.
    """
    return with_arrow_columns(
        docs,
        [text],
        _make_batch_predictor(docs, model),
        "lang_family string, lang_pred string, score double",
    )


def drop_unidentified(
    docs: DataFrame,
    model: Mapping[str, OneVsOneClassifier],
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows whose ``text`` contains a letter and scores at least ``min_score``, preserving the schema.

    If the model is empty (trained on no examples), every text that contains a letter is kept.
    """
    if not model:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predict = _make_batch_predictor(docs, model)
    score_col = make_temp_column_name(docs)
    scored = with_arrow_columns(
        docs, ["text"], lambda texts: predict(texts)[-1:], f"{score_col} double"
    )
    return scored.filter((col(score_col) > 0) & (col(score_col) >= min_score)).drop(
        score_col
    )


def features(text: str) -> np.ndarray:
    """Return a sparse unit vector of the square roots of hashed byte n-gram relative frequencies, ignoring case."""
    words = text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = 0
    for start in range(0, len(data), BYTES_PER_STEP):
        chunk = data[start : start + BYTES_PER_STEP + LONGEST_NGRAM - 1]
        ngrams = [chunk.astype(np.uint32)]
        for offset in range(1, LONGEST_NGRAM):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[offset:])
        hashes = np.concatenate(
            [ngram[:BYTES_PER_STEP] for ngram in ngrams]
        ) * np.uint32(0x9E3779B1)
        chunk_counts = np.bincount(
            hashes >> 32 - FEATURE_BITS, minlength=2**FEATURE_BITS
        )
        counts = counts + chunk_counts if start else chunk_counts
    indices = np.flatnonzero(counts > 0)
    vector = np.empty(len(indices), _FEATURE)
    vector["index"], vector["value"] = indices, np.sqrt(
        counts[indices] / counts[indices].sum()
    )
    return vector


def _make_batch_predictor(
    docs: DataFrame, model: Mapping[str, OneVsOneClassifier]
) -> Callable[[pa.Array], list[tuple]]:
    """Broadcast the model and return a function that predicts a batch's families, languages and scores."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        {name: tuple(clf) for name, clf in model.items()}
    )

    def predict(texts: pa.Array) -> list[tuple]:
        classifiers = {
            name: OneVsOneClassifier(*params)
            for name, params in broadcast_model.value.items()
        }
        return list(
            zip(
                *(
                    _predict_language(text or "", classifiers)
                    for text in texts.to_pylist()
                ),
                strict=True,
            )
        )

    return predict


def _predict_language(
    text: str, classifiers: Mapping[str, OneVsOneClassifier]
) -> tuple[str | None, str, float]:
    if not classifiers or not any(map(str.isalpha, text)):
        return None, UNDETERMINED, 0.0
    vector = features(text)
    family, family_confidence = classifiers[ALL_FAMILIES].choose(vector)
    lang, lang_confidence = classifiers[family].choose(vector)
    return family, lang, family_confidence * lang_confidence


def _build_label_groups(
    langs: list[str], families: Mapping[str, tuple[str, ...]]
) -> dict[str, dict[str, list[str]]]:
    """Return, for each classifier, a mapping from its labels to the languages they cover."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family = defaultdict(list)
    for lang in langs:
        code = re.split("[-_]", lang.lower())[0]
        langs_by_family[
            family_by_code.get(lang) or family_by_code.get(code, OTHER_FAMILY)
        ].append(lang)
    groups_by_family = {
        family: {lang: [lang] for lang in members}
        for family, members in langs_by_family.items()
    }
    return {ALL_FAMILIES: dict(sorted(langs_by_family.items())), **groups_by_family}


def _sample_per_language(
    hashed: DataFrame, counts: Mapping[str, int], size: int
) -> DataFrame:
    """Return the ``size`` distinct texts with the lowest ``draw`` per language, with their rank in ``place``."""
    # Downsample first, with a safety margin, so window partitions stay small even for very common languages.
    fractions = create_map(
        *(
            lit(item)
            for lang, n in counts.items()
            for item in (lang, (1.2 * size + 50) / n)
        )
    )
    candidates = hashed.filter(
        col("draw") / 2.0**63 <= fractions[col("lang")]
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(col("place") <= size)


def _featurize_texts_and_snippets(texts: pa.Array) -> list[list[bytes]]:
    full_texts = texts.to_pylist()
    snippets = (
        " ".join(words[len(words) // 2 :][:SNIPPET_WORDS])
        for words in map(str.split, full_texts)
    )
    return [
        [features(text).tobytes() for text in column]
        for column in (full_texts, snippets)
    ]


def _train_svm(examples: pa.Table) -> pa.Table:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008), with balanced class weights."""
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    serialized_vectors = examples["whole"].to_pylist() + examples["snippet"].to_pylist()
    vectors = [np.frombuffer(vector, _FEATURE) for vector in serialized_vectors]
    signs = examples["sign"].to_pylist() * 2
    upper_bounds = {
        sign: SVM_COST * len(signs) / (2 * signs.count(sign)) for sign in set(signs)
    }
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(signs)).tolist():
            indices, values, sign = (
                vectors[row]["index"],
                vectors[row]["value"],
                signs[row],
            )
            dual = min(
                max(duals[row] + 1 - sign * float(weights.take(indices) @ values), 0.0),
                upper_bounds[sign],
            )
            if dual != duals[row]:
                weights[indices] += (dual - duals[row]) * sign * values
                duals[row] = dual
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )
