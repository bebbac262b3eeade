"""Synthetic documents, including the edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Syllables for synthetic languages labelled with real language codes; related languages differ only slightly.
SYLLABLES = {
    "de": "ein ung sch ver ge ich en st ach keit",
    "nl": "een ing sch ver ge ijk en st aar heid",
    "es": "ción ado que la os mente ar ñ ue de",
    "pt": "ção ado que lha os mente ar nh ão de",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 !?",
    " Two  WORDS\n",
    "É é   x  y\x85\n\nz\x1c \x00 İß \U0001f6e2 東京 は  привет мир's it's 'll \n",
    "a <|endoftext|> b<|endoftext|>\n<s> ▁ c ",
    "<b>#1</b> & $5 | 7% *\n\n<b>#1</b> & $5 | 7% *\n \n \nend\r\nend",
    "la " * 400,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_0 _1 bytes count covered_chars decoded draw end fingerprint host id KEPT kept_bytes key lang_pred log_weight "
    "n_tokens n_words place removed rule Score seed start target token_ids variant verdict work"
).split()


def generate_text(n_words: int, seed: int, lang: str = "de") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_docs(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts as rows, plus a very long text, a duplicate row and a row with a null id."""
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(long_words, -1), generate_text(80, -2)]
        )
    )
    return [*docs, docs[-1], (None, generate_text(60, -3))]


def create_documents_df(
    spark: SparkSession, docs: list[tuple[int | None, str | None]], clash: bool = True
) -> DataFrame:
    """Create a two-partition DataFrame of (id, text) rows, by default with dummy columns to test name collisions."""
    df = create_df(spark, "doc_id long, text string", docs).repartition(2)
    return (
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if clash
        else df
    )
