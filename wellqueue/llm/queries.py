"""Queries that apply each text operator, with production settings, to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, length, lit, lower, lpad

from wellqueue.llm.byte_bpe import round_trip
from wellqueue.llm.corpus import (
    COUNTING_TOKENIZER,
    ENCODING_RANKS,
    is_held_out,
    read_table,
    tokenizer_file,
)
from wellqueue.llm.decontamination import flag_contaminated
from wellqueue.llm.html_extraction import extract_main_text
from wellqueue.llm.importance import fit_log_ratios, resample
from wellqueue.llm.language_id import fit_languages, identify_languages
from wellqueue.llm.repetition import with_repetition_metrics
from wellqueue.llm.simhash import near_duplicate_groups
from wellqueue.llm.substring_dedup import find_repeats
from wellqueue.llm.token_counts import count_tokens
from wellqueue.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

CONTEXT_TOKENS = 512

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    articles = extract_main_text(
        read_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding ``held_out`` documents from training."""
    docs = read_table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", is_held_out())
    predictions = identify_languages(
        docs.drop("lang"), fit_languages(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_family")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the first overlapping benchmark item."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filters."""
    cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return with_repetition_metrics(_read_documents(spark, data_dir)).select(
        *cols, "covered_fraction", "longest_repeat"
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, and flag the ones selected by importance resampling.

    The sampling fraction is the fraction of labelled documents that are good, or 1.0 if there are no labels.
    """
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    sample_fraction = labels.agg(
        coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
    ).first()[0]
    return resample(
        docs,
        fit_log_ratios(docs, labels.filter("quality = 1")),
        round(sample_fraction * docs.count()),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; return removal counts and a hash of what remains."""
    return find_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by longest matching rule, falling back to similarity to rule-matched URLs."""
    classified = filter_urls(
        read_table(spark, data_dir, "pages", "page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded bytes."""
    return round_trip(
        _read_documents(spark, data_dir), tokenizer_file(ENCODING_RANKS, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")
