"""Allow or block URLs by the longest matching rule, falling back to a Markov model classifier.

Accepted and rejected URLs each have a byte-level, variable-order Markov model. An unseen context backs off to a
shorter one, and orders are interpolated with Witten-Bell smoothing. A URL's score is its log-likelihood ratio per
byte, which a logistic curve fitted on held-out URLs calibrates to a probability.

No n-gram is pruned. The most frequent ones, the *head*, are broadcast. The rest, the *tail*, stay in a DataFrame that
is joined to the n-grams each batch of URLs needs.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from wellqueue.llm.arrays import expand_ranges
from wellqueue.llm.batches import balanced_ranges, with_arrow_columns
from wellqueue.llm.texts import Texts
from wellqueue.scratch import materialize, release, working_tables

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

MAX_ORDER = 6
HOLDOUT_MODULUS = 5
SCORE_BINS_PER_UNIT = 200

# Maximum n-grams in the head, and URL bytes per tail lookup batch. Neither setting affects the results.
MAX_HEAD_NGRAMS = 2**16
BATCH_BYTES = 2**14

# Per-class n-gram statistics: occurrences, occurrences as a context, and number of distinct following bytes.
CLASS_LABELS = ("accepted", "rejected")
NGRAM_STATS = ("count", "continued", "followers")

# Start and end markers for a URL. These bytes never occur in valid UTF-8.
BEGIN, END = b"\xfe", b"\xff"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MarkovModel(NamedTuple):
    """Sorted n-grams with their discounted probabilities, and sorted contexts with their backoff weights."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> "MarkovModel":
        """Build a smoothed model from sorted n-grams and their counts."""
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        contexts, context_idx, followers = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + followers
        return cls(ngrams, counts / totals[context_idx], contexts, followers / totals)

    @classmethod
    def part(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        continued: np.ndarray,
        followers: np.ndarray,
    ) -> "MarkovModel":
        """Like `of`, but for a sorted subset of a larger model's n-grams. The subset must include their contexts."""
        totals = continued + followers
        seen = counts > 0
        is_context = followers > 0
        probs = counts[seen] / totals[np.searchsorted(ngrams, ngrams[seen] >> 8)]
        return cls(
            ngrams[seen],
            probs,
            ngrams[is_context],
            followers[is_context] / totals[is_context],
        )

    def probabilities(self, ngrams_by_order: Sequence[np.ndarray]) -> np.ndarray:
        """Return each byte's probability given its context, backing off to a shorter context if it is unseen."""
        probs = 1 / 256
        for ngrams in ngrams_by_order:
            backoff_weight = _lookup_sorted(
                self.contexts, self.escapes, ngrams >> 8, 1.0
            )
            probs = (
                _lookup_sorted(self.grams, self.shares, ngrams, 0.0)
                + backoff_weight * probs
            )
        return probs


class UrlModel(NamedTuple):
    """A URL classifier whose log odds of blocking are ``slope * score + intercept``.

    ``accepted`` and ``rejected`` are built from ``head``. The ``tail``, if any, persists until the application ends.
    """

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0
    head: pa.Table | None = None
    tail: DataFrame | None = None


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if no rule matches).

    A URL that is null or lacks ``://`` has an empty host and path. Ties go to the rule listed first.
    """
    host, path = (
        coalesce(regexp_extract(url_col, HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    url_parts = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    rule_name = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        matches = host_matches & col("path").startswith(rule.path)
        rule_name = rule_name.when(matches, rule.host + rule.path)
        verdict = verdict.when(matches, rule.verdict)
    return pages.withColumns(url_parts).withColumns(
        {"rule": rule_name, "verdict": verdict}
    )


def fit_url_model(
    examples: DataFrame, max_head_ngrams: int = MAX_HEAD_NGRAMS
) -> UrlModel:
    """Fit a model on every distinct ``url`` with a ``verdict``, using 80% for training and 20% for calibration.

    All n-grams are kept, at most ``max_head_ngrams`` of them in memory. Both classes are weighted equally regardless
    of imbalance. If either class has no training examples, the model blocks nothing.
    """
    labelled = examples.select(
        "url", (col("verdict") == BLOCK).alias("rejected")
    ).dropna()
    labelled = materialize(labelled.distinct())
    is_holdout = pmod(xxhash64("url"), lit(HOLDOUT_MODULUS)) == 0
    ngram_stats = materialize(_compute_ngram_stats(labelled.filter(~is_holdout)))
    head, tail = _split_head_and_tail(ngram_stats, max_head_ngrams)
    model = UrlModel(*_build_markov_models(head), slope=0.0, head=head, tail=tail)
    if all(
        ngram_stats.agg(*(F.max(f"{label}_count") for label in CLASS_LABELS)).first()
    ):
        with working_tables():
            scored = score_urls(labelled.filter(is_holdout), model)
            score_bin = (
                F.round(col("score") * SCORE_BINS_PER_UNIT) / SCORE_BINS_PER_UNIT
            )
            histogram = scored.groupBy(score_bin, "rejected").count().toArrow()
        slope, intercept = _calibrate(
            *(column.to_numpy() for column in histogram.columns)
        )
        model = model._replace(slope=slope, intercept=intercept)
    release(labelled)
    if tail is None:
        release(ngram_stats)
    return model


def score_urls(pages: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add ``score`` (positive if the full URL is more likely under the rejected model) and ``block_probability``."""
    if model.tail is None:
        scored = _score_without_tail(pages, url_col, model.accepted, model.rejected)
    else:
        scored = _score_with_tail(pages, url_col, model.head, model.tail)
    log_odds = model.slope * col("score") + model.intercept
    return scored.withColumn("block_probability", 1 / (1 + exp(-log_odds)))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run `apply_rules` and `score_urls`, marking unmatched URLs as blocked if their probability exceeds ``threshold``.

    Without a ``model``, one is fitted on the URLs that match a rule. Null is scored as the empty URL. Duplicate rows
    get identical results, empty input gives empty output, and output columns replace existing ones of the same name.
    """
    with_rules = apply_rules(pages, rules)
    scored = score_urls(with_rules, model or fit_url_model(with_rules))
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def extract_url_ngrams(urls: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams of each order ending at every byte and end marker, and the URL index of each position.

    An n-gram is encoded as an integer: a leading 1 bit followed by its bytes. Dropping the last byte gives its context.
    """
    lowercased = pc.ascii_lower(urls).cast(pa.binary()).fill_null(b"")
    data, offsets = Texts.of(
        pc.binary_join_element_wise(BEGIN * MAX_ORDER, lowercased, END, b"")
    )
    lengths = np.diff(offsets) - MAX_ORDER
    positions = expand_ranges(offsets[:-1] + MAX_ORDER, lengths)
    ngrams_by_order, packed = [], 0
    for order in range(MAX_ORDER + 1):
        packed = packed | data[positions - order].astype(np.int64) << 8 * order
        ngrams_by_order.append(packed | 1 << 8 * (order + 1))
    return ngrams_by_order, np.repeat(np.arange(len(urls)), lengths)


def _compute_ngram_stats(labelled: DataFrame) -> DataFrame:
    """Compute per-class ``NGRAM_STATS`` for every ``gram`` that occurs as an n-gram or as a context."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in balanced_ranges(batch["url"]):
                ngrams_by_order, url_idx = extract_url_ngrams(batch["url"][chunk])
                is_rejected = batch["rejected"][chunk].to_numpy(zero_copy_only=False)[
                    url_idx
                ]
                for occurrences in ngrams_by_order:
                    ngrams, ngram_idx, totals = np.unique(
                        occurrences, return_inverse=True, return_counts=True
                    )
                    rejected = np.bincount(
                        ngram_idx[is_rejected], minlength=len(ngrams)
                    )
                    yield pa.record_batch(
                        {
                            "gram": ngrams,
                            "accepted": totals - rejected,
                            "rejected": rejected,
                        }
                    )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "gram long, accepted long, rejected long"
    )
    counts = partial_counts.groupBy("gram").agg(
        *(F.sum(label).alias(label) for label in CLASS_LABELS)
    )
    stacked = counts.select(
        *CLASS_LABELS,
        expr("stack(2, gram, false, shiftright(gram, 8), true) AS (gram, is_context)"),
    )
    templates = (
        "sum(if(is_context, 0, {0}))",
        "sum(if(is_context, {0}, 0))",
        "count_if(is_context AND {0} > 0)",
    )
    agg_exprs = [
        expr(template.format(label)).alias(f"{label}_{stat}")
        for label in CLASS_LABELS
        for stat, template in zip(NGRAM_STATS, templates, strict=True)
    ]
    return stacked.groupBy("gram").agg(*agg_exprs)


def _split_head_and_tail(
    ngram_stats: DataFrame, max_head_ngrams: int
) -> tuple[pa.Table, DataFrame | None]:
    """Split n-grams by frequency. No n-gram is more frequent than its context, so the head has all its contexts."""
    frequency = expr(
        "greatest(accepted_count + rejected_count, accepted_continued + rejected_continued)"
    )
    magnitude = floor(log2(frequency))
    capacity = max_head_ngrams
    for cutoff, bucket_size in sorted(
        ngram_stats.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (capacity := capacity - bucket_size) < 0:
            return ngram_stats.filter(magnitude > cutoff).toArrow(), ngram_stats.filter(
                magnitude <= cutoff
            )
    return ngram_stats.toArrow(), None


def _build_markov_models(ngram_stats: pa.Table) -> list[MarkovModel]:
    ngram_stats = ngram_stats.sort_by("gram")
    columns_by_class = (
        ["gram", *(f"{label}_{stat}" for stat in NGRAM_STATS)] for label in CLASS_LABELS
    )
    return [
        MarkovModel.part(*(ngram_stats[name].to_numpy() for name in names))
        for names in columns_by_class
    ]


def _score_without_tail(
    pages: DataFrame, url_col: str, accepted: MarkovModel, rejected: MarkovModel
) -> DataFrame:
    """Add ``score`` using only the broadcast models, which avoids a shuffle."""
    broadcast_models = pages.sparkSession.sparkContext.broadcast(
        (tuple(accepted), tuple(rejected))
    )

    def score_batch(urls: pa.Array) -> list[np.ndarray]:
        return [
            _compute_scores(
                urls, *(MarkovModel(*arrays) for arrays in broadcast_models.value)
            )
        ]

    return with_arrow_columns(pages, [url_col], score_batch, "score double")


def _score_with_tail(
    pages: DataFrame, url_col: str, head: pa.Table, tail: DataFrame
) -> DataFrame:
    """Add ``score``. Tail lookups are deduplicated per batch, so frequent URLs or hosts do not cause skew."""
    broadcast_head = pages.sparkSession.sparkContext.broadcast(
        head.sort_by("gram").combine_chunks()
    )
    passthrough_cols = {
        f"_{index}": name
        for index, name in enumerate(pages.columns)
        if name.lower() != "score"
    }

    def assign_batch_id(urls: pa.Array, row_ids: pa.Array) -> list[pa.Array]:
        return [pa.repeat(row_ids[0], len(urls))]

    def lookup_in_head(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's n-grams and contexts, and the index of each in the head (-1 if missing)."""
        ngrams = np.unique(extract_url_ngrams(batch["url"].combine_chunks())[0])
        ngrams = np.union1d(ngrams, ngrams >> 8)
        head_ngrams = broadcast_head.value["gram"].to_numpy()
        return ngrams, _lookup_sorted(
            head_ngrams, np.arange(len(head_ngrams)), ngrams, -1
        )

    def find_missing_ngrams(batch: pa.Table) -> pa.Table:
        ngrams, head_idx = lookup_in_head(batch)
        missing = ngrams[head_idx < 0]
        return pa.table(
            {"batch": pa.repeat(batch["batch"][0], len(missing)), "gram": missing}
        )

    def score_batch(batch: pa.Table, tail_stats: pa.Table) -> pa.Table:
        _, head_idx = lookup_in_head(batch)
        head_stats = broadcast_head.value.take(head_idx[head_idx >= 0])
        ngram_stats = pa.concat_tables(
            [
                head_stats,
                tail_stats.select(head_stats.column_names).cast(head_stats.schema),
            ]
        )
        scores = _compute_scores(
            batch["url"].combine_chunks(), *_build_markov_models(ngram_stats)
        )
        return batch.append_column("score", pa.array(scores)).select(
            [*passthrough_cols, "score"]
        )

    # Rename columns by position to avoid name collisions. Materialize so that each row's batch ID stays stable.
    indexed = pages.select("*", url_col, monotonically_increasing_id())
    indexed = indexed.toDF(
        *(f"_{index}" for index in range(len(pages.columns))), "url", "batch"
    )
    batched = materialize(
        with_arrow_columns(
            indexed, ["url", "batch"], assign_batch_id, "batch long", BATCH_BYTES
        )
    )
    lookups = (
        batched.select("batch", "url")
        .groupBy("batch")
        .applyInArrow(find_missing_ngrams, "batch long, gram long")
    )
    # Force a sort-merge join: counts compress so well that Spark would broadcast a tail of millions of rows.
    tail_matches = lookups.join(tail.hint("merge"), "gram")
    schema = batched.select(
        *passthrough_cols, lit(None).cast("double").alias("score")
    ).schema
    scored = (
        batched.groupBy("batch")
        .cogroup(tail_matches.groupBy("batch"))
        .applyInArrow(score_batch, schema)
    )
    return scored.toDF(*passthrough_cols.values(), "score")


def _compute_scores(
    urls: pa.Array, accepted: MarkovModel, rejected: MarkovModel
) -> np.ndarray:
    ngrams_by_order, url_idx = extract_url_ngrams(urls)
    likelihood_ratios = rejected.probabilities(
        ngrams_by_order
    ) / accepted.probabilities(ngrams_by_order)
    return np.bincount(url_idx, np.log(likelihood_ratios)) / np.bincount(url_idx)


def _calibrate(
    scores: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to a histogram by Newton's method, lightly regularized towards the uncalibrated curve."""
    prior = coefs = np.array([1.0, 0.0])
    if rejected.any() and not rejected.all():
        weights = (
            counts
            * counts.sum()
            / (2 * np.where(rejected, counts[rejected].sum(), counts[~rejected].sum()))
        )
        features = np.stack([scores, np.ones(len(scores))])
        coefs, reg_param = np.zeros(2), 0.01
        for _ in range(50):
            probs = (1 + np.tanh(coefs @ features / 2)) / 2
            gradient = features @ (weights * (probs - rejected)) + reg_param * (
                coefs - prior
            )
            hessian = (
                features * weights * probs * (1 - probs)
            ) @ features.T + reg_param * np.eye(2)
            coefs = coefs - np.linalg.solve(hessian, gradient)
    return round(float(coefs[0]), 9), round(float(coefs[1]), 9)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
