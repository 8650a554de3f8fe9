"""Document quality scoring with hierarchical empirical Bayes.

A classifier maps text features to evidence: the log-likelihood ratio of good versus bad quality. The evidence is
combined with a prior based on the document's host and path. Each path's rate of good documents has a beta prior
centered on its host's rate, and each host's on the corpus rate. Prior strengths are estimated from the observed
variance between paths and between hosts. Small sites therefore shrink towards the global prior, large sites are
dominated by their own data, and strong evidence overrides the prior in either case.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from velolake.llm.batches import Batches, as_bytes, map_batches, chunk_text_batches
from velolake.llm.corpus import (
    ROW_KEY,
    TEXT_EXPR,
    bounded_sample,
    repartition_small_input,
    get_valid_labels,
)
from velolake.llm.dropping import drop_rows_by_key
from velolake.llm.logistic import fit_logistic
from velolake.llm.words import count_words
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup_all
from velolake.sources.scratch import materialize, materialized

THRESHOLD = 0.5

# SQL expressions that extract the host and the first path segment from the `url` column.
URL_HOST = r"regexp_replace(lower(try_parse_url(url, 'HOST')), '^(www|m)\\.', '')"
URL_PATH = "regexp_extract(try_parse_url(url, 'PATH'), '^/([^/]+)/')"

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "sentence_marks": ".,;:?",
    "symbols": "!#$%&*+<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_bytes",
    "short_words",
    "distinct_words",
    "single_words",
    "top_word",
)

# Evidence is clipped to this magnitude, in nats. Texts with no words get the lower bound.
_MAX_EVIDENCE = 30.0
# Bounds on prior strength, as pseudo-counts: the minimum when groups differ completely, the maximum when identical.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6


@materialized
def score(
    docs: DataFrame,
    labels: DataFrame,
    host: str = URL_HOST,
    path: str = URL_PATH,
    label_column: str = "quality",
    max_examples: int = 50_000,
) -> DataFrame:
    """Return the classifier `evidence`, `host_prior`, `path_prior` and posterior `score` for each row.

    `host` and `path` are SQL expressions over `docs`. The classifier is trained on at most `max_examples`
    labelled documents. The priors are computed from all documents, and the full texts are scanned once.

    Null texts and texts with no words score about 0. A null host falls back to the global prior, and a null path to
    the host prior. Duplicate rows are each scored and counted. Unless the labels include both classes, the
    classifier gives no evidence and the priors determine the score. Empty input returns no rows.
    """
    site_exprs = (f"string({host}) AS host", f"string({path}) AS path")
    texts = docs.selectExpr(
        "bigint(doc_id)", f"{ROW_KEY} AS row_key", *site_exprs, f"{TEXT_EXPR} AS text"
    )
    schema = f"doc_id long, row_key string, host string, path string, {' float, '.join(FEATURES)} float"
    features_df = materialize(
        map_batches(repartition_small_input(texts), _extract_batch_features, schema)
    )

    sampled_labels = bounded_sample(
        get_valid_labels(labels, label_column, features_df), max_examples, "doc_id"
    )
    examples = features_df.filter("log_words > 0").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = summarize(
        examples, ["doc_id"], f"min(struct(label, {', '.join(FEATURES)})) AS example"
    )
    targets, *features = (
        column.to_numpy() for column in examples.select("example.*").toArrow().columns
    )
    classifier = fit_logistic(
        np.column_stack(features).astype(float), targets, ridge=0.1
    )

    evidence_expr = f"greatest(least({classifier.log_odds(FEATURES)}, {_MAX_EVIDENCE}D), -{_MAX_EVIDENCE}D)"
    evidence_df = features_df.selectExpr(
        "doc_id",
        "row_key",
        "host",
        "path",
        f"if(log_words > 0, {evidence_expr}, -{_MAX_EVIDENCE}D) AS evidence",
    )
    return add_site_priors(
        evidence_df, base_rate=(targets.sum() + 1) / (len(targets) + 2)
    )


def resolve_site_exprs(docs: DataFrame, host: str, path: str) -> dict[str, str]:
    """Return `host` and `path` expressions for `score` that parse `url`, falling back to the given expressions.

    The fallback applies to rows whose URL has no host, or to all rows if `docs` has no string column named `url`.
    """
    if dict(docs.dtypes).get("url") != "string":
        return {"host": host, "path": path}
    return {
        "host": f"coalesce({URL_HOST}, string({host}))",
        "path": f"if({URL_HOST} IS NULL, string({path}), {URL_PATH})",
    }


def drop_low_quality(
    docs: DataFrame, scores: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows of `docs` whose `score` is below `threshold`, preserving all columns."""
    return drop_rows_by_key(docs, scores.filter(col("score") < threshold))


def add_site_priors(evidence_df: DataFrame, base_rate: float) -> DataFrame:
    """Add `host_prior`, `path_prior` and `score` to rows with `host`, `path` and `evidence`.

    Each document contributes a soft count to its site: its probability of being good given `base_rate`. To avoid
    double counting, a document is excluded from its own priors, and a path from the host rate it shrinks towards.
    """
    soft_counts = evidence_df.selectExpr(
        "*",
        f"1 / (1 + exp({math.log(1 / base_rate - 1)!r}D - evidence)) AS good",
        "if(host IS NULL OR path IS NULL, NULL, to_json(array(host, path))) AS site",
    )
    sum_exprs = ("sum(n) AS n", "sum(good) AS good")
    paths = materialize(
        summarize(soft_counts, ["host", "site"], "count(*) AS n", "sum(good) AS good")
    )
    hosts = materialize(summarize(paths, ["host"], *sum_exprs))
    n_docs, n_good = hosts.selectExpr(*sum_exprs).first()
    global_rate = ((n_good or 0) + 1) / ((n_docs or 0) + 2)

    hosts = hosts.filter("host IS NOT NULL")
    paths = paths.filter("site IS NOT NULL")
    host_strength = _estimate_prior_strength(
        hosts.selectExpr("n", "good", f"{global_rate!r}D AS expected")
    )
    hosts = hosts.toDF("host", "host_n", "host_good")

    def host_rate(excluded_n: str, excluded_good: str) -> str:
        return _posterior_mean(
            f"host_n - {excluded_n}",
            f"host_good - {excluded_good}",
            f"{global_rate!r}D",
            host_strength,
        )

    host_paths = lookup_all(paths, [(hosts, ["host"])]).filter("n < host_n")
    path_strength = _estimate_prior_strength(
        host_paths.selectExpr("n", "good", f"{host_rate('n', 'good')} AS expected")
    )
    paths = paths.selectExpr("site", "n AS path_n", "good AS path_good")

    # The host rate is itself an estimate, so its variance adds to the between-path variance and weakens the prior.
    effective_strength = (
        f"1 / (1 / {path_strength!r}D + 1 / ({host_strength!r}D + host_n - path_n))"
    )
    path_rate = _posterior_mean(
        "path_n - 1",
        "path_good - good",
        host_rate("path_n", "path_good"),
        effective_strength,
    )
    with_priors = lookup_all(
        soft_counts, [(hosts, ["host"]), (paths, ["site"])]
    ).selectExpr(
        *evidence_df.columns,
        f"coalesce({host_rate('1', 'good')}, {global_rate!r}D) AS host_prior",
        f"coalesce({path_rate}, host_prior) AS path_prior",
    )
    return with_priors.selectExpr(
        "*", "path_prior / (path_prior + (1 - path_prior) * exp(-evidence)) AS score"
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix of `FEATURES` (rows) by texts (columns). No feature depends on a word list or language."""
    data, offsets = as_bytes(texts)
    sizes = np.diff(offsets)
    byte_counts = np.bincount(
        np.repeat(np.arange(len(texts)) << 8, sizes) + data, minlength=len(texts) << 8
    )
    words = count_words(texts)
    word_lengths = np.diff(as_bytes(words.vocabulary)[1])[words.word]
    n_words = words.total(words.count)
    n_distinct = words.total(words.count > 0)

    def smoothed_ratio(
        numerator: np.ndarray, denominator: np.ndarray, prior: float
    ) -> np.ndarray:
        """Shrink the ratio towards `prior`, a typical value for prose, because short texts give noisy estimates."""
        return (numerator + 20 * prior) / (denominator + 20)

    return np.vstack(
        [
            np.sqrt(
                (byte_counts.reshape(-1, 256) @ _BYTE_CLASS_MATRIX).T / (sizes + 20)
            ),
            np.log1p(n_words),
            np.log(smoothed_ratio(words.total(words.count * word_lengths), n_words, 5)),
            smoothed_ratio(
                words.total(words.count * (word_lengths <= 3)), n_words, 0.3
            ),
            np.log(smoothed_ratio(n_distinct, n_words, 1)),
            smoothed_ratio(words.total(words.count == 1), n_distinct, 0.9),
            smoothed_ratio(words.greatest(words.count), n_words, 0),
        ]
    )


def _extract_batch_features(batches: Batches) -> Iterator[list]:
    for chunk in chunk_text_batches(batches):
        yield [
            *chunk.drop_columns("text").columns,
            *text_features(chunk["text"]).astype(np.float32),
        ]


def _posterior_mean(n_docs: str, n_good: str, prior: str, strength: float | str) -> str:
    """Return a SQL expression for the mean of a beta posterior."""
    return f"(greatest({n_good}, 0) + double({strength}) * {prior}) / ({n_docs} + double({strength}))"


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate beta-binomial prior strength by the method of moments. Overdispersion around `expected` lowers it."""
    overdispersion, degrees_of_freedom = group_stats.selectExpr(
        "sum(pow(good - n * expected, 2) / (n * expected * (1 - expected)) - 1)",
        "sum(n - 1)",
    ).first()
    if not degrees_of_freedom or overdispersion <= 0:
        return _MAX_STRENGTH
    return min(
        max(degrees_of_freedom / overdispersion - 1, _MIN_STRENGTH), _MAX_STRENGTH
    )
