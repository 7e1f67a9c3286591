"""Classify URLs as allowed or blocked by longest matching rule, falling back to logistic regression.

The model uses hashed character n-grams of the host and path. Features, gradients and scores are
all built-in Spark expressions, and classification is a single projection with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from ledgerlake.llm.lbfgs import minimize
from ledgerlake.llm.rows import (
    array_literal,
    sample_by_hash,
    packed,
    unpack_rows,
    text_or_empty,
)
from ledgerlake.staging import stage

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_N_BUCKETS = 1 << 15
_BIAS_INDEX = _N_BUCKETS
_MAX_STEPS = 50
_TOLERANCE = 1e-2


class Rule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket, followed by the bias."""

    weights: np.ndarray

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        return _sigmoid(_margin(_extract_features(host, path), self.weights))


def train_url_model(
    labelled_df: DataFrame, max_examples: int = 4_000, ridge: float = 0.05
) -> UrlModel:
    """Train the model on the ``url`` column and the boolean ``blocked`` label.

    Samples at most ``max_examples`` distinct rows, half per class, and applies balanced class
    weights. Rows with a null are dropped. If there are no training rows, the model scores every
    URL 0.5.
    """
    valid_df = labelled_df.select("url", "blocked").dropna()
    blocked_df = sample_by_hash(valid_df.where("blocked"), max_examples // 2)
    allowed_df = sample_by_hash(valid_df.where("NOT blocked"), max_examples // 2)
    parsed_df = blocked_df.union(allowed_df).select("blocked", _extract_host_and_path())
    features = _extract_features(col("host"), col("path")).alias("features")
    label = col("blocked").cast("double")
    with stage(parsed_df.select(label, features), blocked_share=avg(label)) as staged:
        class_frequency = F.abs(1 - label - lit(staged.metrics["blocked_share"]))
        # The sample is bounded, so use one partition to avoid a shuffle in each optimizer step.
        training_df = staged.rows.withColumn(
            "importance", 0.5 / class_frequency
        ).coalesce(1)
        objective = partial(_compute_loss_and_gradient, training_df, ridge)
        return UrlModel(
            minimize(objective, np.zeros(_BIAS_INDEX + 1), _MAX_STEPS, _TOLERANCE)
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` based on ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule wins, with ties broken by rule order. If no rule matches, the URL is
    blocked when its probability exceeds ``threshold``.
    """
    host, path = col("host"), col("path")
    rule_matches = (
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    scored_df = packed(pages, _extract_host_and_path()).withColumns(
        {
            "rule": coalesce(*rule_matches, lit(None).cast("array<string>")),
            "probability": model.block_probability(host, path),
        }
    )
    model_verdict = when(col("probability") > threshold, "block").otherwise("allow")
    return unpack_rows(
        scored_df,
        host=host,
        path=path,
        rule=col("rule")[0],
        verdict=coalesce(col("rule")[1], model_verdict),
        block_probability=col("probability"),
    )


def _extract_host_and_path() -> Column:
    """Parse ``url`` into ``host`` and ``path`` columns using a Spark generator function.

    With a plain projection over a local relation, Spark would evaluate it before constant-folding
    the weights, and so re-parse them for every n-gram.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    return inline(array(struct(host.alias("host"), path.alias("path"))))


def _extract_features(host: Column, path: Column) -> Column:
    """Return three arrays of feature indices: host n-grams, path n-grams and the bias."""
    return array(
        _buckets("host", host), _buckets("path", lower(path)), lit([_BIAS_INDEX])
    )


def _buckets(field: str, text: Column) -> Column:
    padded = concat(lit("^"), text, lit("$"))
    # A lookahead extracts overlapping n-grams in linear time, unlike repeated substring calls.
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in _NGRAM_LENGTHS
    )
    return transform(
        concat(*ngrams), lambda ngram: pmod(F.hash(lit(field), ngram), lit(_N_BUCKETS))
    )


def _feature_value(buckets: Column) -> Column:
    """Return the value that L2-normalizes a field, so a long path doesn't outweigh the host."""
    return 1 / sqrt(greatest(size(buckets), lit(1)))


def _margin(features: Column, weights: np.ndarray) -> Column:
    weights_col = array_literal(weights.tolist(), "double")

    def add_field(margin: Column, buckets: Column) -> Column:
        weight_sum = aggregate(
            buckets, lit(0.0), lambda acc, bucket: acc + weights_col[bucket]
        )
        return margin + weight_sum * _feature_value(buckets)

    return aggregate(features, lit(0.0), add_field)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _compute_loss_and_gradient(
    training_df: DataFrame, ridge: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient in one aggregation, collecting at most one row per bucket."""
    margin = col("margin")
    blocked = col("blocked")
    log_loss = (
        greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - blocked * margin
    )
    gradient_term = (_sigmoid(margin) - blocked) * _feature_value(col("buckets"))
    bucket_totals_df = (
        training_df.withColumn("margin", _margin(col("features"), weights))
        .withColumn("buckets", explode("features"))
        .withColumns({"loss": log_loss, "slope": gradient_term})
        .withColumn("bucket", explode("buckets"))
        .groupBy("bucket")
        .agg(expr("sum(importance * slope)"), expr("sum(importance * loss)"))
    )
    loss = ridge * (weights @ weights) / 2
    gradient = ridge * weights
    for bucket, bucket_gradient, bucket_loss in bucket_totals_df.collect():
        gradient[bucket] += bucket_gradient
        loss += bucket_loss if bucket == _BIAS_INDEX else 0
    return loss, gradient
