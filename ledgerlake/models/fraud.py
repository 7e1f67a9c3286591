"""Logistic regression fraud scoring based on the fields of a single transaction.

Every feature has at most a few dozen distinct values, so one aggregation reduces any input to a
bounded table of weighted examples. The training iterations then run over that table.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp

from ledgerlake import files
from ledgerlake.functions.wall_clock import STEPS_PER_DAY


def _quantize_sql(expr: str, step: float, highest: float) -> str:
    """Build SQL to clamp to ``[0, highest]`` and round to ``step``. Null and NaN yield null."""
    clamped = f"greatest(least({expr}, {highest}D), 0D)"
    return f"IF({expr} <= double('inf'), rint({clamped} / {step}D) * {step}D, NULL)"


_LOG_AMOUNT = _quantize_sql("log1p(amount)", step=0.25, highest=16)
_AMOUNT_TO_BALANCE_RATIO = _quantize_sql(
    "try_divide(amount, origin_old_balance)", step=0.1, highest=1
)
_IS_OUTFLOW = "type IN ('TRANSFER', 'CASH_OUT')"

# Fraud tends to be a large transfer or cash-out, at night, that empties the account.
FEATURES = {
    "is_transfer": "type = 'TRANSFER'",
    "is_cash_out": "type = 'CASH_OUT'",
    "is_everyday": "type IN ('PAYMENT', 'DEBIT', 'CASH_IN')",
    "size_moved_out": f"IF({_IS_OUTFLOW}, {_LOG_AMOUNT}, 0)",
    "share_moved_out": f"IF({_IS_OUTFLOW}, {_AMOUNT_TO_BALANCE_RATIO}, 0)",
    "at_night": f"pmod(step - 1L, {STEPS_PER_DAY}) < 6",
    "in_whole_tens": "amount % 10 = 0",
    "sends_exact_balance": "abs(amount - origin_old_balance) < 0.01",
    "leaves_nothing": "origin_new_balance = 0",
    "origin_balance": _quantize_sql("log1p(origin_old_balance)", step=1, highest=16),
}


def _feature_sql(name: str) -> str:
    """Build SQL that casts the feature to double and replaces null with 0."""
    return f"coalesce(double({FEATURES[name]}), 0D)"


@dataclass(frozen=True)
class FraudModel:
    """Scores typed transactions, batch or streaming, without reading their labels.

    Attributes:
        weights: Log-odds coefficient for each of the ``FEATURES``.
    """

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def train(cls, df: DataFrame) -> Self:
        """Train the model on the labelled rows."""
        training_df = df.where("fraud IS NOT NULL").selectExpr(
            *(f"{_feature_sql(name)} AS {name}" for name in FEATURES),
            "double(fraud) AS label",
        )
        # One all-zero example per class acts as a prior, in case the input is empty or single-class.
        labels_df = df.sparkSession.range(2, numPartitions=1)
        prior_df = labels_df.selectExpr(*["0D"] * len(FEATURES), "id")
        weighted_df = training_df.union(prior_df).groupBy(training_df.columns).count()
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
        )
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector(array(*FEATURES)))
        )
        weights = model.coefficients.toArray().tolist()
        return cls(model.intercept, dict(zip(FEATURES, weights, strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        return cls(**json.loads(files.read_text(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON. Never overwrites a model, as streaming queries may be using it."""
        if not files.write_text_atomically(spark, path, json.dumps(asdict(self))):
            raise FileExistsError(f"there is already a model at {path}")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of fraud."""
        terms = (
            f"{weight}D * {_feature_sql(name)}" for name, weight in self.weights.items()
        )
        log_odds = F.expr(" + ".join(terms)) + self.intercept
        return df.withColumn("score", 1 / (1 + exp(-log_odds)))


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Compute the ROC AUC, counting ties as half. Return None unless both classes are present.

    Only distinct scores are sorted, and feature quantization bounds their cardinality.
    """
    counts_df = scored_df.groupBy("score").agg(
        F.expr("double(count_if(fraud)) AS n_fraud"),
        F.expr("count_if(NOT fraud) AS n_honest"),
    )
    negatives_below = (
        F.sum("n_honest").over(Window.orderBy("score")) - col("n_honest") / 2
    )
    auc_sql = "try_divide(sum(n_fraud * beaten), sum(n_fraud) * sum(n_honest))"
    return (
        counts_df.withColumn("beaten", negatives_below).selectExpr(auc_sql).first()[0]
    )
