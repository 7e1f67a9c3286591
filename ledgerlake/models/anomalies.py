"""Unsupervised anomaly scoring for transactions.

The smaller a feature's empirical tail probability, the more it adds to a row's score (based on
ECOD; Li et al., 2022). Only the tail that indicates financial risk counts. Otherwise data entry
errors, such as tiny or negative amounts, would dominate the scores; those are left to the audits.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    nullifzero,
    pmod,
    when,
    width_bucket,
    zeroifnull,
)

from ledgerlake.functions.amounts import is_positive
from ledgerlake.functions.wall_clock import STEPS_PER_DAY
from ledgerlake.schema import TRANSACTION_TYPES

_N_BINS = 160
_BINS_PER_DOUBLING = 2


class BinnedFeature(NamedTuple):
    """A feature discretized into histogram bins.

    Attributes:
        bin: Bin index below ``_N_BINS``, or null if the value is missing.
        is_ordered: Whether higher bins are more extreme. If false, rarer bins are.
    """

    bin: Column
    is_ordered: bool = True


def build_features() -> dict[str, BinnedFeature]:
    """Build the model's features, keyed by the name used to explain a score."""
    amount = when(is_positive("amount"), col("amount"))

    def compute_ratio(balance_col: str) -> Column:
        return when(is_positive(balance_col), amount / greatest(amount, balance_col))

    type_index = array_position(lit(list(TRANSACTION_TYPES)), col("type"))
    return {
        "large_amount": BinnedFeature(_log_scale_bin(amount)),
        "drains_origin": BinnedFeature(
            _log_scale_bin(compute_ratio("origin_old_balance"))
        ),
        "swells_destination": BinnedFeature(
            _log_scale_bin(compute_ratio("destination_new_balance"))
        ),
        "quiet_hour": BinnedFeature(pmod("step", STEPS_PER_DAY), is_ordered=False),
        "rare_type": BinnedFeature(
            nullifzero(type_index).cast("int"), is_ordered=False
        ),
    }


def _log_scale_bin(value: Column) -> Column:
    """Bin a positive value on a log scale, with 1 mapped to the middle bin."""
    unclamped_bin = floor(log2(value) * _BINS_PER_DOUBLING) + _N_BINS // 2
    return width_bucket(unclamped_bin, lit(1), lit(_N_BINS - 1), _N_BINS - 2).cast(
        "int"
    )


@dataclass(frozen=True)
class AnomalyModel:
    """Scores typed transactions, batch or streaming, against the training distribution.

    Attributes:
        surprises: Surprisal (negative log tail probability) for each feature and bin.
    """

    surprises: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit the model by computing all feature histograms in a single pass."""
        features = build_features()
        bins_df = df.select(
            *(feature.bin.alias(name) for name, feature in features.items())
        )
        counts_df = (
            bins_df.unpivot([], list(features), "trait", "bin")
            .groupBy("trait", "bin")
            .count()
        )
        histograms = {name: [0] * _N_BINS for name in features}
        for name, bin_index, n_rows in counts_df.dropna().collect():
            histograms[name][bin_index] = n_rows
        return cls(
            {
                name: _compute_surprisals(histograms[name], features[name])
                for name in features
            }
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``oddest_trait``, the top contributing feature (null for a 0 score)."""
        contributions = [
            zeroifnull(get(_array_literal(self.surprises[name]), feature.bin))
            for name, feature in build_features().items()
        ]
        max_contribution = array_max("_parts")
        top_feature = lit(list(self.surprises))[
            array_position("_parts", max_contribution) - 1
        ]
        return df.withColumn("_parts", array(*contributions)).select(
            *df.columns,
            sum(col("_parts")[i] for i in range(len(contributions))).alias("score"),
            when(max_contribution > 0, top_feature).alias("oddest_trait"),
        )


def _compute_surprisals(counts: Sequence[int], feature: BinnedFeature) -> list[float]:
    """Compute each bin's surprisal, with add-one smoothing to keep it finite for empty bins."""
    if feature.is_ordered:
        tail_counts = [sum(counts[bin_index:]) for bin_index in range(len(counts))]
    else:
        tail_counts = [
            sum(other for other in counts if other <= count) for count in counts
        ]
    return [math.log((sum(counts) + 1) / (n_rows + 1)) for n_rows in tail_counts]


def _array_literal(values: Sequence[float]) -> Column:
    return expr(f"array({', '.join(f'{value}D' for value in values)})")
