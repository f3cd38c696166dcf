"""Estimate rates for sparse and unseen segments by partial pooling across similar segments.

The weight of each group's factor is learned from the data with the Buhlmann-Straub credibility estimators: it increases
with between-group variance and decreases with within-group variance.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spendsieve.operators.lookups import Lookup, join_lookup
from spendsieve.schema import SEGMENT, TACTIC_KEYS

Level = tuple[str, ...]

LEVELS = (TACTIC_KEYS, ("country",), ("industry",))

_GROUP_SUMS = {
    "_members": "count(*)",
    "_weight": "sum(credibility)",
    "_excess": "sum(credibility * (own_rate / pooled_rate - 1))",
    "_squares": "sum(credibility * pow(own_rate / pooled_rate - 1, 2))",
}
_LEVEL_STATS = {
    "groups": "count(*)",
    "weight": "sum(_weight)",
    "between": "sum(_excess * _excess / _weight)",
    "scatter": "try_divide(sum(_squares - _excess * _excess / _weight), sum(_members - 1))",
}


def _prior_weight(stats: Mapping[str, float]) -> float | None:
    """Return the prior weight in pseudo-segments per group, or None if groups differ no more than by chance."""
    if stats["scatter"] is None:
        return None
    between_variance = (stats["between"] - stats["groups"] * stats["scatter"]) / stats[
        "weight"
    ]
    return (
        max(stats["scatter"] / between_variance, 1.0)
        if between_variance > 1e-12
        else None
    )


def _apply_level_factor(rows: DataFrame, fitted: tuple[Lookup, float]) -> DataFrame:
    groups, prior_weight = fitted
    rate = F.expr(
        f"pooled_rate * (1 + coalesce(_excess / (_weight + {prior_weight!r}D), 0))"
    )
    return groups.join(rows, "left").withColumn("pooled_rate", rate).drop(*_GROUP_SUMS)


@dataclass(frozen=True)
class PooledRates:
    """Multiplicative rate model: the overall rate times one factor per level, such as tactic, country and industry."""

    segments: DataFrame
    overall: float
    factors: Sequence[tuple[Lookup, float]]

    @classmethod
    def fit(
        cls, segments: DataFrame, levels: Sequence[Level] = LEVELS
    ) -> "PooledRates":
        """Fit the levels sequentially, each on the residuals of the previous ones. Levels without signal are skipped.

        ``segments`` must be materialized and have ``own_rate`` and a ``credibility`` in (0, 1]. Weighting by
        credibility rather than size keeps one very large segment from dominating its industry's estimate.
        """
        mean_sql = (
            "coalesce(try_divide(sum(credibility * own_rate), sum(credibility)), 0D)"
        )
        ((overall_rate,),) = segments.selectExpr(mean_sql).collect()
        scored = segments.withColumn("pooled_rate", lit(overall_rate))
        factors = []
        for level in levels if overall_rate else ():
            sums = scored.groupBy(*level).agg(
                *(F.expr(f"{expr} AS {name}") for name, expr in _GROUP_SUMS.items())
            )
            groups = Lookup(
                sums,
                level,
                *(F.expr(expr).alias(name) for name, expr in _LEVEL_STATS.items()),
            )
            if prior_weight := _prior_weight(groups.measured):
                factors.append((groups, prior_weight))
                scored = _apply_level_factor(scored, factors[-1])
        return cls(
            segments.select(*SEGMENT, "own_rate", "credibility"), overall_rate, factors
        )

    def with_pooled_rate(self, rows: DataFrame) -> DataFrame:
        """Add ``pooled_rate``, the rate estimated from similar segments. Unseen values get a factor of 1."""
        return reduce(
            _apply_level_factor,
            self.factors,
            rows.withColumn("pooled_rate", lit(self.overall)),
        )

    def with_rate(self, rows: DataFrame) -> DataFrame:
        """Add ``rate``, the credibility-weighted average of the segment's observed rate and its pooled rate."""
        scored = self.with_pooled_rate(
            join_lookup(rows, self.segments, SEGMENT, "left")
        )
        rate_sql = "pooled_rate + coalesce(credibility * (own_rate - pooled_rate), 0)"
        return scored.selectExpr(*rows.columns, f"{rate_sql} AS rate")
