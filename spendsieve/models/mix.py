"""Decompose ROAS into channel, campaign type, industry and country effects.

A segment's fitted revenue is its spend times one factor per dimension. Iterative scaling adjusts the factors until
every dimension value's fitted revenue matches its actual revenue.

Industry is the only dimension whose cardinality grows with the data, so the driver holds only the channel, campaign
type and country factors. Each sweep is one scan: given those factors, tasks solve each industry's factor exactly and
sum the fitted revenue per value of the other three dimensions.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from spendsieve.functions.money import money_sum
from spendsieve.operators.lookups import join_lookup
from spendsieve.operators.totals import aggregate_roas
from spendsieve.runtime import (
    create_local_dataframe,
    materialize,
    materialize_with_metrics,
    pickle_by_value,
)
from spendsieve.schema import SEGMENT

TOLERANCE = 0.004
MAX_SWEEPS = 2000

_LOW_CARDINALITY_DIMENSIONS = ("campaign_type", "country", "platform")
_SWEEP_HISTORY_SIZE = 12
_FITTED_REVENUE_SQL = " * ".join(
    ["total_spend", *(f"{dimension}_factor" for dimension in SEGMENT)]
)


def _solve_log_factors(
    sweep: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, tolerance: float
) -> np.ndarray:
    """Solve for log factors with all log residuals within tolerance. ``sweep(x)`` returns the loss and residuals.

    Updating each of the three dimensions by a third of its residual is guaranteed to lower the loss. Anderson
    acceleration extrapolates from recent sweeps instead, and falls back to that damped step when the loss increases.
    """
    x = np.zeros(size)
    iterates = []
    residuals = []
    losses = []
    for _ in range(MAX_SWEEPS):
        loss, residual = sweep(x)
        if np.abs(residual).max(initial=0) <= tolerance:
            return x
        if losses and loss > max(losses[-3:]) + 1e-12:
            iterates = iterates[-1:]
            residuals = residuals[-1:]
            losses = []
            x = iterates[0] + residuals[0] / len(_LOW_CARDINALITY_DIMENSIONS)
            continue
        iterates = [*iterates, x][-_SWEEP_HISTORY_SIZE:]
        residuals = [*residuals, residual][-_SWEEP_HISTORY_SIZE:]
        losses.append(loss)
        steps = np.diff(iterates, axis=0)
        residual_diffs = np.diff(residuals, axis=0)
        weights = np.linalg.lstsq(residual_diffs.T, residual, rcond=1e-6)[0]
        x = x + residual - np.clip(weights @ (steps + residual_diffs), -2, 2)
    raise RuntimeError(f"the factors did not converge in {MAX_SWEEPS} sweeps")


def _fit_industries(
    values: Mapping[str, pa.Array],
    factors: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Solve one partition's industry factors and yield the fitted revenue per dimension value, followed by the loss.

    The partition must be sorted by industry. An industry that spans batches is carried over as running sums, so its
    rows never need to be in memory all at once.
    """
    offsets = np.cumsum([0, *map(len, values.values())])
    totals = np.zeros(len(factors) + 1)
    pending_industry, pending_revenue, pending_weights = (
        None,
        0.0,
        np.zeros(len(factors)),
    )

    def sum_by_value(factor_idx: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(
            factor_idx.ravel(), np.tile(amounts, len(values)), len(factors)
        )

    def solve_and_add_loss(revenue: np.ndarray, weight: np.ndarray) -> np.ndarray:
        weight = np.where(revenue > 0, weight, 1)
        totals[-1] += np.sum(revenue * np.log(weight))
        return revenue / weight

    def flush_pending_industry() -> None:
        totals[:-1] += pending_weights * solve_and_add_loss(
            np.array(pending_revenue), pending_weights.sum() / len(values)
        )

    for batch in batches:
        value_idx = [
            pc.index_in(batch[name], categories).to_numpy()
            for name, categories in values.items()
        ]
        factor_idx, revenue = (
            np.array(value_idx) + offsets[:-1, None],
            batch["revenue"].to_numpy(),
        )
        weights = batch["spend"].to_numpy() * factors[factor_idx].prod(axis=0)
        encoded = batch["industry"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        industries = encoded.dictionary

        is_head = (codes == 0) & (industries[0].as_py() == pending_industry)
        pending_revenue += revenue[is_head].sum()
        pending_weights += sum_by_value(factor_idx[:, is_head], weights[is_head])
        if is_head.all():
            continue
        flush_pending_industry()
        is_tail = codes == codes[-1]
        pending_industry, pending_revenue = (
            industries[-1].as_py(),
            revenue[is_tail].sum(),
        )
        pending_weights = sum_by_value(factor_idx[:, is_tail], weights[is_tail])
        scales = solve_and_add_loss(
            np.bincount(codes, revenue * ~(is_head | is_tail)),
            np.bincount(codes, weights),
        )
        totals[:-1] += sum_by_value(factor_idx, weights * scales[codes])
    flush_pending_industry()
    yield pa.record_batch({"number": np.arange(len(totals)), "total": totals})


def _with_low_cardinality_factors(segments: DataFrame, tolerance: float) -> DataFrame:
    unpivoted = segments.unpivot(
        "total_revenue", list(_LOW_CARDINALITY_DIMENSIONS), "dimension", "value"
    )
    marginals = sorted(
        unpivoted.groupBy("dimension", "value")
        .agg(expr("double(sum(total_revenue))"))
        .collect()
    )
    values = {
        name: pa.array([row.value for row in marginals if row.dimension == name])
        for name in _LOW_CARDINALITY_DIMENSIONS
    }
    revenue = np.array([total for *_, total in marginals])
    amounts = segments.selectExpr(
        *SEGMENT, "double(total_spend) AS spend", "double(total_revenue) AS revenue"
    )

    def to_factors(log_factors: np.ndarray) -> np.ndarray:
        return np.exp(log_factors) * (revenue > 0)

    def sweep(log_factors: np.ndarray) -> tuple[float, np.ndarray]:
        fit = partial(pickle_by_value(_fit_industries), values, to_factors(log_factors))
        sums = (
            amounts.mapInArrow(fit, "number long, total double")
            .groupBy("number")
            .sum("total")
        )
        *fitted, loss = (total for _, total in sorted(sums.collect()))
        residual = np.log(
            np.divide(revenue, fitted, out=np.ones_like(revenue), where=revenue > 0)
        )
        return (loss - revenue @ log_factors) / revenue.sum(), residual

    log_factors = (
        _solve_log_factors(sweep, len(revenue), tolerance)
        if revenue.any()
        else np.zeros(len(revenue))
    )
    for name in _LOW_CARDINALITY_DIMENSIONS:
        rows = [
            (row.value, factor)
            for row, factor in zip(marginals, to_factors(log_factors).tolist())
            if row.dimension == name
        ]
        factors = create_local_dataframe(
            segments.sparkSession, rows, f"{name} string, {name}_factor double"
        )
        segments = join_lookup(segments, factors, [name])
    return segments


def _with_industry_factors(segments: DataFrame) -> DataFrame:
    factor = expr(
        f"coalesce(try_divide(sum(total_revenue), sum({_FITTED_REVENUE_SQL})), 0) AS industry_factor"
    )
    factors = (
        segments.withColumn("industry_factor", lit(1.0)).groupBy("industry").agg(factor)
    )
    return join_lookup(segments, factors, ["industry"])


def _marginal_totals(fitted: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{dimension}', {dimension}, {dimension}_factor" for dimension in SEGMENT
    )
    return (
        fitted.selectExpr(
            "*",
            f"stack({len(SEGMENT)}, {stack_args}) AS (dimension, dimension_value, factor)",
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            money_sum("total_spend").alias("total_spend"),
            money_sum("total_revenue").alias("total_revenue"),
            expr("max(factor) AS factor"),
            expr(f"sum({_FITTED_REVENUE_SQL}) AS fitted_revenue"),
        )
    )


def mix_adjusted_roas(facts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the factor and fitted revenue for each dimension value, using only facts with spend.

    Non-channel factors are normalized to a spend-weighted mean of 1, so a channel's factor is its mix-adjusted ROAS.
    """
    totals = aggregate_roas(facts.filter("ad_spend > 0"), SEGMENT).drop("roas")
    segments = materialize(
        totals.repartition("industry").sortWithinPartitions("industry")
    )
    fitted = _with_industry_factors(_with_low_cardinality_factors(segments, tolerance))

    other_dimensions = [dimension for dimension in SEGMENT if dimension != "platform"]
    spend = {
        dimension: f"if(dimension = '{dimension}', double(total_spend), 0)"
        for dimension in other_dimensions
    }
    marginals, means = materialize_with_metrics(
        _marginal_totals(fitted),
        *(
            expr(f"try_divide(sum({s} * factor), sum({s})) AS {name}")
            for name, s in spend.items()
        ),
    )
    scale = when(
        col("dimension") == "platform",
        float(np.prod([mean or 0.0 for mean in means.values()])),
    )
    for dimension, mean in means.items():
        scale = scale.when(col("dimension") == dimension, 1 / mean if mean else 0.0)
    return marginals.withColumn("factor", col("factor") * scale)
