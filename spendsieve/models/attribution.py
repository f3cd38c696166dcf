"""Media-mix attribution: estimate each channel's incremental revenue per market, as opposed to its reported revenue.

A market's weekly revenue is modelled as a seasonal index times the sum of a baseline and one response per channel. A
response is the channel's spend after geometric adstock (carry-over) and power saturation with an exponent up to 1. Each
source's revenue share is fitted by expectation-maximization, which keeps shares non-negative and summing to 1. Reported
shares are the prior, so a market deviates from them only as far as its data supports. The decay and exponent are
selected per market by a maximum-likelihood search over a small grid.

The fits are then pooled across markets to estimate each channel's average response shape and its lift, the ratio of
incremental to reported revenue. Each market's result is a weighted average of its own fit, with weight
``evidence_weight``, and the pooled channel estimate.

This is an observational estimate: spend that merely follows demand will be credited with that demand.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    expr,
    lit,
    xxhash64,
)

from spendsieve.functions.money import money_sum
from spendsieve.operators.lookups import join_lookup
from spendsieve.operators.totals import weekly_totals
from spendsieve.runtime import (
    materialize_with_metrics,
    pickle_by_value,
    shuffle_partitions,
)
from spendsieve.schema import MARKET_KEYS, MONEY_TYPE

# Search grid of (weekly adstock decay, saturation exponent) pairs.
RESPONSE_SHAPES = tuple(product((0.0, 0.3, 0.6), (0.75, 0.5, 1.0)))

# Prior weight of the reported shares, equivalent to an uncertainty of about ten percentage points.
PRIOR_STRENGTH = 25.0

# Parameters estimated per market in addition to one share per channel: baseline, carry-over and saturation.
NUM_SHARED_PARAMS = 3

# Noise floor, so that even a perfect fit gets zero weight when it has no residual degrees of freedom.
MIN_NOISE = 1e-6

FIT_ITERATIONS = 80
SEASON_WEEKS = 5
MARKETS_PER_BATCH = 512

_FITTED_SCHEMA = (
    f"industry string, country string, platform string, total_spend {MONEY_TYPE}, reported_revenue {MONEY_TYPE}, "
    "market_revenue double, market_weeks int, evidence_weight double, reported_share double, own_share double, "
    "own_baseline double, own_carry_over double, own_saturation double"
)


def _seasonal_index(
    weeks: np.ndarray, spend: np.ndarray, revenue: np.ndarray
) -> np.ndarray:
    """Return the portfolio's ROAS in a window centred on each week, relative to its overall ROAS."""
    start, end = (
        np.searchsorted(weeks, weeks + sign * SEASON_WEEKS / 2) for sign in (-1, 1)
    )
    spent, earned = (
        sums[end] - sums[start]
        for sums in (np.cumsum([0, *amounts]) for amounts in (spend, revenue))
    )
    index = np.divide(
        earned * spend.sum(),
        spent * revenue.sum(),
        out=np.ones(len(weeks)),
        where=spent * earned > 0,
    )
    return np.clip(index, 0.25, 4)


def _apply_adstock(spend: np.ndarray, weeks: np.ndarray, decay: float) -> np.ndarray:
    adstock = spend.copy()
    for week, gap in enumerate(np.diff(weeks), 1):
        adstock[..., week] += adstock[..., week - 1] * decay**gap
    return adstock


def _normalize(amounts: np.ndarray) -> np.ndarray:
    totals = amounts.sum(axis=-1, keepdims=True)
    return np.divide(amounts, totals, out=np.zeros_like(amounts), where=totals > 0)


def _fit_shares(
    profiles: np.ndarray,
    revenue: np.ndarray,
    prior: np.ndarray,
    residual_dof: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fitted revenue share per source, the evidence weight and the log-likelihood for each market.

    Axes are market, source and week. The weight of the data relative to the prior increases with the residual degrees
    of freedom (weeks minus parameters) and decreases with the residual noise.
    """
    shares = 0.8 * prior + 0.2 * _normalize(profiles.sum(axis=-1))
    for _ in range(FIT_ITERATIONS):
        expected = np.maximum((shares[:, None, :] @ profiles)[:, 0], 1e-100)
        actual_to_expected = revenue / expected
        noise = np.maximum((revenue * actual_to_expected).sum(axis=-1) - 1, MIN_NOISE)
        weight = (residual_dof / (residual_dof + PRIOR_STRENGTH * noise))[:, None]
        shares = (
            weight * shares * (profiles @ actual_to_expected[..., None])[..., 0]
            + (1 - weight) * prior
        )
    return shares, weight[:, 0], (revenue * np.log(expected)).sum(axis=-1)


def _weekly_response_profile(
    spend: np.ndarray, weeks: np.ndarray, demand: np.ndarray, decay: float, power: float
) -> np.ndarray:
    """Return each source's normalized weekly revenue distribution for one response shape."""
    response = _apply_adstock(spend, weeks, decay) ** power
    response[:, 0] = 1
    return _normalize(response * demand[:, None, :])


def _fit_markets(
    weeks: np.ndarray, season: np.ndarray, channels: pd.DataFrame
) -> pd.DataFrame:
    """Fit a batch of markets at once. In each market, source 0 is the baseline and the other sources are channels."""
    markets = channels.groupby(list(MARKET_KEYS))
    market_idx = markets.ngroup().to_numpy()
    source_idx = markets.cumcount().to_numpy() + 1
    points = {
        name: np.concatenate(channels[name].to_numpy())
        for name in ("weeks", "spend", "revenue")
    }
    lengths = channels["weeks"].map(len)
    indices = (
        market_idx.repeat(lengths),
        source_idx.repeat(lengths),
        np.searchsorted(weeks, points["weeks"]),
    )
    spend, revenue, has_rows = np.zeros(
        (3, market_idx.max() + 1, source_idx.max() + 1, len(weeks))
    )
    spend[indices], revenue[indices], has_rows[indices] = (
        points["spend"],
        points["revenue"],
        1,
    )

    # Assign revenue reported by channels without spend to the baseline.
    is_active = has_rows.any(axis=1)
    reported = revenue.sum(axis=2)
    is_paid = spend.any(axis=2)
    prior = _normalize(
        np.column_stack(
            [(reported * ~is_paid).sum(axis=1), (reported * is_paid)[:, 1:]]
        )
    )
    residual_dof = np.maximum(
        is_active.sum(axis=1) - is_paid.sum(axis=1) - NUM_SHARED_PARAMS, 0
    ) * reported.any(axis=1)

    in_range = (
        np.maximum.accumulate(is_active, axis=1)
        & np.maximum.accumulate(is_active[:, ::-1], axis=1)[:, ::-1]
    )
    profile_args = (spend, weeks, season * in_range)
    fit_args = (_normalize(revenue.sum(axis=1)), prior, residual_dof)
    fits = (
        _fit_shares(_weekly_response_profile(*profile_args, *shape), *fit_args)
        for shape in RESPONSE_SHAPES
    )
    shares, weights, log_likelihoods = map(np.array, zip(*fits))
    shape_idx = np.round(log_likelihoods, 9).argmax(axis=0)[market_idx]
    carry_over, saturation = np.array(RESPONSE_SHAPES)[shape_idx].T
    return channels[
        [*MARKET_KEYS, "platform", "total_spend", "reported_revenue"]
    ].assign(
        market_revenue=reported.sum(axis=1)[market_idx],
        market_weeks=is_active.sum(axis=1)[market_idx],
        evidence_weight=weights[shape_idx, market_idx],
        reported_share=prior[market_idx, source_idx],
        own_share=shares[shape_idx, market_idx, source_idx],
        own_baseline=shares[shape_idx, market_idx, 0],
        own_carry_over=carry_over,
        own_saturation=saturation,
    )


def _pool_market_estimates(markets: DataFrame) -> DataFrame:
    """Shrink each market's fit toward the pooled channel estimates, using one formula regardless of sample size."""
    shape_params = ("carry_over", "saturation")
    weight = "if(total_spend > 0, evidence_weight, 0)"
    means = [
        expr(f"try_divide(sum({weight} * own_{name}), sum({weight})) AS usual_{name}")
        for name in shape_params
    ]
    fitted, global_means = materialize_with_metrics(markets, *means)
    # A share is a data term plus a prior term. One pseudo-market with a lift of 1 smooths the lift of rare channels.
    data_term = "own_share - (1 - evidence_weight) * reported_share"
    lift = expr(
        f"(sum({data_term}) + 1) / (sum(evidence_weight * reported_share) + 1) AS lift"
    )
    joined = join_lookup(
        fitted, fitted.groupBy("platform").agg(lift, *means), ["platform"]
    )

    def shrink_to_mean(name: str) -> Column:
        pooled_mean = coalesce(f"usual_{name}", lit(global_means[f"usual_{name}"]))
        return pooled_mean + col("evidence_weight") * (col(f"own_{name}") - pooled_mean)

    return (
        joined.withColumns({name: shrink_to_mean(name) for name in shape_params})
        .withColumn(
            "claim",
            expr(
                f"greatest({data_term} + (1 - evidence_weight) * reported_share * lift, 0)"
            ),
        )
        .withColumn(
            "claimed", expr(f"sum(claim) OVER (PARTITION BY {', '.join(MARKET_KEYS)})")
        )
        .withColumn("baseline", expr("greatest(own_baseline, 1 - claimed)"))
        .selectExpr(
            *(*MARKET_KEYS, "platform", "total_spend", "reported_revenue"),
            "market_revenue * claim / (claimed + baseline) AS attributed_revenue",
            "market_revenue * baseline / (claimed + baseline) AS market_baseline",
            *("market_weeks", "evidence_weight", *shape_params),
        )
    )


def media_mix(facts: DataFrame) -> DataFrame:
    """Return one row per market and channel with its attributed revenue and its average and marginal ROAS.

    A market's attributed revenues and its ``market_baseline`` sum to its revenue. The facts are aggregated to one
    weekly series per market and channel, and markets with the same channel count are hashed into bounded-size batches.
    Carry-over and saturation are null only if no market has enough history to estimate them.
    """
    weekly = weekly_totals(facts, [*MARKET_KEYS, "platform"]).selectExpr(
        "*",
        "unix_date(week_start) / 7 AS week",
        "double(weekly_spend) AS spend",
        "double(weekly_revenue) AS revenue",
    )
    series, metrics = materialize_with_metrics(
        weekly.groupBy(*MARKET_KEYS, "platform").agg(
            money_sum("weekly_spend").alias("total_spend"),
            money_sum("weekly_revenue").alias("reported_revenue"),
            expr("collect_list(struct(week, spend, revenue)) AS points"),
        ),
        approx_count_distinct(xxhash64(*MARKET_KEYS)).alias("markets"),
    )
    portfolio = sorted(
        series.selectExpr("inline(points)")
        .groupBy("week")
        .sum("spend", "revenue")
        .collect()
    )
    weeks, spend, revenue = np.array(portfolio, dtype=float).reshape(-1, 3).T
    season = _seasonal_index(weeks, spend, revenue)
    fit = pickle_by_value(_fit_markets)

    num_batches = metrics["markets"] // MARKETS_PER_BATCH + 1
    batches = series.selectExpr(
        "* EXCEPT (points)",
        "points.week AS weeks",
        "points.spend",
        "points.revenue",
        f"count(*) OVER (PARTITION BY {', '.join(MARKET_KEYS)}) AS width",
        f"pmod(xxhash64({', '.join(MARKET_KEYS)}), {num_batches}) AS batch",
    )
    # Fitting is CPU-heavy relative to the data size, so adaptive query execution must not coalesce these partitions.
    num_partitions = min(num_batches, shuffle_partitions(facts.sparkSession))
    grouped = batches.repartition(num_partitions, "width", "batch").groupBy(
        "width", "batch"
    )
    fitted = grouped.applyInPandas(
        lambda channels: fit(weeks, season, channels), _FITTED_SCHEMA
    )
    return _pool_market_estimates(fitted).selectExpr(
        "*",
        "try_divide(attributed_revenue, total_spend) AS attributed_roas",
        "try_divide(attributed_revenue, total_spend) * saturation AS marginal_roas",
    )
