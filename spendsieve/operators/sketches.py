"""Approximate metrics from sketches and samples, for when exact computation is too expensive."""

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_percentile,
    broadcast,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from spendsieve.functions.money import money_sum, ratio
from spendsieve.functions.periods import calendar_day_window, month_start
from spendsieve.operators.lookups import Lookup, attach_group_metrics
from spendsieve.operators.ranking import top_n_per_group
from spendsieve.operators.totals import (
    ROAS_COLUMNS,
    aggregate_roas,
    aggregate_segment_roas,
)
from spendsieve.operators.waste import in_cut
from spendsieve.runtime import materialize_with_metrics
from spendsieve.schema import (
    CHANNEL_DAY_KEYS,
    MONEY_TYPE,
    MONEY_PERCENTILE_TYPE,
    RATE_PERCENTILE_TYPE,
    REPORT_FIELDS,
    SEGMENT,
)

# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Distinct counts use 2^13 registers, for a standard error of about 1.2%.
DISTINCT_COUNT_BITS = 13


def _estimated_thresholds() -> list[Column]:
    roas_percentiles = f"approx_percentile(roas, array(0.5, 0.25), {QUANTILE_ACCURACY})"
    return [
        expr(
            f"CAST(approx_percentile(total_spend, 0.5, {QUANTILE_ACCURACY}) AS {MONEY_PERCENTILE_TYPE}) AS median_spend"
        ),
        expr(f"CAST({roas_percentiles}[0] AS {RATE_PERCENTILE_TYPE}) AS median_roas"),
        expr(f"CAST({roas_percentiles}[1] AS {RATE_PERCENTILE_TYPE}) AS p25_roas"),
    ]


def estimated_thresholds(facts: DataFrame) -> DataFrame:
    """Estimate the cut thresholds per channel and overall (null platform) in a single pass with mergeable sketches."""
    return (
        aggregate_roas(facts, SEGMENT)
        .rollup("platform")
        .agg(expr("count(*) AS segments"), *_estimated_thresholds())
    )


def estimated_strict_cut(facts: DataFrame) -> DataFrame:
    """Apply the strict cut with approximate thresholds. Only segments very near a threshold can be misclassified."""
    segments = aggregate_segment_roas(facts)
    segments_with_thresholds = attach_group_metrics(
        segments, segments.agg(*_estimated_thresholds())
    )
    return segments_with_thresholds.filter(in_cut()).select(
        *SEGMENT, *ROAS_COLUMNS, "median_spend", "p25_roas"
    )


def active_segments(facts: DataFrame) -> DataFrame:
    """Estimate distinct active segments per channel and active day, over the trailing seven days and to date.

    Each day is reduced to one HyperLogLog sketch on the map side, so the windows merge sketches, not segment rows.
    """
    daily = facts.groupBy(*CHANNEL_DAY_KEYS).agg(
        hll_sketch_agg(xxhash64(*SEGMENT), DISTINCT_COUNT_BITS).alias("sketch")
    )
    window_starts = {"active_7d": -6, "active_to_date": Window.unboundedPreceding}
    return daily.select(
        *CHANNEL_DAY_KEYS,
        *(
            hll_sketch_estimate(
                hll_union_agg("sketch").over(calendar_day_window(("platform",), start))
            ).alias(name)
            for name, start in window_starts.items()
        ),
    )


def roas_quantiles(
    facts: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate quantiles of row-level ROAS per channel and month, over facts with positive spend."""
    quantiles = approx_percentile(
        ratio("revenue", "ad_spend"), [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    return (
        facts.filter("ad_spend > 0")
        .groupBy("platform", month_start().alias("month_start"))
        .agg(expr("count(*) AS row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{p:02d}_roas": col("quantiles")[i].cast(RATE_PERCENTILE_TYPE)
                for i, p in enumerate(percents)
            }
        )
        .drop("quantiles")
    )


def top_spenders(facts: DataFrame, least_share: float = 0.002) -> DataFrame:
    """Find heavy hitters, the segments with at least ``least_share`` of total spend, without shuffling the long tail.

    The first scan sums spend into a fixed number of hash buckets. Spend is non-negative, so a heavy hitter's bucket
    also meets the threshold, and at most ``1 / least_share`` buckets do. A second scan aggregates only their segments.
    """
    bucket = pmod(xxhash64(*SEGMENT), lit(round(64 / least_share)))
    buckets, metrics = materialize_with_metrics(
        facts.groupBy(bucket.alias("bucket")).agg(
            money_sum("ad_spend").alias("estimated_spend")
        ),
        expr("coalesce(sum(estimated_spend), 0) AS spend"),
    )
    is_heavy_hitter = f"estimated_spend > 0 AND estimated_spend >= {least_share}BD * {metrics['spend']}BD"
    return (
        facts.withColumn("bucket", bucket)
        .join(broadcast(buckets.filter(is_heavy_hitter)), "bucket", "left_semi")
        .groupBy(*SEGMENT)
        .agg(money_sum("ad_spend").alias("estimated_spend"))
        .filter(is_heavy_hitter)
        .withColumn("portfolio_spend", lit(metrics["spend"]).cast(MONEY_TYPE))
    )


def channel_sample(
    facts: DataFrame, size: int = 1000, seed: int = 0, slack: float = 8.0
) -> DataFrame:
    """Draw a uniform sample of up to ``size`` facts per channel, weighted to represent the whole channel.

    Each id is hashed to a deterministic sampling key and the lowest keys are selected, so row order has no effect.
    Only likely candidates are shuffled, oversampled by ``slack`` standard deviations. If that yields too few rows,
    sampling falls back to the full input.
    """
    channel_counts = Lookup(
        facts.groupBy("platform").agg(expr("count(*) AS population")), ["platform"]
    )
    ((expected_count,),) = channel_counts.table.selectExpr(
        f"coalesce(sum(least(population, {size})), 0)"
    ).collect()
    hashed_facts = channel_counts.join(facts).selectExpr(
        "id",
        *REPORT_FIELDS,
        "population",
        f"xxhash64(id, {seed}) / pow(2, 64) + 0.5 AS ticket",
    )
    candidates = hashed_facts.filter(
        f"ticket * population <= {size + slack * sqrt(size)}"
    )
    sample, metrics = materialize_with_metrics(
        top_n_per_group(candidates, ["ticket", "id"], ["platform"], size),
        expr("count(*) AS count"),
    )
    if metrics["count"] < expected_count:
        sample = top_n_per_group(hashed_facts, ["ticket", "id"], ["platform"], size)
    return sample.selectExpr(
        "id", *REPORT_FIELDS, f"population / least(population, {size}) AS sample_weight"
    )
