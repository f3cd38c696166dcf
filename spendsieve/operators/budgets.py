"""Budget reallocation and optimization across segments."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from spendsieve.functions.money import money_sum_or_zero, ratio
from spendsieve.operators.ranking import with_running_totals
from spendsieve.operators.reports import worst_segment_first
from spendsieve.operators.totals import (
    ROAS_COLUMNS,
    aggregate_roas,
    aggregate_segment_roas,
)
from spendsieve.operators.waste import with_flag
from spendsieve.schema import MARKET_KEYS, MONEY_TYPE, SEGMENT


def efficiency_curve(facts: DataFrame) -> DataFrame:
    """Rank segments with spend by ascending ROAS, with cumulative spend, revenue and remaining ROAS at each cutoff."""
    cumulative_columns = {
        "cumulative_spend": "total_spend",
        "cumulative_revenue": "total_revenue",
    }
    curve = with_running_totals(
        aggregate_roas(facts, SEGMENT).filter("total_spend > 0"),
        worst_segment_first(),
        cumulative_columns,
    )
    return curve.select(
        *SEGMENT,
        *ROAS_COLUMNS,
        "position",
        *(col(name).cast(MONEY_TYPE) for name in cumulative_columns),
        ratio("cumulative_revenue_left", "cumulative_spend_left").alias(
            "remaining_roas"
        ),
    )


def reallocation_targets(facts: DataFrame) -> DataFrame:
    """Return a reallocation target and the projected revenue gain for each segment flagged by the strict cut.

    The target is the highest-ROAS unflagged segment in the same market with at least the median spend.
    """
    high_spend_segments = with_flag(aggregate_segment_roas(facts)).filter(
        "total_spend >= median_spend AND roas IS NOT NULL"
    )
    targets = (
        high_spend_segments.filter("NOT is_flagged")
        .groupBy(*MARKET_KEYS)
        .agg(expr("min(struct(-roas, platform, campaign_type, roas)) AS target"))
    )
    return (
        high_spend_segments.filter("is_flagged")
        .join(targets, list(MARKET_KEYS), "left")
        .selectExpr(
            *SEGMENT,
            *ROAS_COLUMNS,
            *(
                f"target.{name} AS target_{name}"
                for name in ("platform", "campaign_type", "roas")
            ),
            "CAST(total_spend * (target.roas - roas) AS decimal(30,2)) AS revenue_gain",
        )
    )


def _solve_allocation_factor(
    recipients: DataFrame, freed_budget: Fraction, revenue: Fraction
) -> float:
    """Solve ``sum(min(spend, k * revenue)) = freed_budget`` for ``k``; return infinity if all recipients are capped.

    The sum is concave and piecewise linear in ``k``, so Newton's method converges to the exact solution in a few
    iterations. Each iteration runs one aggregation and does not shuffle the segments.
    """
    factor = float(freed_budget / revenue)
    previous_capped_count = 0
    while True:
        capped = recipients.filter(f"total_spend <= {factor!r}D * total_revenue")
        ((capped_count, capped_spend, capped_revenue),) = capped.selectExpr(
            "count(*)", "sum(total_spend)", "sum(total_revenue)"
        ).collect()
        if capped_count <= previous_capped_count:
            return factor
        if capped_revenue == revenue:
            return float("inf")
        factor = float(
            (freed_budget - Fraction(capped_spend))
            / (revenue - Fraction(capped_revenue))
        )
        previous_capped_count = capped_count


def capped_reallocation(facts: DataFrame) -> DataFrame:
    """Reallocate the strict cut's spend to segments with at least the median ROAS, in proportion to their revenue.

    Each segment is capped at twice its current spend; any excess is redistributed to the other recipients.
    """
    recipient_condition = "total_revenue > 0 AND roas >= median_roas"
    segments = with_flag(aggregate_segment_roas(facts))
    ((freed_budget, revenue),) = segments.agg(
        money_sum_or_zero("total_spend", "is_flagged"),
        money_sum_or_zero("total_revenue", recipient_condition),
    ).collect()
    recipients = segments.filter(recipient_condition).select(*SEGMENT, *ROAS_COLUMNS)
    factor = (
        _solve_allocation_factor(recipients, Fraction(freed_budget), Fraction(revenue))
        if freed_budget and revenue
        else 0.0
    )
    extra_spend = least(
        col("total_spend").cast("double"), col("total_revenue") * factor
    )
    return recipients.withColumn("extra_spend", extra_spend).selectExpr(
        "*", "total_spend + extra_spend AS new_spend"
    )


def market_budgets(facts: DataFrame, floor: float = 0.5, cap: float = 2.0) -> DataFrame:
    """Allocate each market's budget to maximize revenue, assuming revenue scales with the square root of spend.

    Each segment stays between ``floor`` and ``cap`` times its spend. At the optimum the unconstrained segments have
    equal marginal returns, so ``new_spend = level * revenue^2 / spend`` with one level per market. Total market spend
    increases piecewise linearly with the level, with a breakpoint wherever a segment leaves its floor or reaches its
    cap. One sorted pass over the breakpoints finds the interval that meets the budget, and the remaining budget is
    then split proportionally. A market has at most one segment per channel and campaign type.
    """
    if not 0 <= floor < 1 < cap:
        raise ValueError("the bounds must satisfy 0 <= floor < 1 < cap")
    market_partition = f"PARTITION BY {', '.join(MARKET_KEYS)}"
    # Sum in descending level order so that a capped segment's very large weight (``pull``) does not cause
    # floating-point precision loss for the small weights.
    descending_window = f"OVER ({market_partition} ORDER BY level DESC)"
    return (
        aggregate_roas(facts, SEGMENT)
        .filter("total_spend > 0 AND total_revenue > 0")
        .selectExpr(
            "*",
            "double(total_spend) AS spend",
            "pow(total_revenue, 2) / total_spend AS pull",
        )
        .selectExpr("*", f"{floor}D * spend AS lowest", f"{cap}D * spend AS highest")
        .selectExpr(
            "*", f"double(sum(total_spend) OVER ({market_partition})) AS budget"
        )
        .selectExpr(
            "*",
            "stack(2, lowest / pull, pull, -lowest, highest / pull, -pull, highest) AS (level, slope, step)",
        )
        .selectExpr(
            "*",
            f"{cap}D * budget - sum(step) {descending_window} - level * sum(slope) {descending_window} AS outlay",
        )
        .selectExpr(
            "*",
            f"max(if(outlay <= budget, level, NULL)) OVER ({market_partition}) AS last_bend",
        )
        .filter("slope > 0")
        .selectExpr(
            "*",
            "CASE WHEN highest / pull <= last_bend THEN highest WHEN level > last_bend THEN lowest END AS bound",
        )
        .selectExpr(
            "*",
            f"budget - sum(coalesce(bound, 0)) OVER ({market_partition}) AS free_budget",
            f"pull / sum(if(bound IS NULL, pull, NULL)) OVER ({market_partition}) AS free_share",
        )
        .selectExpr(
            "*",
            "coalesce(bound, least(greatest(free_budget * free_share, lowest), highest)) AS new_spend",
        )
        .selectExpr(
            *SEGMENT,
            "total_spend",
            "total_revenue",
            "new_spend",
            "total_revenue * sqrt(new_spend / spend) AS projected_revenue",
        )
    )
