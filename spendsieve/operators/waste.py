"""Identify budget to reallocate: segments with spend at or above the median and low ROAS.

The loose cut flags ROAS below the median. The strict cut, used for the wasted-spend metric, flags ROAS below the 25th
percentile. Thresholds are unweighted percentiles over segments. A segment with zero spend has null ROAS: it counts
toward the median spend but is never flagged.

Functions that take ``segments`` expect the materialized output of ``totals.aggregate_segment_roas``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lag, lead

from spendsieve.functions.money import (
    gap_below,
    money_sum,
    money_sum_or_zero,
    ratio,
    unrounded_ratio,
)
from spendsieve.functions.periods import month_start, quarter_start
from spendsieve.operators.lookups import attach_group_metrics
from spendsieve.operators.percentiles import Percentile, exact_percentiles
from spendsieve.operators.ranking import with_position
from spendsieve.operators.reports import largest_spend_first
from spendsieve.operators.totals import (
    ROAS_COLUMNS,
    condensed,
    aggregate_roas,
    aggregate_segment_roas,
)
from spendsieve.runtime import run_in_parallel, materialize, materialize_with_metrics
from spendsieve.schema import (
    MONEY_TYPE,
    MONEY_PERCENTILE_TYPE,
    RATE_PERCENTILE_TYPE,
    SEGMENT,
)

LOOSE = "median"
STRICT = "p25"

THRESHOLDS = {
    "median_spend": Percentile("total_spend", 0.5, MONEY_PERCENTILE_TYPE),
    "median_roas": Percentile("roas", 0.5, RATE_PERCENTILE_TYPE),
    "p25_roas": Percentile("roas", 0.25, RATE_PERCENTILE_TYPE),
}

# Peer groups that a segment is compared within, as a mapping from flag column to SQL grouping expression.
PEER_GROUPS = {
    "flagged_overall": "'all'",
    "flagged_in_platform": "platform",
    "flagged_in_type": "campaign_type",
    "flagged_in_industry": "industry",
    "flagged_in_country": "country",
}

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def in_cut(cut: str = STRICT, prefix: str = "") -> Column:
    """Check whether a segment with threshold columns is in the cut; never null. ``prefix`` applies to every column."""
    if cut not in (LOOSE, STRICT):
        raise ValueError(f"unknown cut {cut!r}; choose {LOOSE!r} or {STRICT!r}")
    return expr(
        f"({prefix}total_spend >= {prefix}median_spend AND {prefix}roas < {prefix}{cut}_roas) IS TRUE"
    )


def thresholds(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact median spend, median ROAS and 25th-percentile ROAS for each group of segments."""
    return exact_percentiles(segments, THRESHOLDS, by)


def with_thresholds(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each group's thresholds to its segments."""
    return attach_group_metrics(segments, thresholds(segments, by), by)


def with_flag(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the group thresholds and an ``is_flagged`` column for the strict cut."""
    return with_thresholds(segments, by).withColumn("is_flagged", in_cut(STRICT))


def threshold_summary(facts: DataFrame) -> DataFrame:
    """Return one row with the segment count, the count with non-null ROAS, and the three thresholds."""
    segments, counts = materialize_with_metrics(
        aggregate_roas(facts, SEGMENT).select(*ROAS_COLUMNS),
        expr("count(*) AS segments"),
        expr("count(roas) AS rated_segments"),
    )
    return thresholds(segments).selectExpr(
        *(f"{count}L AS {name}" for name, count in counts.items()), "*"
    )


def underperformers(
    segments: DataFrame, by: Sequence[str] = (), cut: str = LOOSE
) -> DataFrame:
    """Return the segments in the cut, with their thresholds and the gap below the ROAS threshold."""
    return (
        with_thresholds(segments, by)
        .filter(in_cut(cut))
        .select(*by, *SEGMENT, *ROAS_COLUMNS, "median_spend", f"{cut}_roas")
        .withColumn(f"roas_gap_below_{cut}", gap_below(f"{cut}_roas", "roas"))
    )


def cut_report(
    segments: DataFrame, by: Sequence[str] = (), cut: str = LOOSE
) -> DataFrame:
    """Rank ``underperformers`` by spend descending."""
    return with_position(underperformers(segments, by, cut), largest_spend_first(), by)


def _waste_by_channel(segments: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate each channel's segment count and spend, in total and per cut, plus any ``extra`` aggregates."""
    return (
        with_thresholds(segments)
        .withColumns({"loose": in_cut(LOOSE), "strict": in_cut(STRICT)})
        .groupBy("platform")
        .agg(
            F.count("*").alias("segments"),
            money_sum("total_spend").alias("total_spend"),
            count_if("loose").alias("loose_segments"),
            money_sum_or_zero("total_spend", "loose").alias("loose_spend"),
            count_if("strict").alias("strict_segments"),
            money_sum_or_zero("total_spend", "strict").alias("strict_spend"),
            *extra,
        )
    )


def channel_overview(facts: DataFrame) -> DataFrame:
    """Summarize each channel: row count, totals, ROAS, and the segment count and spend flagged by each cut."""
    segments = materialize(
        aggregate_roas(facts, SEGMENT, expr("count(*) AS rows_loaded"))
    )
    channels = _waste_by_channel(
        segments,
        expr("sum(rows_loaded) AS rows_loaded"),
        money_sum("total_revenue").alias("total_revenue"),
    )
    return channels.select(
        "platform",
        "rows_loaded",
        "total_spend",
        "total_revenue",
        ratio("total_revenue", "total_spend").alias("roas"),
        "segments",
        "loose_segments",
        "loose_spend",
        "strict_segments",
        "strict_spend",
    )


def flagged_spend(facts: DataFrame) -> DataFrame:
    """Compute the share of spend flagged by each cut, per channel and overall (null platform)."""
    per_cut = _waste_by_channel(aggregate_segment_roas(facts)).selectExpr(
        "*",
        f"stack(2, '{LOOSE}', loose_segments, loose_spend, '{STRICT}', strict_segments, strict_spend)"
        " AS (cut, flagged_segments, flagged_spend)",
    )
    totals = per_cut.groupingSets(
        [["cut", "platform"], ["cut"]], "cut", "platform"
    ).agg(
        F.sum("segments").alias("segments"),
        money_sum("total_spend").alias("total_spend"),
        F.sum("flagged_segments").alias("flagged_segments"),
        money_sum("flagged_spend").alias("flagged_spend"),
    )
    return totals.withColumn(
        "flagged_share", ratio("flagged_spend", "total_spend", "decimal(5,4)")
    )


def among_peers(facts: DataFrame) -> DataFrame:
    """Return segments in the strict cut overall or within a single-dimension peer group, with a flag for each.

    Industry cardinality can be too high to broadcast the thresholds. That dimension is evaluated separately, so it is
    the only one that needs a shuffle.
    """
    segments = aggregate_segment_roas(facts)

    def find_flagged_in_groups(peer_groups: dict[int, str]) -> DataFrame:
        stack_args = ", ".join(
            f"{index}, {group_expr}" for index, group_expr in peer_groups.items()
        )
        unpivoted = segments.selectExpr(
            "*", f"stack({len(peer_groups)}, {stack_args}) AS (kind, peers)"
        )
        return with_thresholds(unpivoted, ["kind", "peers"]).filter(in_cut())

    low_cardinality = {
        index: group_expr
        for index, group_expr in enumerate(PEER_GROUPS.values())
        if group_expr != "industry"
    }
    high_cardinality = {
        index: group_expr
        for index, group_expr in enumerate(PEER_GROUPS.values())
        if group_expr == "industry"
    }
    return (
        reduce(
            DataFrame.unionByName,
            run_in_parallel(
                facts.sparkSession,
                find_flagged_in_groups,
                [low_cardinality, high_cardinality],
            ),
        )
        .groupBy(*SEGMENT, *ROAS_COLUMNS)
        .agg(
            *(
                expr(f"bool_or(kind = {index}) AS {flag}")
                for index, flag in enumerate(PEER_GROUPS)
            )
        )
    )


def persistent(facts: DataFrame, least_quarters: int = 2) -> DataFrame:
    """Return segments in the strict cut for at least ``least_quarters`` calendar quarters, and their longest streak."""
    segment_quarters = with_flag(
        aggregate_segment_roas(facts, [quarter_start().alias("quarter")]), ["quarter"]
    )
    per_segment = segment_quarters.groupBy(*SEGMENT).agg(
        expr("int(count(*)) AS active_quarters"),
        expr(
            "sort_array(collect_list(CASE WHEN is_flagged THEN quarter END)) AS flagged"
        ),
        money_sum_or_zero("total_spend", "is_flagged").alias("wasted_spend"),
    )
    # Gaps and islands: shifting the n-th flagged quarter back n quarters maps consecutive quarters to the same anchor.
    return (
        per_segment.filter(f"size(flagged) >= {least_quarters}")
        .selectExpr(
            "*",
            "transform(flagged, (quarter, n) -> add_months(quarter, -3 * n)) AS anchors",
        )
        .selectExpr(
            *SEGMENT,
            "active_quarters",
            "size(flagged) AS flagged_quarters",
            "int(array_max(transform(anchors, (anchor, n) -> n + 2 - array_position(anchors, anchor))))"
            " AS longest_streak",
            "array_min(flagged) AS first_flagged",
            "array_max(flagged) AS last_flagged",
            "wasted_spend",
        )
    )


def monthly_history(facts: DataFrame) -> DataFrame:
    """The wasted-spend figure over everything up to each month's end, and how many segments entered and left the cut.

    A segment's totals to date are stored once per month in which they change. They are repeated for its idle months
    only while being scanned, so the segment-by-month grid is never shuffled or stored.
    """
    segment_window = Window.partitionBy(*SEGMENT).orderBy("since")
    running_totals = (
        condensed(facts, [*SEGMENT, month_start().alias("since")])
        .withColumns(
            {
                "total_spend": F.sum("ad_spend").over(segment_window).cast(MONEY_TYPE),
                "roas": ratio(
                    F.sum("revenue").over(segment_window),
                    F.sum("ad_spend").over(segment_window),
                ),
            }
        )
        .select(
            "since",
            lead("since").over(segment_window).alias("until"),
            "total_spend",
            "roas",
            lag("total_spend").over(segment_window).alias("earlier_spend"),
            lag("roas").over(segment_window).alias("earlier_roas"),
        )
    )
    running_totals, metrics = materialize_with_metrics(
        running_totals, expr("to_json(sort_array(collect_set(since))) AS months")
    )
    months = f"from_json('{metrics['months']}', 'array<date>')"
    start_pos = f"array_position({months}, since)"
    end_pos = f"coalesce(array_position({months}, until), size({months}) + 1)"
    snapshots = running_totals.selectExpr(
        "*",
        f"explode(slice({months}, int({start_pos}), int({end_pos} - {start_pos}))) AS month_start",
    )

    monthly_thresholds = thresholds(snapshots, ["month_start"]).selectExpr(
        "*",
        "lag(median_spend) OVER (ORDER BY month_start) AS prior_median_spend",
        "lag(p25_roas) OVER (ORDER BY month_start) AS prior_p25_roas",
    )
    return (
        attach_group_metrics(snapshots, monthly_thresholds, ["month_start"])
        .selectExpr(
            "*",
            "if(month_start = since, earlier_spend, total_spend) AS prior_total_spend",
            "if(month_start = since, earlier_roas, roas) AS prior_roas",
        )
        .withColumns({"is_flagged": in_cut(), "was_flagged": in_cut(prefix="prior_")})
        .groupBy("month_start")
        .agg(
            *waste_metrics(),
            expr("count_if(is_flagged AND NOT was_flagged) AS newly_flagged"),
            expr("count_if(was_flagged AND NOT is_flagged) AS cleared"),
        )
    )


def waste_metrics() -> list[Column]:
    """Return aggregates for both strict thresholds and the flagged segment count and spend. All default to 0."""
    return [
        expr("coalesce(max(median_spend), 0) AS median_spend"),
        expr("coalesce(max(p25_roas), 0) AS p25_roas"),
        expr("count_if(is_flagged) AS flagged_segments"),
        money_sum_or_zero("total_spend", "is_flagged").alias("total_wasted_spend"),
    ]


def cut_in_waves(facts: DataFrame, waves: int = 5) -> DataFrame:
    """Apply the strict cut ``waves`` times, recomputing thresholds on the remainder; return the removed segments."""
    remaining = aggregate_segment_roas(facts)
    removed = []
    for wave in range(1, waves + 1):
        segments_with_thresholds = with_thresholds(remaining)
        removed.append(
            segments_with_thresholds.filter(in_cut()).selectExpr(
                *SEGMENT, *ROAS_COLUMNS, f"{wave} AS wave", "median_spend", "p25_roas"
            )
        )
        remaining = segments_with_thresholds.filter(~in_cut()).select(
            *SEGMENT, *ROAS_COLUMNS
        )
    return reduce(DataFrame.unionByName, removed)


def roas_intervals(facts: DataFrame) -> DataFrame:
    """Compute a 95% confidence interval for the blended ROAS of each segment with spend, using the ratio estimator.

    The squared residuals are expanded into sums of products, so one scan is enough. Those terms nearly cancel for a
    low-variance segment, so they are combined as decimals, falling back to doubles only on 38-digit overflow.
    """
    # s is spend and r is revenue, in cents; after aggregation, these columns and their products hold sums.
    cents = facts.selectExpr(
        *SEGMENT,
        "CAST(ad_spend * 100 AS decimal(14,0)) AS s",
        "CAST(revenue * 100 AS decimal(14,0)) AS r",
    )
    terms = {"s": "s", "r": "r", "ss": "s * s", "sr": "s * r", "rr": "r * r"}
    moments = cents.groupBy(*SEGMENT).agg(
        F.count("*").alias("row_count"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    decimal_rss = """try_add(try_multiply(try_subtract(try_multiply(rr, s), try_multiply(sr, r)), s),
                       try_multiply(try_subtract(try_multiply(ss, r), try_multiply(sr, s)), r)) / pow(s, 2)"""
    double_rss = "greatest(rr - 2 * blended_roas * sr + pow(blended_roas, 2) * ss, 0)"
    standard_error = f"sqrt(try_divide(row_count, row_count - 1) * coalesce({decimal_rss}, {double_rss})) / s"
    return (
        moments.filter("s > 0")
        .withColumn("blended_roas", unrounded_ratio("r", "s"))
        .selectExpr("*", f"{CONFIDENCE_Z_SCORE} * {standard_error} AS margin")
        .selectExpr(
            *SEGMENT,
            "row_count",
            f"CAST(s * 0.01 AS {MONEY_TYPE}) AS total_spend",
            "blended_roas",
            "CASE WHEN row_count > 1 THEN greatest(blended_roas - margin, 0) END AS roas_low",
            "blended_roas + margin AS roas_high",
        )
    )
