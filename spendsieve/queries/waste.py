"""Queries for underperformers at the loose (median) and strict (p25) ROAS thresholds, by group and over time."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.operators import waste
from spendsieve.operators.catalog import (
    UNDERPERFORMERS_REPORT,
    STRICT_UNDERPERFORMERS_REPORT,
)
from spendsieve.operators.totals import aggregate_segment_roas
from spendsieve.queries import sql_parts as sql
from spendsieve.sources.datasets import read_facts

_SEGMENT_ROAS_COLUMNS = f"{sql.SEGMENT_KEYS}, total_spend, total_revenue, roas"


def _cut_sql(cut: str) -> str:
    return f"""
    SELECT {_SEGMENT_ROAS_COLUMNS}, median_spend, {cut}_roas, round({cut}_roas - roas, 4) AS roas_gap_below_{cut},
           row_number() OVER (ORDER BY total_spend DESC, {sql.SEGMENT_KEYS}) AS position
    FROM {sql.segments_with_flag()} WHERE total_spend >= median_spend AND roas < {cut}_roas"""


def underperformers_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments with at least median spend and below-median ROAS (loose threshold), by descending spend."""
    return UNDERPERFORMERS_REPORT.build(read_facts(spark, data_dir))


UNDERPERFORMERS_MEDIAN_SQL = _cut_sql("median")


def underperformers_p25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments with at least median spend and ROAS below p25 (strict threshold), by descending spend."""
    return STRICT_UNDERPERFORMERS_REPORT.build(read_facts(spark, data_dir))


UNDERPERFORMERS_P25_SQL = _cut_sql("p25")


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentiles used for the loose and strict thresholds."""
    return waste.threshold_summary(read_facts(spark, data_dir))


SEGMENT_THRESHOLDS_SQL = f"""
    SELECT count(*) AS segments, count(roas) AS rated_segments, max(median_spend) AS median_spend,
           max(median_roas) AS median_roas, max(p25_roas) AS p25_roas
    FROM {sql.segments_with_flag()}"""


def attach_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's totals with the threshold columns added."""
    return waste.with_thresholds(aggregate_segment_roas(read_facts(spark, data_dir)))


ATTACH_THRESHOLDS_SQL = f"SELECT {_SEGMENT_ROAS_COLUMNS}, median_spend, median_roas, p25_roas FROM {sql.segments_with_flag()}"


def wasted_spend_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total spend of segments flagged at the strict threshold, with the threshold values."""
    return waste.with_flag(aggregate_segment_roas(read_facts(spark, data_dir))).agg(
        *waste.waste_metrics()
    )


WASTED_SPEND_KPI_SQL = f"SELECT {sql.WASTE_METRICS} FROM {sql.segments_with_flag()}"


def flagged_spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged segments and spend at the loose and strict thresholds, by channel and overall."""
    return waste.flagged_spend(read_facts(spark, data_dir))


FLAGGED_SPEND_BY_CHANNEL_SQL = f"""
    SELECT *, {sql.ratio("flagged_spend", "total_spend")} AS flagged_share FROM (
        SELECT cut, platform, count(*) AS segments, sum(total_spend) AS total_spend,
               count(*) FILTER (taken) AS flagged_segments,
               coalesce(sum(total_spend) FILTER (taken), 0) AS flagged_spend
        FROM (SELECT *, unnest(['median', 'p25']) AS cut, unnest([{sql.IN_LOOSE_CUT}, is_flagged]) AS taken
              FROM {sql.segments_with_flag()})
        GROUP BY cut, ROLLUP (platform))"""


def underperformers_among_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict threshold per peer group to distinguish weak segments from a weak channel or market."""
    return waste.among_peers(read_facts(spark, data_dir))


_PEER_FLAG_JOINS = " ".join(
    f"JOIN (SELECT {sql.SEGMENT_KEYS}, {sql.IN_STRICT_CUT} AS flagged_in_{label}"
    f" FROM {sql.with_thresholds('segments', peer_key)})"
    f" USING ({sql.SEGMENT_KEYS})"
    for label, peer_key in zip(
        ("platform", "type", "industry", "country"), sql.SEGMENT_KEYS.split(", ")
    )
)
UNDERPERFORMERS_AMONG_PEERS_SQL = f"""
    WITH segments AS {sql.performance(sql.SEGMENT_KEYS)}
    SELECT * FROM (SELECT {_SEGMENT_ROAS_COLUMNS}, is_flagged AS flagged_overall FROM {sql.segments_with_flag()}) {_PEER_FLAG_JOINS}
    WHERE flagged_overall OR flagged_in_platform OR flagged_in_type OR flagged_in_industry OR flagged_in_country"""


def persistent_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments flagged at the strict threshold in two or more quarters."""
    return waste.persistent(read_facts(spark, data_dir))


_QUARTER_FACTS_SQL = "(SELECT *, date_trunc('quarter', event_date)::DATE AS quarter_start FROM ad_performance)"
PERSISTENT_UNDERPERFORMERS_SQL = f"""
    WITH runs AS (
        SELECT *, year(quarter_start) * 4 + quarter(quarter_start)
                  - row_number() OVER (PARTITION BY {sql.SEGMENT_KEYS}, is_flagged ORDER BY quarter_start) AS run
        FROM {sql.segments_with_flag(_QUARTER_FACTS_SQL, "quarter_start")})
    SELECT {sql.SEGMENT_KEYS}, count(*)::INTEGER AS active_quarters,
           (count(*) FILTER (is_flagged))::INTEGER AS flagged_quarters,
           (max(streak) FILTER (is_flagged))::INTEGER AS longest_streak,
           min(quarter_start) FILTER (is_flagged) AS first_flagged,
           max(quarter_start) FILTER (is_flagged) AS last_flagged,
           sum(total_spend) FILTER (is_flagged) AS wasted_spend
    FROM (SELECT *, count(*) OVER (PARTITION BY {sql.SEGMENT_KEYS}, is_flagged, run) AS streak FROM runs)
    GROUP BY {sql.SEGMENT_KEYS} HAVING flagged_quarters >= 2"""


def wasted_spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wasted-spend figure as of every month end."""
    return waste.monthly_history(read_facts(spark, data_dir))


WASTED_SPEND_HISTORY_SQL = f"""
    WITH so_far AS (
        SELECT * FROM (SELECT DISTINCT date_trunc('month', event_date)::DATE AS month_start FROM ad_performance)
        JOIN ad_performance ON event_date <= last_day(month_start))
    SELECT month_start, {sql.WASTE_METRICS}, count(*) FILTER (is_flagged AND NOT was_flagged) AS newly_flagged,
           count(*) FILTER (was_flagged AND NOT is_flagged) AS cleared
    FROM (SELECT *, lag(is_flagged, 1, false) OVER (PARTITION BY {sql.SEGMENT_KEYS} ORDER BY month_start) AS was_flagged
          FROM {sql.segments_with_flag("so_far", "month_start")})
    GROUP BY month_start"""


def repeated_strict_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select budget cuts in up to five iterations, recomputing the strict threshold on the remaining segments."""
    return waste.cut_in_waves(read_facts(spark, data_dir))


_ITERATION_CTES = ", ".join(
    f"""wave_{iteration} AS MATERIALIZED {sql.with_thresholds(f"left_{iteration - 1}")},
        left_{iteration} AS (SELECT {_SEGMENT_ROAS_COLUMNS} FROM wave_{iteration} WHERE NOT {sql.IN_STRICT_CUT})"""
    for iteration in range(1, 6)
)
REPEATED_STRICT_CUT_SQL = (
    f"WITH left_0 AS {sql.performance(sql.SEGMENT_KEYS)}, {_ITERATION_CTES} "
    + " UNION ALL ".join(
        f"SELECT {_SEGMENT_ROAS_COLUMNS}, {iteration} AS wave, median_spend, p25_roas FROM wave_{iteration} WHERE {sql.IN_STRICT_CUT}"
        for iteration in range(1, 6)
    )
)


def segment_roas_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence interval for each segment's ROAS, so that small-sample noise is not mistaken for waste."""
    return waste.roas_intervals(read_facts(spark, data_dir))


SEGMENT_ROAS_INTERVALS_SQL = f"""
    SELECT * EXCLUDE (margin), if(row_count > 1, greatest(blended_roas - margin, 0), NULL) AS roas_low,
           blended_roas + margin AS roas_high
    FROM (
        SELECT {sql.SEGMENT_KEYS}, count(*) AS row_count, total_spend, blended_roas,
               1.96 / total_spend
               * sqrt(count(*) / nullif(count(*) - 1, 0) * sum(pow(revenue - blended_roas * ad_spend, 2)))
               AS margin
        FROM ad_performance
        JOIN (SELECT {sql.SEGMENT_KEYS}, sum(ad_spend) AS total_spend, sum(revenue)::DOUBLE / sum(ad_spend) AS blended_roas
              FROM ad_performance GROUP BY ALL HAVING sum(ad_spend) > 0) USING ({sql.SEGMENT_KEYS})
        GROUP BY {sql.SEGMENT_KEYS}, total_spend, blended_roas)"""
