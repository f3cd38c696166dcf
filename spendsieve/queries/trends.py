"""Queries for daily and weekly time series, trends and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.operators import totals, trends
from spendsieve.operators.catalog import CHANNEL_WEEK
from spendsieve.queries import sql_parts as sql
from spendsieve.schema import CHANNEL_DAY_KEYS
from spendsieve.sources.datasets import read_facts


def daily_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and revenue by channel and active day."""
    return totals.daily_totals(read_facts(spark, data_dir))


DAILY_CHANNEL_TOTALS_SQL = f"SELECT * EXCLUDE (rolling_7d_roas) FROM {sql.rolling()}"


def weekly_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, revenue and ROAS by channel and active week."""
    return totals.weekly_totals(read_facts(spark, data_dir))


WEEKLY_CHANNEL_TOTALS_SQL = f"SELECT * FROM {sql.weekly()}"


def rolling_7d_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's ROAS over the trailing seven calendar days, ordered by channel and date."""
    return trends.rolling_report(read_facts(spark, data_dir)).orderBy(*CHANNEL_DAY_KEYS)


ROLLING_7D_ROAS_SQL = f"SELECT * FROM {sql.rolling()}"


def wow_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each channel's ROAS, ordered by channel and week."""
    return trends.weekly_report(read_facts(spark, data_dir)).orderBy(*CHANNEL_WEEK)


WOW_EFFICIENCY_SQL = f"SELECT * FROM {sql.weekly_change()}"


def segment_rolling_7d_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day ROAS for each segment and its channel."""
    return trends.segment_rolling_roas(read_facts(spark, data_dir))


SEGMENT_ROLLING_7D_ROAS_SQL = f"""
    SELECT s.*, c.rolling_7d_roas AS channel_rolling_7d_roas
    FROM {sql.rolling(sql.SEGMENT_KEYS)} s JOIN {sql.rolling()} c USING (platform, event_date)"""


def segment_wow_decliners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten segments per channel and week by revenue lost to a ROAS decline."""
    return trends.segment_decliners(read_facts(spark, data_dir))


SEGMENT_WOW_DECLINERS_SQL = f"""
    WITH weeks AS (
        SELECT *, lag(week_start) OVER (PARTITION BY {sql.SEGMENT_KEYS} ORDER BY week_start) AS prior_week_start,
               round((prior_week_roas - weekly_roas)::DECIMAL(20,4) * weekly_spend::DECIMAL(18,2), 2)
               AS revenue_shortfall
        FROM {sql.weekly_change(sql.SEGMENT_KEYS)})
    SELECT {sql.SEGMENT_KEYS}, week_start,
           row_number() OVER (PARTITION BY platform, week_start ORDER BY revenue_shortfall DESC, {sql.SEGMENT_KEYS})
           AS position,
           weekly_spend, weekly_roas, prior_week_start, prior_week_roas, roas_wow_pct_change, revenue_shortfall
    FROM weeks WHERE weekly_roas < prior_week_roas QUALIFY position <= 10"""


def wow_mix_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each channel's weekly ROAS change into rate (performance) and mix (spend allocation) effects."""
    return trends.mix_and_rate(read_facts(spark, data_dir))


WOW_MIX_AND_RATE_SQL = f"""
    WITH weeks AS (
        SELECT platform, week_start,
               lag(week_start) OVER (PARTITION BY platform ORDER BY week_start) AS prior_week_start
        FROM {sql.weekly()} QUALIFY prior_week_start IS NOT NULL),
    paid AS (SELECT * FROM {sql.weekly(sql.SEGMENT_KEYS)} WHERE weekly_spend > 0),
    pairs AS (
        SELECT w.platform, w.week_start, a.weekly_spend::DOUBLE AS spend, a.weekly_revenue::DOUBLE AS revenue,
               b.weekly_spend::DOUBLE AS prior_spend, b.weekly_revenue::DOUBLE AS prior_revenue
        FROM paid a JOIN paid b USING ({sql.SEGMENT_KEYS})
        JOIN weeks w ON w.platform = a.platform AND w.week_start = a.week_start AND w.prior_week_start = b.week_start)
    SELECT platform, week_start, prior_week_start, count(spend) AS matched_segments,
           sum(prior_revenue) / sum(prior_spend) AS prior_roas,
           sum(revenue / spend * prior_spend) / sum(prior_spend) AS roas_at_prior_mix,
           sum(revenue) / sum(spend) AS current_roas
    FROM weeks LEFT JOIN pairs USING (platform, week_start) GROUP BY 1, 2, 3"""


def daily_roas_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each channel's daily ROAS against a baseline of the preceding four weeks."""
    return trends.daily_anomalies(read_facts(spark, data_dir))


DAILY_ROAS_ANOMALIES_SQL = f"""
    WITH daily AS (SELECT * FROM {sql.performance("platform, event_date")} WHERE total_spend > 0),
    pairs AS (
        SELECT d.platform, d.event_date, d.roas AS daily_roas, b.roas::DECIMAL(24,6) AS past,
               quantile_cont(b.roas::DECIMAL(24,6), 0.5) OVER (PARTITION BY d.platform, d.event_date) AS middle
        FROM daily d LEFT JOIN daily b ON d.platform = b.platform AND d.event_date - b.event_date BETWEEN 1 AND 28)
    SELECT *, coalesce(abs(daily_roas - baseline_median) > 5 * baseline_mad, false) AS is_anomaly FROM (
        SELECT platform, event_date, daily_roas, count(past)::INTEGER AS baseline_days,
               if(count(past) >= 14, max(middle), NULL) AS baseline_median,
               if(count(past) >= 14, quantile_cont(abs(past - middle), 0.5), NULL) AS baseline_mad
        FROM pairs GROUP BY 1, 2, 3)"""


def channel_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a channel reported no data."""
    return trends.calendar_gaps(read_facts(spark, data_dir))


CHANNEL_CALENDAR_GAPS_SQL = """
    WITH active AS (SELECT DISTINCT platform, event_date FROM ad_performance),
    gaps AS (
        SELECT platform, event_date + 1 AS gap_start,
               lead(event_date) OVER (PARTITION BY platform ORDER BY event_date) - 1 AS gap_end
        FROM active QUALIFY gap_start <= gap_end)
    SELECT *, (gap_end - gap_start + 1)::INTEGER AS gap_days,
           gap_days - (SELECT count(DISTINCT event_date) FROM active WHERE event_date BETWEEN gap_start AND gap_end)
           ::INTEGER AS shared_idle_days
    FROM gaps"""
