"""Report queries for each requested scope (date range and channel)."""

from pyspark.sql import DataFrame, SparkSession

from spendsieve.functions.text import json_object
from spendsieve.operators.catalog import (
    CAMPAIGN_REPORT,
    CHANNEL_REPORT,
    UNDERPERFORMERS_REPORT,
    ROLLING_ROAS_REPORT,
    WEEKLY_EFFICIENCY_REPORT,
    Report,
)
from spendsieve.operators.envelopes import build_unpaginated_envelopes
from spendsieve.operators.reports import largest_spend_first
from spendsieve.operators.scoped import facts_in_scopes, requested_scopes
from spendsieve.operators.totals import aggregate_segment_roas
from spendsieve.operators.trends import rolling_report, weekly_report
from spendsieve.operators.waste import underperformers
from spendsieve.plans.service import process_requests
from spendsieve.queries import sql_parts as sql
from spendsieve.runtime import materialize, new_scratch_path
from spendsieve.sources.datasets import read_facts, read_requests

_BY_SCOPE = ["scope_id"]

REQUEST_CTES_SQL = f"""
    calls AS (
        SELECT *, {sql.try_parse_date("start_date")} AS first_day, {sql.try_parse_date("end_date")} AS last_day,
               min(request_id) OVER (PARTITION BY route, start_date, end_date, channel) AS scope_id
        FROM (SELECT DISTINCT request_id, coalesce(raw_path, '/') AS route,
                     coalesce(start_date, '1970-01-01') AS start_date,
                     coalesce(end_date, '2100-01-01') AS end_date, channel
              FROM report_requests)),
    scopes AS (SELECT * FROM calls WHERE request_id = scope_id AND first_day IS NOT NULL AND last_day IS NOT NULL)"""


def scoped_facts_sql(route: str) -> str:
    """Build a subquery that joins each scope of a route to its facts. Requires ``REQUEST_CTES_SQL``."""
    return f"""(
        SELECT scope_id, f.* FROM scopes JOIN ad_performance f
          ON event_date BETWEEN first_day AND last_day AND coalesce(channel, platform) = platform
        WHERE route = '{route}')"""


def _read_scoped_facts(spark: SparkSession, data_dir: str, report: Report) -> DataFrame:
    scopes_df = requested_scopes(read_requests(spark, data_dir), report.route)
    return facts_in_scopes(read_facts(spark, data_dir), scopes_df, report.grain)


def scoped_roas_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel report for each requested scope."""
    return CHANNEL_REPORT.build(
        _read_scoped_facts(spark, data_dir, CHANNEL_REPORT), _BY_SCOPE
    )


SCOPED_ROAS_BY_CHANNEL_SQL = f"""
    WITH {REQUEST_CTES_SQL}
    SELECT *, row_number() OVER (PARTITION BY scope_id ORDER BY {sql.BEST_FIRST}) AS position
    FROM {sql.performance("scope_id, platform", scoped_facts_sql("/roas-by-channel"))}"""


def scoped_roas_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign report for each requested scope."""
    return CAMPAIGN_REPORT.build(
        _read_scoped_facts(spark, data_dir, CAMPAIGN_REPORT), _BY_SCOPE
    )


SCOPED_ROAS_BY_CAMPAIGN_SQL = f"""
    WITH {REQUEST_CTES_SQL}
    SELECT *, row_number() OVER (PARTITION BY scope_id ORDER BY {sql.WORST_FIRST}) AS position
    FROM {sql.performance(f"scope_id, {sql.SEGMENT_KEYS}", scoped_facts_sql("/roas-by-campaign"))}"""


def scoped_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return underperformers for each requested scope using per-scope median thresholds, by descending spend."""
    segments_df = aggregate_segment_roas(
        _read_scoped_facts(spark, data_dir, UNDERPERFORMERS_REPORT), _BY_SCOPE
    )
    return underperformers(segments_df, _BY_SCOPE).orderBy(
        "scope_id", *largest_spend_first()
    )


SCOPED_UNDERPERFORMERS_SQL = f"""
    WITH {REQUEST_CTES_SQL}
    SELECT scope_id, {sql.SEGMENT_KEYS}, total_spend, total_revenue, roas, median_spend, median_roas,
           round(median_roas - roas, 4) AS roas_gap_below_median
    FROM {sql.segments_with_flag(scoped_facts_sql("/underperformers"), "scope_id")} WHERE {sql.IN_LOOSE_CUT}"""


def scoped_rolling_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rolling 7-day ROAS report for each requested scope. Windows exclude dates before the scope starts."""
    return rolling_report(
        _read_scoped_facts(spark, data_dir, ROLLING_ROAS_REPORT), _BY_SCOPE
    )


SCOPED_ROLLING_ROAS_SQL = f"""
    WITH {REQUEST_CTES_SQL} SELECT * FROM {sql.rolling("scope_id, platform", scoped_facts_sql("/rolling-roas"))}"""


def scoped_wow_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the week-over-week report for each requested scope, clipping weeks to the scope's date range."""
    return weekly_report(
        _read_scoped_facts(spark, data_dir, WEEKLY_EFFICIENCY_REPORT), _BY_SCOPE
    )


SCOPED_WOW_EFFICIENCY_SQL = f"""
    WITH {REQUEST_CTES_SQL} SELECT * FROM {sql.weekly_change("scope_id, platform", scoped_facts_sql("/wow-efficiency"))}"""


def report_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response for each distinct channel report request."""
    scopes_df = materialize(
        requested_scopes(read_requests(spark, data_dir), CHANNEL_REPORT.route)
    )
    report_df = CHANNEL_REPORT.build(
        facts_in_scopes(read_facts(spark, data_dir), scopes_df, CHANNEL_REPORT.grain),
        _BY_SCOPE,
    )
    responses_df = build_unpaginated_envelopes(
        report_df, scopes_df, CHANNEL_REPORT.columns
    )
    body = json_object("route", "params", "count", "results")
    return responses_df.withColumn("body", body).selectExpr(
        "scope_id", "count AS result_count", "body"
    )


def answer_report_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the JSON response or error for every request, and return each request's status and result count."""
    root = root or new_scratch_path(spark, "answers")
    return process_requests(
        read_requests(spark, data_dir), read_facts(spark, data_dir), root
    ).drop("answer_id")


ANSWER_REPORT_REQUESTS_SQL = f"""
    WITH {REQUEST_CTES_SQL},
    results AS (
        SELECT scope_id FROM {sql.performance("scope_id, platform", scoped_facts_sql("/roas-by-channel"))}
        UNION ALL SELECT scope_id FROM {sql.performance(f"scope_id, {sql.SEGMENT_KEYS}", scoped_facts_sql("/roas-by-campaign"))}
        UNION ALL SELECT scope_id FROM {sql.segments_with_flag(scoped_facts_sql("/underperformers"), "scope_id")}
                  WHERE {sql.IN_LOOSE_CUT}
        UNION ALL SELECT scope_id FROM {sql.rolling("scope_id, platform", scoped_facts_sql("/rolling-roas"))}
        UNION ALL SELECT scope_id FROM {sql.weekly("scope_id, platform", scoped_facts_sql("/wow-efficiency"))})
    SELECT request_id, route, start_date, end_date, channel,
           CASE WHEN route NOT IN ('/roas-by-channel', '/roas-by-campaign', '/underperformers', '/rolling-roas',
                                   '/wow-efficiency') THEN 404
                WHEN first_day IS NULL OR last_day IS NULL THEN 500 ELSE 200 END AS status,
           if(status = 200, coalesce(found, 0), NULL) AS result_count
    FROM calls LEFT JOIN (SELECT scope_id, count(*) AS found FROM results GROUP BY 1) USING (scope_id)"""
