"""Export facts, reports and dashboard data as JSON Lines.

Amounts are serialized as numbers and dates as ISO strings, and null fields are included. Each output is a directory of
plain files at a fixed path. An export overwrites the previous output, and a failed job leaves it unchanged.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from spendsieve.functions.money import money_sum_or_zero
from spendsieve.operators import dashboard
from spendsieve.operators.catalog import (
    CAMPAIGN_REPORT,
    CHANNEL_REPORT,
    REPORTS,
    SERVED_REPORTS,
    Report,
    shared_totals,
    compute_report_totals,
)
from spendsieve.operators.envelopes import RESULTS_PER_PAGE, build_paged_envelopes
from spendsieve.operators.scoped import single_scope
from spendsieve.runtime import run_in_parallel
from spendsieve.schema import CHANNEL_DAY_KEYS, REPORT_FIELDS
from spendsieve.scope import DEFAULT_SCOPE, Scope
from spendsieve.sources.json_folders import write_json

FACTS_OUTPUT = "facts"


def export_facts(facts: DataFrame, root: str) -> DataFrame:
    """Export the eight columns that reports need, one JSON object per fact row."""
    return write_json(facts.select(*REPORT_FIELDS), root)


def build_response_pages(
    rows: DataFrame, report: Report, scope: Scope, page_size: int = RESULTS_PER_PAGE
) -> DataFrame:
    """Paginate a report's rows for a single scope into response envelopes."""
    scopes = single_scope(rows.sparkSession, report.route, scope).selectExpr(
        "*", f"{rows.count()}L AS count"
    )
    return build_paged_envelopes(
        rows.selectExpr("*", "0L AS scope_id"), scopes, report.columns, page_size
    ).drop("scope_id")


def export_reports(
    facts: DataFrame,
    root: str,
    scope: Scope = DEFAULT_SCOPE,
    reports: Sequence[Report] = SERVED_REPORTS,
) -> dict[str, DataFrame]:
    """Export each report's response to ``root/<name>``. Reports of the same grain share one scan of the facts."""
    totals = compute_report_totals(scope.apply(facts), reports)

    def export_report(report: Report) -> tuple[str, DataFrame]:
        pages = build_response_pages(
            report.from_totals(totals[report.grain]), report, scope
        )
        return report.name, write_json(pages, f"{root}/{report.name}")

    return dict(run_in_parallel(facts.sparkSession, export_report, reports))


def build_manifest(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per output with its record count, spend and revenue, computed from the data read back."""

    def summarize_output(name: str, output: DataFrame) -> DataFrame:
        records = (
            output if name == FACTS_OUTPUT else output.selectExpr("inline(results)")
        )
        spend_col, revenue_col = (
            ("ad_spend", "revenue")
            if name == FACTS_OUTPUT
            else REPORTS[name].measures[:2]
        )
        return records.select(
            lit(name).alias("output_name"),
            expr("count(*) AS record_count"),
            money_sum_or_zero(spend_col).alias("spend_sum"),
            money_sum_or_zero(revenue_col).alias("revenue_sum"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_output(name, output) for name, output in outputs.items()),
    )


def export_static_data(facts: DataFrame, root: str) -> DataFrame:
    """Export the data for a static dashboard: all facts and each served report's default response."""
    jobs = [
        lambda: {FACTS_OUTPUT: export_facts(facts, f"{root}/{FACTS_OUTPUT}")},
        lambda: export_reports(facts, root),
    ]
    fact_outputs, report_outputs = run_in_parallel(facts.sparkSession, call, jobs)
    return build_manifest(fact_outputs | report_outputs)


def refresh_dashboard(
    facts: DataFrame, root: str, scope: Scope
) -> dict[str, DataFrame]:
    """Export the dashboard's four panels for one scope: ``headline``, ``channels``, ``trend`` and ``segments``."""
    spark = facts.sparkSession
    scoped_facts = scope.apply(facts)
    jobs = [
        lambda: dashboard.segment_table(scoped_facts),
        lambda: shared_totals(scoped_facts, CHANNEL_DAY_KEYS),
    ]
    segments, daily_totals = run_in_parallel(spark, call, jobs)
    panels = {
        "headline": dashboard.headline_metrics(
            segments, (), dashboard.page_count("count(*)").alias("page_count")
        ),
        "channels": CHANNEL_REPORT.build(daily_totals),
        "trend": dashboard.spend_trend(daily_totals).orderBy("week_start"),
        "segments": segments.select(
            *CAMPAIGN_REPORT.columns, "segment_key", "is_flagged", "position", "page"
        ),
    }
    return dict(
        run_in_parallel(
            spark,
            lambda name: (name, write_json(panels[name], f"{root}/{name}")),
            panels,
        )
    )
