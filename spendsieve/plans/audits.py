"""Audit a published export as a downstream consumer, reconciling the saved reports against the exported facts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import ArrayType, StructType

from spendsieve.functions.text import json_object
from spendsieve.operators.catalog import (
    CAMPAIGN_REPORT,
    CHANNEL_REPORT,
    UNDERPERFORMERS_REPORT,
    ROLLING_ROAS_REPORT,
    WEEKLY_EFFICIENCY_REPORT,
    Report,
    compute_report_totals,
)
from spendsieve.plans.exports import FACTS_OUTPUT
from spendsieve.runtime import run_in_parallel, create_local_dataframe, materialize
from spendsieve.schema import FIELD_TYPES, REPORT_FIELDS
from spendsieve.scope import DEFAULT_SCOPE
from spendsieve.sources.json_folders import read_json, write_json_lines

AUDITED_REPORTS = {
    "roas_by_channel": CHANNEL_REPORT,
    "roas_by_campaign": CAMPAIGN_REPORT,
    "underperformers_median": UNDERPERFORMERS_REPORT,
    "rolling_7d_roas": ROLLING_ROAS_REPORT,
    "wow_efficiency": WEEKLY_EFFICIENCY_REPORT,
}
OUTCOMES = ("equal", "changed", "missing", "surplus")

_EXPORTED_FACTS_SCHEMA = ", ".join(
    f"{field} {FIELD_TYPES[field]}" for field in REPORT_FIELDS
)
_OUTCOME_SQL = """CASE WHEN saved IS NULL THEN 'missing' WHEN recomputed IS NULL THEN 'surplus'
                   WHEN saved <=> recomputed THEN 'equal' ELSE 'changed' END AS outcome"""


def _compare_report(
    name: str, report: Report, recomputed: DataFrame, root: str
) -> DataFrame:
    """Compare a report's saved and recomputed rows by key; return each ``outcome`` and any ``difference`` as JSON."""
    page_schema = StructType().add(
        "results", ArrayType(recomputed.select(*report.columns).schema)
    )
    saved = read_json(
        recomputed.sparkSession, f"{root}/{report.name}", page_schema
    ).selectExpr("inline(results)")
    saved_measures, recomputed_measures = (
        df.select(*report.keys, struct(*report.measures).alias(side))
        for side, df in (("saved", saved), ("recomputed", recomputed))
    )
    joined = saved_measures.join(
        recomputed_measures, list(report.keys), "full"
    ).selectExpr(f"'{name}' AS report", _OUTCOME_SQL, "*")
    return joined.select(
        "report",
        "outcome",
        when(col("outcome") != "equal", json_object("*")).alias("difference"),
    )


def audit_export(spark: SparkSession, root: str, findings_path: str) -> DataFrame:
    """Recompute the five default reports from the facts exported at ``root``, and compare them with the saved ones.

    Returns one row per report, counting the rows that are equal, changed, missing from the saved report, or surplus
    in it. Every mismatched row is written to the ``findings_path`` directory, with its saved and recomputed values.
    """
    facts = read_json(spark, f"{root}/{FACTS_OUTPUT}", _EXPORTED_FACTS_SCHEMA)
    totals = compute_report_totals(DEFAULT_SCOPE.apply(facts), AUDITED_REPORTS.values())

    def audit_report(name: str) -> DataFrame:
        report = AUDITED_REPORTS[name]
        return _compare_report(
            name, report, report.from_totals(totals[report.grain]), root
        )

    comparisons = materialize(
        reduce(
            DataFrame.unionByName, run_in_parallel(spark, audit_report, AUDITED_REPORTS)
        )
    )
    write_json_lines(comparisons.select("difference").dropna(), findings_path)
    report_names = create_local_dataframe(spark, zip(AUDITED_REPORTS), "report string")
    outcome_counts = (
        expr(f"count_if(outcome = '{outcome}') AS {outcome}_rows")
        for outcome in OUTCOMES
    )
    return (
        comparisons.unionByName(report_names, allowMissingColumns=True)
        .groupBy("report")
        .agg(*outcome_counts)
    )
