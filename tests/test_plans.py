"""Test the physical plan properties needed to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from spendsieve import Scope
from spendsieve.operators import cleaning, trends
from spendsieve.operators.catalog import CAMPAIGN_REPORT, run_report
from spendsieve.operators.scoped import facts_in_scopes, requested_scopes
from spendsieve.operators.totals import aggregate_roas
from spendsieve.queries import budgets, dashboard, requests, uploads, waste
from spendsieve.schema import SEGMENT
from spendsieve.sources.datasets import read_facts, read_feed, read_requests
from tests.support import recorded_plans, settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    scope = Scope(date(2024, 1, 1), date(2024, 3, 31), "A")
    plan = plan_of(run_report(read_facts(spark, sample_dir), "rolling-roas", scope))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan
    ).groups()
    assert (
        "GreaterThanOrEqual(event_date,2024-01-01)" in pushed_filters
        and "EqualTo(platform,A)" in pushed_filters
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "event_date",
        "platform",
        "ad_spend",
        "revenue",
    ]


@pytest.mark.parametrize(
    "step", [cleaning.kept_rows, cleaning.rejected_rows, cleaning.violations]
)
def test_cleaning_parses_fields_once_without_shuffle_and_fits_jit_limit(
    spark, sample_dir, plan_of, step
):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        df = step(read_feed(spark, sample_dir))
        plan = plan_of(df, "simple")
        codegen_output = plan_of(df, "codegen")
    row_regex_count, field_regex_count = 1, 10
    assert (
        plan.count("RLIKE") == row_regex_count + field_regex_count
        and "Exchange" not in plan
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000


@pytest.mark.parametrize(
    "query",
    [
        waste.underperformers_among_peers,
        requests.scoped_rolling_roas,
        dashboard.dashboard_kpis_all_presets,
        uploads.constraint_violations,
        budgets.reallocation_targets,
    ],
)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, sample_dir, query
):
    with recorded_plans() as plans:
        plans.add(query(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plans.text)


def test_no_shuffle_after_scope_broadcast_join(spark, sample_dir, plan_of):
    scopes = requested_scopes(read_requests(spark, sample_dir), CAMPAIGN_REPORT.route)
    totals_df = aggregate_roas(
        facts_in_scopes(read_facts(spark, sample_dir), scopes, SEGMENT),
        ["scope_id", *SEGMENT],
    )
    post_join_plan, _ = plan_of(totals_df, "simple").split("BroadcastHashJoin")
    assert "Exchange" not in post_join_plan


def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(trends.segment_decliners(read_facts(spark, sample_dir)), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", plan)
