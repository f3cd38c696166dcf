"""Test the six reports on inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from spendsieve import Scope, UnknownReport
from spendsieve.operators import dashboard, trends, waste
from spendsieve.operators.catalog import run_report
from spendsieve.operators.totals import aggregate_roas, aggregate_segment_roas
from tests.support import make_facts_df, values


@pytest.fixture(scope="module")
def boundaries(spark):
    """Build ten segments with values exactly on each threshold: median spend 400, median ROAS 4 and p25 ROAS 2."""
    rows = [
        ("A", "C1", 500, 100, 4),
        ("A", "C1", 300, 700, 4),
        ("B", "C2", 700, 1400, 7),
        ("A", "C3", 600, 1800, 0),
        ("B", "C4", 500, 2000, 5),
        ("A", "C5", 400, 200, 4),
        ("B", "C6", 300, 1500, 3),
        ("A", "C7", 200, 1200, 2),
        ("B", "C8", 100, 700, 1),
        ("B", "C9", 0, 50, 0),
        ("B", "C10", 400, 3200, 8),
    ]
    columns = ("platform", "country", "ad_spend", "revenue", "conversions")
    return make_facts_df(spark, (dict(zip(columns, row)) for row in rows))


@pytest.fixture(scope="module")
def sparse(spark):
    rows = [
        ("A", "2023-12-31", 100, 100),
        ("A", "2024-01-01", 100, 300),
        ("A", "2024-01-06", 200, 200),
        ("A", "2024-01-07", 100, 500),
        ("A", "2024-01-22", 100, 0),
        ("A", "2024-01-29", 100, 200),
        ("A", "2024-02-05", 0, 50),
        ("A", "2024-02-12", 100, 100),
        ("B", "2024-01-01", 200, 200.01),
        ("B", "2024-01-08", 100, 200),
        ("B", "2024-01-15", 100, 199.99),
    ]
    return make_facts_df(
        spark,
        (
            dict(zip(("platform", "event_date", "ad_spend", "revenue"), row))
            for row in rows
        ),
    )


def test_channel_ratios_are_computed_from_totals(boundaries):
    report_df = run_report(boundaries, "roas-by-channel")
    assert values(report_df, "platform", "roas", "cpa", "position") == [
        ("B", 4.425, 83.33, 1),
        ("A", 2, 142.86, 2),
    ]


def test_zero_spend_channel_sorts_first(spark):
    facts_df = make_facts_df(
        spark, [{"platform": "Paid"}, {"platform": "Unpaid", "ad_spend": 0}]
    )
    assert values(run_report(facts_df, "/roas-by-channel"), "platform", "roas") == [
        ("Unpaid", None),
        ("Paid", 4),
    ]


def test_segments_sort_by_ascending_roas_with_zero_spend_last(boundaries, as_if_large):
    expected = ["C5", "C1", "C2", "C3", "C4", "C6", "C7", "C8", "C10", "C9"]
    assert values(
        run_report(boundaries, "roas-by-campaign"), "position", "country"
    ) == list(enumerate(expected, 1))


def test_underperformers_include_median_spend_and_exclude_median_roas(boundaries):
    report_df = run_report(boundaries, "underperformers")
    assert values(report_df, "country", "roas_gap_below_median") == [
        ("C1", 3),
        ("C2", 2),
        ("C3", 1),
        ("C5", 3.5),
    ]


def test_strict_underperformers_exclude_roas_equal_to_p25(boundaries):
    report_df = run_report(boundaries, "strict-underperformers")
    assert values(report_df, "country", "roas_gap_below_p25") == [
        ("C1", 1),
        ("C5", 1.5),
    ]


def test_thresholds_are_computed_within_scope(boundaries):
    report_df = run_report(boundaries, "underperformers", Scope(channel="A"))
    assert values(report_df, "country", "median_spend", "median_roas") == [
        ("C1", 500, 2)
    ]


def test_headline_metrics(boundaries):
    metrics_df = dashboard.headline_metrics(
        waste.with_flag(aggregate_segment_roas(boundaries))
    )
    actual = values(
        metrics_df, "blended_roas", "segments", "flagged_segments", "total_wasted_spend"
    )
    assert actual == [(3.2125, 10, 2, 1200)]


def test_pagination_continues_positions_across_pages(boundaries):
    page_df = dashboard.preset_pages(boundaries, page=2, page_size=4).filter(
        "period = 'q1' AND channel IS NULL"
    )
    assert sorted(values(page_df, "position", "country", "page_count")) == [
        (9, "C10", 3),
        (10, "C9", 3),
    ]


def test_rolling_window_spans_calendar_days(sparse):
    rolling_roas = values(run_report(sparse, "rolling-roas"), "rolling_7d_roas")
    assert rolling_roas == [1, 2, 1.5, 2.5, 0, 2, None, 1, 1.0001, 2, 1.9999]


def test_weekly_change_skips_missing_weeks_and_rounds_away_from_zero(sparse):
    pct_changes = values(run_report(sparse, "wow-efficiency"), "roas_wow_pct_change")
    assert pct_changes == [None, 150, -100, None, None, None, None, 99.98, -0.01]


def test_windows_exclude_rows_before_scope_start(sparse):
    scope = Scope(date(2024, 1, 6), date(2024, 1, 7), "A")
    assert values(run_report(sparse, "rolling-roas", scope), "rolling_7d_roas") == [
        1,
        2.3333,
    ]
    weekly_df = run_report(sparse, "wow-efficiency", scope)
    assert values(weekly_df, "week_start", "weekly_spend", "prior_week_roas") == [
        (date(2024, 1, 1), 300, None)
    ]


def test_nested_aggregates_are_rounded_only_once(spark):
    facts_df = make_facts_df(spark, [{"ad_spend": 1_000_000, "revenue": "1000049.60"}])
    assert values(trends.rolling_report(facts_df), "rolling_7d_roas") == [1]


def test_max_values_preserve_precision(spark):
    max_values = {"revenue": "999999999999.99", "conversions": 2**31 - 1}
    rows = [max_values | {"ad_spend": "0.01", "country": "X"}] + [
        max_values | {"ad_spend": "9999999999.99"}
    ] * 3
    summary = waste.threshold_summary(make_facts_df(spark, rows)).first()
    assert summary.median_spend == Decimal("14999999999.99")
    assert summary.p25_roas == 100 + (Decimal("99999999999999") - 100) / 4
    assert values(
        run_report(make_facts_df(spark, rows), "roas-by-channel"), "total_conversions"
    ) == [4 * (2**31 - 1)]


def test_totals_preserve_precision_when_cents_exceed_int64(spark):
    max_revenue = Decimal("999999999999.99")
    num_rows = 200_001
    facts_df = spark.range(num_rows).selectExpr(
        "'A' AS platform", "0.29 AS ad_spend", f"{max_revenue} AS revenue"
    )
    assert aggregate_roas(facts_df, ["platform"]).first()[1:3] == (
        Decimal("0.29") * num_rows,
        max_revenue * num_rows,
    )


def test_confidence_intervals_handle_zero_variance_and_large_values(spark):
    constant_roas_rows = [
        {"ad_spend": spend, "revenue": Decimal(spend) * 3}
        for spend in ("0.07", "1234.57", "99.01")
    ]
    large_value_rows = [
        {"country": "X", "ad_spend": "9999999999.99", "revenue": revenue}
        for revenue in ("999999999999.99", 0)
    ]
    intervals = {
        row.country: row
        for row in waste.roas_intervals(
            make_facts_df(spark, constant_roas_rows + large_value_rows)
        ).collect()
    }
    assert intervals["C1"].roas_low == intervals["C1"].roas_high == 3
    assert (intervals["X"].roas_low, intervals["X"].roas_high) == (
        0,
        pytest.approx(50 + 1.96 * 50),
    )


@pytest.mark.parametrize(
    "scope",
    [Scope(channel=""), Scope(channel="a"), Scope(date(2024, 2, 1), date(2024, 1, 1))],
)
def test_unmatched_channel_or_reversed_date_range_returns_no_rows(sparse, scope):
    assert scope.apply(sparse).isEmpty()


def test_unknown_report_or_period_error_lists_valid_options(sparse):
    with pytest.raises(UnknownReport, match="roas-by-channel.*wow-efficiency"):
        run_report(sparse, "wasted-spend")
    with pytest.raises(ValueError, match="full_year"):
        Scope.period("q5")
