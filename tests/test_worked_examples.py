"""Edge-case tests for the queries, using small synthetic datasets with hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from spendsieve.queries import (
    budgets,
    cleaning,
    dashboard,
    models,
    quality,
    reports,
    requests,
    trends,
    uploads,
    waste,
)
from tests import awkward
from tests.support import (
    CSV_HEADER,
    make_csv_line,
    make_fact_rows,
    make_feed_rows,
    values,
)


@pytest.fixture
def dataset_of(spark, tmp_path):
    """Write the given tables and return a function that runs a query and collects the selected columns, sorted."""

    def create_dataset(facts=(), **tables):
        dataset_dir = awkward.write_dataset(
            tmp_path, {"ad_performance": make_fact_rows(facts), **tables}
        )

        def run(query, *columns, where="true", **options):
            return values(
                query(spark, dataset_dir, **options).filter(where).orderBy(*columns),
                *columns,
            )

        return run

    return create_dataset


def fact(
    country: str,
    spend: object,
    revenue: object,
    day: object = "2024-01-01",
    **overrides: object,
) -> dict:
    return {
        "country": country,
        "ad_spend": spend,
        "revenue": revenue,
        "event_date": day,
        **overrides,
    }


# Five segments with ROAS 1 to 5 and one with zero spend. Median spend 100, median ROAS 3, 25th percentile ROAS 2.
PORTFOLIO = [
    fact("U", 300, 300),
    fact("V", 200, 400, platform="B"),
    fact("U", 100, 300, platform="B"),
    fact("V", 100, 400),
    fact("W", 50, 250),
    fact("W", 0, 70, platform="B"),
]


def test_roas_equal_to_threshold_is_not_flagged(dataset_of):
    run = dataset_of(PORTFOLIO)
    assert run(
        waste.flagged_spend_by_channel,
        "cut",
        "platform",
        "flagged_spend",
        "flagged_share",
    ) == [
        ("median", None, 500, 0.6667),
        ("median", "A", 300, 0.6667),
        ("median", "B", 200, 0.6667),
        ("p25", None, 300, 0.4),
        ("p25", "A", 300, 0.6667),
        ("p25", "B", 0, 0),
    ]
    flag_columns = ("flagged_overall", "flagged_in_platform", "flagged_in_country")
    assert run(
        waste.underperformers_among_peers, "platform", "country", *flag_columns
    ) == [
        ("A", "U", True, True, True),
        ("B", "V", False, True, True),
    ]


def test_repeated_cut_recomputes_thresholds_each_iteration(dataset_of):
    iterations = dataset_of(PORTFOLIO)(
        waste.repeated_strict_cut, "wave", "roas", "median_spend", "p25_roas"
    )
    assert iterations == [
        (1, 1, 100, 2),
        (2, 2, 100, 2.75),
        (3, 3, 75, 3.5),
        (4, 4, 50, 4.25),
    ]


def test_spend_efficiency_curve_and_reallocation_targets(dataset_of):
    run = dataset_of(PORTFOLIO)
    curve = run(
        budgets.spend_efficiency_curve, "position", "cumulative_spend", "remaining_roas"
    )
    assert curve == [
        (1, 300, 3),
        (2, 500, 3.8),
        (3, 600, 4.3333),
        (4, 700, 5),
        (5, 750, None),
    ]
    targets = run(
        budgets.reallocation_targets,
        "country",
        "target_platform",
        "target_roas",
        "revenue_gain",
    )
    assert targets == [("U", "B", 3, 600)]


def test_preset_kpis_and_performance_cube_totals(dataset_of):
    run = dataset_of(PORTFOLIO)
    columns = (
        "period",
        "channel",
        "segments",
        "median_spend",
        "p25_roas",
        "total_wasted_spend",
    )
    preset_filter = "period = 'q1' OR period = 'q2' AND channel = 'A'"
    assert run(dashboard.dashboard_kpis_all_presets, *columns, where=preset_filter) == [
        ("q1", None, 6, 100, 2, 300),
        ("q1", "A", 3, 100, 2.5, 300),
        ("q1", "B", 3, 100, 2.25, 200),
        ("q2", "A", 0, 0, 0, 0),
    ]
    country_rollup_filter = "coalesce(platform, campaign_type, industry) IS NULL"
    cube = run(
        reports.performance_cube,
        "country",
        "roas",
        "cpa",
        "cpc",
        where=country_rollup_filter,
    )
    assert cube == [
        (None, 2.2933, 12.5, 1.25),
        ("U", 1.5, 20, 2),
        ("V", 2.6667, 15, 1.5),
        ("W", 6.4, 2.5, 0.25),
    ]


def test_streak_resets_on_inactive_quarter_but_not_at_year_boundary(dataset_of):
    days = ["2023-12-31", "2024-01-01", "2024-07-01"]
    facts = [
        *(fact("bad", 100, 100, day) for day in days),
        *(fact("good", 100, 900, d) for d in [*days, "2024-04-01"]),
    ]
    columns = (
        "country",
        "active_quarters",
        "flagged_quarters",
        "longest_streak",
        "first_flagged",
        "wasted_spend",
    )
    assert dataset_of(facts)(waste.persistent_underperformers, *columns) == [
        ("bad", 3, 3, 2, date(2023, 10, 1), 300)
    ]


def test_segment_without_new_rows_can_become_flagged(dataset_of):
    run = dataset_of(
        [fact("X", 100, 100), fact("Y", 100, 300), fact("X", 0, 900, "2024-03-31")]
    )
    history = run(
        waste.wasted_spend_history,
        "month_start",
        "p25_roas",
        "flagged_segments",
        "newly_flagged",
        "cleared",
    )
    assert history == [
        (date(2024, 1, 1), 1.5, 1, 1, 0),
        (date(2024, 3, 1), 4.75, 1, 1, 1),
    ]


def test_elasticity_controls_for_segment_fixed_effects(dataset_of):
    sqrt_facts = [
        fact("X", 1, 10),
        fact("X", 4, 20),
        fact("Y", 9, 3),
        fact("Y", 16, 4),
        fact("Y", 25, 0),
    ]
    run = dataset_of(
        [*sqrt_facts, fact("X", 5, 1, platform="B"), fact("X", 5, 9, platform="B")]
    )
    curves = run(
        models.spend_response_curves,
        "platform",
        "row_count",
        "elasticity",
        "marginal_roas",
    )
    assert curves == [
        ("A", 4, pytest.approx(0.5), pytest.approx(0.5 * 37 / 30)),
        ("B", 2, None, None),
    ]


def test_rolling_window_covers_current_and_six_preceding_days(dataset_of):
    segment_facts = [
        fact("X", 100, 100),
        fact("X", 100, 300, "2024-01-07"),
        fact("X", 100, 700, "2024-01-08"),
    ]
    run = dataset_of([*segment_facts, fact("Y", 200, 0, "2024-01-02")])
    rolling = run(
        trends.segment_rolling_7d_roas,
        "rolling_7d_roas",
        "channel_rolling_7d_roas",
        where="country = 'X'",
    )
    assert rolling == [(1, 1), (2, 1), (5, 2.5)]


def test_week_over_week_changes_skip_inactive_weeks(dataset_of):
    week_3 = [
        fact("X", 300, 900, "2024-01-21"),
        fact("Y", 100, 200, "2024-01-15"),
        fact("new", 50, 0, "2024-01-15"),
    ]
    run = dataset_of([fact("X", 100, 400), fact("Y", 100, 200), *week_3])
    columns = (
        "country",
        "prior_week_start",
        "roas_wow_pct_change",
        "revenue_shortfall",
    )
    assert run(trends.segment_wow_decliners, *columns) == [
        ("X", date(2024, 1, 1), -25, 300)
    ]
    decomposition = run(
        trends.wow_mix_and_rate,
        "matched_segments",
        "prior_roas",
        "roas_at_prior_mix",
        "current_roas",
    )
    assert decomposition == [(2, 3, 2.5, 2.75)]


def test_anomaly_detection_requires_fourteen_baseline_days(dataset_of):
    revenues = [100, 200] * 6 + [100, 9000, 9000]
    run = dataset_of(
        fact("X", 100, revenue, date(2024, 1, 1) + timedelta(n))
        for n, revenue in enumerate(revenues)
    )
    columns = ("baseline_days", "baseline_median", "baseline_mad", "is_anomaly")
    spikes = run(trends.daily_roas_anomalies, *columns, where="daily_roas = 90")
    assert spikes == [(13, None, None, False), (14, 1.5, 0.5, True)]


def test_calendar_gaps_and_weekly_trend_across_quarter_boundary(dataset_of):
    facts = [
        fact("X", 0, 0, "2024-09-26"),
        fact("X", 10, 20, "2024-09-30"),
        fact("X", 30, 40, "2024-10-01"),
    ]
    run = dataset_of([*facts, fact("X", 0, 0, "2024-09-28", platform="B")])
    gaps = run(
        trends.channel_calendar_gaps,
        "platform",
        "gap_start",
        "gap_days",
        "shared_idle_days",
    )
    assert gaps == [("A", date(2024, 9, 27), 3, 2)]
    weekly_totals = run(
        dashboard.weekly_trend,
        "period",
        "spend",
        "revenue",
        where="week_start = '2024-09-30'",
    )
    assert weekly_totals == [("full_year", 40, 60), ("q3", 10, 20), ("q4", 30, 40)]


def test_scope_starting_mid_week_excludes_earlier_rows(dataset_of):
    excluded = [
        fact("X", 1000, 0, f"2024-01-0{day}", platform=name)
        for day, name in [(2, "A"), (9, "A"), (4, "B")]
    ]
    included = [fact("X", 100, 400, "2024-01-03"), fact("Y", 300, 300, "2024-01-08")]
    routes = [
        "/roas-by-channel",
        "/roas-by-campaign",
        "/underperformers",
        "/rolling-roas",
        "/wow-efficiency",
    ]
    request_rows = [
        (n, datetime.now(UTC), route, "2024-01-03", "2024-01-08", "A")
        for n, route in enumerate(routes)
    ]
    run = dataset_of(excluded + included, report_requests=request_rows)
    assert run(requests.scoped_roas_by_channel, "platform", "roas", "cpa") == [
        ("A", 1.75, 20)
    ]
    assert run(requests.scoped_roas_by_campaign, "position", "country", "roas") == [
        (1, "Y", 1),
        (2, "X", 4),
    ]
    assert run(
        requests.scoped_underperformers,
        "country",
        "median_spend",
        "roas_gap_below_median",
    ) == [("Y", 200, 1.5)]
    assert run(requests.scoped_rolling_roas, "daily_spend", "rolling_7d_roas") == [
        (100, 4),
        (300, 1.75),
    ]
    weeks = run(
        requests.scoped_wow_efficiency,
        "week_start",
        "weekly_roas",
        "roas_wow_pct_change",
    )
    assert weeks == [(date(2024, 1, 1), 4, None), (date(2024, 1, 8), 1, -75)]


def test_distinguishes_duplicate_rows_from_repeated_keys(dataset_of):
    run = dataset_of(
        [
            fact("X", 10, 1),
            fact("X", 10, 1),
            fact("X", 10, 2),
            fact("x", 7, 1, "2024-01-04"),
        ]
    )
    profile = run(
        quality.dataset_profile,
        "row_count",
        "segments",
        "idle_days",
        "duplicate_rows",
        "repeated_keys",
    )
    assert profile == [(4, 2, 2, 1, 1)]
    repeated_keys = run(
        quality.repeated_segment_days,
        "country",
        "row_count",
        "distinct_rows",
        "duplicate_spend",
    )
    assert repeated_keys == [("X", 3, 2, 10)]


def test_ratio_deviation_of_exactly_two_percent_is_within_tolerance(dataset_of):
    run = dataset_of(
        [
            {"roas": "4.08"},
            {"roas": "3.92"},
            {"roas": "4.0801", "cpc": "2.05"},
            {"conversions": 0},
        ]
    )
    columns = (
        "roas_drifts",
        "cpc_drifts",
        "cpa_drifts",
        "drifting_rows",
        "drifting_spend",
    )
    assert run(quality.stored_ratio_audit, *columns) == [(1, 1, 1, 2, 400)]


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(
    dataset_of,
):
    run = dataset_of(
        {"country": name}
        for name in ["São Tomé", "São Tomé", "SÃO\xa0 TOMÉ ", "Sao Tome"]
    )
    variants = run(quality.dimension_spelling_variants, "row_count", "main_spelling")
    assert variants == [(1, "São Tomé"), (2, "São Tomé")]


def test_report_filters_and_feed_cleaning(dataset_of):
    days = ["2023-12-31", "2024-01-01", "2024-03-31", "2024-04-01"]
    facts = [fact("X", n, 0, day, platform="AB"[n % 2]) for n, day in enumerate(days)]
    run = dataset_of(facts, ad_feed=make_feed_rows([{}, {"ad_spend": "1e11"}]))
    assert run(reports.filter_date_range, "id") == [2, 3]
    assert (
        run(reports.filter_channel, "id"),
        run(reports.filter_channel, "id", channel="A"),
    ) == ([1, 2, 3, 4], [1, 3])
    assert run(reports.biggest_channel_facts, "id") == [2, 4]
    assert run(cleaning.clean_feed, "line_no", "ad_spend") == [(1, 200)]


@pytest.fixture
def archive(dataset_of):
    """Upload history where Y is removed and re-added, upload 3 is rejected, and 4 and 5 arrive on the same day."""
    line_x = make_csv_line(country="X")
    line_y = make_csv_line(country="Y")
    files = {
        1: (2, CSV_HEADER, [line_x, line_y]),
        2: (3, CSV_HEADER, [line_x, "", make_csv_line(revenue=-1, ctr=100)]),
        3: (
            4,
            CSV_HEADER,
            [make_csv_line(ctr="99.99994"), make_csv_line(ctr=" 99.99995")],
        ),
        4: (5, CSV_HEADER, [line_x, line_y]),
        5: (
            5,
            CSV_HEADER,
            [line_x, line_x, line_y, make_csv_line(country="Z", ad_spend=400)],
        ),
        6: (6, CSV_HEADER.replace("CPC", "cpc"), [line_x]),
    }
    events = [
        (n, "raw/a.csv", datetime(2024, 1, day, tzinfo=UTC), header)
        for n, (day, header, _) in files.items()
    ]
    lines = [
        (n, *line)
        for n, (*_, csv_lines) in files.items()
        for line in enumerate(csv_lines)
    ]
    return dataset_of(feed_uploads=events, upload_lines=lines)


def test_constraint_violations_and_upload_statuses(archive):
    assert archive(
        uploads.constraint_violations, "upload_id", "line_no", "bad_value"
    ) == [(3, 1, "99.99995")]
    assert archive(
        uploads.upload_ledger,
        "upload_id",
        "status",
        "rows_seen",
        "rows_kept",
        "live_upload_id",
    ) == [
        (1, "loaded", 2, 2, 1),
        (2, "loaded", 2, 1, 2),
        (3, "overflow", 2, 2, 2),
        (4, "loaded", 2, 2, 4),
        (5, "loaded", 4, 4, 5),
        (6, "bad_header", None, None, 5),
    ]


def test_snapshot_diff_version_history_and_reporting_lag(archive):
    changes = archive(
        uploads.snapshot_diff, "country", "change_type", "old_rows", "new_spend"
    )
    assert changes == [("X", "restated", 1, 400), ("Z", "added", None, 400)]
    versions = archive(
        uploads.segment_version_history, "country", "from_upload_id", "to_upload_id"
    )
    assert versions == [
        ("X", 1, 5),
        ("X", 5, None),
        ("Y", 1, 2),
        ("Y", 4, None),
        ("Z", 5, None),
    ]
    lag_curve = archive(
        uploads.reporting_lag_curve,
        "age_days",
        "observations",
        "spend_share",
        "revenue_share",
    )
    assert lag_curve == [(1, 1, 0.4, 0.5), (2, 1, 0.2, 0.25)]
