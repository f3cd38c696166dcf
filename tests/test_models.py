"""Test that models beat their baselines on holdout data, recover synthetic effects, and handle edge cases."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_diff,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from spendsieve.models import (
    attribution,
    clusters,
    conversion,
    forecast,
    mix,
    revenue,
    suggestions,
    waste_risk,
)
from spendsieve.operators.budgets import capped_reallocation, market_budgets
from spendsieve.operators.totals import aggregate_roas
from spendsieve.queries import models
from spendsieve.queries import sql_parts as sql
from spendsieve.queries.budgets import optimal_market_budgets
from spendsieve.schema import MARKET_KEYS, SEGMENT
from spendsieve.sources.datasets import read_facts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_dataset_path,
    connect_duckdb,
    make_facts_df,
    values,
)

MAX_EVENT_DATE_SQL = "(SELECT max(event_date) FROM ad_performance)"


@pytest.fixture
def sample_dir():
    return get_dataset_path("sf0.01")


def to_numeric_pandas(df: DataFrame) -> pd.DataFrame:
    decimal_casts = {
        name: col(name).cast("double")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    return df.withColumns(decimal_casts).toArrow().to_pandas()


def build_holdout_sql(outcome_col: str, exposure_col: str) -> str:
    rate_sql = f"sum({outcome_col})::DOUBLE / sum({exposure_col})"
    return f"""(
        WITH usable AS (SELECT *, event_date > {MAX_EVENT_DATE_SQL} - 91 AS is_test FROM ad_performance WHERE {exposure_col} > 0)
        SELECT *, coalesce((SELECT {rate_sql} FROM usable u WHERE NOT is_test AND u.platform = t.platform),
                           (SELECT {rate_sql} FROM usable WHERE NOT is_test), 0) AS baseline_rate
        FROM usable t WHERE is_test)"""


def assert_finite_and_in_range(series: pd.Series, upper_bound: float = np.inf) -> None:
    assert np.isfinite(series).all() and series.between(0, upper_bound).all()


def relative_absolute_error(
    predicted: pd.Series, baseline: pd.Series, actual: pd.Series
) -> float:
    return (predicted - actual).abs().sum() / (baseline - actual).abs().sum()


def test_revenue_model(spark, data_dir, sample_dir):
    result_df = models.revenue_model(spark, data_dir)
    expected_sql = f"""SELECT id, ad_spend, revenue, ad_spend * baseline_rate AS baseline_revenue
                   FROM {build_holdout_sql("revenue", "ad_spend")}"""
    assert_matches_sql(result_df.drop("predicted_revenue"), expected_sql, data_dir)
    pdf = to_numeric_pandas(result_df)
    assert_finite_and_in_range(pdf.predicted_revenue)
    if data_dir == sample_dir:
        assert (
            relative_absolute_error(
                pdf.predicted_revenue, pdf.baseline_revenue, pdf.revenue
            )
            < 0.8
        )


def test_conversion_model(spark, data_dir, sample_dir):
    result_df = models.conversion_rate_model(spark, data_dir)
    expected_sql = f"""SELECT {sql.SEGMENT_KEYS}, sum(clicks) AS test_clicks, sum(conversions) AS test_conversions, baseline_rate
                   FROM {build_holdout_sql("conversions", "clicks")} GROUP BY ALL"""
    assert_matches_sql(result_df.drop("predicted_rate"), expected_sql, data_dir)
    pdf = to_numeric_pandas(result_df)
    assert_finite_and_in_range(pdf.predicted_rate, 1)
    if data_dir == sample_dir:
        predicted = pdf.predicted_rate * pdf.test_clicks
        baseline = pdf.baseline_rate * pdf.test_clicks
        assert relative_absolute_error(predicted, baseline, pdf.test_conversions) < 0.8


def test_forecast(spark, data_dir, sample_dir):
    result_df = models.channel_revenue_forecast(spark, data_dir)
    daily_revenue_sql = """(SELECT coalesce(sum(revenue), 0) FROM ad_performance f
                 WHERE f.platform = h.platform AND f.event_date = {})"""
    expected_sql = f"""
        SELECT platform, start + ahead AS event_date, {daily_revenue_sql.format("start + ahead")} AS actual_revenue,
               {daily_revenue_sql.format("start - 7 + ahead % 7")} AS baseline_revenue
        FROM (SELECT DISTINCT platform, {MAX_EVENT_DATE_SQL} - 27 AS start, unnest(range(28))::INTEGER AS ahead
              FROM (SELECT DISTINCT platform FROM ad_performance WHERE event_date <= {MAX_EVENT_DATE_SQL} - 28)) h"""
    assert_matches_sql(result_df.drop("forecast_revenue"), expected_sql, data_dir)
    pdf = to_numeric_pandas(result_df)
    assert_finite_and_in_range(pdf.forecast_revenue)
    if data_dir == sample_dir:
        assert (
            relative_absolute_error(
                pdf.forecast_revenue, pdf.baseline_revenue, pdf.actual_revenue
            )
            < 0.95
        )


def test_forecast_extrapolates_weekly_seasonality(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(70)]
    facts_df = make_facts_df(
        spark, [{"event_date": day, "revenue": 100 * day.isoweekday()} for day in days]
    )
    forecast_df = forecast.revenue_forecast(facts_df, horizon=7, held_out=0)
    assert values(forecast_df, "forecast_revenue") == pytest.approx(
        [100, 200, 300, 400, 500, 600, 700]
    )
    assert set(values(forecast_df, "actual_revenue")) == {None}


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(forecast.revenue_forecast, "forecast_revenue"), (waste_risk.waste_risk, "risk")],
)
def test_oldest_history_affects_predictions(spark, model, prediction):
    facts_df = read_facts(spark, get_dataset_path("sf0.001"))
    inactive_df = facts_df.where("event_date < '2024-02-01'").withColumn(
        "country", concat(lit("former "), "country")
    )
    assert sum(values(model(facts_df.union(inactive_df)), prediction)) != pytest.approx(
        sum(values(model(facts_df), prediction))
    )


def test_waste_risk(spark, data_dir, sample_dir):
    result_df = models.next_quarter_waste_risk(spark, data_dir)
    quarter_sql = f"(SELECT * FROM ad_performance WHERE date_diff('quarter', event_date, {MAX_EVENT_DATE_SQL}) = {{}})"
    expected_sql = f"""
        SELECT {sql.SEGMENT_KEYS}, coalesce(is_flagged, false) AS was_flagged
        FROM (SELECT DISTINCT {sql.SEGMENT_KEYS} FROM {quarter_sql.format(1)})
        LEFT JOIN {sql.segments_with_flag(quarter_sql.format(0))} USING ({sql.SEGMENT_KEYS})"""
    assert_matches_sql(result_df.drop("risk"), expected_sql, data_dir)
    pdf = to_numeric_pandas(result_df)
    assert_finite_and_in_range(pdf.risk, 1)
    if data_dir == sample_dir:
        num_positives = pdf.was_flagged.sum()
        num_negatives = (~pdf.was_flagged).sum()
        assert (
            pdf.risk.rank()[pdf.was_flagged].mean() - (num_positives + 1) / 2
        ) / num_negatives > 0.85


@pytest.mark.parametrize(
    ("model", "days", "columns"),
    [
        (revenue.revenue_backtest, 91, ["id", "predicted_revenue"]),
        (conversion.conversion_backtest, 91, [*SEGMENT, "predicted_rate"]),
        (forecast.revenue_forecast, 28, ["platform", "event_date", "forecast_revenue"]),
        (waste_risk.waste_risk, 90, [*SEGMENT, "risk"]),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, model, days, columns):
    facts_df = read_facts(spark, get_dataset_path("sf0.001"))
    is_holdout = (
        date_diff(lit(facts_df.agg(F.max("event_date")).first()[0]), "event_date")
        < days
    )
    label_cols = ("revenue", "conversions")
    perturbed_df = facts_df.withColumns(
        {name: when(is_holdout, 7).otherwise(col(name)) for name in label_cols}
    )
    assert_same_rows(
        model(perturbed_df).select(columns).collect(),
        model(facts_df).select(columns).collect(),
    )


def test_predictions_are_zero_without_history(spark):
    facts_df = make_facts_df(spark, [{}])
    assert values(
        revenue.revenue_backtest(facts_df), "baseline_revenue", "predicted_revenue"
    ) == [(0, 0)]
    assert values(
        conversion.conversion_backtest(facts_df), "baseline_rate", "predicted_rate"
    ) == [(0, 0)]


def test_clusters_converge_and_explain_variance(spark, data_dir):
    pdf = to_numeric_pandas(models.segment_clusters(spark, data_dir))
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT {sql.SEGMENT_KEYS}, ln(sum(ad_spend)), ln(1 + sum(revenue) / sum(ad_spend)),
                   sum(clicks) / sum(impressions),
                   sum(conversions) / sum(clicks)
            FROM ad_performance GROUP BY ALL HAVING least(sum(ad_spend), sum(impressions), sum(clicks)) > 0"""
    )
    assert_same_rows(
        pdf.drop(columns="cluster_id").itertuples(index=False), expected.fetchall()
    )
    if pdf.empty:
        return
    features = pdf[list(clusters.FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.cluster_id).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.cluster_id]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    spends = [200] * 40 + ["200.01", "200.02", "200.03", 9_000_000][: distinct - 1]
    facts_df = make_facts_df(
        spark,
        [{"country": f"C{n}", "ad_spend": spend} for n, spend in enumerate(spends)],
    )
    assert set(values(clusters.segment_clusters(facts_df), "cluster_id")) == set(
        range(distinct)
    )


def assert_factors_fit(result_df: DataFrame, facts_df: DataFrame) -> None:
    marginals = to_numeric_pandas(result_df)
    facts_pdf = to_numeric_pandas(facts_df.where("ad_spend > 0"))
    factor_tables = {
        name: marginals[marginals.dimension == name]
        .set_index("dimension_value")
        .sort_index()
        for name in SEGMENT
    }
    facts_pdf["fitted"] = facts_pdf.ad_spend * np.prod(
        [facts_pdf[name].map(table.factor) for name, table in factor_tables.items()],
        axis=0,
    )
    assert_finite_and_in_range(marginals.factor)
    for name, table in factor_tables.items():
        totals = facts_pdf.groupby(name)[["ad_spend", "revenue", "fitted"]].sum()
        assert list(table.index) == list(totals.index)
        np.testing.assert_allclose(
            table[["total_spend", "total_revenue", "fitted_revenue"]], totals, rtol=1e-9
        )
        np.testing.assert_allclose(totals.fitted, totals.revenue, rtol=0.005)
        if name != "platform" and facts_pdf.revenue.any():
            assert np.average(table.factor, weights=table.total_spend) == pytest.approx(
                1, abs=1e-9
            )


def test_mix_factors_reproduce_marginal_totals(spark, data_dir):
    assert_factors_fit(
        models.mix_adjusted_roas(spark, data_dir), read_facts(spark, data_dir)
    )


def test_mix_factors_fit_large_grid_with_industries_spanning_batches(spark):
    grid_df = spark.range(120_000).selectExpr(
        "string(id % 20) AS platform",
        "string(id div 20 % 20) AS campaign_type",
        "string(id div 400) AS country",
        "string(pmod(hash(id), 3) * pmod(hash(-id), 4)) AS industry",
        "CAST(1 + pmod(xxhash64(id), 90) AS decimal(12,2)) AS ad_spend",
    )
    revenue_sql = "CAST(ad_spend * (1 + int(platform)) * (1 + int(country) % 7) + int(industry) AS decimal(14,2))"
    facts_df = grid_df.withColumn("revenue", expr(revenue_sql))
    assert_factors_fit(mix.mix_adjusted_roas(facts_df), facts_df)


def test_mix_adjustment_controls_for_industry_confounding(spark):
    cells = [
        ("A", "rich", 300, 3000),
        ("A", "poor", 100, 100),
        ("B", "rich", 100, 2000),
        ("B", "poor", 400, 800),
    ]
    rows = [
        dict(zip(("platform", "industry", "ad_spend", "revenue"), cell))
        for cell in cells
    ]
    facts_df = make_facts_df(
        spark, [*rows, {"industry": "rich", "country": "Barren", "revenue": 0}]
    )
    result_df = mix.mix_adjusted_roas(facts_df)
    assert_factors_fit(result_df, facts_df)
    factors = dict(values(result_df, "dimension_value", "factor"))
    assert factors["B"] / factors["A"] == pytest.approx(2, rel=0.02)


def test_mix_factors_fit_without_finite_optimum(spark):
    zero_revenue_row = {"platform": "B", "revenue": 0, "ad_spend": 5000}
    facts_df = make_facts_df(
        spark, [{}, zero_revenue_row, {"platform": "B", "industry": "Toys"}]
    )
    assert_factors_fit(mix.mix_adjusted_roas(facts_df), facts_df)


def test_mix_factors_are_zero_without_revenue(spark):
    assert values(
        mix.mix_adjusted_roas(make_facts_df(spark, [{"revenue": 0}])), "factor"
    ) == [0, 0, 0, 0]


def assert_budgets_match_bisection(result_df: DataFrame) -> None:
    segments_by_market = defaultdict(list)
    for row in result_df.collect():
        segments_by_market[row.industry, row.country].append(row[4:])
    for segments in segments_by_market.values():
        spend, total_revenue, new_spend, projected_revenue = np.array(
            segments, dtype=float
        ).T
        low, high = -120.0, 120.0
        for _ in range(70):
            mid = (low + high) / 2
            optimal_spend = np.clip(
                np.exp(mid) * total_revenue**2 / spend, spend / 2, spend * 2
            )
            low, high = (mid, high) if optimal_spend.sum() < spend.sum() else (low, mid)
        np.testing.assert_allclose(new_spend, optimal_spend, rtol=1e-9)
        np.testing.assert_allclose(
            projected_revenue, total_revenue * np.sqrt(optimal_spend / spend), rtol=1e-9
        )


def test_market_budgets_are_optimal(spark, data_dir):
    result_df = optimal_market_budgets(spark, data_dir)
    expected_sql = f"""SELECT {sql.SEGMENT_KEYS}, total_spend, total_revenue FROM {sql.performance(sql.SEGMENT_KEYS)}
                   WHERE total_spend > 0 AND total_revenue > 0"""
    assert_matches_sql(
        result_df.drop("new_spend", "projected_revenue"), expected_sql, data_dir
    )
    assert_budgets_match_bisection(result_df)


def test_market_budgets_with_extreme_roas_or_all_segments_at_bounds(spark):
    extreme_segments = [
        ("X", "0.01", "999999999999.99"),
        ("X", 100, 300),
        ("X", 120, 310),
        ("X", 90, "0.01"),
    ]
    segments_at_bounds = [("Y", 100, 9000), ("Y", 200, 1)]
    rows = [
        {
            "platform": f"P{n}",
            "country": country,
            "ad_spend": spend,
            "revenue": total_revenue,
        }
        for n, (country, spend, total_revenue) in enumerate(
            extreme_segments + segments_at_bounds
        )
    ]
    assert_budgets_match_bisection(market_budgets(make_facts_df(spark, rows)))


@pytest.mark.parametrize(
    ("pool", "extras"), [(150, [10, 40, 100]), (9000, [10, 100, 100])]
)
def test_reallocation_redistributes_spend_above_cap(spark, pool, extras):
    segments = [(pool, 1), (100, 100), (100, 200), (100, 600), (10, 1000)]
    rows = [
        {"country": f"C{n}", "ad_spend": spend, "revenue": total_revenue}
        for n, (spend, total_revenue) in enumerate(segments)
    ]
    assert sorted(
        values(capped_reallocation(make_facts_df(spark, rows)), "extra_spend")
    ) == pytest.approx(extras)


def test_attribution_accounts_for_all_revenue(spark, data_dir):
    result_df = models.media_mix_attribution(spark, data_dir)
    expected_sql = """SELECT industry, country, platform, sum(ad_spend) AS total_spend, sum(revenue) AS reported_revenue
                  FROM ad_performance GROUP BY ALL"""
    assert_matches_sql(result_df.select(result_df.columns[:5]), expected_sql, data_dir)
    pdf = to_numeric_pandas(result_df)
    assert_finite_and_in_range(pdf.attributed_revenue)
    assert not pdf.attributed_revenue[pdf.total_spend == 0].any()
    markets = pdf.groupby(list(MARKET_KEYS))
    explained_revenue = markets.attributed_revenue.sum() + markets.market_baseline.max()
    np.testing.assert_allclose(explained_revenue, markets.reported_revenue.sum())


def test_attribution_recovers_synthetic_effect_in_dense_and_sparse_markets(spark):
    rng = np.random.default_rng(3)
    video_spend, search_spend = rng.choice([1, 400, 2500], (2, 70))
    adstock, rows, total_effect = 0.0, [], 0.0
    for week in range(70):
        adstock = 0.6 * adstock + video_spend[week]
        effect = round(50 * adstock**0.75, 2)
        day = str(date(2024, 1, 1) + timedelta(weeks=week))
        total_effect += effect
        rows += [
            {
                "event_date": day,
                "platform": "Video",
                "ad_spend": video_spend[week],
                "revenue": f"{effect * 0.2:.2f}",
            },
            {
                "event_date": day,
                "platform": "Search",
                "ad_spend": search_spend[week],
                "revenue": f"{effect * 0.8:.2f}",
            },
            {
                "event_date": day,
                "country": "Steady",
                "ad_spend": 10**7,
                "revenue": 10**8,
            },
        ]
    rows += [row | {"country": "Thin"} for row in rows[:6] if "country" not in row]
    result = attribution.media_mix(make_facts_df(spark, rows)).collect()
    dense, sparse = (
        {row.platform: row for row in result if row.country == country}
        for country in ("C1", "Thin")
    )
    assert sparse["Video"].evidence_weight == 0 < 0.9 < dense["Video"].evidence_weight
    assert (sparse["Video"].carry_over, sparse["Video"].saturation) == pytest.approx(
        (0.6, 0.75)
    )
    assert sparse["Video"].attributed_revenue > 1.5 * float(
        sparse["Video"].reported_revenue
    )
    assert sparse["Search"].attributed_revenue < 0.7 * float(
        sparse["Search"].reported_revenue
    )
    assert (dense["Video"].carry_over, dense["Video"].saturation) == pytest.approx(
        (0.6, 0.75)
    )
    assert (
        dense["Video"].attributed_revenue
        > 0.85 * total_effect
        > 10 * dense["Search"].attributed_revenue
    )


def test_suggestions_are_untried_and_ranked(spark, data_dir):
    pdf = to_numeric_pandas(
        models.untried_segment_suggestions(spark, data_dir)
    ).sort_values([*MARKET_KEYS, "position"])
    existing_segments = set(
        connect_duckdb(data_dir)
        .sql(f"SELECT DISTINCT {sql.SEGMENT_KEYS} FROM ad_performance")
        .fetchall()
    )
    active_markets = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT industry, country FROM ad_performance WHERE ad_spend > 0")
        .fetchall()
    )
    missing_markets = set(active_markets) - set(zip(pdf.industry, pdf.country))
    suggested_tactics = {
        (platform.lower(), campaign_type.lower())
        for platform, campaign_type in zip(pdf.platform, pdf.campaign_type)
    }
    for market in missing_markets:
        assert suggested_tactics <= {
            (segment[0].lower(), segment[1].lower())
            for segment in existing_segments
            if segment[2:] == market
        }
    assert pdf.empty == (not existing_segments)
    assert existing_segments.isdisjoint(pdf[list(SEGMENT)].itertuples(index=False))
    assert_finite_and_in_range(pdf.expected_roas)
    markets = pdf.groupby(list(MARKET_KEYS))
    assert (pdf.position == markets.cumcount() + 1).all() and pdf.position.between(
        1, 3
    ).all()
    assert not (markets.expected_roas.diff() > 0).any()


def test_expected_roas_beats_channel_baseline_on_holdout_segments(spark, sample_dir):
    facts_df = read_facts(spark, sample_dir)
    is_holdout = pmod(xxhash64(*SEGMENT), lit(5)) == 0
    channel_roas_df = aggregate_roas(
        facts_df.where(~is_holdout), ["platform"]
    ).selectExpr("platform", "roas AS channel_roas")
    candidates_df = (
        aggregate_roas(facts_df.where(is_holdout), SEGMENT)
        .where("total_spend > 0")
        .join(channel_roas_df, "platform")
    )
    pdf = to_numeric_pandas(
        suggestions.predict_expected_roas(facts_df.where(~is_holdout), candidates_df)
    )
    assert relative_absolute_error(pdf.expected_roas, pdf.channel_roas, pdf.roas) < 0.9


def test_suggestions_rank_best_channel_per_country_first(spark):
    rng = np.random.default_rng(5)
    best_channel_by_country = {"North": "A", "South": "B"}
    rows = [
        {
            "platform": platform,
            "country": country,
            "industry": f"I{n}",
            "revenue": base_revenue + rng.integers(100),
        }
        for country in best_channel_by_country
        for platform in "AB"
        for base_revenue in [
            1200 if best_channel_by_country[country] == platform else 400
        ]
        for n in range(12)
    ]
    new_market_rows = [
        {"platform": "C", "country": country, "industry": "New"}
        for country in best_channel_by_country
    ]
    top_ranked_df = suggestions.untried_suggestions(
        make_facts_df(spark, rows + new_market_rows)
    ).where("position = 1")
    assert (
        dict(values(top_ranked_df.where("industry = 'New'"), "country", "platform"))
        == best_channel_by_country
    )


def test_suggestions_include_rare_tactics_and_ignore_case_and_whitespace(spark):
    existing_pairs = [
        ("North", "Video Ads"),
        ("East", "Video Ads"),
        ("South", "VIDEO  ads"),
        ("West", "Radio"),
    ]
    facts_df = make_facts_df(
        spark,
        [
            {"country": country, "platform": platform}
            for country, platform in existing_pairs
        ],
    )
    suggested_pairs = sorted(
        values(suggestions.untried_suggestions(facts_df), "country", "platform")
    )
    assert suggested_pairs == [
        ("East", "Radio"),
        ("North", "Radio"),
        ("South", "Radio"),
        ("West", "Video Ads"),
    ]
