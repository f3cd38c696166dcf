"""Test that sketches and samples match exact results within their error bounds."""

from collections import defaultdict
from math import ceil, floor

import numpy as np
import pytest

from spendsieve.operators.sketches import channel_sample
from spendsieve.queries import estimates
from spendsieve.queries import sql_parts as sql
from spendsieve.sources.datasets import read_facts
from tests.support import assert_same_rows, get_dataset_path, connect_duckdb, values

SEGMENT_PERFORMANCE_SQL = sql.performance(sql.SEGMENT_KEYS)


@pytest.fixture
def sample_dir():
    return get_dataset_path("sf0.1")


def assert_near_quantile(estimate, population: list, probability: float) -> None:
    sorted_values = sorted(value for value in population if value is not None)
    if not sorted_values:
        assert estimate is None
        return
    size = len(sorted_values)
    min_rank = max(floor((probability - 0.01) * size), 1)
    max_rank = min(ceil((probability + 0.01) * size) + 1, size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_thresholds_are_within_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT platform, list(total_spend), list(roas) FROM {SEGMENT_PERFORMANCE_SQL} GROUP BY ROLLUP (platform) HAVING count(*) > 0"
    )
    actual = {
        row.platform: row
        for row in estimates.approx_segment_thresholds(spark, data_dir).collect()
    }
    for platform, spend_values, roas_values in exact.fetchall():
        row = actual.pop(platform)
        assert row.segments == len(spend_values)
        assert_near_quantile(row.median_spend, spend_values, 0.5)
        assert_near_quantile(row.median_roas, roas_values, 0.5)
        assert_near_quantile(row.p25_roas, roas_values, 0.25)
    assert not actual


def test_approx_underperformers_applies_estimated_thresholds_exactly(spark, data_dir):
    segments = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT {sql.SEGMENT_KEYS}, total_spend, total_revenue, roas FROM {SEGMENT_PERFORMANCE_SQL}"
        )
        .fetchall()
    )
    actual = estimates.approx_underperformers(spark, data_dir).collect()
    assert bool(actual) == bool(segments)
    for spend, roas in {row[-2:] for row in actual}:
        assert_near_quantile(spend, [row[4] for row in segments], 0.5)
        assert_near_quantile(roas, [row[6] for row in segments], 0.25)
        assert_same_rows(
            actual,
            [
                (*row, spend, roas)
                for row in segments
                if row[4] >= spend and row[4] and row[6] < roas
            ],
        )


def test_approx_active_segments_are_within_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""WITH seen AS (SELECT DISTINCT platform, event_date, hash({sql.SEGMENT_KEYS}) AS segment FROM ad_performance),
            weeks AS (SELECT platform, event_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS event_date, segment FROM seen),
            debuts AS (SELECT platform, min(event_date) AS event_date FROM seen GROUP BY platform, segment)
            SELECT platform, event_date,
                   (SELECT count(DISTINCT segment) FROM weeks w
                    WHERE w.platform = d.platform AND w.event_date = d.event_date),
                   (SELECT count(*) FROM debuts b WHERE b.platform = d.platform AND b.event_date <= d.event_date)
            FROM (SELECT DISTINCT platform, event_date FROM seen) d"""
    )
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_active_segments(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(expected[key], rel=0.05, abs=2) for key in expected
    )


def test_approx_roas_quantiles_are_within_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT platform, date_trunc('month', event_date)::DATE, list({sql.ratio("revenue", "ad_spend")})
            FROM ad_performance WHERE ad_spend > 0 GROUP BY 1, 2"""
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_roas_quantiles(spark, data_dir).collect()
    }
    for platform, month, roas_values in exact.fetchall():
        row_count, *quantiles = actual.pop((platform, month))
        assert row_count == len(roas_values) and quantiles == sorted(quantiles)
        for estimate, probability in zip(
            quantiles, (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert_near_quantile(estimate, roas_values, probability)
    assert not actual


def test_approx_top_spend_segments_match_exact_results(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT {sql.SEGMENT_KEYS}, total_spend, sum(total_spend) OVER () AS whole
            FROM {SEGMENT_PERFORMANCE_SQL} QUALIFY total_spend >= 0.002 * whole"""
    )
    assert_same_rows(
        estimates.approx_top_spend_segments(spark, data_dir).collect(), exact.fetchall()
    )


def test_sample_preserves_per_channel_distributions(spark, data_dir):
    sample_df = estimates.dashboard_sample(spark, data_dir)
    facts_by_platform = defaultdict(list)
    sample_by_platform = defaultdict(list)
    for fact in (
        connect_duckdb(data_dir)
        .sql(f"SELECT {', '.join(sample_df.columns[:-1])} FROM ad_performance")
        .fetchall()
    ):
        facts_by_platform[fact[2]].append(fact)
    for row in sample_df.collect():
        sample_by_platform[row.platform].append(row)
    assert sample_by_platform.keys() == facts_by_platform.keys()

    for platform, facts in facts_by_platform.items():
        sample_rows = sample_by_platform[platform]
        assert (
            len({row[:-1] for row in sample_rows} & set(facts))
            == len(sample_rows)
            == min(len(facts), 1000)
        )
        assert {row.sample_weight for row in sample_rows} == {
            len(facts) / len(sample_rows)
        }
        for col_index in map(
            sample_df.columns.index, ("event_date", "ad_spend", "revenue")
        ):
            ranks = {
                value: rank
                for rank, value in enumerate(
                    sorted({fact[col_index] for fact in facts})
                )
            }
            population_cdf, sample_cdf = (
                np.bincount(
                    [ranks[row[col_index]] for row in group], minlength=len(ranks)
                ).cumsum()
                / len(group)
                for group in (facts, sample_rows)
            )
            assert np.abs(population_cdf - sample_cdf).max() < 0.09


def test_sample_is_unaffected_by_row_order_or_insufficient_candidates(spark):
    facts_df = read_facts(spark, get_dataset_path("sf0.001"))
    expected_df = channel_sample(facts_df, size=50)
    actual_df = channel_sample(facts_df.repartition(5, "revenue"), size=50, slack=-5)
    assert sorted(values(expected_df, "id")) == sorted(values(actual_df, "id"))
