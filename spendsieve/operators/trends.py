"""Daily and weekly time series for channels and segments.

Facts are aggregated to one row per series and day or week before any window function, so window partition size is
bounded by the date range, not the fact count. Series are sparse: days and weeks without data have no row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lag, sort_array

from spendsieve.functions.money import percent_change, ratio, unrounded_ratio
from spendsieve.functions.periods import calendar_day_window, week_start
from spendsieve.operators.lookups import join_lookup
from spendsieve.operators.ranking import top_n_per_group
from spendsieve.operators.totals import daily_totals, weekly_totals
from spendsieve.runtime import materialize
from spendsieve.schema import CHANNEL_DAY_KEYS, RATE_PERCENTILE_TYPE, SEGMENT

ROLLING_DAYS = 7


def with_rolling_roas(
    daily: DataFrame, keys: Sequence[str] = ("platform",), days: int = ROLLING_DAYS
) -> DataFrame:
    """Add rolling ROAS over the trailing ``days`` calendar days to daily totals. Partial windows are allowed."""
    window = calendar_day_window(tuple(keys), 1 - days)
    rolling_roas = ratio(
        F.sum("daily_revenue").over(window), F.sum("daily_spend").over(window)
    )
    return daily.withColumn(f"rolling_{days}d_roas", rolling_roas)


def with_weekly_change(
    weekly: DataFrame, keys: Sequence[str] = ("platform",)
) -> DataFrame:
    """Add to weekly totals the ROAS of the previous week with data, however far back, and the percent change."""
    lagged = weekly.withColumn("prior_week_roas", _lag_by_week("weekly_roas", keys))
    return lagged.withColumn(
        "roas_wow_pct_change", percent_change("weekly_roas", "prior_week_roas")
    )


def _lag_by_week(column: str, keys: Sequence[str]) -> Column:
    return lag(column).over(Window.partitionBy(*keys).orderBy("week_start"))


def rolling_report(
    facts: DataFrame, by: Sequence[str] = (), days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute daily totals and rolling ROAS per channel."""
    keys = [*by, "platform"]
    return with_rolling_roas(daily_totals(facts, keys), keys, days)


def weekly_report(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute weekly totals and the week-over-week ROAS change per channel."""
    keys = [*by, "platform"]
    return with_weekly_change(weekly_totals(facts, keys), keys)


def segment_rolling_roas(facts: DataFrame) -> DataFrame:
    """Compute daily totals and seven-day rolling ROAS per segment, alongside its channel's rolling ROAS."""
    channel_roas = rolling_report(facts).selectExpr(
        *CHANNEL_DAY_KEYS, "rolling_7d_roas AS channel_rolling_7d_roas"
    )
    return join_lookup(
        with_rolling_roas(daily_totals(facts, SEGMENT), SEGMENT),
        channel_roas,
        CHANNEL_DAY_KEYS,
    )


def segment_decliners(facts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` segments per channel and week by revenue lost to a ROAS drop since their prior week."""
    decliners = (
        with_weekly_change(weekly_totals(facts, SEGMENT), SEGMENT)
        .withColumn("prior_week_start", _lag_by_week("week_start", SEGMENT))
        .filter("weekly_roas < prior_week_roas")
        .selectExpr(
            "*",
            "CAST((prior_week_roas - weekly_roas) * weekly_spend AS decimal(30,2)) AS revenue_shortfall",
        )
    )
    top_decliners = top_n_per_group(
        decliners,
        [desc("revenue_shortfall"), *SEGMENT],
        ["platform", "week_start"],
        count,
    )
    return top_decliners.select(
        *SEGMENT,
        "week_start",
        "position",
        "weekly_spend",
        "weekly_roas",
        "prior_week_start",
        "prior_week_roas",
        "roas_wow_pct_change",
        "revenue_shortfall",
    )


def mix_and_rate(facts: DataFrame) -> DataFrame:
    """Decompose each channel's weekly ROAS change into rate and mix effects.

    Only segments with spend in both the current week and the channel's prior week are compared. ``roas_at_prior_mix``
    is their current ROAS weighted by prior-week spend. The change from ``prior_roas`` to it is the rate effect (segment
    performance), and the change from it to ``current_roas`` is the mix effect (spend shifting between segments).
    """
    week_keys = ["platform", "week_start"]
    channel_weeks = (
        facts.select("platform", week_start().alias("week_start"))
        .distinct()
        .withColumn("prior_week_start", _lag_by_week("week_start", ["platform"]))
        .filter("prior_week_start IS NOT NULL")
    )
    lag_columns = {
        "prior_week_start": "week_start",
        "prior_spend": "weekly_spend",
        "prior_revenue": "weekly_revenue",
    }
    revenue_on_prior_spend = unrounded_ratio("weekly_revenue", "weekly_spend") * col(
        "prior_spend"
    )
    decomposition = (
        weekly_totals(facts, SEGMENT)
        .filter("weekly_spend > 0")
        .withColumns(
            {
                name: _lag_by_week(column, SEGMENT)
                for name, column in lag_columns.items()
            }
        )
        .groupBy(*week_keys, "prior_week_start")
        .agg(
            F.count("*").alias("matched_segments"),
            unrounded_ratio(F.sum("prior_revenue"), F.sum("prior_spend")).alias(
                "prior_roas"
            ),
            unrounded_ratio(F.sum(revenue_on_prior_spend), F.sum("prior_spend")).alias(
                "roas_at_prior_mix"
            ),
            unrounded_ratio(F.sum("weekly_revenue"), F.sum("weekly_spend")).alias(
                "current_roas"
            ),
        )
    )
    return channel_weeks.join(
        decomposition, [*week_keys, "prior_week_start"], "left"
    ).fillna({"matched_segments": 0})


def _median_sql(values: str) -> str:
    """Build the SQL expression for the exact median of a sorted array of decimals."""
    middle_sum = f"get({values}, int((size({values}) - 1) div 2)) + get({values}, int(size({values}) div 2))"
    return f"CAST(({middle_sum}) * 0.5 AS {RATE_PERCENTILE_TYPE})"


def daily_anomalies(
    facts: DataFrame, history_days: int = 28, least_days: int = 14, deviations: int = 5
) -> DataFrame:
    """Flag channel days whose ROAS is more than ``deviations`` median absolute deviations from the trailing median.

    Days without spend have no ROAS and are excluded. Days with fewer than ``least_days`` of history are never flagged.
    """
    history = collect_list("daily_roas").over(
        calendar_day_window(("platform",), -history_days, -1)
    )
    return (
        daily_totals(facts)
        .filter("daily_spend > 0")
        .select(
            *CHANNEL_DAY_KEYS, ratio("daily_revenue", "daily_spend").alias("daily_roas")
        )
        .withColumn("history", sort_array(history))
        .selectExpr("*", "size(history) AS baseline_days")
        .selectExpr(
            "*",
            f"CASE WHEN baseline_days >= {least_days} THEN {_median_sql('history')} END AS baseline_median",
        )
        .selectExpr(
            "*",
            "sort_array(transform(history, past -> abs(past - baseline_median))) AS distances",
        )
        .selectExpr("*", f"{_median_sql('distances')} AS baseline_mad")
        .selectExpr(
            "*",
            f"(abs(daily_roas - baseline_median) > {deviations} * baseline_mad) IS TRUE AS is_anomaly",
        )
        .drop("history", "distances")
    )


def calendar_gaps(facts: DataFrame) -> DataFrame:
    """Find date gaps in each channel's data, and count the days in each gap on which no other channel had data."""
    channel_days = materialize(facts.select(*CHANNEL_DAY_KEYS).distinct())
    gaps = channel_days.selectExpr(
        "platform",
        "date_add(lag(event_date) OVER (PARTITION BY platform ORDER BY event_date), 1) AS gap_start",
        "date_sub(event_date, 1) AS gap_end",
    ).filter("gap_start <= gap_end")
    active_days = channel_days.selectExpr(
        "unix_date(event_date) AS day", "true AS busy"
    ).distinct()
    return (
        gaps.selectExpr(
            "*", "explode(sequence(unix_date(gap_start), unix_date(gap_end))) AS day"
        )
        .join(active_days, "day", "left")
        .groupBy("platform", "gap_start", "gap_end")
        .agg(
            expr("int(count(*)) AS gap_days"),
            expr("int(count_if(busy IS NULL)) AS shared_idle_days"),
        )
    )
