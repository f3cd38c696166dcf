"""Daily revenue forecasts per channel: a robust recent level times a weekday profile."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendsieve.operators.totals import daily_totals
from spendsieve.runtime import materialize_with_metrics

HORIZON_DAYS = 28
PROFILE_HALF_LIFE_DAYS = 182
LEVEL_HALF_LIFE_DAYS = 21


def revenue_forecast(
    facts: DataFrame,
    horizon: int = HORIZON_DAYS,
    held_out: int = HORIZON_DAYS,
    profile_half_life: float = PROFILE_HALF_LIFE_DAYS,
    level_half_life: float = LEVEL_HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast ``horizon`` days, training on all but the last ``held_out`` days. Use ``held_out=0`` for future dates.

    All training days are used, with weights that decay exponentially by age at the given half-lives. The profile is
    each weekday's weighted mean relative to the channel's. The level is the weighted median of deseasonalized revenue,
    which is robust to promotions and outages. Missing days count as zero revenue. The output also includes the actual
    revenue (null for future dates) and a seasonal naive baseline that repeats the last training week.
    """
    daily, metrics = materialize_with_metrics(
        daily_totals(facts).selectExpr(
            "platform", "unix_date(event_date) AS day", "daily_revenue"
        ),
        expr("coalesce(max(day), 0) AS last_day"),
    )
    forecast_start = metrics["last_day"] - held_out + 1
    calendar = (
        daily.filter(f"day < {forecast_start}")
        .groupBy("platform")
        .agg(expr("min(day) AS first_day"))
        .selectExpr(
            "platform",
            f"explode(sequence(first_day, {forecast_start + horizon - 1})) AS day",
        )
    )
    channel_window = "OVER (PARTITION BY platform)"
    weekday_window = "OVER (PARTITION BY platform, pmod(day, 7))"
    cumulative_window = "OVER (PARTITION BY platform ORDER BY adjusted)"

    def decay_weight_sql(column: str, half_life: float) -> str:
        return f"if({column} IS NULL, NULL, pow(0.5, ({forecast_start} - day) / {half_life}))"

    def mean_sql(window: str) -> str:
        return f"try_divide(sum(known * weight) {window}, sum(weight) {window})"

    return (
        calendar.join(daily, ["platform", "day"], "left")
        .selectExpr("platform", "day", "coalesce(daily_revenue, 0) AS actual_revenue")
        .selectExpr("*", f"if(day < {forecast_start}, actual_revenue, NULL) AS known")
        .selectExpr("*", f"{decay_weight_sql('known', profile_half_life)} AS weight")
        .selectExpr(
            "*",
            f"coalesce(try_divide({mean_sql(weekday_window)}, {mean_sql(channel_window)}), 1) AS profile",
            f"coalesce(max(if(day >= {forecast_start - 7}, known, NULL)) {weekday_window}, 0) AS baseline_revenue",
        )
        .selectExpr("*", "try_divide(known, profile) AS adjusted")
        .withColumn("weight", expr(decay_weight_sql("adjusted", level_half_life)))
        .selectExpr(
            "*",
            f"2 * sum(weight) {cumulative_window} >= sum(weight) {channel_window} AS is_upper_half",
        )
        .selectExpr(
            "*", f"min(if(is_upper_half, adjusted, NULL)) {channel_window} AS level"
        )
        .filter(f"day >= {forecast_start}")
        .selectExpr(
            "platform",
            "date_from_unix_date(day) AS event_date",
            f"if(day <= {metrics['last_day']}, actual_revenue, NULL) AS actual_revenue",
            "baseline_revenue",
            "coalesce(level, 0) * profile AS forecast_revenue",
        )
        .sortWithinPartitions("platform", "event_date")
    )
