"""Spend response curves and revenue predictions for planned spend."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, weekday

from spendsieve.models.holdout import split_train_test, with_baseline_rate
from spendsieve.models.pooling import PooledRates
from spendsieve.runtime import materialize_with_metrics
from spendsieve.schema import SEGMENT, TACTIC_KEYS

# Row count at which a segment's observed rate gets a credibility weight of 0.5.
HALF_CREDIBILITY_ROWS = 1

# ROAS floor applied before taking logarithms, to handle cases such as zero revenue during a tracking outage.
MIN_ROAS = 0.1

# Row count at which a weekday's observed effect gets a credibility weight of 0.5.
HALF_CREDIBILITY_WEEKDAY_ROWS = 30


def _slope_terms(log_revenue: str) -> list[Column]:
    """Build centred sums for a regression on log spend. Centring implicitly gives each segment its own intercept."""
    spend_varies = "min(ad_spend) < max(ad_spend)"
    return [
        expr(
            f"if({spend_varies}, count(*) * covar_pop({log_revenue}, ln(ad_spend)), 0) AS covariation"
        ),
        expr(f"if({spend_varies}, count(*) * var_pop(ln(ad_spend)), 0) AS variation"),
    ]


def response_curves(facts: DataFrame) -> DataFrame:
    """Estimate the within-segment elasticity of revenue to spend and marginal ROAS per channel and campaign type."""
    segments = (
        facts.filter("ad_spend > 0 AND revenue > 0")
        .groupBy(*SEGMENT)
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(ad_spend) AS spend"),
            expr("sum(revenue) AS revenue"),
            *_slope_terms("ln(revenue)"),
        )
    )
    elasticity = "try_divide(sum(covariation), sum(variation))"
    return segments.groupBy(*TACTIC_KEYS).agg(
        expr("sum(row_count) AS row_count"),
        expr("count(*) AS segments"),
        expr(f"{elasticity} AS elasticity"),
        expr(f"{elasticity} * sum(revenue) / sum(spend) AS marginal_roas"),
    )


def _weekday_effects(df: DataFrame, elasticity: float) -> tuple[float, ...]:
    """Estimate each weekday's deviation from the mean spend-adjusted log revenue, ordered Monday to Sunday."""
    residual_sum = f"sum(log_revenue - {elasticity!r}D * ln(ad_spend))"
    weekdays = (
        df.groupBy(weekday("event_date"))
        .agg(F.count("*"), expr(residual_sum))
        .collect()
    )
    mean = sum(total for _, _, total in weekdays) / max(
        sum(count for _, count, _ in weekdays), 1
    )
    effects = {
        day: (total - count * mean) / (count + HALF_CREDIBILITY_WEEKDAY_ROWS)
        for day, count, total in weekdays
    }
    return tuple(effects.get(day, 0.0) for day in range(7))


@dataclass(frozen=True)
class RevenueModel:
    """``revenue = segment rate * weekday factor * spend ^ elasticity``.

    The model is fitted in log space, so it predicts the typical outcome and is robust to large outliers.
    """

    elasticity: float
    weekday_effects: tuple[float, ...]
    rates: PooledRates

    @classmethod
    def fit(cls, facts: DataFrame) -> "RevenueModel":
        """Fit the model on facts with spend, using per-segment and per-weekday aggregates."""
        paid_facts = facts.filter("ad_spend > 0").selectExpr(
            "*", f"ln(greatest(double(revenue), {MIN_ROAS}D * ad_spend)) AS log_revenue"
        )
        segment_stats = paid_facts.groupBy(*SEGMENT).agg(
            expr(f"count(*) / (count(*) + {HALF_CREDIBILITY_ROWS}) AS credibility"),
            expr("avg(ln(ad_spend)) AS log_spend"),
            expr("avg(log_revenue) AS log_revenue"),
            *_slope_terms("log_revenue"),
        )
        # Regularize the slope toward 1 (proportional returns) with a unit-weight prior to stabilize it on small inputs.
        slope = expr(
            "coalesce((sum(covariation) + 1) / (sum(variation) + 1), 1) AS elasticity"
        )
        segments, metrics = materialize_with_metrics(segment_stats, slope)
        elasticity = metrics["elasticity"]
        segment_rates = segments.selectExpr(
            "*", f"exp(log_revenue - {elasticity!r}D * log_spend) AS own_rate"
        )
        return cls(
            elasticity,
            _weekday_effects(paid_facts, elasticity),
            PooledRates.fit(segment_rates),
        )

    def predict(self, plans: DataFrame) -> DataFrame:
        """Add ``predicted_revenue`` to rows with a date, a segment and an ``ad_spend``."""
        effects = ", ".join(f"{effect!r}D" for effect in self.weekday_effects)
        revenue = f"rate * exp(array({effects})[weekday(event_date)]) * pow(ad_spend, {self.elasticity!r}D)"
        scored = self.rates.with_rate(plans)
        return scored.selectExpr(
            *plans.columns, f"if(ad_spend > 0, {revenue}, 0) AS predicted_revenue"
        )


def revenue_backtest(facts: DataFrame) -> DataFrame:
    """Predict the revenue of each fact with spend in the latest 13 weeks, training on earlier data."""
    train, test = (split.filter("ad_spend > 0") for split in split_train_test(facts))
    predicted = with_baseline_rate(
        RevenueModel.fit(train).predict(test), train, "revenue", "ad_spend"
    )
    return predicted.selectExpr(
        "id",
        "ad_spend",
        "revenue",
        "ad_spend * baseline_rate AS baseline_revenue",
        "predicted_revenue",
    )
