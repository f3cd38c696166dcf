"""Credibility-weighted conversion rates for all segments, including sparse and unseen ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendsieve.models.holdout import split_train_test, with_baseline_rate
from spendsieve.models.pooling import PooledRates
from spendsieve.runtime import materialize
from spendsieve.schema import SEGMENT

# Click count at which a segment's observed rate gets a credibility weight of 0.5.
HALF_CREDIBILITY_CLICKS = 300


def _aggregate_funnel(facts: DataFrame) -> DataFrame:
    by_segment = facts.filter("clicks > 0").groupBy(*SEGMENT)
    return by_segment.agg(
        expr("sum(clicks) AS clicks"), expr("sum(conversions) AS conversions")
    )


def _fit(funnel: DataFrame) -> PooledRates:
    return PooledRates.fit(
        funnel.selectExpr(
            *SEGMENT,
            "least(conversions / clicks, 1) AS own_rate",
            f"clicks / (clicks + {HALF_CREDIBILITY_CLICKS}) AS credibility",
        )
    )


def conversion_backtest(facts: DataFrame) -> DataFrame:
    """Predict the conversion rate of each segment with clicks in the latest 13 weeks, training on earlier data."""
    train, test = split_train_test(facts)
    history = materialize(_aggregate_funnel(train))
    predicted = with_baseline_rate(
        _fit(history).with_rate(_aggregate_funnel(test)),
        history,
        "conversions",
        "clicks",
    )
    return predicted.selectExpr(
        *SEGMENT,
        "clicks AS test_clicks",
        "conversions AS test_conversions",
        "baseline_rate",
        "least(rate, 1) AS predicted_rate",
    )
