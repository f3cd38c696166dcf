"""Recommend untried tactics for each market, ranked by expected ROAS."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    struct,
)

from spendsieve.functions.money import money_sum, ratio
from spendsieve.models.pooling import LEVELS, PooledRates
from spendsieve.operators.lookups import Lookup, join_lookup
from spendsieve.operators.quality import plain_spelling
from spendsieve.operators.ranking import top_n_per_group
from spendsieve.operators.totals import aggregate_roas
from spendsieve.runtime import materialize
from spendsieve.schema import MARKET_KEYS, SEGMENT, TACTIC_KEYS

# Interactions fitted after the main effects: channel by country, channel by industry and campaign type by industry.
INTERACTION_LEVELS = (
    ("platform", "country"),
    ("platform", "industry"),
    ("campaign_type", "industry"),
)

HALF_CREDIBILITY_ROWS = 2

_TACTICS_TYPE = "array<struct<platform: string, campaign_type: string>>"


def _aggregate_segments(facts: DataFrame) -> DataFrame:
    credibility = expr(
        f"count_if(ad_spend > 0) / (count_if(ad_spend > 0) + {HALF_CREDIBILITY_ROWS}) AS credibility"
    )
    return materialize(
        aggregate_roas(facts, SEGMENT, credibility).selectExpr(
            "*", "double(roas) AS own_rate"
        )
    )


def _fit(segments: DataFrame) -> PooledRates:
    return PooledRates.fit(
        segments.filter("total_spend > 0"), (*LEVELS, *INTERACTION_LEVELS)
    )


def predict_expected_roas(facts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``expected_roas`` to unseen candidate segments, using a model fitted on the observed segments."""
    return (
        _fit(_aggregate_segments(facts))
        .with_pooled_rate(candidates)
        .withColumnRenamed("pooled_rate", "expected_roas")
    )


def _canonicalize_tactics(segments: DataFrame) -> DataFrame:
    """Map each spelling variant to its canonical ``tactic``, the variant used by the most segments with spend."""
    variants = segments.groupBy(*TACTIC_KEYS).agg(
        expr("count_if(total_spend > 0) AS paying")
    )
    window = Window.partitionBy("plain")
    canonical = F.min(
        struct(-col("paying"), struct(*TACTIC_KEYS).alias("tactic"))
    ).over(window)["tactic"]
    normalized = variants.withColumn("plain", array(*map(plain_spelling, TACTIC_KEYS)))
    return normalized.select(*TACTIC_KEYS, "paying", canonical.alias("tactic"))


def untried_suggestions(facts: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` untried (channel, campaign type) pairs by expected ROAS for each market with spend.

    Every pair with spend in any segment is a candidate, and variants that differ only in case, whitespace or Unicode
    form are merged. Estimates for rarer pairs shrink further toward the overall ROAS. ``peer_segments`` counts the
    segments in the market's country with spend on the pair. ``expected_uplift`` is expected minus current market ROAS.
    """
    raw_segments = _aggregate_segments(facts)
    # Channel and campaign type are low-cardinality, so their distinct pairs are safe to collect.
    tactics = Lookup(
        _canonicalize_tactics(raw_segments),
        TACTIC_KEYS,
        expr("collect_set(if(paying > 0, tactic, NULL)) AS paid"),
    )
    candidates = from_json(
        lit(json.dumps([tactic.asDict() for tactic in tactics.measured["paid"]])),
        _TACTICS_TYPE,
    )
    segments = tactics.join(raw_segments).withColumns(
        {name: col("tactic")[name] for name in TACTIC_KEYS}
    )

    peers = (
        segments.filter("total_spend > 0")
        .groupBy("country", *TACTIC_KEYS)
        .agg(expr("count(*) AS peer_segments"))
    )
    markets = (
        segments.groupBy(*MARKET_KEYS)
        .agg(
            expr("collect_set(tactic) AS tried"),
            money_sum("total_spend").alias("market_spend"),
            ratio(F.sum("total_revenue"), F.sum("total_spend")).alias("market_roas"),
        )
        .filter("market_spend > 0")
    )
    untried = markets.select("*", inline(array_except(candidates, "tried")))
    scored = _fit(segments).with_pooled_rate(untried.drop("tried"))
    top_tactics = top_n_per_group(
        scored, [desc("pooled_rate"), *TACTIC_KEYS], MARKET_KEYS, count
    )
    return join_lookup(
        top_tactics, peers, ["country", *TACTIC_KEYS], "left"
    ).selectExpr(
        *MARKET_KEYS,
        "position",
        *TACTIC_KEYS,
        "pooled_rate AS expected_roas",
        "market_spend",
        "market_roas",
        "pooled_rate - market_roas AS expected_uplift",
        "coalesce(peer_segments, 0) AS peer_segments",
    )
