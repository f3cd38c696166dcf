"""Time-based train/test split and per-channel baseline rates for backtesting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from spendsieve.functions.money import unrounded_ratio
from spendsieve.operators.lookups import Lookup

TEST_DAYS = 91


def split_train_test(
    facts: DataFrame, test_days: int = TEST_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into ``(train, test)``, holding out the last ``test_days`` calendar days."""
    ((first_test_day,),) = facts.selectExpr(
        f"unix_date(max(event_date)) - {test_days - 1}"
    ).collect()
    is_test = expr(f"event_date >= date_from_unix_date({first_test_day or 0})")
    return facts.filter(~is_test), facts.filter(is_test)


def with_baseline_rate(
    df: DataFrame, train: DataFrame, outcome_col: str, exposure_col: str
) -> DataFrame:
    """Add ``baseline_rate``, the channel's training outcome per exposure. Unseen channels get the overall rate."""
    sums = train.groupBy("platform").agg(
        F.sum(outcome_col).alias("outcome"), F.sum(exposure_col).alias("exposure")
    )
    channel_lookup = Lookup(sums, ["platform"])
    ((overall_rate,),) = channel_lookup.table.select(
        unrounded_ratio(F.sum("outcome"), F.sum("exposure"))
    ).collect()
    rate = coalesce(unrounded_ratio("outcome", "exposure"), lit(overall_rate or 0.0))
    return channel_lookup.join(df, "left").select(
        *df.columns, rate.alias("baseline_rate")
    )
