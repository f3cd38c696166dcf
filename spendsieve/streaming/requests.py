"""Process a stream of channel report requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spendsieve.operators.catalog import CHANNEL_REPORT
from spendsieve.operators.lookups import join_lookup
from spendsieve.operators.scoped import (
    SCOPE_KEYS,
    ChannelDailyTotals,
    distinct_scopes,
    with_parsed_dates,
    with_defaults,
)
from spendsieve.operators.totals import performance
from spendsieve.runtime import run_in_parallel, materialize
from spendsieve.schema import MONEY_TYPE, RATE_TYPE
from spendsieve.sources.snapshots import SnapshotTable
from spendsieve.streaming.runner import ROCKSDB_PROVIDER, MicroBatch, start

RESPONSE_SCHEMA = (
    f"request_id bigint, platform string, total_spend {MONEY_TYPE}, total_revenue {MONEY_TYPE}, total_conversions bigint, "
    f"roas {RATE_TYPE}, cpa {MONEY_TYPE}"
)
ERROR_SCHEMA = "request_id bigint, error string"


def process_channel_requests(
    requests: DataFrame,
    facts: DataFrame,
    responses: SnapshotTable,
    errors: SnapshotTable,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append one row per request and channel to ``responses``, and one per request with an invalid date to ``errors``.

    Facts are pre-aggregated once at startup, and each micro-batch computes every distinct scope once. Requests can be
    redelivered at any time, so all ids are retained for deduplication, in a RocksDB state store rather than on the heap.
    """
    responses.create(RESPONSE_SCHEMA)
    errors.create(ERROR_SCHEMA)
    daily_totals = ChannelDailyTotals(facts)

    def build_responses(requests_df: DataFrame) -> DataFrame:
        scopes = distinct_scopes(requests_df.filter("date_error IS NULL"))
        reports = performance(
            daily_totals.in_scopes(scopes), ["scope_id", "platform"]
        ).join(scopes, "scope_id")
        reports_by_scope = reports.select(*SCOPE_KEYS, *CHANNEL_REPORT.columns)
        return join_lookup(requests_df, reports_by_scope, SCOPE_KEYS).select(
            "request_id", *CHANNEL_REPORT.columns
        )

    def build_errors(requests_df: DataFrame) -> DataFrame:
        return requests_df.filter("date_error IS NOT NULL").selectExpr(
            "request_id", "date_error AS error"
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        requests_df = materialize(with_parsed_dates(batch_df))
        builders = {responses: build_responses, errors: build_errors}
        run_in_parallel(
            responses.spark,
            lambda target: batch.append_once(target, builders[target](requests_df)),
            builders,
        )

    deduplicated_df = with_defaults(
        requests.filter(col("raw_path") == CHANNEL_REPORT.route)
    ).dropDuplicates(["request_id"])
    return start(
        deduplicated_df,
        process_batch,
        checkpoint,
        every,
        state_partitions=state_partitions,
        state_store=ROCKSDB_PROVIDER,
    )
