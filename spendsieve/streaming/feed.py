"""Validate and clean a stream of feed rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from spendsieve.errors import ValueOverflow
from spendsieve.operators.cleaning import validate_rows, typed_field_exprs
from spendsieve.runtime import run_in_parallel, materialize
from spendsieve.schema import FEED_SCHEMA, FIELDS
from spendsieve.sources.fact_table import FactTable
from spendsieve.sources.snapshots import SnapshotTable
from spendsieve.streaming.runner import MicroBatch, start

QUARANTINE_SCHEMA = f"{FEED_SCHEMA}, reject_reason string"


def clean_stream(
    raw_df: DataFrame,
    table: FactTable,
    quarantine: SnapshotTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid rows to the fact table, using the line number as the id, and quarantine invalid rows.

    A stream cannot reject an entire load, so rows that overflow a column type are rejected individually as ``overflow``.
    """
    table.create()
    quarantine.create(QUARANTINE_SCHEMA)
    validated_df = (
        validate_rows(raw_df)
        .withColumn(
            "reject_reason",
            expr(
                f"coalesce(reject_reason, if(overflows, '{ValueOverflow.status}', NULL))"
            ),
        )
        .selectExpr(
            "line_no",
            "reject_reason",
            f"if(reject_reason IS NULL, struct({', '.join(typed_field_exprs())}), NULL) AS fact",
            f"if(reject_reason IS NULL, NULL, struct({', '.join(FIELDS)})) AS original",
        )
    )

    def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        parsed_df = materialize(batch_df)
        valid_df = parsed_df.filter("reject_reason IS NULL").selectExpr(
            "line_no AS id", "fact.*"
        )
        outputs = {
            table: valid_df.withColumn("loaded_at", lit(datetime.now(UTC))),
            quarantine: parsed_df.filter("reject_reason IS NOT NULL").select(
                "line_no", "original.*", "reject_reason"
            ),
        }
        run_in_parallel(
            table.spark,
            lambda target: batch.append_once(target, outputs[target]),
            outputs,
        )

    return start(validated_df, append_batch, checkpoint, every)
