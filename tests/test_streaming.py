"""Test that streaming results match batch results with late data, restarts and crashes. All inputs are synthetic."""

import json
import os
from collections.abc import Callable
from datetime import UTC, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from spendsieve import FactTable
from spendsieve.operators import trends, waste
from spendsieve.operators.totals import performance, aggregate_segment_roas
from spendsieve.plans.merging import SegmentTotals
from spendsieve.schema import FACT_SCHEMA, FEED_SCHEMA, REQUEST_SCHEMA
from spendsieve.sources.landing import write_file_notifications
from spendsieve.sources.snapshots import SnapshotTable
from spendsieve.streaming import facts as fact_streams
from spendsieve.streaming.feed import clean_stream
from spendsieve.streaming.requests import process_channel_requests
from spendsieve.streaming.runner import (
    ROCKSDB_PROVIDER,
    STATE_STORE_SETTING,
    read_parquet_stream,
)
from spendsieve.streaming.uploads import refresh_on_arrival, track_upload_kpis
from tests import awkward
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    make_csv_line,
    make_facts_df,
    make_feed_rows,
    values,
    write_parquet,
)


def run_stream_with_crash(
    start_query: Callable[[], StreamingQuery], table: SnapshotTable, after_commit: bool
) -> None:
    """Run a stream and inject a failure just before or after its next commit to an existing table."""
    original_commit = table.commit

    def failing_commit(*args, **kwargs):
        if after_commit:
            original_commit(*args, **kwargs)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(table, "commit", failing_commit)
        start_query().awaitTermination()


def run_deliveries_with_recovery(
    start_query: Callable,
    input_dir,
    schema: str,
    first_batch: list,
    second_batch: list,
    failing_table: SnapshotTable,
    after_commit: bool,
):
    """Process two batches in separate runs, crashing during the second and then restarting to recover."""
    write_parquet(input_dir / "1.parquet", first_batch, schema)
    start_query().awaitTermination()
    write_parquet(input_dir / "2.parquet", second_batch, schema)
    run_stream_with_crash(start_query, failing_table, after_commit)
    start_query().awaitTermination()


@pytest.fixture(scope="module")
def halves():
    fact_rows = awkward.generate_tables()["ad_performance"]
    return fact_rows[:800], fact_rows[800:]


@pytest.mark.parametrize(
    ("track", "in_batch"),
    [
        (
            fact_streams.track_channels,
            lambda facts_df: performance(facts_df, ["platform"]),
        ),
        (fact_streams.track_rolling_roas, trends.rolling_report),
        (fact_streams.track_weekly_change, trends.weekly_report),
    ],
)
def test_channel_reports_count_late_rows_exactly_once(
    spark, tmp_path, halves, track, in_batch
):
    input_dir = tmp_path / "inbox"
    report_table = SnapshotTable(spark, tmp_path / "report")

    def start_query():
        return track(
            read_parquet_stream(spark, str(input_dir), FACT_SCHEMA),
            report_table,
            str(tmp_path / "checkpoint"),
        )

    run_deliveries_with_recovery(
        start_query, input_dir, FACT_SCHEMA, *halves, report_table, after_commit=True
    )
    expected_df = in_batch(spark.read.parquet(str(input_dir)))
    assert_same_rows(
        report_table.read().select(expected_df.columns).collect(), expected_df.collect()
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_running_stream_publishes_after_each_micro_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    report_table = SnapshotTable(spark, tmp_path / "report")
    input_dir.mkdir()
    facts_df = read_parquet_stream(spark, str(input_dir), FACT_SCHEMA)
    query = fact_streams.track_channels(
        facts_df, report_table, str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    try:
        for num_batches in (1, 2):
            make_facts_df(spark, [{}]).write.mode("append").parquet(str(input_dir))
            # Wait twice: the first call may return after a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(report_table.read(), "total_spend") == [200 * num_batches]
    finally:
        query.stop()


def test_segment_flags_use_latest_thresholds(spark, tmp_path, halves):
    input_dir = tmp_path / "inbox"
    segment_totals = SegmentTotals(spark, tmp_path / "segments")
    metrics_table = SnapshotTable(spark, tmp_path / "figures")

    def start_query(checkpoint_name="checkpoint"):
        facts_df = read_parquet_stream(spark, str(input_dir), FACT_SCHEMA)
        return fact_streams.track_flagged_segments(
            facts_df, segment_totals, metrics_table, str(tmp_path / checkpoint_name)
        )

    run_deliveries_with_recovery(
        start_query, input_dir, FACT_SCHEMA, *halves, metrics_table, after_commit=False
    )
    expected_df = waste.with_flag(
        aggregate_segment_roas(spark.read.parquet(str(input_dir)))
    ).drop("median_roas")
    assert_same_rows(
        segment_totals.flagged().select(expected_df.columns).collect(),
        expected_df.collect(),
    )
    batch_metrics = sorted(values(metrics_table.read(), "batch_id", "flagged_segments"))
    assert (len(batch_metrics), batch_metrics[-1]) == (
        2,
        (1, expected_df.filter("is_flagged").count()),
    )

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_query("fresh").awaitTermination()


def test_single_row_merge_rewrites_one_bucket_and_updates_flags_across_buckets(
    spark, tmp_path
):
    initial_df = make_facts_df(
        spark, [{"country": f"C{n}", "revenue": 100 * n} for n in range(9)]
    )
    before = SegmentTotals(spark, tmp_path, buckets=32).add(initial_df)
    segment_totals = SegmentTotals(spark, tmp_path)
    assert sorted(values(segment_totals.flagged().filter("is_flagged"), "country")) == [
        "C0",
        "C1",
    ]
    after = segment_totals.add(
        make_facts_df(spark, [{"country": "C0", "ad_spend": 0, "revenue": 5000}])
    )
    assert (
        len(before.folders) > 5
        and sum(
            after.folders[bucket] != before.folders[bucket] for bucket in after.folders
        )
        == 1
    )
    assert sorted(values(segment_totals.flagged().filter("is_flagged"), "country")) == [
        "C1",
        "C2",
    ]


def test_feed_rows_are_loaded_or_quarantined_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    fact_table = FactTable(spark, tmp_path / "facts")
    quarantine_table = SnapshotTable(spark, tmp_path / "quarantine")
    rows = make_feed_rows(
        [{}, {"country": " "}, {}, {"ctr": "100"}, {"revenue": "-1", "ctr": "100"}]
    )

    def start_query():
        raw_df = read_parquet_stream(spark, str(input_dir), FEED_SCHEMA)
        return clean_stream(
            raw_df, fact_table, quarantine_table, str(tmp_path / "checkpoint")
        )

    run_deliveries_with_recovery(
        start_query,
        input_dir,
        FEED_SCHEMA,
        rows[:2],
        rows[2:],
        quarantine_table,
        after_commit=False,
    )
    assert sorted(values(fact_table.read(), "id")) == [1, 3]
    rejected = sorted(
        values(quarantine_table.read(), "line_no", "reject_reason", "ctr")
    )
    assert rejected == [
        (2, "missing", "0.1"),
        (4, "overflow", "100"),
        (5, "negative", "100"),
    ]


def test_redelivered_requests_are_deduplicated(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    facts_df = make_facts_df(spark, [{}, {}, {"platform": "B"}])
    response_table = SnapshotTable(spark, tmp_path / "answers")
    error_table = SnapshotTable(spark, tmp_path / "errors")
    scopes = [
        (None, None, None),
        ("soon", None, None),
        (None, None, "A"),
        (None, "2020-01-01", None),
    ]
    request_rows = [
        (n, datetime.now(UTC), "/roas-by-channel", *scope)
        for n, scope in enumerate(scopes)
    ]

    def start_query():
        requests_df = read_parquet_stream(spark, str(input_dir), REQUEST_SCHEMA)
        checkpoint_dir = str(tmp_path / "checkpoint")
        return process_channel_requests(
            requests_df,
            facts_df,
            response_table,
            error_table,
            checkpoint_dir,
            state_partitions=2,
        )

    run_deliveries_with_recovery(
        start_query,
        input_dir,
        REQUEST_SCHEMA,
        request_rows[:2],
        request_rows * 2,
        error_table,
        after_commit=False,
    )
    responses = sorted(
        values(response_table.read(), "request_id", "platform", "total_spend")
    )
    assert responses == [(0, "A", 400), (0, "B", 200), (2, "A", 400)]
    assert values(error_table.read(), "request_id") == [1]
    assert ROCKSDB_PROVIDER in (tmp_path / "checkpoint" / "offsets" / "1").read_text()
    assert spark.conf.get(STATE_STORE_SETTING) != ROCKSDB_PROVIDER


class LandingZone:
    """A landing directory and the target tables populated from its uploads."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.clock = count(1_700_000_000)
        self.table = FactTable(spark, root / "facts")
        self.ledger = SnapshotTable(spark, root / "ledger")
        self.history = SnapshotTable(spark, root / "history")

    def drop(self, filename: str, *lines: str) -> None:
        path = self.root / "raw" / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        os.utime(path, (next(self.clock),) * 2)

    def load(self) -> StreamingQuery:
        write_file_notifications(self.spark, str(self.root))
        return refresh_on_arrival(
            str(self.root), self.table, self.ledger, str(self.root / "checkpoint")
        )

    def track(self) -> StreamingQuery:
        write_file_notifications(self.spark, str(self.root))
        return track_upload_kpis(
            str(self.root), self.history, str(self.root / "figures-checkpoint")
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_latest_valid_upload_overwrites_table(landing):
    landing.drop(
        "spend.csv", CSV_HEADER, *[make_csv_line()] * 3, make_csv_line(revenue="n/a")
    )
    landing.drop("notes.txt", "not a feed")
    landing.load().awaitTermination()
    assert landing.table.read().count() == 3

    landing.drop("spend.csv", CSV_HEADER, make_csv_line(roas=9))
    landing.drop(
        "new folder/short (1).csv", CSV_HEADER.replace(",revenue", ""), make_csv_line()
    )
    landing.drop("huge.csv", CSV_HEADER, make_csv_line(ctr=100))
    landing.load().awaitTermination()
    snapshot = landing.table.snapshot()
    assert values(landing.table.read(), "id", "roas") == [(1, 9)]

    landing.load().awaitTermination()
    assert landing.table.snapshot() == snapshot

    landing.drop("blank.csv", CSV_HEADER)
    landing.load().awaitTermination()
    assert landing.table.read().isEmpty()
    ledger_df = landing.ledger.read().orderBy("uploaded_micros")
    assert values(
        ledger_df, "object_key", "status", "rows_dropped", "rows_flagged"
    ) == [
        ("raw/spend.csv", "loaded", 1, 0),
        ("raw/spend.csv", "loaded", 0, 1),
        ("raw/new folder/short (1).csv", "bad_header", None, None),
        ("raw/huge.csv", "overflow", None, None),
        ("raw/blank.csv", "loaded", 0, 0),
    ]


def test_load_is_idempotent_after_crash_between_table_and_ledger_commits(landing):
    landing.load().awaitTermination()
    landing.drop("a.csv", CSV_HEADER, make_csv_line(country="Old"))
    landing.drop("b.csv", CSV_HEADER, make_csv_line(country="New"))
    run_stream_with_crash(landing.load, landing.ledger, after_commit=False)
    snapshot = landing.table.snapshot()
    landing.load().awaitTermination()
    assert (landing.table.snapshot(), values(landing.table.read(), "country")) == (
        snapshot,
        ["New"],
    )
    assert values(landing.ledger.read(), "status") == ["loaded", "loaded"]


def test_late_and_missing_file_notifications_leave_facts_and_kpis_unchanged(landing):
    landing.drop("new.csv", CSV_HEADER, make_csv_line(country="New"))
    landing.load().awaitTermination()
    landing.track().awaitTermination()
    (landing.root / "old.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line(country='Old')}"
    )
    for upload_id, filename in enumerate(["old.csv", "gone.csv"]):
        notification = {
            "upload_id": upload_id,
            "object_key": f"raw/{filename}",
            "uploaded_micros": 5,
        }
        notification["location"] = str(landing.root / filename)
        (landing.root / "notices" / f"{filename}.json").write_text(
            json.dumps(notification)
        )
    landing.load().awaitTermination()
    assert values(landing.table.read(), "country") == ["New"]
    assert values(landing.ledger.read().orderBy("upload_id"), "status") == [
        "superseded",
        "unreadable",
        "loaded",
    ]
    landing.track().awaitTermination()
    assert values(landing.history.read(), "load_no") == [1]


def test_kpis_are_recorded_once_per_accepted_upload(landing):
    landing.drop(
        "a.csv", CSV_HEADER, make_csv_line(), make_csv_line(country="C2", revenue=100)
    )
    landing.track().awaitTermination()
    landing.drop("huge.csv", CSV_HEADER, make_csv_line(ctr=100))
    landing.drop("blank.csv", CSV_HEADER)
    run_stream_with_crash(landing.track, landing.history, after_commit=True)
    landing.track().awaitTermination()
    kpis = values(
        landing.history.read(),
        "load_no",
        "rows_loaded",
        "blended_roas",
        "total_wasted_spend",
    )
    assert sorted(kpis) == [(1, 2, 2.25, 200), (2, 0, 0, 0)]
