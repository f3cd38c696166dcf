"""Test loading CSV files into the fact table and merging corrections. All files are synthetic."""

import gzip
from datetime import date

import pytest
from pyspark.sql.functions import expr
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spendsieve import ConcurrentCommit, FactTable, MissingColumns, Scope
from spendsieve.operators.changes import monthly_totals
from spendsieve.plans.full_run import load_and_report
from spendsieve.plans.merging import (
    Corrections,
    MonthlySummary,
    SegmentHistory,
    merge_and_summarize,
    merge_corrections,
)
from spendsieve.queries.uploads import SEGMENT_VERSION_HISTORY_SQL
from spendsieve.sources.csv_feed import read_csv_upload
from spendsieve.sources.datasets import read_upload_lines, read_uploads
from spendsieve.sources.snapshots import SnapshotTable
from tests.support import (
    CSV_HEADER,
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    make_facts_df,
    make_feed_df,
    values,
)


@pytest.fixture
def table(spark, tmp_path):
    """Create a fact table with one January row and one February row."""
    fact_table = FactTable(spark, tmp_path / "facts")
    fact_table.replace(
        make_facts_df(
            spark, [{"event_date": "2024-01-31"}, {"event_date": "2024-02-01"}]
        )
    )
    return fact_table


def reverse_csv_fields(line: str) -> str:
    return ",".join(reversed(line.split(",")))


def test_reads_multi_file_upload_with_single_header(spark, tmp_path):
    (tmp_path / "a").write_text(f"{CSV_HEADER}\n{make_csv_line(clicks=1)}\n")
    (tmp_path / "b").write_text(f"{make_csv_line(clicks=2)}\n")
    assert sorted(values(read_csv_upload(spark, str(tmp_path)), "clicks")) == ["1", "2"]


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = table.read().selectExpr(
        "* EXCEPT (id)", "if(id = 2, raise_error('disk full'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.replace(failing_df)
    assert table.read().count() == 2


def test_create_keeps_rows_and_reset_drops_them(table):
    table.create()
    assert table.read().count() == 2
    table.reset()
    assert (table.read().count(), dict(table.read().dtypes)["ctr"]) == (
        0,
        "decimal(6,4)",
    )


def test_resolves_latest_snapshot_version(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    assert [table.reset("a int").version for _ in range(18)] == list(range(1, 19))


def test_commit_from_stale_snapshot_fails(spark, table):
    base_snapshot = table.snapshot()
    staged = table.stage(make_facts_df(spark, [{}]))
    table.reset()
    with pytest.raises(ConcurrentCommit):
        table.commit(staged, base_snapshot)


def test_read_scope_prunes_month_partitions(table):
    february_df = table.read_scope(Scope(date(2024, 2, 1), date(2024, 2, 29)))
    assert (values(february_df, "id"), len(february_df.inputFiles())) == ([2], 1)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    summary = MonthlySummary(spark, tmp_path / "summary")
    summary.rebuild(table.read())
    january_folders = [
        target.snapshot().folders["2024-01-01"] for target in (table, summary)
    ]
    feed_rows = [{"event_date": "2024-02-01", "revenue": "5"}] * 2 + [
        {"event_date": "2024-01-31", "revenue": "n/a"}
    ]
    corrections = Corrections.from_feed(
        make_feed_df(spark, [*feed_rows, {"event_date": "2024-04-01"}])
    )
    for _ in range(2):
        merge_corrections(table, corrections)
        summary.update(table.read(), corrections)
        assert values(table.read().orderBy("id"), "feed_line_no", "revenue") == [
            (None, 800),
            (1, 5),
            (2, 5),
            (4, 800),
        ]
        assert_same_rows(
            summary.read().collect(), monthly_totals(table.read()).collect()
        )
    assert [
        target.snapshot().folders["2024-01-01"] for target in (table, summary)
    ] == january_folders


def test_merge_does_not_reuse_ids_from_unaffected_partitions(spark, table):
    for event_date in ("2024-01-31", "2024-03-03", "2024-01-31"):
        merge_corrections(
            table,
            Corrections.from_feed(make_feed_df(spark, [{"event_date": event_date}])),
        )
    assert sorted(values(table.read(), "id")) == [2, 4, 5]


def test_append_preserves_provenance_of_merged_rows(spark, table):
    merge_corrections(table, Corrections.from_feed(make_feed_df(spark, [{}])))
    table.append(make_facts_df(spark, [{}]))
    assert values(table.read().orderBy("feed_line_no"), "feed_line_no") == [
        None,
        None,
        None,
        1,
    ]


def test_merge_rebuilds_stale_summary(spark, table, tmp_path):
    summary = MonthlySummary(spark, tmp_path / "summary")
    corrections = Corrections.from_feed(make_feed_df(spark, [{}]))
    merge_and_summarize(table, summary, corrections)
    table.replace(make_facts_df(spark, [{"event_date": "2024-06-06"}]))
    merge_and_summarize(table, summary, corrections)
    assert sorted(values(summary.read(), "month_start")) == [
        date(2024, 1, 1),
        date(2024, 6, 1),
    ]


def test_incremental_history_merge_matches_full_recompute(spark, awkward_dir, tmp_path):
    history = SegmentHistory(spark, tmp_path)
    uploads_df = read_uploads(spark, awkward_dir)
    lines_df = read_upload_lines(spark, awkward_dir)
    history.merge(uploads_df.filter("upload_id IN (9, 2, 3)"), lines_df)
    history.merge(uploads_df, lines_df, at_once=2)
    merged_snapshot = history.snapshot()
    history.merge(uploads_df, lines_df)
    assert history.snapshot() == merged_snapshot
    assert_matches_sql(history.read(), SEGMENT_VERSION_HISTORY_SQL, awkward_dir)


def test_compaction_preserves_rows_and_metadata_and_leaves_old_folders_unreferenced(
    spark, table
):
    for batch in range(2):
        table.append(make_facts_df(spark, [{}] * 3), {"batch": batch})
    original_rows = table.read().collect()
    table.compact()
    assert_same_rows(table.read().collect(), original_rows)
    assert (len(table.read().inputFiles()), table.snapshot().note) == (
        2,
        {"batch": 1, "last_id": 3},
    )
    assert (len(table.unused_folders()), table.unused_folders(versions_kept=2)) == (
        3,
        [],
    )


def test_compaction_uses_one_task_per_month_partition(spark, tmp_path):
    table = FactTable(spark, tmp_path / "months")
    for _ in range(2):
        table.append(
            make_facts_df(
                spark, [{"event_date": f"2024-0{month}-15"} for month in range(1, 7)]
            )
        )
    files = table.read(table.compact()).inputFiles()
    task_ids = {path.rpartition("/")[2].split("-")[1] for path in files}
    assert (len(files), len(task_ids), table.read().count()) == (6, 6, 12)


def test_compaction_splits_only_large_partitions_into_multiple_files(spark, tmp_path):
    table = FactTable(spark, tmp_path / "uneven")
    facts_df = make_facts_df(spark, [{}] * 2000 + [{"event_date": "2024-02-15"}])
    for batch in range(4):
        table.append(
            facts_df.withColumn("industry", expr(f"sha2(concat(id, ' {batch}'), 256)"))
        )
    original_rows = table.read().collect()
    january_bytes = sum(
        path.stat().st_size
        for path in tmp_path.glob("uneven/data/*/part=2024-01-01/*.parquet")
    )
    files = table.read(table.compact(file_bytes=january_bytes * 2 // 3)).inputFiles()
    assert [
        sum(month in path for path in files) for month in ("=2024-01-01", "=2024-02-01")
    ] == [2, 1]
    assert_same_rows(table.read().collect(), original_rows)


def test_cleanup_removes_only_unused_folders_written_by_same_instance(spark, table):
    reopened = FactTable(spark, table.root)
    reopened.append(make_facts_df(spark, [{}]))
    reopened.compact()
    (remaining_folder,) = reopened.remove_own_unused()
    assert (
        reopened.unused_folders() == [remaining_folder]
        and table.read(table.snapshot(1)).count() == 2
    )
    assert (
        table.remove_own_unused(),
        table.unused_folders(),
        table.read().count(),
    ) == ([], [], 3)


def test_failed_or_noop_compaction_leaves_table_unchanged(spark, table, monkeypatch):
    base_snapshot = table.append(make_facts_df(spark, [{}]))
    assert table.compact(file_bytes=100) == base_snapshot
    monkeypatch.setattr(table, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.compact()
    assert (table.snapshot(), table.read().count()) == (base_snapshot, 3)


def test_full_run_with_invalid_path_or_header_leaves_table_unchanged(table, tmp_path):
    (tmp_path / "short.csv").write_text("date,platform")
    for filename, expected_error in [
        ("mistyped.csv", FileNotFoundError),
        ("short.csv", MissingColumns),
    ]:
        with pytest.raises(expected_error):
            load_and_report(str(tmp_path / filename), table, str(tmp_path / "reports"))
    assert table.read().count() == 2
