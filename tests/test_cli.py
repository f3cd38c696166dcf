"""Test the CLI end to end, from a synthetic CSV export to reports."""

import json
from datetime import UTC, datetime

import pytest

from spendsieve.cli import main
from spendsieve.operators.catalog import REPORTS
from spendsieve.schema import FEED_SCHEMA, REQUEST_SCHEMA
from tests.support import CSV_HEADER, make_csv_line, make_feed_rows, write_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args: object, status: int = 0) -> list[dict] | str:
        assert (
            main([*map(str, args), "--table", str(tmp_path / "facts")], spark) == status
        )
        captured = capsys.readouterr()
        return (
            captured.err
            if status
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_cli


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "landing" / "raw" / "export.csv"
    path.parent.mkdir(parents=True)
    lines = [
        make_csv_line(),
        make_csv_line(platform="B", event_date="2024-05-01", revenue=100),
        make_csv_line(clicks="n/a"),
    ]
    path.write_text("\n".join([CSV_HEADER, *lines]))
    return path


def test_load_merge_and_report(run, export, tmp_path):
    (load_stats,) = run("load", export, "--quarantine", tmp_path / "quarantine")
    assert (
        load_stats.items()
        >= {
            "rows_kept": 2,
            "rows_dropped": 1,
            "rows_flagged": 1,
            "last_date": "2024-05-01",
        }.items()
    )

    (tmp_path / "fix.csv").write_text(f"{CSV_HEADER}\n{make_csv_line(revenue=1000)}")
    run("merge", tmp_path / "fix.csv", "--summary", tmp_path / "monthly")
    (response,) = run("report", "roas-by-channel", "--period", "q1", "--channel", "A")
    assert response["params"] == {
        "start_date": "2024-01-01",
        "end_date": "2024-03-31",
        "channel": "A",
    }
    assert [result["roas"] for result in response["results"]] == [5]
    assert run("sql", "SELECT count(*) AS facts FROM ad_performance") == [{"facts": 2}]


def test_full_run_is_idempotent(run, export, tmp_path):
    first_output = run("run", export, "--out", tmp_path / "reports")
    assert [(row["platform"], row["strict_spend"]) for row in first_output] == [
        ("A", 0),
        ("B", 200),
    ]
    assert {path.name for path in (tmp_path / "reports").iterdir()} == set(REPORTS)
    assert run("run", export, "--out", tmp_path / "reports") == first_output


def test_watch_then_dashboard(run, export, tmp_path):
    run("watch", tmp_path / "landing")
    (headline,) = run(
        "dashboard", "--out", tmp_path / "dashboard", "--end-date", "2024-01-31"
    )
    assert (headline["segments"], headline["blended_roas"]) == (1, 4)


def test_stream_then_analyze(run, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "1.parquet", make_feed_rows([{}, {"ctr": ""}]), FEED_SCHEMA
    )
    run("stream", "clean", tmp_path / "inbox", "--out", tmp_path / "stream")
    assert run("analyze", "summary")[0]["row_count"] == 1


def test_answer_export_and_audit(spark, run, export, tmp_path, capsys):
    run("load", export)
    requests = [
        (n, datetime.now(UTC), route, None, None, None)
        for n, route in enumerate(["/rolling-roas", "/x", None])
    ]
    write_parquet(tmp_path / "requests.parquet", requests, REQUEST_SCHEMA)
    status_counts = run(
        "answer", tmp_path / "requests.parquet", "--out", tmp_path / "answers"
    )
    assert status_counts == [{"status": 200, "count": 1}, {"status": 404, "count": 2}]
    record_counts = {
        row["output_name"]: row["record_count"]
        for row in run("export", "--out", tmp_path / "static")
    }
    assert (
        len(record_counts),
        record_counts["facts"],
        record_counts["underperformers"],
    ) == (6, 2, 1)
    assert (
        main(
            ["audit", str(tmp_path / "static"), "--out", str(tmp_path / "findings")],
            spark,
        )
        == 0
    )
    assert [
        json.loads(line)["equal_rows"] for line in capsys.readouterr().out.splitlines()
    ] == [2, 2, 2, 1, 2]


def test_expected_failures_are_reported_without_a_traceback(run, tmp_path):
    assert "no table at" in run("analyze", "summary", status=1)
    (tmp_path / "short.csv").write_text("date,platform")
    assert "campaign_type,industry" in run("load", tmp_path / "short.csv", status=1)
    run("init")
    assert "roas-by-channel" in run("report", "nonsense", status=1)
    assert "Syntax error" in run("sql", "SELEC 1", status=1)
