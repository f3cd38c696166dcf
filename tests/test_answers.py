"""Test the JSON output of the report service and exports."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from spendsieve import Scope
from spendsieve.plans.audits import audit_export
from spendsieve.plans.exports import (
    export_facts,
    export_reports,
    export_static_data,
    refresh_dashboard,
)
from spendsieve.plans.service import process_requests
from spendsieve.queries.requests import (
    REQUEST_CTES_SQL,
    SCOPED_ROAS_BY_CHANNEL_SQL,
    report_envelope,
)
from spendsieve.runtime import create_local_dataframe
from spendsieve.schema import REQUEST_SCHEMA
from tests.support import connect_duckdb, make_facts_df, values


@pytest.fixture(scope="module")
def facts(spark):
    rows = [{"country": f"C{n}", "revenue": 1000 - 100 * n} for n in range(5)]
    return make_facts_df(
        spark, [*rows, {"platform": "B", "ad_spend": 0, "event_date": "2025-01-01"}]
    )


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(directory.rglob("*.json"))
        for line in path.read_text().splitlines()
    ]


def test_envelopes_contain_scoped_channel_report(spark, data_dir):
    connection = connect_duckdb(data_dir)
    scopes = connection.sql(
        f"WITH {REQUEST_CTES_SQL} SELECT scope_id, start_date, end_date, channel FROM scopes WHERE route = '/roas-by-channel'"
    )
    report = connection.sql(f"{SCOPED_ROAS_BY_CHANNEL_SQL} ORDER BY position")
    rows, expected = report.fetchall(), {}
    for scope_id, *params in scopes.fetchall():
        results = [
            dict(zip(report.columns[1:-1], row[1:-1]))
            for row in rows
            if row[0] == scope_id
        ]
        body = {
            "route": "/roas-by-channel",
            "params": dict(zip(scopes.columns[1:], params)),
        }
        expected[scope_id] = (
            len(results),
            body | {"count": len(results), "results": results},
        )
    responses = report_envelope(spark, data_dir).collect()
    assert {
        row.scope_id: (row.result_count, json.loads(row.body, parse_float=Decimal))
        for row in responses
    } == expected


def test_service_writes_paginated_responses_and_errors(spark, facts, tmp_path):
    requests = [
        ("/roas-by-campaign", None, None, None),
        ("/roas-by-campaign", "1970-01-01", None, None),
        ("/rolling-roas", None, None, "nobody"),
        ("/wasted-spend", "never", None, None),
        ("/wow-efficiency", "2024-02-30", None, None),
    ]
    requests_df = create_local_dataframe(
        spark,
        [(n, datetime.now(UTC), *request) for n, request in enumerate(requests)],
        REQUEST_SCHEMA,
    )
    index_df = process_requests(requests_df, facts, str(tmp_path), page_size=4)
    assert [row.answer_id for row in index_df.orderBy("request_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
    ]

    records = sorted(
        read_json_records(tmp_path / "answers"),
        key=lambda record: (record["answer_id"], record.get("page")),
    )
    first_page, second_page, empty, not_found, invalid_date = records
    assert [
        (page["count"], page["page"], page["page_count"])
        for page in (first_page, second_page)
    ] == [(6, 0, 2), (6, 1, 2)]
    assert [
        result["roas"] for result in first_page["results"] + second_page["results"]
    ] == [3, 3.5, 4, 4.5, 5, None]
    assert (
        empty["status"],
        empty["count"],
        empty["results"],
        empty["params"]["channel"],
    ) == (200, 0, [], "nobody")
    assert (not_found["status"], len(not_found["routes"]), not_found["error"]) == (
        404,
        5,
        "unknown route /wasted-spend",
    )
    assert invalid_date["status"] == 500 and "2024-02-30" in invalid_date["error"]


def test_exported_reports_serialize_defaults_dates_and_nulls(spark, facts, tmp_path):
    export_reports(facts, str(tmp_path))
    (response,) = read_json_records(tmp_path / "rolling-roas")
    assert (response["route"], response["count"]) == ("/rolling-roas", 2)
    assert response["params"] == {
        "start_date": "1970-01-01",
        "end_date": "2100-01-01",
        "channel": None,
    }
    assert response["results"] == [
        {
            "platform": "A",
            "event_date": "2024-01-01",
            "daily_spend": 1000,
            "daily_revenue": 4000,
            "rolling_7d_roas": 4,
        },
        {
            "platform": "B",
            "event_date": "2025-01-01",
            "daily_spend": 0,
            "daily_revenue": 800,
            "rolling_7d_roas": None,
        },
    ]


def test_export_overwrites_previous_export(spark, facts, tmp_path):
    (tmp_path / "_notes.txt").write_text("someone else's")
    export_facts(facts.repartition(3), str(tmp_path))
    export_facts(facts.filter("platform = 'B'").coalesce(1), str(tmp_path))
    assert values(spark.read.json(str(tmp_path)), "platform") == ["B"]
    assert [path.read_text() for path in tmp_path.glob("_*")] == ["someone else's"]
    segment = {
        "platform": "B",
        "campaign_type": "Search",
        "industry": "Retail",
        "country": "C1",
    }
    assert read_json_records(tmp_path) == [
        {
            "event_date": "2025-01-01",
            **segment,
            "ad_spend": 0,
            "conversions": 10,
            "revenue": 800,
        }
    ]


def test_dashboard_refresh_writes_all_panels_for_scope(
    spark, facts, tmp_path, as_if_large
):
    refresh_dashboard(facts, str(tmp_path), Scope.period("q1", channel="A"))
    segment_flags = [
        (row["segment_key"], row["is_flagged"])
        for row in read_json_records(tmp_path / "segments")
    ]
    assert segment_flags == [(f"A|Search|Retail|C{n}", n == 4) for n in (4, 3, 2, 1, 0)]
    assert read_json_records(tmp_path / "trend") == [
        {"week_start": "2024-01-01", "spend": 1000, "revenue": 4000}
    ]
    assert [row["platform"] for row in read_json_records(tmp_path / "channels")] == [
        "A"
    ]
    assert read_json_records(tmp_path / "headline")[0]["total_wasted_spend"] == 200


def test_audit_detects_mismatches_between_reports_and_facts(spark, facts, tmp_path):
    export_static_data(facts, str(tmp_path / "export"))
    updated_df = facts.filter("platform = 'A' AND country != 'C4'").union(
        make_facts_df(spark, [{"platform": "C"}])
    )
    export_facts(updated_df, str(tmp_path / "export" / "facts"))
    audit_df = audit_export(spark, str(tmp_path / "export"), str(tmp_path / "found"))
    counts = {row.report: row[1:] for row in audit_df.collect()}
    assert (counts["roas_by_channel"], counts["roas_by_campaign"]) == (
        (0, 1, 1, 1),
        (4, 0, 1, 2),
    )
    findings = read_json_records(tmp_path / "found")
    (changed,) = (
        row
        for row in findings
        if (row["report"], row["outcome"]) == ("roas_by_channel", "changed")
    )
    assert (
        changed["platform"],
        changed["saved"]["roas"],
        changed["recomputed"]["roas"],
    ) == ("A", 4, 4.25)
    assert len(findings) == sum(
        sum(outcome_counts[1:]) for outcome_counts in counts.values()
    )
