"""Batch report service that processes a table of requests in a fixed number of passes, regardless of its size.

Requests with the same route and parameters share one response. Two tables are written under the output directory:

- ``answers``: JSON Lines, one line per response page or error, each with its ``answer_id`` and ``status``;
- ``requests``: every request with its status, result count and ``answer_id``.
"""

from functools import reduce
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from spendsieve.functions.text import json_object
from spendsieve.operators.catalog import ROUTES, SERVED_REPORTS, shared_totals
from spendsieve.operators.envelopes import (
    RESULTS_PER_PAGE,
    build_paged_envelopes,
    with_result_counts,
)
from spendsieve.operators.lookups import Lookup
from spendsieve.operators.scoped import (
    SCOPE_KEYS,
    distinct_scopes,
    facts_in_scopes,
    with_defaults,
)
from spendsieve.runtime import run_in_parallel, materialize
from spendsieve.sources.json_folders import write_json_lines
from spendsieve.sources.snapshots import SnapshotTable

OK = HTTPStatus.OK.value
UNKNOWN_ROUTE = HTTPStatus.NOT_FOUND.value
BAD_DATE = HTTPStatus.INTERNAL_SERVER_ERROR.value

# Reports have different schemas, so each gets its own struct column to let them be paginated together.
_REPORTS_BY_COLUMN = {
    report.name.replace("-", "_"): report for report in SERVED_REPORTS
}


def _result_rows(facts: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the report rows for every scope: ``scope_id``, ``position`` and the row in its report's struct column."""
    spark = facts.sparkSession

    def aggregate_at_grain(grain: tuple[str, ...]) -> DataFrame:
        routes = [report.route for report in SERVED_REPORTS if report.grain == grain]
        scoped_facts = facts_in_scopes(
            facts, scopes.filter(col("route").isin(routes)), grain
        )
        return shared_totals(scoped_facts, grain, ["scope_id", "route"])

    grains = list(dict.fromkeys(report.grain for report in SERVED_REPORTS))
    totals = dict(zip(grains, run_in_parallel(spark, aggregate_at_grain, grains)))

    def build_report_rows(struct_col: str) -> DataFrame:
        report = _REPORTS_BY_COLUMN[struct_col]
        route_totals = (
            totals[report.grain].filter(col("route") == report.route).drop("route")
        )
        rows = report.from_totals(route_totals, ["scope_id"])
        return rows.select(
            "scope_id", "position", struct(*report.columns).alias(struct_col)
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        run_in_parallel(spark, build_report_rows, _REPORTS_BY_COLUMN),
    )


def _serialize_pages(pages: DataFrame) -> DataFrame:
    envelope_fields = (
        "answer_id",
        "status",
        "route",
        "params",
        "count",
        "page",
        "page_count",
    )
    bodies = (
        when(
            col("route") == report.route,
            json_object(*envelope_fields, expr(f"results.{struct_col} AS results")),
        )
        for struct_col, report in _REPORTS_BY_COLUMN.items()
    )
    return pages.selectExpr("*", "scope_id AS answer_id", f"{OK} AS status").select(
        coalesce(*bodies).alias("value")
    )


def _serialize_errors(failures: DataFrame) -> DataFrame:
    envelope_fields = (expr("scope_id AS answer_id"), "status")
    routes = lit(list(ROUTES)).alias("routes")
    route_error = json_object(
        *envelope_fields, expr("concat('unknown route ', route) AS error"), routes
    )
    date_error = json_object(*envelope_fields, expr("date_error AS error"))
    return failures.select(
        when(col("status") == UNKNOWN_ROUTE, route_error)
        .otherwise(date_error)
        .alias("value")
    )


def process_requests(
    requests: DataFrame, facts: DataFrame, root: str, page_size: int = RESULTS_PER_PAGE
) -> DataFrame:
    """Process all requests and return the stored ``requests`` table. An invalid request does not fail the batch."""
    spark = requests.sparkSession
    resolved_requests = with_defaults(requests)
    is_ok = col("status") == OK
    status = (
        when(~col("route").isin(*ROUTES), UNKNOWN_ROUTE)
        .when(col("date_error").isNotNull(), BAD_DATE)
        .otherwise(OK)
    )
    scopes = materialize(
        distinct_scopes(resolved_requests).withColumn("status", status)
    )
    rows = _result_rows(facts, scopes.filter(is_ok))
    scope_lookup = Lookup(with_result_counts(scopes, rows), SCOPE_KEYS)

    pages = build_paged_envelopes(
        rows, scope_lookup.table.filter(is_ok), list(_REPORTS_BY_COLUMN), page_size
    )
    lines = _serialize_pages(pages).unionByName(
        _serialize_errors(scope_lookup.table.filter(~is_ok))
    )
    write_json_lines(lines, f"{root}/answers")

    processed_requests = scope_lookup.join(resolved_requests.distinct()).selectExpr(
        "request_id",
        *SCOPE_KEYS,
        "status",
        f"if(status = {OK}, count, NULL) AS result_count",
        "scope_id AS answer_id",
    )
    requests_table = SnapshotTable(spark, f"{root}/requests")
    return requests_table.read(requests_table.replace(processed_requests))
