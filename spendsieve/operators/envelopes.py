"""Wrap report rows in response envelopes: ``{route, params, count, results}``, with results in report order.

``report_rows`` must have a ``scope_id`` and a ``position``; ``columns`` lists the columns included in each result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendsieve.operators.dashboard import page_count
from spendsieve.operators.lookups import join_lookup

RESULTS_PER_PAGE = 1000

_PARAMS = "struct(start_date, end_date, channel) AS params"


def _build_page_entries(
    report_rows: DataFrame, scopes: DataFrame, columns: Sequence[str], page_expr: str
) -> DataFrame:
    """Key each result by scope and page, adding a placeholder row per scope so that empty scopes still get page 0."""
    entry_expr = f"struct(position, struct({', '.join(columns)}) AS result) AS entry"
    placeholders = scopes.selectExpr("scope_id", "0L AS page")
    return report_rows.selectExpr(
        "scope_id", f"{page_expr} AS page", entry_expr
    ).unionByName(placeholders, allowMissingColumns=True)


def _collect_page_results(entries: DataFrame) -> DataFrame:
    return entries.groupBy("scope_id", "page").agg(
        expr("sort_array(collect_list(entry)).result AS results")
    )


def build_unpaginated_envelopes(
    report_rows: DataFrame, scopes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build one envelope per scope with all its results. Only for reports whose size does not grow with the facts."""
    envelopes = _collect_page_results(
        _build_page_entries(report_rows, scopes, columns, "0L")
    ).join(scopes, "scope_id")
    return envelopes.selectExpr(
        "scope_id", "route", _PARAMS, "bigint(size(results)) AS count", "results"
    )


def with_result_counts(scopes: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Add each scope's ``count`` of results."""
    return scopes.join(
        report_rows.groupBy("scope_id").count(), "scope_id", "left"
    ).fillna({"count": 0})


def build_paged_envelopes(
    report_rows: DataFrame,
    scopes_with_counts: DataFrame,
    columns: Sequence[str],
    page_size: int = RESULTS_PER_PAGE,
) -> DataFrame:
    """Split each scope's response into zero-based pages of ``page_size`` results, to keep row sizes bounded.

    Every page repeats the route, parameters and total result count, and adds ``page`` and ``page_count``.
    """
    entries = _build_page_entries(
        report_rows, scopes_with_counts, columns, f"(position - 1) div {page_size}"
    )
    pages = _collect_page_results(
        entries.repartitionByRange("scope_id", "page")
    ).sortWithinPartitions("scope_id", "page")
    return (
        join_lookup(pages, scopes_with_counts, ["scope_id"])
        .withColumn("page_count", page_count("count", page_size))
        .selectExpr(
            "scope_id", "route", _PARAMS, "count", "page", "page_count", "results"
        )
    )
