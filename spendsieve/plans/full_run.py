"""End-to-end pipeline, from a raw CSV export to all reports."""

from operator import call

from pyspark.sql import DataFrame

from spendsieve.operators.catalog import REPORTS
from spendsieve.operators.waste import channel_overview
from spendsieve.plans.exports import export_reports
from spendsieve.plans.loading import load_feed
from spendsieve.runtime import run_in_parallel
from spendsieve.scope import DEFAULT_END, DEFAULT_START, Scope
from spendsieve.sources.csv_feed import read_csv_feed
from spendsieve.sources.fact_table import FactTable


def load_and_report(path: str, table: FactTable, root: str) -> DataFrame:
    """Reset the table, load the CSV export, write all six reports under ``root``, and return the channel overview.

    The CSV is opened before the reset, so an invalid path or header leaves the table unchanged.
    """
    raw_feed = read_csv_feed(table.spark, path)
    table.reset()
    load_report = load_feed(raw_feed, table)
    facts = table.read()
    full_scope = Scope(
        load_report.first_date or DEFAULT_START, load_report.last_date or DEFAULT_END
    )
    jobs = [
        lambda: channel_overview(facts),
        lambda: export_reports(facts, root, full_scope, list(REPORTS.values())),
    ]
    overview, _ = run_in_parallel(table.spark, call, jobs)
    return overview
