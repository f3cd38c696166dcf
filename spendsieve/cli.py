"""Command-line interface. Results are written to stdout as JSON Lines, or to a directory with ``--out``."""

import argparse
import json
import logging
import os
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial, wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spendsieve.errors import LoadRefused, UnknownReport
from spendsieve.functions.text import json_object
from spendsieve.models import (
    attribution,
    clusters,
    conversion,
    forecast,
    mix,
    revenue,
    suggestions,
    waste_risk,
)
from spendsieve.operators import (
    budgets,
    dashboard,
    quality,
    reports,
    sketches,
    trends,
    waste,
)
from spendsieve.operators.catalog import REPORTS, find_report
from spendsieve.plans import audits, exports, full_run, loading, merging, service
from spendsieve.runtime import build_session
from spendsieve.schema import FACT_SCHEMA, FEED_SCHEMA, REQUEST_SCHEMA
from spendsieve.scope import DASHBOARD_YEAR, DEFAULT_SCOPE, PERIODS, Scope
from spendsieve.sources import database
from spendsieve.sources.csv_feed import read_csv_feed, with_line_numbers
from spendsieve.sources.fact_table import FactTable
from spendsieve.sources.json_folders import write_json
from spendsieve.sources.landing import write_file_notifications
from spendsieve.sources.snapshots import TARGET_FILE_BYTES, SnapshotTable
from spendsieve.streaming import facts as fact_streams
from spendsieve.streaming import uploads as upload_streams
from spendsieve.streaming.feed import clean_stream
from spendsieve.streaming.requests import process_channel_requests
from spendsieve.streaming.runner import read_parquet_stream

Arguments = argparse.Namespace

PASSWORD_ENV_VAR = "SPENDSIEVE_DB_PASSWORD"

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": quality.table_summary,
    "profile": quality.profile,
    "repeated-days": quality.repeated_segment_days,
    "ratio-audit": quality.ratio_audit,
    "spellings": quality.spelling_variants,
    "cube": reports.performance_cube,
    "thresholds": waste.threshold_summary,
    "flagged-spend": waste.flagged_spend,
    "peers": waste.among_peers,
    "persistent": waste.persistent,
    "waste-history": waste.monthly_history,
    "waves": waste.cut_in_waves,
    "intervals": waste.roas_intervals,
    "segment-rolling": trends.segment_rolling_roas,
    "decliners": trends.segment_decliners,
    "mix-and-rate": trends.mix_and_rate,
    "anomalies": trends.daily_anomalies,
    "gaps": trends.calendar_gaps,
    "preset-figures": dashboard.preset_figures,
    "efficiency-curve": budgets.efficiency_curve,
    "targets": budgets.reallocation_targets,
    "reallocation": budgets.capped_reallocation,
    "market-budgets": budgets.market_budgets,
    "estimated-thresholds": sketches.estimated_thresholds,
    "estimated-cut": sketches.estimated_strict_cut,
    "active-segments": sketches.active_segments,
    "quantiles": sketches.roas_quantiles,
    "top-spenders": sketches.top_spenders,
    "sample": sketches.channel_sample,
    "response-curves": revenue.response_curves,
    "revenue-backtest": revenue.revenue_backtest,
    "conversion-backtest": conversion.conversion_backtest,
    "mix-adjusted": mix.mix_adjusted_roas,
    "waste-risk": partial(waste_risk.waste_risk, quarters_ahead=1),
    "forecast": partial(forecast.revenue_forecast, held_out=0),
    "clusters": clusters.segment_clusters,
    "attribution": attribution.media_mix,
    "suggestions": suggestions.untried_suggestions,
}


def _write_output(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        write_json(df, output_dir)
        return
    for (line,) in df.select(json_object("*")).toLocalIterator():
        print(line)


def _print_report(report: loading.LoadReport) -> None:
    print(
        json.dumps(
            asdict(report) | {"rows_dropped": report.rows_dropped},
            default=date.isoformat,
        )
    )


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is no real yyyy-mm-dd date"
        ) from None


def _build_scope(args: Arguments, default: Scope = DEFAULT_SCOPE) -> Scope:
    preset = Scope.period(args.period, args.year) if args.period else default
    return Scope(
        args.start_date or preset.start_date,
        args.end_date or preset.end_date,
        args.channel,
    )


def _cmd_init(table: FactTable, args: Arguments) -> None:
    """Create the fact table if it is absent."""
    (table.reset if args.reset else table.create)()


def _cmd_load(table: FactTable, args: Arguments) -> None:
    """Clean a CSV export and overwrite the fact table with it."""
    raw_df = read_csv_feed(table.spark, args.csv)
    if args.quarantine:
        loading.quarantine(with_line_numbers(raw_df), args.quarantine)
    _print_report(loading.load_feed(raw_df, table, allow_empty=not args.refuse_empty))


def _merge(table: FactTable, args: Arguments) -> None:
    """Merge a CSV export of late and corrected rows into the fact table."""
    raw_df = with_line_numbers(read_csv_feed(table.spark, args.csv))
    corrections = merging.Corrections.from_feed(raw_df)
    if args.summary:
        merging.merge_and_summarize(
            table, merging.MonthlySummary(table.spark, args.summary), corrections
        )
    else:
        merging.merge_corrections(table, corrections)
    _print_report(corrections.report)


def _cmd_compact(table: FactTable, args: Arguments) -> None:
    """Compact the table's small files and list the data directories that recent versions no longer reference."""
    files_before = table.file_count()
    counts = {
        "files_before": files_before,
        "files_after": table.file_count(table.compact(args.file_bytes)),
    }
    print(
        json.dumps(
            counts | {"unused_folders": table.remove_own_unused(args.versions_kept)}
        )
    )


def _cmd_watch(table: FactTable, args: Arguments) -> None:
    """Load each CSV file that lands under raw/ in a landing folder."""
    spark = table.spark
    state_dir = f"{table.root}/arrivals"
    ledger = SnapshotTable(spark, f"{state_dir}/ledger")
    while True:
        write_file_notifications(spark, args.landing)
        upload_streams.refresh_on_arrival(
            args.landing, table, ledger, f"{state_dir}/checkpoint"
        ).awaitTermination()
        if args.figures:
            kpi_history = SnapshotTable(spark, args.figures)
            checkpoint = f"{args.figures}/checkpoint"
            upload_streams.track_upload_kpis(
                args.landing, kpi_history, checkpoint
            ).awaitTermination()
        if args.every is None:
            return
        time.sleep(args.every)


def _cmd_report(table: FactTable, args: Arguments) -> None:
    """Run one named report."""
    report = find_report(args.name)
    scope = _build_scope(args)
    _write_output(
        exports.build_response_pages(
            report.build(table.read_scope(scope)), report, scope
        ),
        args.out,
    )


def _cmd_answer(table: FactTable, args: Arguments) -> None:
    """Process a Parquet table of report requests."""
    requests = table.spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
    _write_output(
        service.process_requests(requests, table.read(), args.out)
        .groupBy("status")
        .count()
        .orderBy("status")
    )


def _cmd_export(table: FactTable, args: Arguments) -> None:
    """Export all facts and the default response of each served report as JSON."""
    _write_output(exports.export_static_data(table.read(), args.out))


def _cmd_audit(spark: SparkSession, args: Arguments) -> None:
    """Reconcile an export's report results against its facts and write out the mismatched rows."""
    _write_output(audits.audit_export(spark, args.export, args.out).orderBy("report"))


def _cmd_dashboard(table: FactTable, args: Arguments) -> None:
    """Export the dashboard's panels for one scope."""
    scope = _build_scope(args, Scope.period(year=args.year))
    _write_output(
        exports.refresh_dashboard(table.read_scope(scope), args.out, scope)["headline"]
    )


def _cmd_run(table: FactTable, args: Arguments) -> None:
    """Reset the fact table, load a CSV export and write all six reports."""
    _write_output(
        full_run.load_and_report(args.csv, table, args.out).orderBy("platform")
    )


def _cmd_analyze(table: FactTable, args: Arguments) -> None:
    """Run an audit, a budget plan or a model on the facts."""
    _write_output(ANALYSES[args.name](table.read_scope(_build_scope(args))), args.out)


def _cmd_sql(table: FactTable, args: Arguments) -> None:
    """Run a Spark SQL statement with the fact table registered as ad_performance."""
    table.read().createOrReplaceTempView("ad_performance")
    _write_output(table.spark.sql(args.statement), args.out)


def _cmd_to_database(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a database table over JDBC with the facts or a cleaned CSV export."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    target = database.Database(
        args.url, {name: value for name, value in credentials.items() if value}
    )
    if args.csv:
        _print_report(
            loading.load_into_database(
                read_csv_feed(spark, args.csv), target, args.into
            )
        )
    else:
        facts = FactTable(spark, args.table).read()
        print(
            json.dumps({"rows_loaded": database.write_table(facts, target, args.into)})
        )


def _cmd_stream(table: FactTable, args: Arguments) -> None:
    """Process Parquet files of facts, raw feed rows or report requests as they arrive."""
    spark = table.spark
    stream_options = {
        "checkpoint": f"{args.out}/checkpoint",
        "every": args.every and f"{args.every} seconds",
    }

    def read_input_stream(schema: str) -> DataFrame:
        return read_parquet_stream(spark, args.inbox, schema, args.files_per_batch)

    def get_sink(name: str) -> SnapshotTable:
        return SnapshotTable(spark, f"{args.out}/{name}")

    if args.job == "clean":
        query = clean_stream(
            read_input_stream(FEED_SCHEMA),
            table,
            get_sink("quarantine"),
            **stream_options,
        )
    elif args.job == "requests":
        sinks = get_sink("answers"), get_sink("errors")
        query = process_channel_requests(
            read_input_stream(REQUEST_SCHEMA), table.read(), *sinks, **stream_options
        )
    elif args.job == "flagged":
        sinks = merging.SegmentTotals(
            spark, f"{args.out}/segments", args.buckets
        ), get_sink("figures")
        query = fact_streams.track_flagged_segments(
            read_input_stream(FACT_SCHEMA), *sinks, **stream_options
        )
    else:
        query = _TRACKERS[args.job](
            read_input_stream(FACT_SCHEMA), get_sink("report"), **stream_options
        )
    query.awaitTermination()


_TRACKERS = {
    "channels": fact_streams.track_channels,
    "rolling": fact_streams.track_rolling_roas,
    "weekly": fact_streams.track_weekly_change,
}


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    parsers = {
        name: argparse.ArgumentParser(add_help=False)
        for name in ("csv", "scope", "out", "any_out", "every")
    }
    parsers["csv"].add_argument("csv", help="a headered CSV file, or a folder of them")
    parsers["scope"].add_argument(
        "--start-date", type=_parse_date, help="first day, as yyyy-mm-dd"
    )
    parsers["scope"].add_argument(
        "--end-date", type=_parse_date, help="last day, included"
    )
    parsers["scope"].add_argument("--channel", help="one platform, matched exactly")
    parsers["scope"].add_argument(
        "--period", choices=PERIODS, help="a preset in place of the dates"
    )
    parsers["scope"].add_argument(
        "--year", type=int, default=DASHBOARD_YEAR, help="the year of the preset"
    )
    parsers["out"].add_argument("--out", required=True, help="the folder to write to")
    parsers["any_out"].add_argument(
        "--out", help="write to this folder; use it for any large result"
    )
    parsers["every"].add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running, and look this often"
    )
    return parsers


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendsieve", description="Advertising-spend analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parent_parsers = _build_parent_parsers()

    def add_session_command(
        name: str, handler: Callable[..., None], *groups: str
    ) -> argparse.ArgumentParser:
        parents = [parent_parsers[group] for group in groups]
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    def add_command(
        name: str, handler: Callable[[FactTable, Arguments], None], *groups: str
    ) -> argparse.ArgumentParser:
        session_handler = wraps(handler)(
            lambda spark, args: handler(FactTable(spark, args.table), args)
        )
        subparser = add_session_command(name, session_handler, *groups)
        subparser.add_argument(
            "--table", required=True, help="the location of the fact table"
        )
        return subparser

    add_command("init", _cmd_init).add_argument(
        "--reset", action="store_true", help="empty the table if it exists"
    )
    load = add_command("load", _cmd_load, "csv")
    load.add_argument("--quarantine", help="store the dropped rows in this folder")
    load.add_argument(
        "--refuse-empty",
        action="store_true",
        help="keep the old rows if no row passes cleaning",
    )
    add_command("merge", _merge, "csv").add_argument(
        "--summary", help="keep monthly totals current in this folder"
    )
    compact = add_command("compact", _cmd_compact)
    compact.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of file to aim for",
    )
    compact.add_argument("--versions-kept", type=int, default=2)
    watch = add_command("watch", _cmd_watch, "every")
    watch.add_argument("landing", help="the landing folder")
    watch.add_argument(
        "--figures", help="keep a history of the headline figures in this folder"
    )
    add_command("report", _cmd_report, "scope", "any_out").add_argument(
        "name", help=", ".join(REPORTS)
    )
    add_command("answer", _cmd_answer, "out").add_argument(
        "requests", help="the Parquet table of requests"
    )
    add_command("export", _cmd_export, "out")
    add_session_command("audit", _cmd_audit, "out").add_argument(
        "export", help="the folder that the export command wrote"
    )
    add_command("dashboard", _cmd_dashboard, "scope", "out")
    add_command("run", _cmd_run, "csv", "out")
    add_command("analyze", _cmd_analyze, "scope", "any_out").add_argument(
        "name", choices=ANALYSES
    )
    add_command("sql", _cmd_sql, "any_out").add_argument("statement")
    to_database = add_session_command("to-database", _cmd_to_database)
    source_group = to_database.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", help="the location of a fact table to copy")
    source_group.add_argument("--csv", help="a CSV export to clean and load")
    to_database.add_argument("url", help="the JDBC address")
    to_database.add_argument(
        "--user", help=f"the login; its password is read from ${PASSWORD_ENV_VAR}"
    )
    to_database.add_argument(
        "--into", default=database.TABLE, help="the name of the database table"
    )
    stream = add_command("stream", _cmd_stream, "out", "every")
    stream.add_argument("job", choices=["clean", "requests", "flagged", *_TRACKERS])
    stream.add_argument("inbox", help="the folder that files arrive in")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--buckets",
        type=int,
        default=merging.SEGMENT_BUCKETS,
        help="of a new table of segments",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, or 1 for a rejected load, unknown report, invalid SQL or missing input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spendsieve").setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(), args)
    except (LoadRefused, UnknownReport, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
