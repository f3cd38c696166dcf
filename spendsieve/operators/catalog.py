"""Registry of named reports that can be requested, exported and run from the command line."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from spendsieve.errors import UnknownReport
from spendsieve.operators.ranking import with_window_position
from spendsieve.operators.reports import campaign_report, channel_report
from spendsieve.operators.totals import ROAS_COLUMNS, condensed, performance
from spendsieve.operators.trends import rolling_report, weekly_report
from spendsieve.operators.waste import LOOSE, STRICT, cut_report
from spendsieve.runtime import run_in_parallel, materialize
from spendsieve.schema import CHANNEL_DAY_KEYS, SEGMENT
from spendsieve.scope import Scope

PERFORMANCE_COLUMNS = (
    "total_spend",
    "total_revenue",
    "total_conversions",
    "roas",
    "cpa",
)
CHANNEL_WEEK = ("platform", "week_start")


@dataclass(frozen=True)
class Report:
    """A report computed from facts aggregated to its ``grain``. The first two measures are spend and revenue."""

    name: str
    grain: tuple[str, ...]
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    ranked_rows: Callable[[DataFrame, Sequence[str]], DataFrame]
    rereads_totals: bool = False

    @property
    def route(self) -> str:
        return f"/{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.measures)

    def build(self, facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Build the report rows for each group, with their ``position`` in report order."""
        if self.grain == CHANNEL_DAY_KEYS:
            return self.from_totals(facts, by)
        unused_columns = (
            column for column in PERFORMANCE_COLUMNS if column not in self.measures
        )
        totals = performance(facts, [*by, *SEGMENT]).drop(*unused_columns)
        return self.from_totals(
            materialize(totals) if self.rereads_totals else totals, by
        )

    def from_totals(self, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Build the same rows as ``build`` from the pre-aggregated output of ``shared_totals``."""
        return self.ranked_rows(totals, by).select(*by, *self.columns, "position")


def shared_totals(
    facts: DataFrame, grain: tuple[str, ...], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the facts in one scan and materialize the result for reuse by all reports at this grain."""
    aggregate = performance if grain == SEGMENT else condensed
    return materialize(aggregate(facts, [*by, *grain]))


def compute_report_totals(
    facts: DataFrame, reports: Iterable[Report]
) -> dict[tuple[str, ...], DataFrame]:
    """Compute ``shared_totals`` in parallel for each distinct grain the reports need."""
    grains = list(dict.fromkeys(report.grain for report in reports))
    return dict(
        zip(
            grains,
            run_in_parallel(facts.sparkSession, partial(shared_totals, facts), grains),
        )
    )


CHANNEL_REPORT = Report(
    "roas-by-channel",
    CHANNEL_DAY_KEYS,
    ("platform",),
    PERFORMANCE_COLUMNS,
    channel_report,
)
CAMPAIGN_REPORT = Report(
    "roas-by-campaign", SEGMENT, SEGMENT, PERFORMANCE_COLUMNS, campaign_report
)
UNDERPERFORMERS_REPORT = Report(
    "underperformers",
    SEGMENT,
    SEGMENT,
    (*ROAS_COLUMNS, "median_spend", "median_roas", "roas_gap_below_median"),
    partial(cut_report, cut=LOOSE),
    rereads_totals=True,
)
ROLLING_ROAS_REPORT = Report(
    "rolling-roas",
    CHANNEL_DAY_KEYS,
    CHANNEL_DAY_KEYS,
    ("daily_spend", "daily_revenue", "rolling_7d_roas"),
    lambda facts, by: with_window_position(
        rolling_report(facts, by), CHANNEL_DAY_KEYS, by
    ),
)
WEEKLY_EFFICIENCY_REPORT = Report(
    "wow-efficiency",
    CHANNEL_DAY_KEYS,
    CHANNEL_WEEK,
    (
        "weekly_spend",
        "weekly_revenue",
        "weekly_roas",
        "prior_week_roas",
        "roas_wow_pct_change",
    ),
    lambda facts, by: with_window_position(weekly_report(facts, by), CHANNEL_WEEK, by),
)
STRICT_UNDERPERFORMERS_REPORT = Report(
    "strict-underperformers",
    SEGMENT,
    SEGMENT,
    (*ROAS_COLUMNS, "median_spend", "p25_roas", "roas_gap_below_p25"),
    partial(cut_report, cut=STRICT),
    rereads_totals=True,
)

# Reports served by route. The strict underperformers report is exposed through the dashboard and has no route.
SERVED_REPORTS = (
    CHANNEL_REPORT,
    CAMPAIGN_REPORT,
    UNDERPERFORMERS_REPORT,
    ROLLING_ROAS_REPORT,
    WEEKLY_EFFICIENCY_REPORT,
)
ROUTES = tuple(report.route for report in SERVED_REPORTS)
REPORTS = {
    report.name: report for report in (*SERVED_REPORTS, STRICT_UNDERPERFORMERS_REPORT)
}


def find_report(name: str) -> Report:
    """Look up a report by name or route."""
    report = REPORTS.get(name.removeprefix("/"))
    if report is None:
        raise UnknownReport(
            f"unknown report {name!r}; choose from {', '.join(REPORTS)}"
        )
    return report


def run_report(facts: DataFrame, name: str, scope: Scope | None = None) -> DataFrame:
    """Run the named report and return its rows in report order.

    The scope filter is applied first, so thresholds and windows use only in-scope rows.
    """
    return find_report(name).build(facts if scope is None else scope.apply(facts))
