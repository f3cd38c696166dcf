"""Test the data cleaning rules. All invalid values in this module are synthetic."""

import csv
import io
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendsieve import MissingColumns
from spendsieve.functions.text import parse_csv_fields
from spendsieve.operators import cleaning
from spendsieve.queries.cleaning import audit_columns
from spendsieve.runtime import create_local_dataframe
from spendsieve.schema import FIELDS
from tests.support import (
    CSV_HEADER,
    DEFAULT_ROW,
    get_dataset_path,
    make_feed_df,
    values,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def test_rejected_rows_report_first_reason_and_field(spark):
    cases = [
        ({"country": None}, ("missing", "country", None)),
        ({"event_date": "soon", "roas": " \t"}, ("missing", "roas", " \t")),
        ({"clicks": "-1", "revenue": "NaN"}, ("unparseable", "revenue", "NaN")),
        (
            {"event_date": "2024-02-30", "cpc": "7d"},
            ("unparseable", "event_date", "2024-02-30"),
        ),
        ({"ad_spend": "1e400"}, ("unparseable", "ad_spend", "1e400")),
        ({"revenue": " -0.001", "roas": "-1"}, ("negative", "revenue", " -0.001")),
    ]
    rejected_df = cleaning.rejected_rows(
        make_feed_df(spark, [row for row, _ in cases] + [{}])
    )
    assert values(rejected_df, "reject_reason", "bad_field", "bad_value") == [
        expected for _, expected in cases
    ]


def test_accepts_valid_edge_case_values(spark):
    row = {
        "platform": "\u3000 Big  Ads\xa0",
        "country": "NA",
        "clicks": "-0.5",
        "impressions": "1.29e1",
    }
    amounts = {
        "revenue": "-0.00",
        "ad_spend": "1.005",
        "cpa": "1e-999999999",
        "cpc": "0e999999999",
    }
    valid_df = cleaning.kept_rows(make_feed_df(spark, [row | amounts] * 2))
    assert (
        values(valid_df, *row, *amounts)
        == [("Big  Ads", "NA", 0, 12, 0, 1.01, 0, 0)] * 2
    )


def test_flags_ratio_mismatches_without_dropping_rows(spark):
    cases = [
        ({"roas": "4.07"}, False),
        ({"roas": "4.09"}, True),
        ({"ctr": "0.2"}, True),
        ({"cpc": "9"}, False),
        ({"conversions": "0"}, True),
        ({"conversions": "0", "cpa": "0"}, False),
    ]
    reconciled_df = cleaning.reconcile_ratios(
        make_feed_df(spark, [row for row, _ in cases])
    )
    assert values(reconciled_df, "is_flagged") == [flag for _, flag in cases]


def test_audit_columns_have_sequential_ids_and_single_load_timestamp(spark):
    facts = audit_columns(spark, get_dataset_path("sf0.001")).collect()
    assert [fact.id for fact in facts] == list(range(1, len(facts) + 1))
    assert len({fact.loaded_at for fact in facts}) == 1


def test_columns_are_matched_by_exact_name(spark):
    columns = ["memo", *reversed(CSV_HEADER.split(","))]
    raw_df = create_local_dataframe(
        spark,
        [["x", *reversed(DEFAULT_ROW.values())]],
        ", ".join(f"{name} string" for name in columns),
    )
    assert cleaning.select_canonical_columns(raw_df).first().asDict() == DEFAULT_ROW
    assert cleaning.select_canonical_columns(raw_df).columns == list(FIELDS)
    with pytest.raises(MissingColumns, match="CTR,revenue$"):
        cleaning.select_canonical_columns(
            raw_df.drop("revenue").withColumnRenamed("CTR", "ctr")
        )


def reference_parse_amount(text: str) -> Decimal | None:
    text = text.strip()
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text
    ) or not math.isfinite(float(text)):
        return None
    if abs(float(text)) >= 1e12:
        return None
    return (
        Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if float(text)
        else Decimal(0)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("00112345599..eE+- \xa0dxf,", max_size=7), min_size=150, max_size=150
    )
)
def test_amount_parsing_matches_reference(spark, texts):
    typed_df = cleaning.coerce_types(
        make_feed_df(spark, [{"revenue": text} for text in texts])
    )
    assert [row.revenue for row in typed_df.collect()] == [
        reference_parse_amount(text) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a,"\\ \n', max_size=4), min_size=2, max_size=4),
        min_size=60,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    records = [*records, ['"' * 50_000, "x" * 50_000]]
    lines = []
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        lines.append([buffer.getvalue().removesuffix("\r\n")])
    assert (
        values(
            create_local_dataframe(spark, lines, "line string").withColumn(
                "fields", parse_csv_fields("line")
            ),
            "fields",
        )
        == records
    )
