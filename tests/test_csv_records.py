"""Test that all CSV read strategies return the same records. All files, including malformed ones, are synthetic."""

import csv
from random import Random

import pytest
from spendsieve.schema import FIELDS
from spendsieve.sources.csv_feed import read_csv_feed, with_line_numbers
from tests.support import CSV_HEADER, make_csv_line, settings, values


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parses_records_across_input_splits(spark, tmp_path, line_end):
    rng = Random(0)
    records = [
        ["".join(rng.choices('a,"\n', k=rng.randrange(4))) for _ in FIELDS]
        for _ in range(150)
    ]
    records[70][3] = "longer than a block\n" * 200
    with open(tmp_path / "feed.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [CSV_HEADER.split(","), *records]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        raw_df = read_csv_feed(spark, str(tmp_path / "feed.csv"))
    if "\n" in line_end:
        assert raw_df.select("block_start").distinct().count() > 5
    actual = values(with_line_numbers(raw_df).orderBy("line_no"), *FIELDS)
    assert actual == [tuple(field or None for field in record) for record in records]


def test_unbalanced_quote_does_not_affect_other_lines(spark, tmp_path):
    names = [
        '"never closed',
        "plain",
        '"a,b"',
        '5" nails',
        '"x\ny"',
        '"open at the end',
        "last",
    ]
    (tmp_path / "feed.csv").write_text(
        "\n".join([CSV_HEADER, *(make_csv_line(industry=name) for name in names)])
    )
    raw_df = with_line_numbers(read_csv_feed(spark, str(tmp_path / "feed.csv")))
    assert values(raw_df.orderBy("line_no"), "industry") == [
        *names[:2],
        "a,b",
        names[3],
        "x\ny",
        *names[5:],
    ]
