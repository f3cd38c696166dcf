"""A small synthetic test dataset with ties, zeros, missing values, special characters and deliberately corrupted rows."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from spendsieve.schema import (
    FACT_SCHEMA,
    FEED_SCHEMA,
    METRICS,
    REQUEST_SCHEMA,
    SEGMENT,
    UPLOAD_LINE_SCHEMA,
    UPLOAD_SCHEMA,
)
from tests.support import (
    CSV_HEADER,
    DEFAULT_ROW,
    TABLES,
    make_fact_rows,
    make_feed_rows,
    write_parquet,
)

SCHEMAS = dict(
    zip(
        TABLES,
        (FACT_SCHEMA, FEED_SCHEMA, UPLOAD_SCHEMA, UPLOAD_LINE_SCHEMA, REQUEST_SCHEMA),
    )
)

DIMENSION_VALUES = {
    "platform": ["A", "a", 'O\'Neil "Ads"', "～", "\U0001f337", "Free"],
    "campaign_type": ["Search", 'x|"\x00y', "back\\slash\\"],
    "industry": [
        "Café",
        "Café",
        "CAFÉ",
        "two  words",
        "Two words",
        "a,b",
        "long " * 80 + "name",
    ],
    "country": ["NA", "null", "#1", "y|NA"],
}
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "\u3000",
        "n/a",
        "1,234.50",
        "7d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1e400",
        "٣",
        "1_0",
        ".",
        "1e",
    ),
    *(
        "-0.001",
        "-0.00",
        "-0.5",
        "-1",
        "12.9",
        "1.005",
        "2.675",
        "0.00005",
        "+3",
        ".5",
        "5.",
        "1E1",
        "0e400",
        "1e-400",
    ),
    *("\t4 ", " 99.99994 "),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024",
        "2024-1-1",
        "2023-02-29",
        "0000-01-01",
        "2024-01-01T00:00",
        "31.01.2024",
    ),
    " 2024-02-29\xa0",
]


def _generate_fact(rng: Random) -> dict:
    row = DEFAULT_ROW | {
        name: rng.choice(options) for name, options in DIMENSION_VALUES.items()
    }
    if rng.random() < 0.35:
        row |= {name: options[0] for name, options in DIMENSION_VALUES.items()}
    start_date = rng.choice(
        [date(2023, 12, 10), date(2024, 3, 10), date(2024, 9, 15), date(2024, 12, 15)]
    )
    return row | {
        "event_date": str(start_date + timedelta(rng.randrange(40))),
        "ad_spend": (
            "0"
            if row["platform"] == "Free"
            else rng.choice(["0", "0.01", "100", "200", "200", "333.33"])
        ),
        "revenue": rng.choice(
            ["0", "0", "100", "200.01", "400", "784", "800", "816", "12345.67"]
        ),
        "clicks": rng.choice(["0", "100", "100", "7"]),
        "conversions": rng.choice(["0", "3", "10"]),
    }


def _corrupt_row(rng: Random, row: dict) -> dict:
    while rng.random() < 0.3:
        field = rng.choice(list(DEFAULT_ROW))
        edge_case_names = [None, "\xa0", f" {row[field]}\t"]
        options = (
            EDGE_CASE_NUMBERS
            if field in METRICS
            else edge_case_names if field in SEGMENT else EDGE_CASE_DATES
        )
        row = row | {field: rng.choice(options)}
    return row


def _to_csv_record(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_archive(rng: Random, facts: list[dict]) -> tuple[list, list]:
    columns = CSV_HEADER.split(",")
    reordered = ["revenue", "memo", *reversed(columns), "Date"]
    files = [
        (9, "raw/a.csv", 1, columns, 60),
        (2, "raw/empty.csv", 2, columns, 0),
        (3, "raw/sub [1]/*.csv", 3, reordered, 70),
        (4, "raw/a.csv", 3, columns, 70),
        (5, "raw/short.csv", 4, columns[:-2], 5),
        (1, "raw/a.csv", 5, reordered, 80),
        (6, "raw/huge.csv", 6, columns, 10),
        (7, "raw/a.CSV", 7, columns, 5),
        (8, "raw/none.csv", 8, None, 0),
    ]
    uploads = []
    lines = [(99, 1, "a line that no notice announces")]
    for upload_id, key, day, header, row_count in files:
        quoting = csv.QUOTE_ALL if upload_id % 2 else csv.QUOTE_MINIMAL
        header_line = header and ("\ufeff" if upload_id == 1 else "") + _to_csv_record(
            header, quoting
        )
        uploads += [
            (upload_id, key, datetime(2025, 2, day, tzinfo=UTC), header_line)
        ] * (1 + upload_id % 2)
        rows = [_corrupt_row(rng, row) for row in facts[:row_count]]
        if upload_id == 6:
            rows += [
                DEFAULT_ROW | {"ctr": " 99.99995", "clicks": "2147483648"},
                DEFAULT_ROW | {"revenue": "1e300"},
            ]
        if row_count:
            rows.append(DEFAULT_ROW | {"ctr": "100", "revenue": "-1"})
        csv_rows = [dict(zip(columns, row.values())) for row in rows]
        records = [
            _to_csv_record([row.get(name, '"') for name in header], quoting)
            for row in csv_rows
        ]
        if header == reordered:
            records = [
                _to_csv_record(["junk", *next(csv.reader([record]))[1:]], quoting)
                for record in records
            ]
        if records:
            records += [
                "",
                " ",
                records[0],
                records[1] + ",surplus",
                "2024-01-01,A",
                _to_csv_record(header),
            ]
        lines += [
            (upload_id, 7 * index - 20, record) for index, record in enumerate(records)
        ]
    rng.shuffle(lines)
    return uploads, lines


def _generate_requests(rng: Random) -> list:
    routes = [
        "/roas-by-channel",
        "/roas-by-campaign",
        "/underperformers",
        "/rolling-roas",
        "/wow-efficiency",
    ]
    routes += ["/", "/x", None]
    query_params = [
        (None, None, None),
        ("1970-01-01", "2100-01-01", None),
        ("0001-01-01", "9999-12-31", None),
        ("2024-03-13", "2024-04-09", None),
        ("2024-03-20", "2024-03-20", "A"),
        ("2024-12-31", "2024-01-01", None),
        ("2024-06-01", "2024-06-30", None),
        (None, "2024-01-03", 'O\'Neil "Ads"'),
        (None, None, "Free"),
        (None, None, ""),
        (None, None, "A "),
        ("", None, None),
        (" 2024-01-01", None, None),
        (None, "2024-02-30", "A"),
    ]
    requests = [(route, *params) for route in routes for params in query_params] * 2
    rng.shuffle(requests)
    rows = [
        (index - 5, datetime(2025, 3, 1, tzinfo=UTC), *request)
        for index, request in enumerate(requests)
    ]
    return rows + rows[::5]


def generate_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    facts = [_generate_fact(rng) for _ in range(900)]
    outliers = [
        {"event_date": "1969-12-31"},
        {"platform": "Gone", "event_date": "2023-01-01"},
        {"platform": ""},
    ]
    multiline_rows = [
        {"industry": "first\nsecond\r\nthird"},
        {"country": "\nC1\r\n", "roas": "4\n"},
    ]
    restated_and_new = facts[:150] + [_generate_fact(rng) for _ in range(150)]
    feed = make_feed_rows(
        [_corrupt_row(rng, row) for row in restated_and_new] + multiline_rows
    )
    uploads, lines = _generate_archive(rng, facts)
    return {
        "ad_performance": make_fact_rows(
            facts + facts[:20] + outliers + multiline_rows[:1]
        ),
        "ad_feed": rng.sample(
            [(line_no * 1000 - 5000, *fields) for line_no, *fields in feed], len(feed)
        ),
        "feed_uploads": uploads,
        "upload_lines": lines,
        "report_requests": _generate_requests(rng),
    }


def write_dataset(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write all five tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, schema in SCHEMAS.items():
        write_parquet(
            output_dir / f"{table}.parquet", rows_by_table.get(table, []), schema
        )
    return str(output_dir)
