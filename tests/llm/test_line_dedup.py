"""Test boilerplate removal against exact distinct-site counts per line."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, hll_sketch_estimate

from spendsieve.llm.line_dedup import (
    TRIM_CHARS,
    find_boilerplate_lines,
    merge_sketches,
    remove_boilerplate,
    sketch_lines,
)
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import recorded_plans, values


def reference_line_dedup(rows: list[tuple], min_sites: int) -> Counter:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(TRIM_CHARS)].add(site)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    cleaned = Counter()
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if line.strip(TRIM_CHARS) not in boilerplate
        ]
        cleaned[
            doc_id,
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    return cleaned


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark, as_if_large):
    rng = np.random.default_rng(1)
    line_pool = [generate_text(rng, 6) for _ in range(150)]
    rows = [
        (n, "\n".join(rng.choice(line_pool, 5)), f"site{rng.integers(12)}")
        for n in range(110)
    ]
    rows += [
        (200 + n, f"own footer\n\n{generate_text(rng, 9)}\n", "site0")
        for n in range(40)
    ]
    rows += [
        (300 + n, f"{pad}menu{pad}\r\n", site)
        for n, (pad, site) in enumerate(zip(" \t  ", ["a", "b", "", None]))
    ]
    rows += [
        (400, "menu", "a"),
        (400, "menu", "a"),
        (400, "keep\nmenu", "a"),
        (None, "menu\nstay\n" * 20_000, "b"),
    ]
    rows += edge_case_rows()
    result = remove_boilerplate(
        with_clashing_columns(documents(spark, rows)), min_sites=4
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_lines_removed) for row in result
    )
    assert actual == reference_line_dedup(rows, 4)
    assert (
        actual[400, "", 1, 1] == 2
        and sum("own footer" in (row.text or "") for row in result) == 40
    )
    assert_preserves_columns(result, "n_lines")


def test_exact_counts_correct_low_precision_sketch_errors(spark):
    line_sites = spark.range(150, 250).selectExpr(
        "id AS spread", "explode(sequence(1, id)) AS site"
    )
    docs = line_sites.selectExpr(
        "concat('line ', spread) AS text", "concat(spread, '.', site) AS source"
    )
    hashes = docs.selectExpr(
        "xxhash64(text) AS line_hash", "int(substr(text, 6)) AS spread"
    ).distinct()
    estimates = sketch_lines(docs, bits=6).join(hashes, "line_hash")
    assert not estimates.where(
        (hll_sketch_estimate("sites") >= 200) != (col("spread") >= 200)
    ).isEmpty()
    boilerplate = find_boilerplate_lines(docs, min_sites=200, bits=6).join(
        hashes, "line_hash"
    )
    assert sorted(values(boilerplate, "spread")) == list(range(200, 250))


def test_merging_sketches_does_not_double_count_sites(spark):
    crawls = (
        documents(spark, [(n, "home", site) for n, site in enumerate(sites)])
        for sites in ("abc", "bcd")
    )
    merged = merge_sketches(*map(sketch_lines, crawls))
    assert values(
        merged.select(hll_sketch_estimate("sites").alias("spread")), "spread"
    ) == [4]


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    with recorded_plans() as plans:
        plans.add(remove_boilerplate(documents(spark, [(1, "a\nb")])))
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", plans.text)
    assert remove_boilerplate(documents(spark, [])).collect() == []
