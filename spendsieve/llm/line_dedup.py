"""Remove boilerplate: lines shared by many different sites. Uses only built-in Spark functions.

Raw line frequency is a poor signal, since one site may repeat its own footer a million times. What matters is the
line's spread, the number of distinct sites that contain it. A HyperLogLog sketch per line hash estimates this in
bounded space, and exact counts are computed only for lines whose estimate is too close to the threshold to trust.
"""

from functools import reduce
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spendsieve.llm.corpus import choose_row_key, temp_column_name
from spendsieve.operators.lookups import join_lookup
from spendsieve.runtime import materialize

MIN_SITES = 5
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_SIGMAS = 6
# Each line's partial sketches are pre-aggregated across this many salted groups before the final merge.
NUM_SALTS = 32
# Characters trimmed from both ends of a line before comparison.
TRIM_CHARS = " \t\x0b\x0c\r"


def _hash_lines(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per non-blank line: ``extra_cols``, the 0-based line index (``place``) and ``line_hash``."""
    # In a single select, Spark would re-evaluate the extra columns for every line.
    texts = docs.select(*extra_cols, "text")
    lines = texts.select(
        "*", posexplode(split("text", "\n")).alias("place", "line")
    ).drop("text")
    trimmed = lines.withColumn("line", btrim("line", lit(TRIM_CHARS))).filter(
        "line != ''"
    )
    return trimmed.withColumn("line_hash", xxhash64("line")).drop("line")


def _line_site_pairs(docs: DataFrame, site: Column | str) -> DataFrame:
    return _hash_lines(docs, xxhash64(site).alias("site")).drop("place")


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketch tables, such as those from successive crawls, into one ``sites`` sketch per ``line_hash``."""
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy("line_hash")
        .agg(hll_union_agg("sites").alias("sites"))
    )


def sketch_lines(
    docs: DataFrame, site: Column | str = "source", bits: int = SKETCH_BITS
) -> DataFrame:
    """Build a HyperLogLog sketch, with ``2 ** bits`` registers, of the ``sites`` that contain each ``line_hash``."""
    salted = _line_site_pairs(docs, site).groupBy(
        "line_hash", pmod("site", lit(NUM_SALTS))
    )
    return merge_sketches(salted.agg(hll_sketch_agg("site", bits).alias("sites")))


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return the ``line_hash`` of each line that appears on at least ``min_sites`` sites."""
    margin = ceil(SKETCH_MARGIN_SIGMAS * 1.04 / sqrt(2**bits) * min_sites)
    estimates = sketch_lines(docs, site, bits).select(
        "line_hash", hll_sketch_estimate("sites").alias("spread")
    )
    candidates = materialize(estimates.filter(col("spread") >= min_sites - margin))
    is_certain = col("spread") >= min_sites + margin

    borderline = join_lookup(
        _line_site_pairs(docs, site),
        candidates.filter(~is_certain),
        ["line_hash"],
        "left_semi",
    )
    # Deduplicating on a single struct column lets Spark split a skewed line hash in the upstream join.
    pairs = borderline.select(struct("line_hash", "site").alias("pair")).distinct()
    confirmed = (
        pairs.groupBy("pair.line_hash").count().filter(col("count") >= min_sites)
    )
    return (
        candidates.filter(is_certain)
        .select("line_hash")
        .union(confirmed.select("line_hash"))
    )


def remove_lines(docs: DataFrame, line_hashes: DataFrame) -> DataFrame:
    """Remove the lines in ``line_hashes``, adding ``n_lines`` (before removal) and ``n_lines_removed``."""
    key_col, positions_col, lines_col = (
        temp_column_name(docs, name) for name in ("key", "places", "lines")
    )
    key_expr = choose_row_key(docs).column
    matched_lines = join_lookup(
        _hash_lines(docs, key_expr.alias(key_col)),
        line_hashes,
        ["line_hash"],
        "left_semi",
    )
    removals = materialize(
        matched_lines.groupBy(key_col).agg(collect_set("place").alias(positions_col))
    )

    joined = (
        docs.withColumn(key_col, key_expr)
        .join(removals, key_col, "left")
        .withColumn(lines_col, split("text", "\n"))
    )
    retained_positions = array_except(
        sequence(lit(0), array_size(lines_col) - 1), positions_col
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda pos: col(lines_col)[pos]), "\n"
    )
    return joined.withColumns(
        {
            "text": when(col(positions_col).isNull(), col("text")).otherwise(
                cleaned_text
            ),
            "n_lines": when(col("text") != "", array_size(lines_col))
            .otherwise(0)
            .cast("long"),
            "n_lines_removed": coalesce(array_size(positions_col), lit(0)).cast("long"),
        }
    ).drop(key_col, positions_col, lines_col)


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove every occurrence of each line that appears on ``min_sites`` or more distinct sites.

    Each input row is returned once, with its cleaned ``text``, ``n_lines`` and ``n_lines_removed``. Lines are split on
    line feeds, may have any length, and are compared by 64-bit hash after trimming whitespace. Remaining lines keep
    their order and content. Blank lines are always kept. Null and empty texts are returned unchanged with a line count
    of 0, and a text that is all boilerplate becomes empty. A null site counts as one site. Duplicate rows do not
    increase a line's site count, and each is cleaned; ids may be null. Empty input returns no rows.
    """
    return remove_lines(docs, find_boilerplate_lines(docs, site, min_sites, bits))
