"""Pieces shared by the DuckDB statements that the queries are tested against.

DuckDB divides decimals as doubles, so ratios are worked out in whole cents to get ties right.
"""

SEGMENT_KEYS = "platform, campaign_type, industry, country"
METRICS = "impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas"
FIELDS = f"event_date, {SEGMENT_KEYS}, {METRICS}"
HEADER = f"date, {SEGMENT_KEYS}, impressions, clicks, CTR, CPC, ad_spend, conversions, CPA, revenue, ROAS"

FIELD_NAMES = FIELDS.split(", ")
COUNT_NAMES = ("impressions", "clicks", "conversions")
DECIMALS = {
    "ctr": (6, 4),
    "cpc": (8, 2),
    "ad_spend": (12, 2),
    "cpa": (10, 2),
    "revenue": (14, 2),
    "roas": (10, 4),
}

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
IN_LOOSE_CUT = "coalesce(total_spend >= median_spend AND roas < median_roas, false)"
IN_STRICT_CUT = "coalesce(total_spend >= median_spend AND roas < p25_roas, false)"
WORST_FIRST = f"roas NULLS LAST, {SEGMENT_KEYS}"
BEST_FIRST = "roas DESC NULLS FIRST, platform"


def ratio(above: str, below: str, places: int = 4) -> str:
    """``above / below``, rounded half away from zero; null if ``below`` is 0. Both may have four places."""
    top, bottom = (
        f"(({side})::DECIMAL(30,4) * 10000)::HUGEINT" for side in (above, below)
    )
    units = f"sign({top}) * ((2 * abs({top}) * {10**places} + {bottom}) // (2 * nullif({bottom}, 0)))"
    return f"(({units})::DECIMAL(28,0) * {10**-places:.{places}f})"


def try_parse_date(text: str) -> str:
    well_formed = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"(CASE WHEN {well_formed} THEN try_cast({text} AS DATE) END)"


def _group_keys(by: str, keys: str) -> str:
    return f"{by}, {keys}" if by else keys


def performance(keys: str, source: str = "ad_performance") -> str:
    return f"""(
        SELECT {keys}, sum(ad_spend) AS total_spend, sum(revenue) AS total_revenue,
               sum(conversions)::BIGINT AS total_conversions, {ratio("sum(revenue)", "sum(ad_spend)")} AS roas,
               {ratio("sum(ad_spend)", "sum(conversions)", 2)} AS cpa
        FROM {source} GROUP BY {keys})"""


def with_thresholds(segments: str, by: str = "") -> str:
    peers = f"OVER (PARTITION BY {by})" if by else "OVER ()"
    return f"""(
        SELECT *, quantile_cont(total_spend::DECIMAL(26,4), 0.5) {peers} AS median_spend,
               quantile_cont(roas::DECIMAL(24,6), 0.5) {peers} AS median_roas,
               quantile_cont(roas::DECIMAL(24,6), 0.25) {peers} AS p25_roas
        FROM {segments})"""


def segments_with_flag(source: str = "ad_performance", by: str = "") -> str:
    """Segment totals with their group's thresholds and the strict flag."""
    segments = performance(_group_keys(by, SEGMENT_KEYS), source)
    return f"(SELECT *, {IN_STRICT_CUT} AS is_flagged FROM {with_thresholds(segments, by)})"


def rolling(keys: str = "platform", source: str = "ad_performance") -> str:
    return f"""(
        SELECT * EXCLUDE (spent, earned), {ratio("earned", "spent")} AS rolling_7d_roas FROM (
            SELECT {keys}, event_date, sum(ad_spend) AS daily_spend, sum(revenue) AS daily_revenue,
                   sum(sum(ad_spend)) OVER week AS spent, sum(sum(revenue)) OVER week AS earned
            FROM {source} GROUP BY {keys}, event_date
            WINDOW week AS (PARTITION BY {keys} ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)))"""


def weekly(keys: str = "platform", source: str = "ad_performance") -> str:
    return f"""(
        SELECT {keys}, date_trunc('week', event_date)::DATE AS week_start, sum(ad_spend) AS weekly_spend,
               sum(revenue) AS weekly_revenue, {ratio("sum(revenue)", "sum(ad_spend)")} AS weekly_roas
        FROM {source} GROUP BY {keys}, week_start)"""


def weekly_change(keys: str = "platform", source: str = "ad_performance") -> str:
    return f"""(
        SELECT *, {ratio("100 * (weekly_roas - prior_week_roas)", "prior_week_roas", 2)} AS roas_wow_pct_change
        FROM (SELECT *, lag(weekly_roas) OVER (PARTITION BY {keys} ORDER BY week_start) AS prior_week_roas
              FROM {weekly(keys, source)}))"""


PORTFOLIO_METRICS = """
    coalesce(sum(total_spend), 0) AS total_spend, coalesce(sum(total_revenue), 0) AS total_revenue,
    coalesce(sum(total_revenue)::DOUBLE / nullif(sum(total_spend), 0), 0) AS blended_roas"""

WASTE_METRICS = """
    coalesce(max(median_spend), 0) AS median_spend, coalesce(max(p25_roas), 0) AS p25_roas,
    count(*) FILTER (is_flagged) AS flagged_segments,
    coalesce(sum(total_spend) FILTER (is_flagged), 0) AS total_wasted_spend"""


def _typed(field: str) -> str:
    if field == "event_date":
        return try_parse_date("txt")
    if field in COUNT_NAMES:
        return "try_cast(num AS INTEGER)"
    if field in DECIMALS:
        return f"try_cast(if(abs(num) < 1e-9, '0', if(num IS NULL, NULL, txt)) AS DECIMAL{DECIMALS[field]})"
    return "txt"


def _drift(name: str, above: str, below: str) -> str:
    return f"""coalesce({above}_num / nullif({below}_num, 0), 0) AS actual_{name},
               abs(actual_{name} - {name}_num) > 0.02::DOUBLE * greatest(abs(actual_{name}), 1e-9) AS {name}_drift"""


def cleaning_ctes(source: str = "ad_feed", keys: str = "line_no") -> str:
    """Common table expressions: ``cells``, one per field of each row; ``assessed``, one per row; and ``kept``."""
    fits = " ".join(
        f"WHEN '{name}' THEN {_typed(name)} IS NOT NULL" for name in METRICS.split(", ")
    )
    return rf"""
    texts AS (
        SELECT *, nullif(regexp_replace(raw, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '') AS txt,
               if(regexp_full_match(txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(txt AS DOUBLE), NULL)
               AS parsed
        FROM (SELECT {keys}, unnest(range(14)) AS place, unnest({FIELD_NAMES}) AS field, unnest([{FIELDS}]) AS raw
              FROM {source})),
    cells AS (
        SELECT *, CASE WHEN isfinite(parsed) THEN if(field IN {COUNT_NAMES}, trunc(parsed), parsed) END AS num,
               CASE WHEN txt IS NULL THEN 1 WHEN place = 0 AND {try_parse_date("txt")} IS NULL THEN 2
                    WHEN place > 4 AND num IS NULL THEN 2 WHEN place > 4 AND num < 0 THEN 3 END AS fault,
               CASE field {fits} ELSE true END AS fits
        FROM texts),
    assessed AS (
        SELECT {keys}, ['missing', 'unparseable', 'negative'][min(fault)] AS reject_reason,
               NOT bool_and(fits) AS overflows,
               {", ".join(f"max(if(field = '{name}', {_typed(name)}, NULL)) AS {name}" for name in FIELD_NAMES)},
               {", ".join(f"max(num) FILTER (field = '{name}') AS {name}_num" for name in METRICS.split(", "))}
        FROM cells GROUP BY {keys}),
    kept AS (
        SELECT *, {_drift("ctr", "clicks", "impressions")}, {_drift("cpa", "ad_spend", "conversions")},
               {_drift("roas", "revenue", "ad_spend")}, ctr_drift OR cpa_drift OR roas_drift AS is_flagged
        FROM assessed WHERE reject_reason IS NULL)"""


# ``loaded`` is what a load of the feed stores: the kept rows, unless one of them overflows.
LOADED_FEED_CTES = f"""{cleaning_ctes()},
    loaded AS (SELECT line_no, {FIELDS} FROM kept WHERE NOT EXISTS (FROM kept WHERE overflows))"""


def _csv_fields(line: str) -> str:
    return f"""[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


_FIELD_PROJECTIONS = ", ".join(
    f"nullif(fields[list_max([n FOR n IN range(1, len(names) + 1) IF names[n] = '{name}'])], '') AS {field}"
    for field, name in zip(FIELD_NAMES, HEADER.split(", "))
)

# ``scanned`` has the uploads' raw rows, ``verdicts`` each upload's status, and ``loads`` the accepted ones in order.
UPLOAD_CTES = f"""
    headers AS (
        SELECT *, object_key LIKE 'raw/%' AND object_key LIKE '%.csv' AS is_feed,
               {_csv_fields(r"regexp_replace(coalesce(header_line, ''), '^\x{feff}', '')")} AS names
        FROM (SELECT DISTINCT * FROM feed_uploads)),
    scanned AS (
        SELECT upload_id, line_no, {_FIELD_PROJECTIONS}
        FROM (SELECT *, {_csv_fields("line_text")} AS fields FROM upload_lines WHERE line_text != '')
        JOIN headers USING (upload_id) WHERE is_feed),
    {cleaning_ctes("scanned", "upload_id, line_no")},
    verdicts AS (
        SELECT upload_id, uploaded_at, object_key, absent,
               CASE WHEN NOT is_feed THEN 'ignored' WHEN len(absent) > 0 THEN 'bad_header'
                    WHEN upload_id IN (SELECT upload_id FROM kept WHERE overflows) THEN 'overflow'
                    ELSE 'loaded' END AS status
        FROM (SELECT *, [name FOR name IN {HEADER.split(", ")} IF NOT list_contains(names, name)] AS absent
              FROM headers)),
    loads AS (
        SELECT upload_id, row_number() OVER (ORDER BY uploaded_at, upload_id) AS load_no, count(*) OVER () AS last_no
        FROM verdicts WHERE status = 'loaded')"""
