"""Strict parsing of feed text. Each function takes column names and returns null on invalid input instead of raising.

``is_plain`` is a SQL predicate marking text known to be unpadded and well formed, so that validation can be skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    struct,
    to_json,
    transform,
)

from spendsieve.schema import SEGMENT

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

# Spark's casts are too lenient for feed validation: they accept "7d" as a number and "2024" as a date.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PLAIN_NUMBER_PATTERN = r"[0-9]++\.?+[0-9]*+"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def is_plain_format(date_col: str, numeric_cols: Sequence[str]) -> Column:
    """Check for an ISO date and plain unsigned numbers. This single regex match validates most rows."""
    concat_args = ", ' ', ".join([date_col, *numeric_cols])
    return expr(
        _full_match_sql(
            f"concat({concat_args})",
            _ISO_DATE_PATTERN + f" {_PLAIN_NUMBER_PATTERN}" * len(numeric_cols),
        )
    )


def trim_to_null(text: str, is_plain: str = "false") -> Column:
    """Trim surrounding whitespace, returning null if the result is empty.

    Most values are unpadded ASCII and skip the costly trim. Trimming inside a lambda keeps this step out of whole-stage
    code generation, which would fuse the parsing of a whole row into one method too large for the JVM to compile.
    """
    is_unpadded = f"{text} >= '!' AND substr({text}, -1) >= '!' AND length({text}) = octet_length({text})"
    trimmed = f"transform(array(btrim({text}, '{WHITESPACE}')), rest -> if(rest = '', NULL, rest))[0]"
    return expr(f"if({is_plain} OR {is_unpadded}, {text}, {trimmed})")


def parse_date(text: str, is_plain: str = "false") -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return expr(
        f"CASE WHEN {is_plain} OR {_full_match_sql(text, _ISO_DATE_PATTERN)} THEN try_cast({text} AS DATE) END"
    )


def parse_double(text: str, is_plain: str = "false") -> Column:
    """Parse an ASCII numeric string as a double. Values that overflow become infinite."""
    return expr(
        f"CASE WHEN {is_plain} OR {_full_match_sql(text, _NUMBER_PATTERN)} THEN try_cast({text} AS DOUBLE) END"
    )


def finite_or_null(double_col: str, truncate: bool = False) -> Column:
    """Return the double if it is finite, otherwise null. Optionally truncate it toward zero."""
    value = f"{double_col} - {double_col} % 1" if truncate else double_col
    return expr(f"CASE WHEN abs({double_col}) < double('inf') THEN {value} END")


def parse_decimal(text: str, double_col: str, decimal_type: str) -> Column:
    """Parse a decimal, rounding from the original text rather than its nearest double. Return null on overflow.

    ``double_col`` is used to screen out extreme exponents, which are very expensive to expand into digits.
    """
    return expr(
        f"CASE WHEN abs({double_col}) < 1e-20 THEN CAST(0 AS {decimal_type}) "
        f"WHEN abs({double_col}) < 1e38 THEN try_cast({text} AS {decimal_type}) END"
    )


def parse_csv_fields(line: str) -> Column:
    """Parse a CSV record with any number of fields. Fields may be quoted, with embedded quotes escaped by doubling."""
    return expr(f"""CASE WHEN contains({line}, '"') THEN transform(
                regexp_extract_all(concat({line}, ','), r'({_QUOTED_FIELD_PATTERN}|[^,]*+),', 1),
                field -> if(startswith(field, '"') AND endswith(field, '"'),
                            replace(substr(field, 2, length(field) - 2), '""', '"'),
                            field))
            ELSE split({line}, ',') END""")


def format_csv_line(fields: Column) -> Column:
    """Serialize fields as a CSV record with every field quoted. This is the inverse of ``parse_csv_fields``."""
    escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","'), lit('"'))


def split_csv_records(text: str) -> Column:
    """Split text on carriage returns outside quotes. The result may contain empty strings."""
    field_pattern = rf"(?:{_QUOTED_FIELD_PATTERN}(?=[,\r]|\z)|[^,\r]*+)"
    return expr(
        rf"""CASE WHEN NOT contains({text}, '\r') THEN array({text})
                  WHEN NOT contains({text}, '"') THEN split({text}, '\r')
                  ELSE regexp_extract_all({text}, r'{field_pattern}(?:,{field_pattern})*+', 0) END"""
    )


def has_unclosed_quote(line: str) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    open_field = f'"{_QUOTED_CONTENT_PATTERN}'
    pattern = rf'(?:{open_field}"[,\r]|(?!{open_field}"?\z)[^,\r]*+[,\r])*+{open_field}'
    return expr(f"""contains({line}, '"') AND {_full_match_sql(line, pattern)}""")


def closes_quote(line: str) -> Column:
    """Check whether a line starting inside a quoted field closes it correctly. Return null if the field stays open."""
    ends_properly = _full_match_sql(line, rf'{_QUOTED_CONTENT_PATTERN}"(?s:[,\r].*+)?')
    has_unescaped_quote = f"""contains({line}, '"') AND NOT {_full_match_sql(line, _QUOTED_CONTENT_PATTERN)}"""
    return expr(f"CASE WHEN {has_unescaped_quote} THEN {ends_properly} END")


def segment_label() -> Column:
    """Join the four segment columns with pipes for display. Values may contain pipes, so never use this as a key."""
    return concat_ws("|", *SEGMENT)


def json_object(*cols: Column | str) -> Column:
    """Serialize columns as a JSON object, with amounts as numbers, dates as ISO strings and explicit nulls."""
    return to_json(struct(*cols), {"ignoreNullFields": "false"})
