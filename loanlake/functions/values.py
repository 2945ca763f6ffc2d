"""Expressions that turn raw feed text into typed values.

Each rule is written once as Spark SQL text over a column expression, so a
whole row's cleaning can be sent to Spark as one projection (`selectExpr`)
and compiled by whole-stage code generation. The `*_col` forms wrap the
same text as Columns for the DataFrame API. None of them raises on bad
input, which matters because Spark runs with ANSI mode on and a plain cast
of '' or 'n/a' would fail the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..feeds import MM_SLASH_YYYY, YYYYMM

# A decimal numeral with optional sign, surrounded by optional white space.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"
# An integer numeral with optional sign, surrounded by optional white space.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Month texts: yyyyMM and MM/yyyy, year 0001 to 9999, month 01 to 12, over the whole field.
YEAR_TEXT = r"(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})"
YYYYMM_TEXT = rf"^{YEAR_TEXT}(0[1-9]|1[0-2])\z"
MM_SLASH_YYYY_TEXT = rf"^(0[1-9]|1[0-2])/{YEAR_TEXT}\z"


def raw_literal(text: str) -> str:
    """A Spark SQL raw string literal (backslashes kept as written)."""
    if "'" in text:
        raise ValueError("raw literals may not contain a single quote")
    return f"r'{text}'"


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(x: str) -> str:
    """An empty field means unknown."""
    return f"nullif({x}, '')"


def finite_double(x: str) -> str:
    """The text's finite decimal value, white space ignored; anything else is null.

    'NaN', 'n/a', 'C', '' and exponent forms give null (the pattern extracts
    nothing, and an empty text never casts), so an average never sees a
    non-finite value; a numeral too long for a double is dropped as well.
    """
    value = f"try_cast(regexp_extract({x}, {raw_literal(DECIMAL_TEXT)}, 1) AS DOUBLE)"
    return f"(CASE WHEN abs({value}) < CAST('Infinity' AS DOUBLE) THEN {value} END)"


def integer_value(x: str, type_name: str = "INT") -> str:
    """The text's integer value, white space ignored; non-integers and overflow give null."""
    return f"try_cast(regexp_extract({x}, {raw_literal(INTEGER_TEXT)}, 1) AS {type_name})"


def warehouse_decimal(x: str, precision: int = 18, scale: int = 6) -> str:
    """The text's decimal value rounded half up to `scale` places; null when not a number or too large."""
    return f"try_cast(regexp_extract({x}, {raw_literal(DECIMAL_TEXT)}, 1) AS DECIMAL({precision},{scale}))"


def _month_pattern(month_format: str) -> tuple[str, int, int]:
    if month_format == YYYYMM:
        return YYYYMM_TEXT, 1, 2
    if month_format == MM_SLASH_YYYY:
        return MM_SLASH_YYYY_TEXT, 2, 1
    raise ValueError(f"unknown month format {month_format!r}")


def month_year(x: str, month_format: str) -> str:
    """Year of a month text in the given format; null unless the whole text is a real month."""
    pattern, year_group, _ = _month_pattern(month_format)
    return f"try_cast(regexp_extract({x}, {raw_literal(pattern)}, {year_group}) AS INT)"


def month_number(x: str, month_format: str) -> str:
    """Month (1-12) of a month text in the given format; null unless the whole text is a real month."""
    pattern, _, month_group = _month_pattern(month_format)
    return f"try_cast(regexp_extract({x}, {raw_literal(pattern)}, {month_group}) AS INT)"


def month_start_date(x: str, month_format: str) -> str:
    """First day of the month named by the text, or null."""
    year, month = month_year(x, month_format), month_number(x, month_format)
    return f"(CASE WHEN {year} IS NOT NULL THEN make_date({year}, {month}, 1) END)"


def month_start_timestamp(x: str, month_format: str) -> str:
    """Midnight UTC on the first day of the month named by the text, or null.

    The zone is given explicitly, so the result does not depend on the
    session time zone.
    """
    year, month = month_year(x, month_format), month_number(x, month_format)
    return f"(CASE WHEN {year} IS NOT NULL THEN make_timestamp({year}, {month}, 1, 0, 0, 0, 'UTC') END)"


def delinquency_level(x: str) -> str:
    """Months delinquent as an integer when the code is one ('XX', 'R' and blanks give null)."""
    return integer_value(x)


def is_delinquent(x: str) -> str:
    """True when the delinquency code, white space ignored, is an integer of 1 or more."""
    return f"coalesce({delinquency_level(x)} >= 1, false)"


def trimmed_code(x: str) -> str:
    """A code with surrounding white space removed; empty becomes null."""
    return f"nullif(regexp_replace({x}, {raw_literal(r'^\s+|\s+$')}, ''), '')"


def col(sql: str) -> Column:
    """A SQL expression as a Column."""
    return F.expr(sql)


def integer_value_col(name: str) -> Column:
    return F.expr(integer_value(quoted(name)))


def month_start_date_col(name: str, month_format: str) -> Column:
    return F.expr(month_start_date(quoted(name), month_format))


def is_delinquent_col(name: str) -> Column:
    return F.expr(is_delinquent(quoted(name)))


def delinquency_level_col(name: str) -> Column:
    return F.expr(delinquency_level(quoted(name)))


def trimmed_code_col(name: str) -> Column:
    return F.expr(trimmed_code(quoted(name)))
