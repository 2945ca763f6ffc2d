"""Monthly performance operators.

Performance rows are the largest input (about thirteen lines per loan). Every
step here is a per-row projection, so building the unified table is a
single narrow stage: scan, split, cast, union, with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import (
    AGENCY_IDS,
    LOAN_PERFORMANCE_SCHEMA,
    PERFORMANCE_DOUBLE_COLUMNS,
    PERFORMANCE_TEXT_COLUMNS,
    Feed,
)
from ..functions.values import finite_double, month_number, month_year, quoted
from .contract import tag_agency
from .layout import bind_layout
from .unions import checked_union

PERFORMANCE_COLUMNS = tuple(f.name for f in LOAN_PERFORMANCE_SCHEMA.fields)
_SHARED_FIELDS = tuple(c for c in PERFORMANCE_TEXT_COLUMNS if c != "agency_id")


def project_performance(lines: DataFrame, feed: Feed, keep: tuple[str, ...] = (),
                        extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """The 12 shared performance columns as text; a field the layout lacks is null.

    `extra_fields` carries further layout fields (such as servicer_name or
    msa) along after the shared ones.
    """
    present = tuple(c for c in _SHARED_FIELDS if c in feed.layout)
    missing = [c for c in _SHARED_FIELDS if c not in feed.layout]
    bound = bind_layout(lines, feed, fields=present + tuple(extra_fields), keep=keep)
    bound = bound.withColumns({c: F.lit(None).cast("string") for c in missing})
    return tag_agency(bound, feed.agency).select(*keep, *PERFORMANCE_TEXT_COLUMNS, *extra_fields)


def cast_performance(df: DataFrame) -> DataFrame:
    """Five numeric columns to finite doubles; 'C', 'n/a', 'NaN' and blanks become null."""
    return df.withColumns({c: F.expr(finite_double(quoted(c))) for c in PERFORMANCE_DOUBLE_COLUMNS})


def with_report_period(df: DataFrame, feed: Feed) -> DataFrame:
    """report_period_year / report_period_month from the report month in the feed's format."""
    period = quoted("report_period")
    return df.withColumns({
        "report_period_year": F.expr(month_year(period, feed.month_format)),
        "report_period_month": F.expr(month_number(period, feed.month_format)),
    })


def performance_rows(lines: DataFrame, feed: Feed, keep: tuple[str, ...] = (),
                     extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """One agency's typed performance rows: the 14 published columns (plus `keep`/extras).

    Binding, casting and month parsing happen in one projection.
    """
    present = tuple(c for c in _SHARED_FIELDS if c in feed.layout)
    bound = bind_layout(lines, feed, fields=present + tuple(extra_fields), keep=keep)
    period = quoted("report_period")
    exprs = {c: (quoted(c) if c in present else "CAST(NULL AS STRING)") for c in _SHARED_FIELDS}
    exprs.update({c: finite_double(exprs[c]) for c in PERFORMANCE_DOUBLE_COLUMNS})
    exprs.update({
        "agency_id": f"'{AGENCY_IDS[feed.agency]}'",
        "report_period_year": month_year(period, feed.month_format),
        "report_period_month": month_number(period, feed.month_format),
    })
    return bound.selectExpr(*[quoted(c) for c in keep], *[f"{exprs[c]} AS {c}" for c in PERFORMANCE_COLUMNS],
                            *[quoted(c) for c in extra_fields])


def union_performance(freddie: DataFrame, fannie: DataFrame) -> DataFrame:
    """Both agencies' performance rows by column name, repeats kept, after a schema check."""
    return checked_union(freddie, fannie)


def build_loan_performance(performance_lines: dict[Feed, DataFrame],
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """The unified 14-column monthly performance table (plus any `keep` columns first)."""
    parts = [performance_rows(lines, feed, keep=keep) for feed, lines in performance_lines.items()]
    return reduce(checked_union, parts)
