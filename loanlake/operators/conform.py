"""Shape rows into the declared, typed warehouse tables.

These steps only select and cast: text stays exactly as received (empty
means null), numbers become decimal(18,6) rounded half up, integers and
month dates are parsed strictly, and anything unusable becomes null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from ..feeds import (
    DECLARED_LOAN_CONTRACT,
    DECLARED_MONTHLY_PERFORMANCE,
    DECLARED_MSA_MAPPING,
    FANNIE_PERFORMANCE,
    Feed,
)
from ..functions.values import integer_value, month_start_date, quoted, warehouse_decimal
from .contract import tag_agency
from .layout import bind_layout
from .unions import checked_union


def _typed(column: str, kind: str, month_format: str) -> str:
    x = quoted(column)
    if kind == "string":
        return x
    if kind == "date":
        return month_start_date(x, month_format)
    if kind == "int":
        return integer_value(x)
    if kind == "decimal":
        return warehouse_decimal(x)
    raise ValueError(f"unknown declared type {kind!r}")


def conform_loan_contract_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """One agency's origination lines as the 14 declared loan contract columns."""
    fields = tuple(name for name, _ in DECLARED_LOAN_CONTRACT if name != "agency_id")
    bound = tag_agency(bind_layout(lines, feed, fields=fields, keep=()), feed.agency)
    return bound.selectExpr(*[
        f"{_typed(name, kind, feed.month_format)} AS {quoted(name)}" for name, kind in DECLARED_LOAN_CONTRACT
    ])


def conform_loan_contract(origination_lines: dict[Feed, DataFrame]) -> DataFrame:
    parts = [conform_loan_contract_feed(lines, feed) for feed, lines in origination_lines.items()]
    return reduce(checked_union, parts)


def conform_monthly_performance(fannie_performance_lines: DataFrame) -> DataFrame:
    """Fannie monthly lines as the 31 declared, typed monthly performance columns."""
    feed = FANNIE_PERFORMANCE
    bound = bind_layout(fannie_performance_lines, feed, keep=())
    return bound.selectExpr(*[
        f"{_typed(name, kind, feed.month_format)} AS {quoted(name)}" for name, kind in DECLARED_MONTHLY_PERFORMANCE
    ])


def conform_msa_mapping(msa_lookup: DataFrame) -> DataFrame:
    """The raw metro-county lookup as the 11 declared columns; codes become integers."""
    return msa_lookup.selectExpr(*[
        f"{integer_value(quoted(name)) if kind == 'int' else quoted(name)} AS {quoted(name)}"
        for name, kind in DECLARED_MSA_MAPPING
    ])
