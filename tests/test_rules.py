"""Text rules, exact order statistics and checked unions, against brute force."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from loanlake.functions.names import canonical_seller, recode_channel
from loanlake.functions.values import (
    finite_double,
    integer_value,
    month_number,
    month_start_timestamp,
    month_year,
    warehouse_decimal,
)
from loanlake.operators.unions import checked_union

TEXTS = ["5.5", " 6.125 ", "360.0", "NaN", "n/a", "", "C", "1e3", "-2", "+.5", "7.", "1,000", "\t42\t",
         "9999", "12a", None, "1" + "0" * 400]


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def python_double(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*", text)
    if not m:
        return None
    value = float(m.group(1))
    return value if math.isfinite(value) else None


def test_finite_double_matches_python(spark):
    got = [r[0] for r in _one_column(spark, TEXTS).select(F.expr(finite_double("x"))).collect()]
    assert got == [python_double(t) for t in TEXTS]


def test_integer_value(spark):
    got = [r[0] for r in _one_column(spark, [" 700 ", "9999", "700.0", "", None, "99999999999"])
           .select(F.expr(integer_value("x"))).collect()]
    assert got == [700, 9999, None, None, None, None]


def test_warehouse_decimal_rounds_half_up(spark):
    got = [r[0] for r in _one_column(spark, ["1.2345675", "-1.2345665", "NaN", "1" + "0" * 30])
           .select(F.expr(warehouse_decimal("x")).cast("string")).collect()]
    assert got == ["1.234568", "-1.234567", None, None]


@pytest.mark.parametrize("fmt,text,expected", [
    ("yyyyMM", "200503", (2005, 3)), ("yyyyMM", "200513", (None, None)), ("yyyyMM", " 200503", (None, None)),
    ("MM/yyyy", "03/2005", (2005, 3)), ("MM/yyyy", "3/2005", (None, None)), ("MM/yyyy", "13/2005", (None, None)),
    ("MM/yyyy", None, (None, None)), ("yyyyMM", "", (None, None)),
])
def test_month_parsing(spark, fmt, text, expected):
    row = _one_column(spark, [text]).select(F.expr(month_year("x", fmt)), F.expr(month_number("x", fmt))).first()
    assert (row[0], row[1]) == expected


def test_month_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = _one_column(spark, ["200503"]).select(
            F.unix_timestamp(F.expr(month_start_timestamp("x", "yyyyMM")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == 1109635200  # 2005-03-01T00:00:00Z


def test_seller_rule(spark):
    names = ["WELLSFARGOBANK,NA", " wells fargo bank n.a.", "Wells Fargo Bank, N.A.", "WELL-FARGO", "WELLS_FARGO",
             "FARGO STATE BANK", "FLOWERGALLERY LLC", "A WELLS FARGO", None, "Banco Éxito"]
    got = [r[0] for r in _one_column(spark, names).select(F.expr(canonical_seller("x"))).collect()]
    assert got == ["WELLS FARGO"] * 5 + ["FARGO STATE BANK", "FLOWERGALLERY LLC", "A WELLS FARGO", None, "Banco Éxito"]


def test_channel_recode_is_exact_and_freddie_only(spark):
    codes = ["T", "9", "R", "t", " T", None]
    freddie = [r[0] for r in _one_column(spark, codes).select(F.expr(recode_channel("x", "freddie"))).collect()]
    fannie = [r[0] for r in _one_column(spark, codes).select(F.expr(recode_channel("x", "fannie"))).collect()]
    assert freddie == ["N", "N", "R", "t", " T", None]
    assert fannie == codes


def brute_lower_quantile(values, q):
    known = sorted(v for v in values if v is not None)
    if not known:
        return None, 0
    return known[max(math.ceil(q * len(known)), 1) - 1], len(known)


def test_checked_union_names_the_difference(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("x", 2)], "name string, id int")
    assert checked_union(a, b).count() == 2
    c = spark.createDataFrame([(1, "x")], "id bigint, label string")
    with pytest.raises(ValueError, match="label"):
        checked_union(a, c)
    with pytest.raises(ValueError, match="id"):
        checked_union(a, spark.createDataFrame([(1, "x")], "id bigint, name string"))


def test_unknown_agency_is_an_error(spark):
    from loanlake.operators.contract import tag_agency

    with pytest.raises(ValueError):
        tag_agency(spark.range(1), "ginnie")


def test_year_zero_is_not_a_month(spark):
    row = _one_column(spark, ["000012"]).select(F.expr(month_year("x", "yyyyMM"))).first()
    assert row[0] is None
