"""Joins on keys that may be null."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` treating two nulls as equal; the result keeps the left key columns.

    The right-hand keys are renamed first, so both sides may derive from the
    same input without ambiguous column references.
    """
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    joined = left.join(renamed, on=on, how=how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_right_{k}" for k in keys])
