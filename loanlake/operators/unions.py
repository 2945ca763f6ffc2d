"""Checked unions: append tables by column name, refusing mismatched schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame


def schema_difference(left: DataFrame, right: DataFrame) -> list[str]:
    """Human-readable differences in column names and types (order is ignored)."""
    a = {f.name: f.dataType.simpleString() for f in left.schema.fields}
    b = {f.name: f.dataType.simpleString() for f in right.schema.fields}
    problems = []
    for name in sorted(set(a) - set(b)):
        problems.append(f"column {name!r} only in the first input")
    for name in sorted(set(b) - set(a)):
        problems.append(f"column {name!r} only in the second input")
    for name in sorted(set(a) & set(b)):
        if a[name] != b[name]:
            problems.append(f"column {name!r} is {a[name]} in the first input but {b[name]} in the second")
    return problems


def checked_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """All rows of both, duplicates kept, matched by name; mismatches raise ValueError."""
    problems = schema_difference(left, right)
    if problems:
        raise ValueError("cannot union tables: " + "; ".join(problems))
    return left.unionByName(right)
