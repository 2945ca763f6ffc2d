"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duckdb_over(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each table of `data_dir` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


# Spark type names and the DuckDB types that hold the same values.
DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE",
                "boolean": "BOOLEAN", "array<string>": "VARCHAR[]", "decimal(18,6)": "DECIMAL(18,6)"}


def type_mismatches(spark_schema, duck_types) -> list[tuple[str, str, str]]:
    """Columns whose Spark type and DuckDB type differ (timestamps match either DuckDB form)."""
    out = []
    for field, duck in zip(spark_schema.fields, duck_types):
        spark_type = field.dataType.simpleString()
        if spark_type == "timestamp" and str(duck).startswith("TIMESTAMP"):
            continue
        if DUCKDB_TYPES.get(spark_type, spark_type) != str(duck):
            out.append((field.name, spark_type, str(duck)))
    return out


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.11g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.11g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def multiset_difference(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable rows that are in one list but not the other (empty when equal)."""
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    out = [f"spark only: {r}" for r in sorted(only_left, key=_key)]
    out += [f"duckdb only: {r}" for r in sorted(only_right, key=_key)]
    return out
