"""Splitting raw lines and binding them to a feed layout.

A line's width is one more than its number of '|' characters. Lines whose
width equals the layout width are accepted and bound to named fields; all
others (short, long, empty, comma-separated) go to a quarantine with their
file name, so accepted + rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import Feed
from ..functions.values import blank_to_null, quoted, raw_literal

# The field separator as a regular expression for `split`.
PIPE = r"\|"


def line_width(line: str = "line") -> str:
    """Number of fields the line splits into: pipes + 1 (an empty line has width 1).

    Counting pipes avoids materialising the field array just to test it.
    """
    x = quoted(line)
    return f"CAST(length({x}) - length(replace({x}, '|', '')) + 1 AS INT)"


def split_fields(line: str = "line") -> str:
    """All fields of the line in order; empty and trailing fields stay as ''."""
    return f"split({quoted(line)}, {raw_literal(PIPE)}, -1)"


def field(feed: Feed, name: str, fields: str = "_fields") -> str:
    """One layout field, taken from the split `fields` array, as text with empty meaning null."""
    return blank_to_null(f"get({quoted(fields)}, {feed.index(name)})")


def scan_delimited(lines: DataFrame) -> DataFrame:
    """(file_name, fields): every line split at every pipe, quotes being ordinary characters."""
    return lines.selectExpr("file_name", f"{split_fields('line')} AS fields")


def accepted_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Lines of the right width for the feed's layout."""
    return lines.filter(F.expr(f"{line_width('line')} = {feed.width}"))


def bind_layout(lines: DataFrame, feed: Feed, fields: tuple[str, ...] | None = None,
                keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Accepted lines bound to the layout's names, as text with empty fields null.

    `fields` picks a subset of layout fields (all by default); `keep` carries
    source columns such as file_name, landed_at or line along. Unused fields
    are pruned by the optimizer. The line is split once into an array that
    every field reads from (the optimizer keeps that projection because the
    split is referenced many times).
    """
    wanted = feed.layout if fields is None else fields
    split = accepted_lines(lines, feed).selectExpr(*[quoted(c) for c in keep], f"{split_fields('line')} AS _fields")
    exprs = [quoted(c) for c in keep] + [f"{field(feed, name)} AS {quoted(name)}" for name in wanted]
    return split.selectExpr(*exprs)


def rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Quarantine rows for lines of the wrong width: feed, file_name, line, width, expected."""
    width = line_width("line")
    return lines.filter(F.expr(f"{width} <> {feed.width}")).selectExpr(
        f"'{feed.table}' AS feed", "file_name", "line", f"{width} AS width", f"{feed.width} AS expected"
    )


def layout_accounting(lines: DataFrame, feed: Feed) -> DataFrame:
    """Per file: all lines, accepted and rejected counts (lines = accepted + rejected)."""
    ok = F.expr(f"CAST({line_width('line')} = {feed.width} AS LONG)")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(ok).alias("accepted"),
    ).selectExpr(
        f"'{feed.table}' AS feed", "file_name", "lines", "accepted", "lines - accepted AS rejected",
    )
