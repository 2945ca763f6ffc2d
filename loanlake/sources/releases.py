"""Release quarters taken from file names, and selection of a quarter range.

Freddie files name their release `QnYYYY`, Fannie files `YYYYQn`; a name
ending `_r2` is a later re-delivery of the same release.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import ALL_FEEDS, Feed

QUARTER_TEXT = r"^\s*(\d{4})\s*Q([1-4])\s*$"


def parse_quarter(text: str) -> tuple[int, int]:
    """'2005Q1' -> (2005, 1)."""
    m = re.match(QUARTER_TEXT, text, flags=re.IGNORECASE)
    if not m:
        raise ValueError(f"not a release quarter: {text!r} (expected like 2005Q1)")
    return int(m.group(1)), int(m.group(2))


def quarter_index(year: int, quarter: int) -> int:
    return year * 4 + (quarter - 1)


def check_range(first: str, last: str) -> tuple[int, int]:
    """Inclusive (first, last) quarter indexes; a reversed range is an error."""
    lo, hi = quarter_index(*parse_quarter(first)), quarter_index(*parse_quarter(last))
    if lo > hi:
        raise ValueError(f"reversed quarter range: {first} is after {last}")
    return lo, hi


def release_year_quarter(feed: Feed, file_name: Column | str = "file_name") -> tuple[Column, Column]:
    """(release_year, release_quarter) from a feed's file name, null when the name has none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    pattern = feed.release_pattern
    year_group, quarter_group = (2, 1) if feed.release_order == "qy" else (1, 2)
    found = c.rlike(pattern)
    year = F.when(found, F.regexp_extract(c, pattern, year_group).cast("int"))
    quarter = F.when(found, F.regexp_extract(c, pattern, quarter_group).cast("int"))
    return year, quarter


def in_quarter_range(feed: Feed, first: str, last: str, file_name: str = "file_name") -> Column:
    """Predicate: the line's release lies in the inclusive range [first, last].

    It names the beginning of every file name of the range, a form by which Parquet skips the row groups of
    other releases unread.
    """
    lo, hi = check_range(first, last)
    starts = []
    for index in range(lo, hi + 1):
        year, quarter = divmod(index, 4)
        release = f"{quarter + 1}{year:04d}" if feed.release_order == "qy" else f"{year:04d}Q{quarter + 1}"
        starts.append(F.col(file_name).startswith(feed.file_start + release))
    return reduce(or_, starts)


def archive_in_range(first: str, last: str, path: str = "path") -> Column:
    """Predicate: the archive's own name gives a release in the inclusive range, or none at all."""
    lo, hi = check_range(first, last)
    name = F.substring_index(F.col(path), "/", -1)
    indexes = [year * 4 + quarter - 1 for year, quarter in (release_year_quarter(feed, name) for feed in ALL_FEEDS)]
    return F.coalesce(F.coalesce(*indexes).between(lo, hi), F.lit(True))


def scan_quarter_range(lines: DataFrame, feed: Feed, first: str, last: str) -> DataFrame:
    """Lines of releases in [first, last], tagged with feed, release year and quarter."""
    year, quarter = release_year_quarter(feed)
    keep = in_quarter_range(feed, first, last)
    return lines.filter(keep).select(
        F.lit(feed.table).alias("feed"), "file_name",
        year.alias("release_year"), quarter.alias("release_quarter"), "line",
    )
