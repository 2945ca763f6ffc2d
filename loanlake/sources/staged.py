"""Raw lines stored once by feed and fitness, for jobs that build several tables from them.

Every source is read and every archive opened in a single pass. Later steps read only the part they
need: one feed's accepted lines, or the few that were set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import ALL_FEEDS, Feed
from ..operators.layout import line_width

STAGED_SCHEMA = "file_name string, landed_at timestamp, line string, feed string, accepted boolean"


def of_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Lines that are known to belong to one feed."""
    return lines.withColumn("feed", F.lit(feed.table))


def by_file_name(lines: DataFrame) -> DataFrame:
    """Lines of mixed origin with the feed that their file name belongs to, or null."""
    name = F.col("file_name")
    return lines.withColumn("feed", F.coalesce(*[F.when(name.rlike(f"^{f.file_pattern}$"), f.table) for f in ALL_FEEDS]))


def expected_width(feed_col: str = "feed") -> Column:
    """Number of fields in the layout of the line's feed; null without a feed."""
    return F.coalesce(*[F.when(F.col(feed_col) == f.table, f.width) for f in ALL_FEEDS])


def stage_lines(parts: list[DataFrame], path: str) -> DataFrame:
    """Store lines (with their feed) under `path` in folders by feed and fitness, replacing what was there.

    Returns them as read back. A line is accepted if it has the width of its feed's layout.
    """
    lines = reduce(DataFrame.unionByName, parts)
    accepted = F.coalesce(F.expr(line_width("line")) == expected_width(), F.lit(False))
    (lines.withColumn("accepted", accepted).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("feed", "accepted").parquet(path))
    return lines.sparkSession.read.schema(STAGED_SCHEMA).parquet(path)


def accepted_by_feed(staged: DataFrame, kind: str) -> dict[Feed, DataFrame]:
    """The accepted lines of each feed of one kind (origination or performance)."""
    return {f: staged.where((F.col("feed") == f.table) & F.col("accepted")) for f in ALL_FEEDS if f.kind == kind}


def set_aside(staged: DataFrame) -> DataFrame:
    """Quarantine rows for all other lines; feed and expected width are null if the file name fits no feed."""
    return staged.where(~F.col("accepted")).select(
        "feed", "file_name", "line", F.expr(line_width("line")).alias("width"), expected_width().alias("expected"))
