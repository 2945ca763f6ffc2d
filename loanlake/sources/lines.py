"""Sources of raw feed lines.

Every source yields the same three columns, so parsing never needs to know
where a line came from:

    file_name string   release file the line belongs to
    landed_at timestamp when that file landed
    line      string   one raw line without its newline

Lines can come from a table of landed lines (Parquet), from text files in a
landing folder, or from expanded release archives (see `archives`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import Feed

LINE_COLUMNS = ("file_name", "landed_at", "line")
# Declared up front so opening a table needs no schema-inference job.
LINE_TABLE_SCHEMA = "file_name string, landed_at timestamp, line string"


def read_line_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Landed lines of one feed from its Parquet table `<data_dir>/<table>.parquet`."""
    table = spark.read.schema(LINE_TABLE_SCHEMA).parquet(f"{data_dir}/{feed.table}.parquet")
    return table.select(*LINE_COLUMNS)


def read_landed_text(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """Landed lines from plain text files; the file's modification time is its landing time.

    Lines are split on '\\n' only, so a stray carriage return stays part of
    its line, as it would in a split on the raw bytes.
    """
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.option("recursiveFileLookup", "true").text(path)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Keep the lines whose file name belongs to `feed` (for mixed sources such as archives)."""
    return lines.filter(F.col("file_name").rlike(f"^{feed.file_pattern}$"))
