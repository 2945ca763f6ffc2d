"""Streaming sources over a landing folder.

Release text files land under a folder (any depth); each file's name is its
release file name and its modification time is its landing time. Archives
land as ZIP files. Both are read with Spark's file stream source, which
records every file it has handed to a micro-batch in the query's
checkpoint, so a restarted query never re-reads or skips a file.

Lines and archives may also land as rows of Parquet files, which hold their
file names and landing times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.archives import ARCHIVE_LINE_SCHEMA, expand_archive_batches
from ..sources.lines import LINE_COLUMNS, LINE_TABLE_SCHEMA


# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ARCHIVE_ROW_SCHEMA = "path string, modification_time timestamp, content binary"

# Files older than this, relative to the newest file seen, are still picked up:
# landing times of back-filled releases can be years apart.
MAX_FILE_AGE = "36500d"


def _row_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("latestFirst", "false")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def landed_lines_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                        as_rows: bool = False) -> DataFrame:
    """Stream of (file_name, landed_at, line) for text files arriving under `landing_dir`.

    Files are taken oldest first, so with a per-trigger limit they arrive in
    landing order, each file's lines in one micro-batch. With `as_rows`, the
    folder holds Parquet files of such rows instead.
    """
    if as_rows:
        return _row_stream(spark, landing_dir, LINE_TABLE_SCHEMA, max_files_per_trigger)
    reader = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("latestFirst", "false")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(landing_dir)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    ).select(*LINE_COLUMNS)


def archive_stream(spark: SparkSession, archive_dir: str, max_files_per_trigger: int | None = None,
                   as_rows: bool = False) -> DataFrame:
    """Stream of ZIP archives arriving under `archive_dir`: (path, modification_time, content).

    Other files (manifests) are skipped by name. With `as_rows`, the folder
    holds Parquet files of such rows instead, with paths below `archive_dir`.
    """
    if as_rows:
        return _row_stream(spark, archive_dir, ARCHIVE_ROW_SCHEMA, max_files_per_trigger).where(F.col("path").endswith(".zip"))
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.zip")
              .option("recursiveFileLookup", "true").option("latestFirst", "false")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(archive_dir)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "content")


def expand_archive_stream(archives: DataFrame) -> DataFrame:
    """Archive stream expanded into (archive, member, line_no, line, modification_time) on the executors."""
    rows = archives.select("path", "content", "modification_time")
    return rows.mapInPandas(expand_archive_batches, ARCHIVE_LINE_SCHEMA)
