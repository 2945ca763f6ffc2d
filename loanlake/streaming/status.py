"""Continuously maintained views over arriving release files.

* latest loan status: a streaming aggregation keyed by loan, whose state is
  each loan's best (latest month, latest landing, greatest line) row. Late
  restatements simply compete in the same max, so a re-delivered month that
  lands a year later replaces the earlier row. Updated loans of every
  micro-batch are written to their own folder; the current table is the max
  over those folders, which equals the state. Every so often that max is
  written as a snapshot, and readers start from the latest snapshot.
* line validation: every arriving line is accepted or quarantined by the
  width rule, each micro-batch written once to folders named by batch id.
* archive landing: arriving archives are expanded on the executors and their
  member lines stored as text per agency and member.

All three run with `availableNow` triggers and a checkpoint, so they can be
scheduled like batch jobs and restarted at any point without losing or
repeating a file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import PERFORMANCE_FEEDS
from ..operators.loans import LOAN_KEY
from ..operators.performance import performance_rows
from ..sinks.tables import read_parquet_table, write_parquet_table, written_folders
from ..sources.archives import agency_below, archive_text
from ..sources.lines import feed_lines
from ..sources.staged import by_file_name, set_aside, stage_lines
from .landing import archive_stream, expand_archive_stream, landed_lines_stream

STATUS_STRUCT = ("struct<y:int,m:int,t:timestamp,l:string,upb:double,dq:string,zb:string>")
STATUS_UPDATES_SCHEMA = f"agency_id string, loan_seq_no string, s {STATUS_STRUCT}"
QUARANTINE_SCHEMA = "feed string, file_name string, line string, width int, expected int"
ACCEPTED_SCHEMA = "feed string, file_name string, landed_at timestamp, line string"
LANDED_SCHEMA = "line string, agency string, member string, batch long"
INVENTORY_SCHEMA = "agency string, member string, archive string"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _status_rows(lines: DataFrame) -> DataFrame:
    parts = [performance_rows(feed_lines(lines, feed), feed, keep=("landed_at", "line")) for feed in PERFORMANCE_FEEDS]
    rows = reduce(DataFrame.unionByName, parts).filter(F.col("report_period_year").isNotNull())
    return rows.select(*LOAN_KEY, F.struct(
        F.col("report_period_year").alias("y"), F.col("report_period_month").alias("m"),
        F.col("landed_at").alias("t"), F.col("line").alias("l"), F.col("cur_actual_upb").alias("upb"),
        F.col("cur_delinquency").alias("dq"), F.col("zero_balance_code").alias("zb"),
    ).alias("s"))


def _status_table(updates: DataFrame) -> DataFrame:
    best = updates.groupBy(*LOAN_KEY).agg(F.max("s").alias("s"))
    return best.select(
        *LOAN_KEY, F.col("s.y").alias("last_year"), F.col("s.m").alias("last_month"),
        F.col("s.upb").alias("cur_actual_upb"), F.col("s.dq").alias("cur_delinquency"),
        F.col("s.zb").alias("zero_balance_code"), F.col("s.t").alias("landed_at"),
    )


def _status_sources(spark: SparkSession, out_dir: str) -> tuple[list[str], int | None, list[int]]:
    """Folders holding the current state: latest snapshot (if any) and the update batches after it."""
    snapshots = sorted(int(n) for n in written_folders(spark, f"{out_dir}/status_snapshots") if n.isdigit())
    latest = snapshots[-1] if snapshots else None
    batches = sorted(int(n) for n in written_folders(spark, f"{out_dir}/status_updates") if n.isdigit())
    newer = [b for b in batches if latest is None or b > latest]
    paths = ([f"{out_dir}/status_snapshots/{latest:08d}"] if latest is not None else [])
    paths += [f"{out_dir}/status_updates/{b:08d}" for b in newer]
    return paths, latest, newer


def _read_updates(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], STATUS_UPDATES_SCHEMA)
    return spark.read.schema(STATUS_UPDATES_SCHEMA).parquet(*paths)


def read_latest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained latest-status table: the latest snapshot folded with the update batches after it."""
    paths, _, _ = _status_sources(spark, out_dir)
    return _status_table(_read_updates(spark, paths))


def maintain_latest_status(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_root: str,
                           max_files_per_trigger: int | None = None, snapshot_every: int = 16,
                           as_rows: bool = False) -> DataFrame:
    """Fold newly landed performance files into each loan's latest status; return the current table.

    Once `snapshot_every` update batches have piled up after the latest
    snapshot, the current state is written as a new snapshot named by the
    last batch it covers; readers then start from it, so reading the table
    costs one snapshot plus a bounded number of batches.
    """
    updates = _status_rows(landed_lines_stream(spark, landing_dir, max_files_per_trigger, as_rows))
    state = updates.groupBy(*LOAN_KEY).agg(F.max("s").alias("s"))
    _run(
        state.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_parquet_table(df, f"{out_dir}/status_updates/{batch_id:08d}"))
        .option("checkpointLocation", f"{checkpoint_root}/status_stream")
        .trigger(availableNow=True)
        .start()
    )
    paths, _, newer = _status_sources(spark, out_dir)
    if len(newer) >= snapshot_every:
        folded = _read_updates(spark, paths).groupBy(*LOAN_KEY).agg(F.max("s").alias("s"))
        write_parquet_table(folded, f"{out_dir}/status_snapshots/{newer[-1]:08d}")
    return read_latest_status(spark, out_dir)


def _validate_batch(lines: DataFrame, batch_id: int, out_dir: str, stage_dir: str) -> None:
    staged = stage_lines([by_file_name(lines)], stage_dir)
    write_parquet_table(set_aside(staged), f"{out_dir}/quarantine/{batch_id:08d}")
    write_parquet_table(staged.where("accepted").select("feed", "file_name", "landed_at", "line"),
                        f"{out_dir}/accepted/{batch_id:08d}")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out_dir}/quarantine")


def read_accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ACCEPTED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out_dir}/accepted")


def validate_landed_lines(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_root: str,
                          max_files_per_trigger: int | None = None, as_rows: bool = False) -> DataFrame:
    """Split newly landed lines into accepted and quarantined folders; return the whole quarantine.

    Lines of files whose name belongs to no known feed are quarantined too, with a null feed.
    """
    _run(
        landed_lines_stream(spark, landing_dir, max_files_per_trigger, as_rows).writeStream
        .foreachBatch(lambda df, batch_id: _validate_batch(df, batch_id, out_dir, f"{checkpoint_root}/validation_lines"))
        .option("checkpointLocation", f"{checkpoint_root}/validation_stream")
        .trigger(availableNow=True)
        .start()
    )
    return read_quarantine(spark, out_dir)


def _land_batch(expanded: DataFrame, batch_id: int, archive_dir: str, landing_dir: str, inventory_dir: str,
                stage_dir: str) -> None:
    write_parquet_table(expanded.select(agency_below(archive_dir, "archive").alias("agency"), "member", "archive", "line"), stage_dir)
    members = read_parquet_table(expanded.sparkSession, stage_dir)
    rows = archive_text(members).select("line", "agency", "member", F.lit(batch_id).cast("long").alias("batch"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
     .partitionBy("agency", "member", "batch").text(landing_dir))
    write_parquet_table(members.select("agency", "member", "archive").distinct(), f"{inventory_dir}/{batch_id:08d}")


def read_landed_archive_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """(agency, member, line) of every landed member line."""
    df = spark.read.schema(LANDED_SCHEMA).option("lineSep", "\n").option("basePath", landing_dir).text(landing_dir)
    return df.select("agency", "member", "line")


def land_archives_continuously(spark: SparkSession, archive_dir: str, landing_dir: str, inventory_dir: str,
                               checkpoint_root: str, max_files_per_trigger: int | None = None,
                               as_rows: bool = False) -> DataFrame:
    """Expand each newly arrived archive exactly once into agency/member text folders.

    Archives arrive in one folder per agency right below `archive_dir`, at any depth there.

    Each micro-batch writes under its own batch folder inside the member
    folder, replacing only that folder, so a re-run batch never doubles
    lines. Returns per (agency, member) the archives holding it and the
    lines landed.
    """
    _run(
        expand_archive_stream(archive_stream(spark, archive_dir, max_files_per_trigger, as_rows)).writeStream
        .foreachBatch(lambda df, batch_id: _land_batch(df, batch_id, archive_dir, landing_dir, inventory_dir,
                                                        f"{checkpoint_root}/archive_lines"))
        .option("checkpointLocation", f"{checkpoint_root}/archive_landing_stream")
        .trigger(availableNow=True)
        .start()
    )
    landed = read_landed_archive_text(spark, landing_dir)
    inventory = spark.read.schema(INVENTORY_SCHEMA).option("recursiveFileLookup", "true").parquet(inventory_dir)
    archives = inventory.distinct().groupBy("agency", "member").agg(F.count(F.lit(1)).alias("archives"))
    lines = landed.groupBy("agency", "member").agg(F.count(F.lit(1)).alias("line_count"))
    return archives.join(lines, on=["agency", "member"], how="full_outer").select(
        "agency", "member",
        F.coalesce("archives", F.lit(0)).cast("long").alias("archives"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
    )
