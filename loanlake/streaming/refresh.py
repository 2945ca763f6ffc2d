"""Incremental refresh: parse each arriving file once, then republish what depends on all of them.

Arriving text files and archives are read as streams. Every micro-batch is
parsed once and staged, in folders named by source and batch id:

    <stage>/contract_rows/<source>-<batch>   cleaned contract rows, raw scores
    <out>/loan_performance/<source>-<batch>  published monthly rows
    <out>/quarantine/<source>-<batch>        lines of the wrong width

Beside the contract rows each batch stages its credit-score histogram and
exact partial rate sums, so medians and the yearly summary are computed from
small tables. A batch that is re-run after a failure has the same id and the same files,
and its folders are overwritten, so staging is exactly-once. Performance rows
depend on nothing but their own line, so they are published as they arrive.
Credit-score imputation depends on every contract row of the agency, so after
the streams have caught up the contract table and the yearly summary are
rebuilt from the staged rows with the medians of everything arrived so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import (
    LOAN_CONTRACT_SCHEMA,
    LOAN_PERFORMANCE_SCHEMA,
    ORIGINATION,
    PERFORMANCE,
    RATE_SUMMARY_DECLARED,
)
from ..operators import analytics
from ..operators.contract import (
    CONTRACT_COLUMNS,
    contract_rows,
    impute_credit_score,
    median_from_histograms,
    score_histogram,
)
from ..operators.performance import build_loan_performance
from ..sinks.tables import write_declared_parquet, write_parquet_table, written_folders
from ..sources.archives import archive_feed_lines
from ..sources.staged import accepted_by_feed, by_file_name, set_aside, stage_lines
from .landing import archive_stream, expand_archive_stream, landed_lines_stream

QUARANTINE_SCHEMA = "feed string, file_name string, line string, width int, expected int"
HISTOGRAM_SCHEMA = "agency_id string, credit_score int, n bigint"
RATE_PARTIALS_SCHEMA = f"originate_year int, rate_total {analytics.SUM_TYPE}, rate_count bigint"


def parse_batch(lines: DataFrame, batch_id: int, source: str, out_dir: str, stage_dir: str) -> None:
    """Parse one micro-batch of landed lines into the staged and published folders.

    The batch's lines are stored once, by feed, in a folder that the source's next batch replaces.
    """
    folder = f"{source}-{batch_id:08d}"
    staged_lines = stage_lines([by_file_name(lines)], f"{stage_dir}/lines/{source}")
    write_parquet_table(set_aside(staged_lines), f"{out_dir}/quarantine/{folder}")
    write_parquet_table(contract_rows(accepted_by_feed(staged_lines, ORIGINATION)), f"{stage_dir}/contract_rows/{folder}")
    staged = _read_staged(lines.sparkSession, f"{stage_dir}/contract_rows/{folder}", LOAN_CONTRACT_SCHEMA)
    write_parquet_table(score_histogram(staged), f"{stage_dir}/score_histograms/{folder}")
    write_parquet_table(analytics.rate_partials(staged, ["originate_year"]), f"{stage_dir}/rate_partials/{folder}")
    write_parquet_table(build_loan_performance(accepted_by_feed(staged_lines, PERFORMANCE)), f"{out_dir}/loan_performance/{folder}")


def _read_staged(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def staged_summary(spark: SparkSession, stage_dir: str) -> DataFrame:
    """The yearly summary of everything staged so far."""
    partials = _read_staged(spark, f"{stage_dir}/rate_partials", RATE_PARTIALS_SCHEMA)
    return analytics.rate_summary_from_partials(partials, ["originate_year"])


def publish_contracts(spark: SparkSession, out_dir: str, stage_dir: str) -> None:
    """Rebuild loan_contract and the yearly summary, unless they hold all staged batches already.

    Each batch also staged a score histogram and exact partial rate sums, so
    the medians and the summary come from those small tables; only the
    imputation itself reads every staged contract row. The names of the
    published batches are written last, so a run that stopped half-way is
    made up for by the next.
    """
    batches, published = set(written_folders(spark, f"{stage_dir}/contract_rows")), f"{out_dir}/published_batches"
    if "published_batches" in written_folders(spark, out_dir):
        if batches == {row["batch"] for row in spark.read.schema("batch string").parquet(published).collect()}:
            return
    histograms = _read_staged(spark, f"{stage_dir}/score_histograms", HISTOGRAM_SCHEMA)
    medians = median_from_histograms(histograms)
    staged = _read_staged(spark, f"{stage_dir}/contract_rows", LOAN_CONTRACT_SCHEMA)
    write_parquet_table(impute_credit_score(staged, medians).select(*CONTRACT_COLUMNS), f"{out_dir}/loan_contract")
    write_declared_parquet(staged_summary(spark, stage_dir), RATE_SUMMARY_DECLARED, f"{out_dir}/avg_rate_us_by_year")
    write_parquet_table(spark.createDataFrame([(name,) for name in sorted(batches)], "batch string"), published)


def incremental_refresh(spark: SparkSession, landing_dir: str, archive_dir: str | None, out_dir: str,
                        checkpoint_root: str, max_files_per_trigger: int | None = None,
                        as_rows: bool = False) -> DataFrame:
    """Process every file that arrived since the last run, then republish; returns the yearly summary.

    Safe to call repeatedly: with nothing new the streams commit no batch
    and no table is written. With `as_rows`, lines and archives land as rows
    of Parquet files.
    """
    stage_dir = f"{checkpoint_root}/staged"
    queries = [
        landed_lines_stream(spark, landing_dir, max_files_per_trigger, as_rows).writeStream
        .foreachBatch(lambda df, batch_id: parse_batch(df, batch_id, "text", out_dir, stage_dir))
        .option("checkpointLocation", f"{checkpoint_root}/text_stream")
        .trigger(availableNow=True)
        .start()
    ]
    if archive_dir:
        queries.append(
            expand_archive_stream(archive_stream(spark, archive_dir, max_files_per_trigger, as_rows))
            .writeStream
            .foreachBatch(lambda df, batch_id: parse_batch(archive_feed_lines(df), batch_id, "archive", out_dir, stage_dir))
            .option("checkpointLocation", f"{checkpoint_root}/archive_stream")
            .trigger(availableNow=True)
            .start()
        )
    try:
        for query in queries:  # both streams run side by side; wait for both to catch up
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    finally:  # if one stream fails, the other stops as well
        for query in queries:
            query.stop()
    publish_contracts(spark, out_dir, stage_dir)
    return staged_summary(spark, stage_dir)


def read_published_performance(spark: SparkSession, out_dir: str) -> DataFrame:
    """The incrementally published monthly performance table."""
    return _read_staged(spark, f"{out_dir}/loan_performance", LOAN_PERFORMANCE_SCHEMA)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_staged(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
