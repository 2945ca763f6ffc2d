"""Publishing jobs: full refresh, declared tables, database and partitioned writes.

Each job writes under a folder of its own inside the warehouse (or the
folder the caller passes) and returns what it wrote, read back.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..feeds import (
    ALL_FEEDS,
    DECLARED_LOAN_CONTRACT,
    DECLARED_MONTHLY_PERFORMANCE,
    DECLARED_MSA_MAPPING,
    LOAN_CONTRACT_SCHEMA,
    LOAN_PERFORMANCE_SCHEMA,
    ORIGINATION,
    PERFORMANCE,
    RATE_SUMMARY_DECLARED,
    declared_struct,
)
from ..operators import analytics
from ..operators.contract import CONTRACT_COLUMNS, contract_rows, impute_credit_score
from ..operators.performance import build_loan_performance
from ..session import checkpoint_dir, job_folder, warehouse_dir
from ..sinks.tables import (
    conform_to,
    read_catalog_table,
    read_parquet_table,
    write_catalog_table,
    write_declared_parquet,
    write_parquet_table,
    write_partitioned,
)
from ..sources.archives import archive_feed_lines, read_release_files, read_release_table, scan_zip_archives
from ..sources.lines import read_landed_text, read_line_table
from ..sources.releases import archive_in_range, in_quarter_range, release_year_quarter
from ..sources.staged import accepted_by_feed, by_file_name, of_feed, set_aside, stage_lines
from .inputs import loan_contract, loan_performance
from .origination import avg_rate_by_year, conform_loan_contract
from .performance import conform_monthly_performance, conform_msa_mapping

SUMMARY_TABLE = "avg_rate_us_by_year"


def _refresh_folder(spark: SparkSession, data_dir: str) -> str:
    return job_folder(warehouse_dir(spark), "full_refresh", data_dir)


def publish_loan_tables(staged_lines: DataFrame, out_dir: str, stage_dir: str) -> DataFrame:
    """Write loan_contract, loan_performance and the quarantine from staged lines; return the parsed contract rows.

    Contract rows are stored once before imputation: the medians and the imputed table both read them instead
    of parsing text again. Performance rows need no global value, so they go straight from text to the
    published table in one narrow stage.
    """
    spark = staged_lines.sparkSession
    write_parquet_table(set_aside(staged_lines), f"{out_dir}/quarantine")
    write_parquet_table(contract_rows(accepted_by_feed(staged_lines, ORIGINATION)), f"{stage_dir}/contract_rows")
    contracts = read_parquet_table(spark, f"{stage_dir}/contract_rows", LOAN_CONTRACT_SCHEMA)
    write_parquet_table(impute_credit_score(contracts).select(*CONTRACT_COLUMNS), f"{out_dir}/loan_contract")
    write_parquet_table(build_loan_performance(accepted_by_feed(staged_lines, PERFORMANCE)), f"{out_dir}/loan_performance")
    return contracts


def _refresh(parts: list[DataFrame], out_dir: str, stage_dir: str) -> DataFrame:
    contracts = publish_loan_tables(stage_lines(parts, f"{stage_dir}/lines"), out_dir, stage_dir)
    write_declared_parquet(analytics.avg_rate_by_year(contracts), RATE_SUMMARY_DECLARED, f"{out_dir}/{SUMMARY_TABLE}")
    return analytics.avg_rate_by_year(read_parquet_table(contracts.sparkSession, f"{out_dir}/loan_contract", LOAN_CONTRACT_SCHEMA))


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every published table from all landed lines and all release archives.

    Every line is read and every archive opened once; a member's file name decides its feed, and lines whose
    file name belongs to no feed go to the quarantine. Returns the yearly summary of the rebuilt tables.
    """
    archived = by_file_name(archive_feed_lines(scan_zip_archives(read_release_table(spark, data_dir))))
    landed = [of_feed(read_line_table(spark, data_dir, feed), feed) for feed in ALL_FEEDS]
    return _refresh([*landed, archived], out_dir or _refresh_folder(spark, data_dir),
                    job_folder(checkpoint_dir(spark), "full_refresh_stage", data_dir))


def full_refresh_from_files(spark: SparkSession, landing_dir: str, archive_dir: str | None, out_dir: str,
                            stage_dir: str | None = None) -> DataFrame:
    """The full refresh over raw files: landed text files and ZIP releases in landing folders.

    A text file's name decides its feed and its modification time is its landing time; archives are read
    with the binary file source.
    """
    parts = [by_file_name(read_landed_text(spark, landing_dir))]
    if archive_dir:
        parts.append(by_file_name(archive_feed_lines(scan_zip_archives(read_release_files(spark, archive_dir)))))
    return _refresh(parts, out_dir, stage_dir or job_folder(checkpoint_dir(spark), "full_refresh_files_stage", out_dir))


def load_quarter_range(spark: SparkSession, data_dir: str, first: str = "2017Q1", last: str = "2018Q3",
                       out_dir: str | None = None) -> DataFrame:
    """Load the loan tables from the releases of an inclusive quarter range, landed as text or still zipped.

    Releases outside the range are skipped by file name, before their lines are read, and archives named for
    one are never opened. A member's feed follows from how its name starts; members without a feed or a
    release go to the quarantine with the lines of the wrong width. Returns, per agency and release, the rows
    that its lines gave each table and the lines rejected.
    """
    releases = read_release_table(spark, data_dir).where(archive_in_range(first, last))
    archived = archive_feed_lines(scan_zip_archives(releases))
    name, released = F.col("file_name"), {feed: release_year_quarter(feed) for feed in ALL_FEEDS}
    feed_table = F.coalesce(*[F.when(name.startswith(f.file_start) & released[f][0].isNotNull(), f.table) for f in ALL_FEEDS])
    wanted = reduce(or_, [in_quarter_range(feed, first, last) for feed in ALL_FEEDS])
    landed = [of_feed(read_line_table(spark, data_dir, f).where(in_quarter_range(f, first, last)), f) for f in ALL_FEEDS]

    out = out_dir or job_folder(warehouse_dir(spark), "load_quarter_range", data_dir)
    stage = job_folder(checkpoint_dir(spark), "load_quarter_range_stage", data_dir)
    staged = stage_lines([*landed, archived.withColumn("feed", feed_table).where(wanted | F.col("feed").isNull())], f"{stage}/lines")
    publish_loan_tables(staged, out, stage)

    lines = staged.where(F.col("feed").isNotNull()).groupBy("feed", "accepted", "file_name").agg(F.count("*").alias("n"))
    of = lambda column: F.coalesce(*[F.when(F.col("feed") == f.table, column(f)) for f in ALL_FEEDS])
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0))).alias
    return lines.groupBy(
        of(lambda f: F.lit(f.agency_id)).alias("agency_id"), of(lambda f: released[f][0]).alias("release_year"),
        of(lambda f: released[f][1]).alias("release_quarter"),
    ).agg(total(F.col("accepted") & of(lambda f: F.lit(f.kind == ORIGINATION)))("contract_rows"),
          total(F.col("accepted") & of(lambda f: F.lit(f.kind == PERFORMANCE)))("performance_rows"),
          total(~F.col("accepted"))("rejected_lines"))


def published_table(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """A table that the full refresh published for this input, with its stored types.

    The refresh runs first if it has not published anything there yet.
    """
    out = out_dir or _refresh_folder(spark, data_dir)
    try:
        return read_parquet_table(spark, f"{out}/{name}")
    except AnalysisException:
        full_refresh(spark, data_dir, out)
    return read_parquet_table(spark, f"{out}/{name}")


def dashboard_rate_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published yearly summary, read back in full, as the (year, rate) series in year order."""
    table = published_table(spark, data_dir, SUMMARY_TABLE, out_dir)
    series = table.select("originate_year", F.col("avg_interest_rate").cast("double").alias("avg_interest_rate"))
    return series.orderBy(F.asc_nulls_last("originate_year"))


def write_declared_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the yearly summary with its declared decimal types and read it back."""
    out = out_dir or job_folder(warehouse_dir(spark), "write_declared_table", data_dir)
    path = f"{out}/{SUMMARY_TABLE}"
    write_declared_parquet(avg_rate_by_year(spark, data_dir), RATE_SUMMARY_DECLARED, path)
    return read_parquet_table(spark, path, RATE_SUMMARY_DECLARED)


def read_warehouse_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish loan_contract as a Parquet table, then read the whole table back with its stored types."""
    out = out_dir or job_folder(warehouse_dir(spark), "read_warehouse_table", data_dir)
    path = f"{out}/loan_contract"
    write_parquet_table(loan_contract(spark, data_dir), path)
    return read_parquet_table(spark, path)


def write_catalog_overwrite(spark: SparkSession, data_dir: str, table: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Replace a catalog table with the unified monthly performance rows and read it back.

    This is the database publish path for sessions whose catalog is the
    warehouse; `sinks.tables.write_jdbc_overwrite` is the same step against a
    JDBC database the caller names.
    """
    out = out_dir or job_folder(warehouse_dir(spark), "write_jdbc_overwrite", data_dir)
    name = table or ("loan_performance_" + out.rsplit("-", 1)[-1])
    write_catalog_table(loan_performance(spark, data_dir), name, path=f"{out}/{name}")
    return conform_to(read_catalog_table(spark, name), LOAN_PERFORMANCE_SCHEMA)


def write_partitioned_performance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish monthly performance partitioned by agency_id and report_period_year; read it back."""
    out = out_dir or job_folder(warehouse_dir(spark), "write_partitioned_performance", data_dir)
    path = f"{out}/loan_performance"
    write_partitioned(loan_performance(spark, data_dir), path, ["agency_id", "report_period_year"])
    return read_parquet_table(spark, path, LOAN_PERFORMANCE_SCHEMA).select(*LOAN_PERFORMANCE_SCHEMA.fieldNames())


def publish_declared_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three declared warehouse tables with their declared types; count each read back."""
    out = out_dir or job_folder(warehouse_dir(spark), "publish_declared_tables", data_dir)
    tables = {
        "loan_contract": (conform_loan_contract(spark, data_dir), DECLARED_LOAN_CONTRACT),
        "monthly_performance": (conform_monthly_performance(spark, data_dir), DECLARED_MONTHLY_PERFORMANCE),
        "raw_msa_county_mappings": (conform_msa_mapping(spark, data_dir), DECLARED_MSA_MAPPING),
    }
    counts = []
    for name, (rows, declared) in tables.items():
        schema = declared_struct(declared)
        write_declared_parquet(rows, schema, f"{out}/{name}")
        back = read_parquet_table(spark, f"{out}/{name}", schema)
        counts.append(back.groupBy().count().select(F.lit(name).alias("table_name"),
                                                     F.col("count").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)
