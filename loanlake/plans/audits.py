"""Line-level jobs: splitting, layout checks, quarantine, release selection and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import (
    ALL_FEEDS,
    FANNIE_ORIGINATION,
    ORIGINATION_FEEDS,
    PERFORMANCE_FEEDS,
)
from ..operators import audits, layout
from ..operators.contract import tag_agency
from ..session import job_folder, warehouse_dir
from ..sinks.tables import read_parquet_table, write_parquet_table
from ..sources.lines import read_line_table
from ..sources.releases import scan_quarter_range as select_quarter_range

QUARANTINE_COLUMNS = ("feed", "file_name", "line", "width", "expected")


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Fannie acquisition line split at every pipe: (file_name, fields)."""
    return layout.scan_delimited(read_line_table(spark, data_dir, FANNIE_ORIGINATION))


def bind_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per feed and file: lines, lines accepted by the layout and lines set aside.

    The lines set aside are kept, with their feed and file name, in a
    `rejected` table under the job's folder.
    """
    target = out_dir or job_folder(warehouse_dir(spark), "bind_layout", data_dir)
    write_parquet_table(malformed_lines(spark, data_dir), f"{target}/rejected")
    parts = [layout.layout_accounting(read_line_table(spark, data_dir, feed), feed) for feed in ALL_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the wrong width in all four feeds, with feed, file, width and expected width."""
    parts = [layout.rejected_lines(read_line_table(spark, data_dir, feed), feed) for feed in ALL_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected lines to the quarantine table and return it as read back."""
    target = out_dir or job_folder(warehouse_dir(spark), "quarantine", data_dir)
    path = f"{target}/quarantine"
    write_parquet_table(malformed_lines(spark, data_dir), path)
    return read_parquet_table(spark, path).select(*QUARANTINE_COLUMNS)


def scan_quarter_range(spark: SparkSession, data_dir: str, first: str = "2005Q1", last: str = "2006Q4") -> DataFrame:
    """Landed lines of the releases in an inclusive quarter range, tagged with feed and release."""
    parts = [select_quarter_range(read_line_table(spark, data_dir, feed), feed, first, last) for feed in ALL_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _accepted_keys(spark: SparkSession, data_dir: str, feeds, fields, keep=("file_name", "line")) -> DataFrame:
    parts = [
        tag_agency(layout.bind_layout(read_line_table(spark, data_dir, feed), feed, fields=fields, keep=keep),
                   feed.agency)
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans delivered on more than one origination line: copies, distinct texts, files."""
    rows = _accepted_keys(spark, data_dir, ORIGINATION_FEEDS, ("loan_seq_no",))
    return audits.duplicate_key_audit(rows)


def duplicate_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-months reported on more than one line: copies, distinct texts, late re-deliveries."""
    rows = _accepted_keys(spark, data_dir, PERFORMANCE_FEEDS, ("loan_seq_no", "report_period"))
    return audits.duplicate_month_audit(rows)


def orphan_loan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans seen in only one of the origination and performance feeds."""
    orig = _accepted_keys(spark, data_dir, ORIGINATION_FEEDS, ("loan_seq_no",), keep=())
    perf = _accepted_keys(spark, data_dir, PERFORMANCE_FEEDS, ("loan_seq_no",), keep=())
    return audits.orphan_loan_audit(orig, perf)


def release_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: landing time, lines, accepted lines and distinct loan ids."""
    parts = [
        audits.release_inventory(read_line_table(spark, data_dir, feed), feed.table, feed.width,
                                 feed.index("loan_seq_no"))
        for feed in ALL_FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def unusable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that the typed loan tables turn into null, with the number of lines that carry them."""
    parts = [audits.unusable_values(read_line_table(spark, data_dir, feed), feed) for feed in ALL_FEEDS]
    return reduce(DataFrame.unionByName, parts).groupBy("agency_id", "column_name", "value").agg(F.count("*").alias("rows"))
