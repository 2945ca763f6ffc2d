"""Data-quality audits over the accepted raw lines.

Duplicates are rare (well under one percent of keys), so the audits first
find keys seen on two or more lines with a cheap count that combines on the
map side, and only those keys' lines go through the distinct counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import CONTRACT_DOUBLE_COLUMNS, ORIGINATION, PERFORMANCE_DOUBLE_COLUMNS, Feed
from ..functions.values import finite_double, integer_value, month_year, quoted
from .joins import null_safe_join
from .layout import bind_layout, line_width, split_fields


def _only_repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (nulls compared as equal) occurs on two or more rows."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select(*keys)
    return null_safe_join(rows, repeated, keys, how="left_semi")


def duplicate_key_audit(origination: DataFrame) -> DataFrame:
    """Loans on two or more origination lines: copies, distinct line texts and files.

    Input columns: agency_id, loan_seq_no, line, file_name (accepted lines).
    """
    keys = ["agency_id", "loan_seq_no"]
    dup = _only_repeated(origination, keys)
    return dup.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("line").alias("distinct_lines"),
        F.count_distinct("file_name").alias("files"),
    )


def duplicate_month_audit(performance: DataFrame) -> DataFrame:
    """Loan-months on two or more performance lines: copies, distinct texts, late re-deliveries.

    Input columns: agency_id, loan_seq_no, report_period, line, file_name.
    """
    keys = ["agency_id", "loan_seq_no", "report_period"]
    dup = _only_repeated(performance, keys)
    return dup.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("line").alias("distinct_lines"),
        F.sum(F.col("file_name").endswith("_r2.txt").cast("long")).alias("late_copies"),
    )


def orphan_loan_audit(origination_keys: DataFrame, performance_keys: DataFrame) -> DataFrame:
    """Loans only in origination ('no_performance') or only in performance ('no_contract').

    Inputs: (agency_id, loan_seq_no) per accepted line of each side. Both
    sides are counted per loan first, so the outer join sees one row per loan
    and side, and both are already partitioned on the join key.
    """
    keys = ["agency_id", "loan_seq_no"]
    orig = origination_keys.filter(F.col("loan_seq_no").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_orig"))
    perf = performance_keys.filter(F.col("loan_seq_no").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_perf"))
    joined = orig.join(perf, on=keys, how="full_outer").filter(F.col("_orig").isNull() | F.col("_perf").isNull())
    return joined.select(
        *keys,
        F.when(F.col("_perf").isNull(), F.lit("no_performance")).otherwise(F.lit("no_contract")).alias("side"),
        F.coalesce("_orig", "_perf").alias("rows"),
    )


def release_inventory(lines: DataFrame, feed_table: str, width: int, id_index: int) -> DataFrame:
    """Per landed file: landing time, lines, lines passing the layout check, distinct loan ids.

    Counted in two steps (per file and loan id, then per file) so one very
    large file never lands in a single task as raw rows.
    """
    ok = F.expr(f"{line_width('line')} = {width}")
    loan = F.when(ok, F.get(F.expr(split_fields("line")), id_index))
    per_loan = lines.select(
        "file_name", "landed_at", ok.cast("long").alias("_ok"),
        F.when(loan != F.lit(""), loan).alias("_loan"),
    ).groupBy("file_name", "_loan").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_ok").alias("_accepted"), F.max("landed_at").alias("_landed"),
    )
    per_file = per_loan.groupBy("file_name").agg(
        F.max("_landed").alias("landed_at"),
        F.sum("_lines").alias("lines"),
        F.sum("_accepted").alias("accepted"),
        F.count("_loan").alias("loans"),
    )
    return per_file.select(F.lit(feed_table).alias("feed"), "file_name", "landed_at", "lines", "accepted", "loans")


def unusable_values(lines: DataFrame, feed: Feed) -> DataFrame:
    """(agency_id, column_name, value) for each raw value that the typed loan tables turn into null.

    Checked are the numbers and months of the feed's accepted lines; empty fields are unknown, not unusable.
    A value is the field's exact text. Each line is parsed once and gives rows only for what fails.
    """
    if feed.kind == ORIGINATION:
        typed = {c: finite_double(quoted(c)) for c in CONTRACT_DOUBLE_COLUMNS}
        typed |= {"credit_score": integer_value("credit_score"), "first_payment_date": month_year("first_payment_date", feed.month_format)}
    else:
        typed = {c: finite_double(quoted(c)) for c in PERFORMANCE_DOUBLE_COLUMNS if c in feed.layout}
        typed |= {"report_period": month_year("report_period", feed.month_format)}
    failed = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & F.expr(value).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, value in typed.items()]))
    found = bind_layout(lines, feed, fields=tuple(typed), keep=()).select(failed.alias("failed")).where(F.size("failed") > 0)
    return found.select(F.lit(feed.agency_id).alias("agency_id"), F.inline("failed"))
