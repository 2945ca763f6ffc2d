"""Jobs over the monthly performance feeds. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..feeds import FANNIE_ORIGINATION, FANNIE_PERFORMANCE, FREDDIE_ORIGINATION, FREDDIE_PERFORMANCE
from ..operators import analytics, loans, performance
from ..operators.conform import conform_monthly_performance as conform_monthly_rows
from ..operators.conform import conform_msa_mapping as conform_msa_rows
from ..operators.layout import bind_layout
from ..operators.unions import checked_union
from .inputs import (
    contracts_before_imputation,
    loan_contract,
    loan_performance,
    msa_lookup,
    origination_lines,
    performance_lines,
)


def _per_feed(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    parts = [fn(feed, lines) for feed, lines in performance_lines(spark, data_dir).items()]
    return reduce(checked_union, parts)


def load_freddie_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freddie monthly lines bound to the 26 named text fields (wrong widths set aside)."""
    return bind_layout(performance_lines(spark, data_dir)[FREDDIE_PERFORMANCE], FREDDIE_PERFORMANCE)


def load_fannie_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fannie monthly lines bound to the 31 named text fields (wrong widths set aside)."""
    return bind_layout(performance_lines(spark, data_dir)[FANNIE_PERFORMANCE], FANNIE_PERFORMANCE)


def project_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 shared performance columns as text, both agencies."""
    return _per_feed(spark, data_dir, lambda feed, lines: performance.project_performance(lines, feed))


def cast_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared performance columns with the five numeric ones as finite doubles."""
    return performance.cast_performance(project_performance(spark, data_dir))


def _report_period(spark: SparkSession, data_dir: str, feed) -> DataFrame:
    rows = bind_layout(performance_lines(spark, data_dir)[feed], feed, fields=("loan_seq_no", "report_period"),
                       keep=())
    return performance.with_report_period(rows, feed)


def freddie_report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year and month of each Freddie monthly row (yyyyMM)."""
    return _report_period(spark, data_dir, FREDDIE_PERFORMANCE)


def fannie_report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year and month of each Fannie monthly row (MM/yyyy)."""
    return _report_period(spark, data_dir, FANNIE_PERFORMANCE)


def union_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freddie and Fannie performance rows appended by name after a schema check."""
    lines = performance_lines(spark, data_dir)
    return performance.union_performance(
        performance.performance_rows(lines[FREDDIE_PERFORMANCE], FREDDIE_PERFORMANCE),
        performance.performance_rows(lines[FANNIE_PERFORMANCE], FANNIE_PERFORMANCE),
    )


def build_loan_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified 14-column monthly performance table."""
    return loan_performance(spark, data_dir)


def outstanding_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting loans, rows and total current balance per agency and report month."""
    return analytics.outstanding_balance_by_month(loan_performance(spark, data_dir))


def delinquency_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reporting loans with a delinquent row (1+ months) per agency and report month."""
    return analytics.delinquency_rate_by_month(loan_performance(spark, data_dir))


def terminated_loans_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans reaching zero balance per agency, reason code and termination year."""
    return analytics.terminated_loans_by_year(loan_performance(spark, data_dir))


def _fannie_rows_with(spark: SparkSession, data_dir: str, extra: tuple[str, ...]) -> DataFrame:
    lines = performance_lines(spark, data_dir)[FANNIE_PERFORMANCE]
    return performance.performance_rows(lines, FANNIE_PERFORMANCE, extra_fields=extra)


def servicer_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans serviced and their total current balance per Fannie servicer and report month."""
    return analytics.servicer_balance_by_month(_fannie_rows_with(spark, data_dir, ("servicer_name",)))


def delinquency_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fannie loan-months and delinquent loan-months per metro code and report year, with the metro name."""
    return analytics.delinquency_by_metro(_fannie_rows_with(spark, data_dir, ("msa",)), msa_lookup(spark, data_dir))


def latest_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's latest reported month; later deliveries win for the same month."""
    return loans.latest_loan_status(loan_performance(spark, data_dir, keep=("landed_at", "line")))


def loan_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: first and last reported month, months reported, worst delinquency and ending code."""
    return loans.loan_history_summary(loan_performance(spark, data_dir))


def loan_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First payment and maturity month per origination row; Fannie maturities from the monthly feed."""
    orig = origination_lines(spark, data_dir)
    freddie = bind_layout(orig[FREDDIE_ORIGINATION], FREDDIE_ORIGINATION,
                          fields=("loan_seq_no", "first_payment_date", "maturity_date"), keep=())
    fannie = bind_layout(orig[FANNIE_ORIGINATION], FANNIE_ORIGINATION,
                         fields=("loan_seq_no", "first_payment_date"), keep=())
    fannie_perf = bind_layout(performance_lines(spark, data_dir)[FANNIE_PERFORMANCE], FANNIE_PERFORMANCE,
                              fields=("loan_seq_no", "report_period", "maturity_date"), keep=())
    return loans.loan_maturity(freddie, fannie, fannie_perf)


def loan_month_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly row with its loan's origination terms (left match on agency and loan id)."""
    return loans.loan_month_enriched(loan_performance(spark, data_dir), loan_contract(spark, data_dir))


def vintage_termination_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and vintage, the share of loans that ended with each zero-balance code."""
    return loans.vintage_termination_rates(contracts_before_imputation(spark, data_dir),
                                           loan_performance(spark, data_dir))


def conform_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fannie monthly rows as the 31 declared, typed warehouse columns."""
    return conform_monthly_rows(performance_lines(spark, data_dir)[FANNIE_PERFORMANCE])


def conform_msa_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metro-county lookup as the 11 declared, typed columns."""
    return conform_msa_rows(msa_lookup(spark, data_dir))


def loan_age_delinquency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans reporting and loans 60+ days delinquent per agency, vintage and loan age."""
    return loans.loan_age_delinquency_curve(contracts_before_imputation(spark, data_dir),
                                            loan_performance(spark, data_dir))


def servicer_transfer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fannie servicing transfers: the month a loan's servicer name changes, with both names."""
    lines = performance_lines(spark, data_dir)[FANNIE_PERFORMANCE]
    rows = performance.performance_rows(lines, FANNIE_PERFORMANCE, keep=("landed_at", "line"),
                                        extra_fields=("servicer_name",))
    return loans.servicer_transfers(rows)
