"""Credit jobs: how loans fall behind, end, prepay and lose money. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FANNIE_PERFORMANCE, FREDDIE_PERFORMANCE, Feed
from ..functions.values import finite_double
from ..operators import delinquency_model, loan_months
from ..operators.performance import performance_rows
from ..operators.scorecard import vintage_scorecard as score_vintages
from ..session import checkpoint_dir, job_folder
from ..sinks.tables import read_parquet_table, write_parquet_table
from .inputs import contracts_before_imputation, loan_performance, performance_lines
from .publish import published_table

LANDED = ("landed_at", "line")


def _with_agency_fields(spark: SparkSession, data_dir: str, fields: dict[Feed, tuple[str, ...]],
                        columns: dict[Feed, dict[str, Column]]) -> DataFrame:
    """Performance rows of both agencies with columns computed from fields that only one layout has."""
    parts = [
        performance_rows(lines, feed, keep=LANDED, extra_fields=fields[feed]).withColumns(columns[feed]).drop(
            *[f for f in fields[feed] if f not in columns[feed]])
        for feed, lines in performance_lines(spark, data_dir).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions between delinquency states from one month to the next, per agency and year, with their shares."""
    return loan_months.delinquency_roll_rates(loan_performance(spark, data_dir, keep=LANDED))


def vintage_prepayment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-month mortality (prepaid over scheduled balance) per agency, origination year and month."""
    return loan_months.vintage_prepayment_speed(loan_performance(spark, data_dir, keep=LANDED),
                                                contracts_before_imputation(spark, data_dir))


def loss_severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance in default, costs, recoveries and share lost of liquidated loans, per agency and year."""
    spent = {FREDDIE_PERFORMANCE: loan_months.FREDDIE_COSTS, FANNIE_PERFORMANCE: loan_months.FANNIE_COSTS}
    regained = {FREDDIE_PERFORMANCE: loan_months.FREDDIE_RECOVERIES, FANNIE_PERFORMANCE: loan_months.FANNIE_RECOVERIES}
    proceeds = "net_sale_proceeds"  # already among the published columns
    fields = {feed: tuple(f for f in spent[feed] + regained[feed] if f != proceeds) for feed in spent}
    columns = {feed: {"costs": loan_months.known_sum(spent[feed]),
                      "recoveries": loan_months.known_sum(tuple(f for f in regained[feed] if f != proceeds))
                      + F.coalesce(proceeds, F.lit(0.0))} for feed in spent}
    return loan_months.loss_severity_by_year(_with_agency_fields(spark, data_dir, fields, columns))


def deferred_principal_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal owed without interest after a modification, per agency and month."""
    fields = {FREDDIE_PERFORMANCE: ("modification",), FANNIE_PERFORMANCE: ("modification", "non_interest_bearing_upb")}
    columns = {FREDDIE_PERFORMANCE: {"deferred": F.col("cur_deferred_upb"), "modification": F.col("modification")},
               FANNIE_PERFORMANCE: {"deferred": F.expr(finite_double("non_interest_bearing_upb")), "modification": F.col("modification")}}
    return loan_months.deferred_principal_by_month(_with_agency_fields(spark, data_dir, fields, columns))


def serious_delinquency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from all loans with payment history who falls three months behind, and score every loan.

    Each loan's terms and label are stored under the checkpoint folder, so the fit does not parse lines again.
    """
    terms = delinquency_model.loan_terms(contracts_before_imputation(spark, data_dir))
    labels = delinquency_model.serious_delinquency(loan_performance(spark, data_dir))
    path = f"{job_folder(checkpoint_dir(spark), 'serious_delinquency_model', data_dir)}/loans"
    write_parquet_table(terms.join(labels, delinquency_model.LOAN_KEY, "left"), path)
    return delinquency_model.scored_loans(read_parquet_table(spark, path))


def vintage_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each agency's vintages from the loan tables that the full refresh published."""
    performance = published_table(spark, data_dir, "loan_performance", out_dir)  # published after the contracts
    return score_vintages(published_table(spark, data_dir, "loan_contract", out_dir), performance)
