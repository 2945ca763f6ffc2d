"""Vintage report over the published loan tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import delinquency_level_col, trimmed_code_col
from .analytics import exact_sum, total_value
from .delinquency_model import SERIOUS_MONTHS
from .loans import LOAN_KEY


def vintage_scorecard(contracts: DataFrame, performance: DataFrame) -> DataFrame:
    """Per agency and origination year: loans, how many ended or fell seriously behind, lent and current balance.

    Every loan of the contract table counts once, however often its rows repeat: with its earliest known
    origination year and its largest original balance. An ended loan owes nothing; another one owes the
    largest balance of its latest valid month that has any. `pool_factor` is the current over the original
    balance of the loans where both are known.
    """
    loans = contracts.where(F.col("loan_seq_no").isNotNull()).groupBy(*LOAN_KEY).agg(
        F.min("originate_year").alias("originate_year"), F.max("original_upb").alias("original"))
    month = F.col("report_period_year") * 12 + F.col("report_period_month")
    known = F.when(month.isNotNull() & F.col("cur_actual_upb").isNotNull(),
                   F.struct(month.alias("month"), F.col("cur_actual_upb").alias("balance")))
    histories = performance.where(F.col("loan_seq_no").isNotNull()).groupBy(*LOAN_KEY).agg(
        F.max(trimmed_code_col("zero_balance_code").isNotNull()).alias("ended"),
        F.max(F.coalesce(delinquency_level_col("cur_delinquency") >= SERIOUS_MONTHS, F.lit(False))).alias("serious"),
        F.max(known)["balance"].alias("balance"))
    scored = loans.join(histories, LOAN_KEY, "left").withColumn(
        "current", F.when(F.col("ended"), F.lit(0.0)).otherwise(F.col("balance")))
    both = F.col("current").isNotNull() & F.col("original").isNotNull()
    total = lambda c: total_value(exact_sum(c))
    totals = scored.groupBy("agency_id", "originate_year").agg(
        F.count("*").alias("loans"), F.count_if("ended").alias("ended_loans"), F.count_if("serious").alias("serious_loans"),
        total("original").alias("original_upb"), total("current").alias("current_upb"),
        total(F.when(both, F.col("current"))).alias("_current"), total(F.when(both, F.col("original"))).alias("_original"))
    return totals.withColumn("pool_factor", F.try_divide("_current", "_original")).drop("_current", "_original")
