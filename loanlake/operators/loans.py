"""Per-loan views that combine a loan's monthly rows or join both feeds.

Per-loan aggregates group on (agency_id, loan_seq_no). Every aggregation
combines partially on the map side before its shuffle, so even a loan key
that repeats on a large share of all rows (a hot duplicate) reaches the
reducers already collapsed to one row per task, or per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import AGENCY_IDS, FANNIE, FREDDIE, MM_SLASH_YYYY, YYYYMM
from ..functions.values import delinquency_level_col, month_start_date_col, trimmed_code_col
from .joins import null_safe_join

LOAN_KEY = ["agency_id", "loan_seq_no"]


def latest_loan_status(performance: DataFrame) -> DataFrame:
    """Each loan's latest valid report month; a later-landed file wins that month, then the greater line.

    `performance` carries landed_at and line next to the published columns.
    The pick is a max over a struct ordered (year, month, landed_at, line),
    an aggregate that combines partially before the shuffle.
    """
    dated = performance.filter(F.col("report_period_year").isNotNull())
    best = dated.groupBy(*LOAN_KEY).agg(
        F.max(F.struct(
            F.col("report_period_year").alias("y"),
            F.col("report_period_month").alias("m"),
            F.col("landed_at").alias("t"),
            F.col("line").alias("l"),
            F.col("cur_actual_upb").alias("upb"),
            F.col("cur_delinquency").alias("dq"),
            F.col("zero_balance_code").alias("zb"),
        )).alias("s")
    )
    return best.select(
        *LOAN_KEY,
        F.col("s.y").alias("last_year"),
        F.col("s.m").alias("last_month"),
        F.col("s.upb").alias("cur_actual_upb"),
        F.col("s.dq").alias("cur_delinquency"),
        F.col("s.zb").alias("zero_balance_code"),
        F.col("s.t").alias("landed_at"),
    )


def loan_history_summary(performance: DataFrame) -> DataFrame:
    """First and last month, distinct months, worst delinquency and ending code per loan."""
    dated = performance.filter(F.col("report_period_year").isNotNull()).select(
        *LOAN_KEY,
        F.make_date("report_period_year", "report_period_month", F.lit(1)).alias("month"),
        delinquency_level_col("cur_delinquency").alias("level"),
        trimmed_code_col("zero_balance_code").alias("code"),
    )
    per_loan = dated.groupBy(*LOAN_KEY).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.size(F.collect_set("month")).cast("long").alias("months"),  # the calendar bounds the set
        F.max("level").alias("worst_delinquency"),
        F.max(F.when(F.col("code").isNotNull(), F.struct("month", "code"))).alias("_end"),
    )
    return per_loan.select(*LOAN_KEY, "first_month", "last_month", "months", "worst_delinquency",
                           F.col("_end.code").alias("ended_code"))


def fannie_maturity(fannie_performance_fields: DataFrame) -> DataFrame:
    """Per Fannie loan: the maturity reported in its latest month, the later maturity on a tie.

    Input columns: loan_seq_no, report_period, maturity_date (raw text).
    """
    report = month_start_date_col("report_period", MM_SLASH_YYYY)
    maturity = month_start_date_col("maturity_date", MM_SLASH_YYYY)
    rows = fannie_performance_fields.select("loan_seq_no", report.alias("r"), maturity.alias("m"))
    rows = rows.filter(F.col("r").isNotNull() & F.col("m").isNotNull() & F.col("loan_seq_no").isNotNull())
    return rows.groupBy("loan_seq_no").agg(F.max(F.struct("r", "m")).alias("s")).select(
        "loan_seq_no", F.col("s.m").alias("maturity_date")
    )


def loan_maturity(freddie_origination: DataFrame, fannie_origination: DataFrame,
                  fannie_performance_fields: DataFrame) -> DataFrame:
    """First payment and maturity month as dates for every origination row of both agencies.

    Freddie rows carry maturity on the origination line. Fannie maturities
    come from the performance feed, joined on the loan id; loans without a
    usable monthly row keep a null maturity.
    """
    freddie = freddie_origination.select(
        "loan_seq_no", F.lit(AGENCY_IDS[FREDDIE]).alias("agency_id"),
        month_start_date_col("first_payment_date", YYYYMM).alias("first_payment_date"),
        month_start_date_col("maturity_date", YYYYMM).alias("maturity_date"),
    )
    fannie_rows = fannie_origination.select(
        "loan_seq_no", F.lit(AGENCY_IDS[FANNIE]).alias("agency_id"),
        month_start_date_col("first_payment_date", MM_SLASH_YYYY).alias("first_payment_date"),
    )
    fannie = fannie_rows.join(fannie_maturity(fannie_performance_fields), "loan_seq_no", "left").select(
        "loan_seq_no", "agency_id", "first_payment_date", "maturity_date")
    return freddie.unionByName(fannie)


def loan_month_enriched(performance: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every monthly row with its loan's origination terms (left match on agency and loan id).

    Both inputs are read once. Adaptive execution splits a hot key of the monthly rows, null ids too.
    """
    terms = contracts.select(*LOAN_KEY, "originate_year", "original_interest_rate", "credit_score",
                             "property_state", "seller_name")
    rows = performance.select(*LOAN_KEY, "report_period_year", "report_period_month", "cur_actual_upb",
                              "cur_delinquency")
    return rows.join(terms, LOAN_KEY, "left").select(
        *LOAN_KEY, "report_period_year", "report_period_month", "cur_actual_upb", "cur_delinquency",
        "originate_year", "original_interest_rate", "credit_score", "property_state", "seller_name")


def vintage_termination_rates(contracts: DataFrame, performance: DataFrame) -> DataFrame:
    """Share of each vintage's loans that ended with each zero-balance code.

    Both sides are de-duplicated first (combining map-side), so the join sees
    at most one row per loan and vintage or code.
    """
    vintages = contracts.filter(F.col("loan_seq_no").isNotNull()).select(
        *LOAN_KEY, "originate_year"
    ).distinct()
    originated = vintages.groupBy("agency_id", "originate_year").agg(F.count(F.lit(1)).alias("originated"))
    ended = performance.select(*LOAN_KEY, trimmed_code_col("zero_balance_code").alias("zero_balance_code")).filter(
        F.col("zero_balance_code").isNotNull() & F.col("loan_seq_no").isNotNull()
    ).distinct()
    per_vintage = vintages.join(ended, on=LOAN_KEY).groupBy("agency_id", "originate_year", "zero_balance_code").agg(
        F.count(F.lit(1)).alias("ended")
    )
    originated = F.broadcast(originated)  # one row per agency and year: at most 2 x 10,001 rows
    joined = null_safe_join(per_vintage, originated, ["agency_id", "originate_year"])
    return joined.select(
        "agency_id", "originate_year", "zero_balance_code", "originated", "ended",
        (F.col("ended") / F.col("originated")).alias("rate"),
    )


def loan_age_delinquency_curve(contracts: DataFrame, performance: DataFrame) -> DataFrame:
    """Per agency, vintage and loan age in months: loans reporting and loans 60+ days delinquent.

    Rows count when their loan_age is a whole number of months. A loan is
    60+ days delinquent at an age when a row at that age has a delinquency
    level of 2 or more. Both sides are reduced per loan before they meet.
    """
    age = F.col("loan_age").try_cast("int")
    rows = performance.filter(F.col("loan_seq_no").isNotNull() & (F.col("loan_age") == age))
    per_age = rows.groupBy(*LOAN_KEY, age.alias("loan_age")).agg(
        F.max(F.coalesce(delinquency_level_col("cur_delinquency") >= F.lit(2), F.lit(False)).cast("int"))
        .alias("_late")
    )
    vintages = contracts.filter(F.col("loan_seq_no").isNotNull()).select(*LOAN_KEY, "originate_year").distinct()
    joined = per_age.join(vintages, on=LOAN_KEY)
    agg = joined.groupBy("agency_id", "originate_year", "loan_age").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("_late").cast("long").alias("delinquent_60_loans")
    )
    return agg.select("agency_id", "originate_year", "loan_age", "loans", "delinquent_60_loans",
                      (F.col("delinquent_60_loans") / F.col("loans")).alias("rate"))


def servicer_transfers(fannie_performance: DataFrame) -> DataFrame:
    """Months in which a Fannie loan's servicer name differs from the previous reported month's.

    Input rows carry landed_at, line and servicer_name. Each (loan, month)
    takes the servicer of its row from the latest-landed file (greatest line
    on a tie); months without a servicer name are skipped. Names compare as
    exact text. The window runs per loan, over that loan's months only.
    """
    rows = fannie_performance.filter(
        F.col("report_period_year").isNotNull() & F.col("servicer_name").isNotNull()
        & F.col("loan_seq_no").isNotNull()
    ).select(
        "loan_seq_no", F.make_date("report_period_year", "report_period_month", F.lit(1)).alias("month"),
        F.struct("landed_at", "line", "servicer_name").alias("s"),
    )
    per_month = rows.groupBy("loan_seq_no", "month").agg(F.max("s").alias("s")).select(
        "loan_seq_no", "month", F.col("s.servicer_name").alias("servicer_name"))
    previous = F.lag("servicer_name").over(Window.partitionBy("loan_seq_no").orderBy("month"))
    changes = per_month.withColumn("from_servicer", previous).filter(
        F.col("from_servicer").isNotNull() & (F.col("from_servicer") != F.col("servicer_name")))
    return changes.select(
        "loan_seq_no", F.year("month").alias("transfer_year"), F.month("month").alias("transfer_month"),
        "from_servicer", F.col("servicer_name").alias("to_servicer"),
    )
