"""Reports that follow each loan from month to month.

They rest on `latest_months`, which keeps one row per loan and month: that of the file that landed
last. Its aggregation combines before the shuffle, so a loan id repeated on a large share of all lines
arrives collapsed. Windows then run per loan over at most one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import finite_double, quoted, trimmed_code, trimmed_code_col
from .analytics import exact_sum, total_value
from .loans import LOAN_KEY

ENDED = "ended"
#: Zero-balance codes of loans that ended in a loss event: third-party sale, short sale, foreclosure, note sale.
LIQUIDATION_CODES = ("02", "03", "09", "15")
PREPAID_CODE = "01"
#: Fields behind the costs and recoveries of a liquidated loan, per agency layout.
FREDDIE_COSTS = ("expenses",)
FREDDIE_RECOVERIES = ("mi_recoveries", "net_sale_proceeds", "non_mi_recoveries")
FANNIE_COSTS = ("foreclosure_costs", "property_preservation_repair_costs", "asset_recovery_costs",
                "miscellaneous_expenses", "associated_taxes")
FANNIE_RECOVERIES = ("net_sale_proceeds", "credit_enhancement_proceeds", "repurchase_make_whole_proceeds",
                     "other_foreclousure_proceeds")
MONTH = ["report_period_year", "report_period_month"]


def latest_months(performance: DataFrame, *values: str) -> DataFrame:
    """One row per loan and valid month with the wanted columns: the line landed last, then the greatest line.

    `performance` carries landed_at and line next to its columns. Rows without a loan id are left out.
    `month` numbers the calendar months, so consecutive months differ by one.
    """
    dated = performance.where(F.col("report_period_year").isNotNull() & F.col("loan_seq_no").isNotNull())
    best = dated.groupBy(*LOAN_KEY, *MONTH).agg(F.max(F.struct("landed_at", "line", *values)).alias("_latest"))
    return best.select(*LOAN_KEY, *MONTH, (F.col(MONTH[0]) * 12 + F.col(MONTH[1])).alias("month"),
                       *[F.col("_latest")[v].alias(v) for v in values])


def _month_before(*values: str) -> Column:
    """The values of the loan's row of the previous calendar month as one struct; null across a gap."""
    by_month = Window.partitionBy(*LOAN_KEY).orderBy("month")
    return F.when(F.lag("month").over(by_month) == F.col("month") - 1, F.lag(F.struct(*values)).over(by_month))


def delinquency_state() -> Column:
    """'ended' if the row has a zero-balance code, else its delinquency code without white space and leading zeros."""
    code = trimmed_code(quoted("cur_delinquency"))
    return F.when(trimmed_code_col("zero_balance_code").isNotNull(), F.lit(ENDED)).otherwise(
        F.expr(f"CASE WHEN {code} RLIKE '^[0-9]+$' THEN regexp_replace({code}, '^0+(?=[0-9])', '') ELSE {code} END"))


def delinquency_roll_rates(performance: DataFrame) -> DataFrame:
    """Loans moving between delinquency states in consecutive months, per agency and year of the later month.

    `share` is taken over all transitions from the same state. Unknown (null) states count as states.
    """
    months = latest_months(performance, "zero_balance_code", "cur_delinquency").withColumn("to_state", delinquency_state())
    moves = months.withColumn("before", _month_before("to_state")).where(F.col("before").isNotNull())
    counts = moves.groupBy("agency_id", "report_period_year", F.col("before.to_state").alias("from_state"), "to_state").agg(
        F.count("*").alias("transitions"))
    leaving = Window.partitionBy("agency_id", "report_period_year", "from_state")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(leaving))


def scheduled_balance(balance: Column, monthly_rate: Column, months: Column) -> Column:
    """Balance after one more level payment of a loan that is paid off in `months` months."""
    discounted = 1 - F.pow(1 + monthly_rate, -months)
    without_interest = balance - F.try_divide(balance, months)
    return F.when(discounted == 0, without_interest).otherwise(
        balance * (1 + monthly_rate) - F.try_divide(balance * monthly_rate, discounted))


def vintage_prepayment_speed(performance: DataFrame, contracts: DataFrame) -> DataFrame:
    """Single-month mortality per agency, origination year and month: prepaid over scheduled balance.

    The scheduled balance follows from the previous calendar month's balance, rate and remaining term. What
    is missing from it counts as prepaid, unless the loan ended for another reason than prepayment or
    maturity. Loan-months without these values are left out. A loan without a known origination year
    counts under a null year.
    """
    ended = trimmed_code_col("zero_balance_code")
    months = latest_months(performance, "zero_balance_code", "cur_actual_upb", "cur_interest_rate", "mon_to_maturity").select(
        *LOAN_KEY, *MONTH, "month", ended.alias("code"), F.when(ended.isNotNull(), F.lit(0.0)).otherwise(F.col("cur_actual_upb")).alias("balance"),
        (F.col("cur_interest_rate") / 1200).alias("rate"), F.expr(finite_double("mon_to_maturity")).alias("term"))
    pairs = months.withColumn("before", _month_before("balance", "rate", "term")).where(
        (F.col("before.balance") > 0) & (F.col("before.rate") >= 0) & (F.col("before.term") > 1) & F.col("balance").isNotNull())
    scheduled = scheduled_balance(F.col("before.balance"), F.col("before.rate"), F.col("before.term"))
    lost = F.coalesce(F.col("code") != PREPAID_CODE, F.lit(False))
    speeds = pairs.withColumn("scheduled", scheduled).where(F.abs("scheduled") < float("inf")).withColumn(
        "prepaid", F.when(lost, F.lit(0.0)).otherwise(F.greatest(F.col("scheduled") - F.col("balance"), F.lit(0.0))))
    vintages = contracts.where(F.col("loan_seq_no").isNotNull()).groupBy(*LOAN_KEY).agg(F.min("originate_year").alias("originate_year"))
    keys = ["agency_id", "originate_year", *MONTH]
    totals = speeds.join(vintages, LOAN_KEY, "left").groupBy(*keys).agg(
        F.count("*").alias("loans"), total_value(exact_sum("scheduled")).alias("scheduled_upb"),
        total_value(exact_sum("prepaid")).alias("prepaid_upb"))
    return totals.withColumn("smm", F.try_divide("prepaid_upb", "scheduled_upb"))


def known_sum(fields: tuple[str, ...]) -> Column:
    """Sum of amounts given as text, unknown ones counting zero."""
    return sum((F.coalesce(F.expr(finite_double(quoted(f))), F.lit(0.0)) for f in fields), F.lit(0.0))


def loss_severity_by_year(performance: DataFrame) -> DataFrame:
    """Losses on liquidated loans per agency and year of liquidation.

    Input rows carry costs and recoveries next to the published columns. A loan is liquidated in its latest
    month with a liquidation code; its balance in default is the last positive one up to that month. Sums
    cover loans whose balance and sale proceeds are known (`priced_loans`), and are null without any.
    """
    months = latest_months(performance, "zero_balance_code", "cur_actual_upb", "net_sale_proceeds", "costs", "recoveries")
    so_far = Window.partitionBy(*LOAN_KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.last(F.when(F.col("cur_actual_upb") > 0, F.col("cur_actual_upb")), ignorenulls=True).over(so_far)
    carried = months.withColumn("default_upb", balance).where(trimmed_code_col("zero_balance_code").isin(*LIQUIDATION_CODES))
    loans = carried.groupBy(*LOAN_KEY).agg(F.max(F.struct(
        "month", "report_period_year", "default_upb", "net_sale_proceeds", "costs", "recoveries")).alias("end")).select("agency_id", "end.*")
    priced = F.col("default_upb").isNotNull() & F.col("net_sale_proceeds").isNotNull()
    totals = loans.groupBy("agency_id", "report_period_year").agg(
        F.count("*").alias("liquidated_loans"), F.count_if(priced).alias("priced_loans"),
        *[total_value(exact_sum(F.when(priced, F.col(c)))).alias(c) for c in ("default_upb", "costs", "recoveries")])
    return totals.withColumn("severity", (F.col("default_upb") + F.col("costs") - F.col("recoveries")) / F.col("default_upb"))


def deferred_principal_by_month(performance: DataFrame) -> DataFrame:
    """Principal owed without interest per agency and month, and its share of the month's known balance.

    Input rows carry the agency's own deferred balance and modification flag as `deferred` and `modification`.
    """
    months = latest_months(performance, "cur_actual_upb", "deferred", "modification")
    owed = F.when(F.col("deferred") > 0, F.col("deferred"))
    totals = months.groupBy("agency_id", *MONTH).agg(
        F.count("*").alias("loans"), F.count_if(trimmed_code_col("modification") == "Y").alias("modified_loans"),
        F.count(owed).alias("deferred_loans"), F.coalesce(total_value(exact_sum(owed)), F.lit(0.0)).alias("deferred_upb"),
        total_value(exact_sum("cur_actual_upb")).alias("_upb"))
    return totals.withColumn("deferred_share", F.when(F.col("_upb") != 0, F.try_divide("deferred_upb", "_upb"))).drop("_upb")
