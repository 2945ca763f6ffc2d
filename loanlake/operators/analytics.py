"""Aggregate reports over the unified contract and performance tables.

Sums of money and rates run over decimals so that results do not depend on
partitioning or summation order; means are the exact decimal sum divided by
the count. Distinct counts are computed in two aggregation steps (first per
loan, then per group), which keeps partial aggregation on the map side and
avoids the row expansion of multi-distinct plans. Shares are joined against
per-group totals whose size is bounded by construction: years come from a
four-digit pattern, so there are at most 10,000 of them per agency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import AGENCY_IDS, FANNIE, FREDDIE, MM_SLASH_YYYY, YYYYMM
from ..functions.values import integer_value_col, is_delinquent_col, month_year, quoted, trimmed_code_col
from .joins import null_safe_join
from .quantiles import exact_lower_quantile

# Money and rates are summed with an exact decimal; what it cannot hold of a value is summed as a double.
EXACT_TYPE = "decimal(38,10)"
SUM_TYPE = f"struct<exact:{EXACT_TYPE},rest:double>"
# Larger values count as rest, so that the exact part has room for ten billion rows.
LARGEST_EXACT = 1e18


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column as a struct (exact, rest), both null when there are no non-null values.

    Ordinary values leave no rest, so their sum does not depend on the order. Huge values, and digits
    after the tenth decimal place, go to the rest instead of failing the job or getting lost.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = F.when(F.abs(c) < LARGEST_EXACT, c.cast(EXACT_TYPE)).when(c.isNotNull(), F.lit(0).cast(EXACT_TYPE))
    return F.struct(F.sum(exact).alias("exact"), F.sum(c - exact.cast("double")).alias("rest"))


def sum_of_sums(name: str) -> Column:
    """Sum of a column that holds results of `exact_sum`."""
    return F.struct(F.sum(f"{name}.exact").alias("exact"), F.sum(f"{name}.rest").alias("rest"))


def total_value(total: Column | str) -> Column:
    """An `exact_sum` as a double."""
    total = F.col(total) if isinstance(total, str) else total
    return total["exact"].cast("double") + total["rest"]


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """An `exact_sum` / count as a double, null when the count is zero."""
    count = F.col(count) if isinstance(count, str) else count
    return F.when(count > F.lit(0), total_value(total) / count)


def rate_summary(contracts: DataFrame, keys: list[str]) -> DataFrame:
    """Unweighted mean original rate and count of known rates per group (null groups kept)."""
    agg = contracts.groupBy(*keys).agg(
        exact_sum("original_interest_rate").alias("_total"),
        F.count("original_interest_rate").alias("loan_count"),
    )
    return agg.select(*keys, exact_mean("_total", "loan_count").alias("avg_interest_rate"), "loan_count")


def rate_partials(contracts: DataFrame, keys: list[str]) -> DataFrame:
    """Exact partial sums behind a rate summary: (keys, rate_total, rate_count); they add up across batches."""
    return contracts.groupBy(*keys).agg(
        exact_sum("original_interest_rate").alias("rate_total"),
        F.count("original_interest_rate").alias("rate_count"),
    )


def rate_summary_from_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """The rate summary from partial sums of any number of batches."""
    agg = partials.groupBy(*keys).agg(sum_of_sums("rate_total").alias("_total"), F.sum("rate_count").alias("loan_count"))
    return agg.select(*keys, exact_mean("_total", "loan_count").alias("avg_interest_rate"), "loan_count")


def avg_rate_by_year(contracts: DataFrame) -> DataFrame:
    """The published yearly summary: originate_year, avg_interest_rate, loan_count."""
    return rate_summary(contracts, ["originate_year"])


def rate_series(summary: DataFrame) -> DataFrame:
    """The dashboard series: (year, rate) in ascending year order, the null year last."""
    return summary.select("originate_year", "avg_interest_rate").orderBy(F.asc_nulls_last("originate_year"))


def avg_rate_by_year_agency(contracts: DataFrame) -> DataFrame:
    return rate_summary(contracts, ["agency_id", "originate_year"])


def rate_by_state_year(contracts: DataFrame) -> DataFrame:
    return rate_summary(contracts, ["property_state", "originate_year"])


def _with_share(counts: DataFrame, keys: list[str], total_keys: list[str], count_col: str,
                share_col: str) -> DataFrame:
    """Divide each group's count by the total of its enclosing group (joined, bounded size)."""
    totals = counts.groupBy(*total_keys).agg(F.sum(count_col).alias("_total"))
    totals = F.broadcast(totals)  # one row per year (and agency): at most 2 x 10,001 rows
    joined = null_safe_join(counts, totals, total_keys)
    return joined.select(
        *keys,
        *[c for c in counts.columns if c not in keys],
        (F.col(count_col) / F.col("_total")).alias(share_col),
    )


def seller_share_by_year(contracts: DataFrame) -> DataFrame:
    """Loans and original balance per (year, folded seller) with the seller's share of the year."""
    counts = contracts.groupBy("originate_year", "seller_name").agg(
        F.count(F.lit(1)).alias("loans"),
        total_value(exact_sum("original_upb")).alias("upb"),
    )
    return _with_share(counts, ["originate_year", "seller_name"], ["originate_year"], "loans", "loan_share")


def channel_mix_by_year(contracts: DataFrame) -> DataFrame:
    """Originations per (agency, year, recoded channel) and their share of the agency-year."""
    counts = contracts.groupBy("agency_id", "originate_year", "channel").agg(F.count(F.lit(1)).alias("loans"))
    return _with_share(counts, ["agency_id", "originate_year", "channel"], ["agency_id", "originate_year"],
                       "loans", "share")


def original_upb_by_state_year(contracts: DataFrame) -> DataFrame:
    """Loans, total and mean original balance per (agency, state, year)."""
    agg = contracts.groupBy("agency_id", "property_state", "originate_year").agg(
        F.count(F.lit(1)).alias("loans"),
        exact_sum("original_upb").alias("_total"),
        F.count("original_upb").alias("_known"),
    )
    return agg.select(
        "agency_id", "property_state", "originate_year", "loans",
        total_value("_total").alias("total_upb"),
        exact_mean("_total", "_known").alias("avg_upb"),
    )


def median_credit_score_by_year(contracts: DataFrame) -> DataFrame:
    """Lower median of known (pre-imputation) scores per (agency, year) and how many there are."""
    return exact_lower_quantile(contracts, ["agency_id", "originate_year"], "credit_score")


def approx_distinct_loans_by_year(contracts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One-pass estimate of distinct loan ids per (agency, year).

    An HLL sketch with 2^14 buckets: relative error about 0.8%, and exact
    counts while a group is small (the sketch keeps coupons, not registers).
    """
    return contracts.groupBy("agency_id", "originate_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("loan_seq_no", lg_config_k)).alias("loans_estimate")
    )


def rate_quantiles_by_year_approx(contracts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of known rates per year (rank error at most n / accuracy)."""
    known = contracts.filter(F.col("original_interest_rate").isNotNull())
    agg = known.groupBy("originate_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("original_interest_rate", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "originate_year", "n",
        F.get("_q", 0).alias("p25"), F.get("_q", 1).alias("p50"), F.get("_q", 2).alias("p75"),
    )


def _month_keys() -> list[str]:
    return ["agency_id", "report_period_year", "report_period_month"]


def outstanding_balance_by_month(performance: DataFrame) -> DataFrame:
    """Distinct reporting loans, rows and total current balance per (agency, report month)."""
    keys = _month_keys()
    per_loan = performance.groupBy(*keys, "loan_seq_no").agg(
        F.count(F.lit(1)).alias("_rows"),
        exact_sum("cur_actual_upb").alias("_upb"),
    )
    agg = per_loan.groupBy(*keys).agg(
        F.count("loan_seq_no").alias("loans"),
        F.sum("_rows").alias("rows"),
        sum_of_sums("_upb").alias("_total"),
    )
    return agg.select(*keys, "loans", "rows", total_value("_total").alias("total_upb"))


def delinquency_rate_by_month(performance: DataFrame) -> DataFrame:
    """Share of reporting loans with a delinquent row, per (agency, report month)."""
    keys = _month_keys()
    per_loan = performance.groupBy(*keys, "loan_seq_no").agg(
        F.max(is_delinquent_col("cur_delinquency").cast("int")).alias("_late")
    )
    agg = per_loan.groupBy(*keys).agg(
        F.count("loan_seq_no").alias("loans"),
        F.sum(F.when(F.col("loan_seq_no").isNotNull(), F.col("_late")).otherwise(F.lit(0))).cast("long")
        .alias("delinquent_loans"),
    )
    return agg.select(*keys, "loans", "delinquent_loans",
                      F.when(F.col("loans") > 0, F.col("delinquent_loans") / F.col("loans")).alias("rate"))


def servicer_balance_by_month(fannie_performance: DataFrame) -> DataFrame:
    """Distinct loans and total balance per (servicer, report month).

    One servicer may hold a large share of all rows; both aggregation steps
    combine on the map side, and the first one is keyed by loan, so no task
    receives that servicer's raw rows.
    """
    keys = ["servicer_name", "report_period_year", "report_period_month"]
    per_loan = fannie_performance.groupBy(*keys, "loan_seq_no").agg(exact_sum("cur_actual_upb").alias("_upb"))
    agg = per_loan.groupBy(*keys).agg(F.count("loan_seq_no").alias("loans"), sum_of_sums("_upb").alias("_total"))
    return agg.select(*keys, "loans", total_value("_total").alias("total_upb"))


def agency_month_year(name: str) -> Column:
    """Year of a month text read in the row's agency format (Freddie yyyyMM, Fannie MM/yyyy)."""
    x = quoted(name)
    return F.expr(
        f"CASE agency_id WHEN '{AGENCY_IDS[FREDDIE]}' THEN {month_year(x, YYYYMM)} "
        f"WHEN '{AGENCY_IDS[FANNIE]}' THEN {month_year(x, MM_SLASH_YYYY)} END"
    )


def terminated_loans_by_year(performance: DataFrame) -> DataFrame:
    """Distinct loans reaching zero balance per (agency, trimmed reason code, termination year)."""
    ended = performance.select(
        "agency_id", "loan_seq_no",
        trimmed_code_col("zero_balance_code").alias("zero_balance_code"),
        agency_month_year("zero_balance_date").alias("zero_year"),
    ).filter(F.col("zero_balance_code").isNotNull())
    return ended.groupBy("agency_id", "zero_balance_code", "zero_year").agg(
        F.count_distinct("loan_seq_no").alias("loans")
    )


def metro_names(msa_lookup: DataFrame) -> DataFrame:
    """One row per integer metro code: smallest name and smallest area type among its counties."""
    return msa_lookup.groupBy(integer_value_col("cbsa_code").alias("cbsa_code")).agg(
        F.min("cbsa_name").alias("cbsa_name"),
        F.min("msa_type").alias("msa_type"),
    ).filter(F.col("cbsa_code").isNotNull())


def delinquency_by_metro(fannie_performance: DataFrame, msa_lookup: DataFrame) -> DataFrame:
    """Rows and delinquent rows per (metro code, report year), named from the county lookup."""
    rows = fannie_performance.select(
        integer_value_col("msa").alias("cbsa_code"),
        "report_period_year",
        is_delinquent_col("cur_delinquency").cast("long").alias("_late"),
    )
    agg = rows.groupBy("cbsa_code", "report_period_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_late").alias("delinquent_rows")
    )
    names = metro_names(msa_lookup).select("cbsa_code", "cbsa_name")
    joined = agg.join(names, on="cbsa_code", how="left")
    return joined.select("cbsa_code", "report_period_year", "cbsa_name", "rows", "delinquent_rows")


def msa_enriched_contracts(freddie_origination: DataFrame, msa_lookup: DataFrame) -> DataFrame:
    """Freddie originations with the metro name and type of their MSA code."""
    names = metro_names(msa_lookup).withColumnRenamed("cbsa_code", "_code")
    rows = freddie_origination.select("loan_seq_no", "msa", integer_value_col("msa").alias("_code"))
    joined = rows.join(names, on="_code", how="left")
    return joined.select("loan_seq_no", "msa", "cbsa_name", "msa_type")
