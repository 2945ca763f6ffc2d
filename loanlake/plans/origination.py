"""Jobs over the origination feeds. Each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the landed line tables (`freddie_orig_lines`,
`fannie_acq_lines`, ...) as Parquet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FANNIE_ORIGINATION, FREDDIE_ORIGINATION
from ..functions.names import canonical_seller as fold_seller
from ..functions.names import folded_seller, folding_rule
from ..functions.names import recode_channel as recode
from ..functions.values import quoted
from ..operators import analytics, contract
from ..operators.conform import conform_loan_contract as conform_contract_rows
from ..operators.layout import bind_layout
from ..operators.unions import checked_union
from ..session import job_folder, warehouse_dir
from ..sinks.tables import write_parquet_table
from ..sources.releases import in_quarter_range
from .inputs import contracts_before_imputation, loan_contract, msa_lookup, origination_lines

# Lender names to fold unless the caller brings rules of their own.
EXAMPLE_SELLER_RULES = (("CREDIT FONCIER", "CREDIT FONCIER"), ("CASCADE HOME", "CASCADE HOME LENDING"), ("OTHER", "OTHER SELLERS"))


def _per_feed(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    parts = [fn(feed, lines) for feed, lines in origination_lines(spark, data_dir).items()]
    return reduce(checked_union, parts)


def load_freddie_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freddie origination lines bound to the 26 named text fields (wrong widths set aside)."""
    lines = origination_lines(spark, data_dir)[FREDDIE_ORIGINATION]
    return bind_layout(lines, FREDDIE_ORIGINATION)


def load_fannie_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fannie acquisition lines bound to the 25 named text fields (wrong widths set aside)."""
    lines = origination_lines(spark, data_dir)[FANNIE_ORIGINATION]
    return bind_layout(lines, FANNIE_ORIGINATION)


def tag_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """loan_seq_no, file_name and agency_id ('0' Freddie, '1' Fannie) per accepted line."""
    def one(feed, lines):
        bound = bind_layout(lines, feed, fields=("loan_seq_no",), keep=("file_name",))
        return contract.tag_agency(bound, feed.agency).select("loan_seq_no", "file_name", "agency_id")
    return _per_feed(spark, data_dir, one)


def project_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 shared origination columns as text, both agencies."""
    return _per_feed(spark, data_dir, lambda feed, lines: contract.project_contract(lines, feed))


def cast_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared columns with the six numeric ones as finite doubles."""
    return contract.cast_contract(project_contract(spark, data_dir))


def recode_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and published channel per accepted line (Freddie T and 9 read N)."""
    def one(feed, lines):
        rows = contract.tag_agency(bind_layout(lines, feed, fields=("loan_seq_no", "channel"), keep=()), feed.agency)
        return rows.select("loan_seq_no", "agency_id", F.col("channel").alias("raw_channel"),
                           F.expr(recode(quoted("channel"), feed.agency)).alias("channel"))
    return _per_feed(spark, data_dir, one)


def origination_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origination year and month from the first payment month, per agency format."""
    def one(feed, lines):
        rows = contract.tag_agency(
            bind_layout(lines, feed, fields=("loan_seq_no", "first_payment_date"), keep=()), feed.agency)
        return contract.with_origination_month(rows, feed).select(
            "loan_seq_no", "agency_id", "first_payment_date", "originate_year", "originate_month")
    return _per_feed(spark, data_dir, one)


def first_payment_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midnight UTC on the first day of each loan's first payment month."""
    def one(feed, lines):
        rows = contract.tag_agency(
            bind_layout(lines, feed, fields=("loan_seq_no", "first_payment_date"), keep=()), feed.agency)
        return contract.with_first_payment_timestamp(rows, feed).select(
            "loan_seq_no", "agency_id", "first_payment_date", "first_payment_date_formatted")
    return _per_feed(spark, data_dir, one)


def canonical_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and folded seller name per accepted line."""
    def one(feed, lines):
        rows = contract.tag_agency(
            bind_layout(lines, feed, fields=("loan_seq_no", "seller_name"), keep=()), feed.agency)
        return rows.select("loan_seq_no", "agency_id", F.col("seller_name").alias("raw_seller"),
                           F.expr(fold_seller(quoted("seller_name"))).alias("seller_name"))
    return _per_feed(spark, data_dir, one)


def median_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of known credit scores per agency, and how many scores there are."""
    return contract.median_credit_score(contracts_before_imputation(spark, data_dir))


def median_credit_score_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate median credit score per agency, with the exact count."""
    return contract.median_credit_score_approx(contracts_before_imputation(spark, data_dir))


def impute_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw score, filled score and whether it was imputed, per accepted origination line."""
    rows = contracts_before_imputation(spark, data_dir).select("loan_seq_no", "agency_id", "credit_score")
    filled = contract.impute_credit_score(rows, flag="imputed", raw="raw_score")
    return filled.select("loan_seq_no", "agency_id", "raw_score", "credit_score", "imputed")


def unify_freddie_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freddie's cleaned 18-column contract rows, scores filled with Freddie's median."""
    return contract.unify_origination(origination_lines(spark, data_dir)[FREDDIE_ORIGINATION], FREDDIE_ORIGINATION)


def unify_fannie_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fannie's cleaned 18-column contract rows, scores filled with Fannie's median."""
    return contract.unify_origination(origination_lines(spark, data_dir)[FANNIE_ORIGINATION], FANNIE_ORIGINATION)


def union_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both agencies' cleaned rows appended by name after a schema check."""
    return contract.union_origination(unify_freddie_origination(spark, data_dir),
                                      unify_fannie_origination(spark, data_dir))


def build_loan_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified 18-column loan contract table."""
    return loan_contract(spark, data_dir)


def avg_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published yearly summary: unweighted mean rate and count of known rates per year."""
    return analytics.avg_rate_by_year(contracts_before_imputation(spark, data_dir))


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly summary as an ordered (year, rate) series, null year last."""
    return analytics.rate_series(avg_rate_by_year(spark, data_dir))


def avg_rate_by_year_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean original rate and count of known rates, split by agency, to compare the two agencies."""
    return analytics.avg_rate_by_year_agency(contracts_before_imputation(spark, data_dir))


def avg_rate_by_quarter_range(spark: SparkSession, data_dir: str, first: str = "2005Q1",
                              last: str = "2006Q4") -> DataFrame:
    """The yearly summary over the origination releases of an inclusive quarter range."""
    def one(feed, lines):
        return contract.contract_base(lines.filter(in_quarter_range(feed, first, last)), feed)
    rows = _per_feed(spark, data_dir, one)
    return analytics.avg_rate_by_year(rows)


def rate_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean original rate and count of known rates per property state and origination year."""
    return analytics.rate_by_state_year(contracts_before_imputation(spark, data_dir))


def seller_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and original balance per folded seller and year, with each seller's share of the year's loans."""
    return analytics.seller_share_by_year(contracts_before_imputation(spark, data_dir))


def channel_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Originations per agency, year and recoded channel, with the channel's share of the agency-year."""
    return analytics.channel_mix_by_year(contracts_before_imputation(spark, data_dir))


def original_upb_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, total and mean original balance per agency, property state and origination year."""
    return analytics.original_upb_by_state_year(contracts_before_imputation(spark, data_dir))


def median_credit_score_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median of known (not imputed) credit scores per agency and origination year."""
    return analytics.median_credit_score_by_year(contracts_before_imputation(spark, data_dir))


def approx_distinct_loans_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass sketch estimate of distinct loan ids per agency and origination year."""
    return analytics.approx_distinct_loans_by_year(contracts_before_imputation(spark, data_dir))


def rate_quantiles_by_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of known original rates per origination year, with the exact count."""
    return analytics.rate_quantiles_by_year_approx(contracts_before_imputation(spark, data_dir))


def conform_loan_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both agencies' origination rows as the 14 declared, typed warehouse columns."""
    return conform_contract_rows(origination_lines(spark, data_dir))


def msa_enriched_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freddie originations named with their metro area from the county lookup."""
    rows = bind_layout(origination_lines(spark, data_dir)[FREDDIE_ORIGINATION], FREDDIE_ORIGINATION,
                       fields=("loan_seq_no", "msa"), keep=())
    return analytics.msa_enriched_contracts(rows, msa_lookup(spark, data_dir))


def seller_rule_coverage(spark: SparkSession, data_dir: str, rules: contract.SellerRules = EXAMPLE_SELLER_RULES,
                         out_dir: str | None = None) -> DataFrame:
    """Fold lender names by the caller's rules, and show which spellings each rule caught.

    `rules` are ordered pairs of a beginning and a name (see `functions.names.folding_rule`). The loan
    contract table is built with the same rules and stored under the job's folder. Names are counted first,
    so each spelling is folded once.
    """
    lines = origination_lines(spark, data_dir)
    target = out_dir or job_folder(warehouse_dir(spark), "seller_rule_coverage", data_dir)
    write_parquet_table(contract.build_loan_contract(lines, seller_rules=rules), f"{target}/loan_contract")
    names = _per_feed(spark, data_dir, lambda feed, rows: contract.tag_agency(
        bind_layout(rows, feed, fields=("seller_name",), keep=()), feed.agency))
    spellings = names.groupBy("agency_id", F.col("seller_name").alias("raw_seller")).agg(F.count("*").alias("loans"))
    return spellings.select("agency_id", "raw_seller", F.expr(folded_seller("raw_seller", rules)).alias("seller_name"),
                            F.expr(folding_rule("raw_seller", rules)).alias("rule"), "loans")
