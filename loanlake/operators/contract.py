"""Origination (loan contract) operators.

The pipeline per agency is: bind the layout, tag the agency, select the
shared columns, cast numbers, recode channels, derive the origination month,
fold seller names, then fill missing credit scores with the agency's lower
median. Imputation is kept separate (`impute_credit_score`) because medians
depend on every row of the agency; analytics that never look at scores use
`contract_base` and skip that extra pass entirely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import (
    AGENCY_IDS,
    CONTRACT_DOUBLE_COLUMNS,
    CONTRACT_TEXT_COLUMNS,
    LOAN_CONTRACT_SCHEMA,
    Feed,
)
from ..functions.names import folded_seller, recode_channel
from ..functions.values import (
    finite_double,
    integer_value,
    month_number,
    month_start_timestamp,
    month_year,
    quoted,
)
from .layout import bind_layout
from .quantiles import exact_lower_quantile
from .unions import checked_union

CONTRACT_COLUMNS = tuple(f.name for f in LOAN_CONTRACT_SCHEMA.fields)
_SHARED_FIELDS = tuple(c for c in CONTRACT_TEXT_COLUMNS if c != "agency_id")
# Ordered (beginning, name) rules by which a caller folds further lender names.
SellerRules = tuple[tuple[str, str], ...]


def agency_id_for(agency: str) -> str:
    """Published id of an agency; an unknown agency is an error, not a null."""
    try:
        return AGENCY_IDS[agency]
    except KeyError:
        raise ValueError(f"unknown agency {agency!r}; expected one of {sorted(AGENCY_IDS)}") from None


def tag_agency(df: DataFrame, agency: str) -> DataFrame:
    """Add agency_id as text: '0' for Freddie, '1' for Fannie."""
    return df.withColumn("agency_id", F.lit(agency_id_for(agency)))


def project_contract(lines: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 15 shared origination columns as text, in published order."""
    bound = bind_layout(lines, feed, fields=_SHARED_FIELDS, keep=keep)
    return tag_agency(bound, feed.agency).select(*keep, *CONTRACT_TEXT_COLUMNS)


def cast_contract(df: DataFrame) -> DataFrame:
    """Six numeric columns from text to finite doubles; unusable values become null."""
    return df.withColumns({c: F.expr(finite_double(quoted(c))) for c in CONTRACT_DOUBLE_COLUMNS})


def with_origination_month(df: DataFrame, feed: Feed) -> DataFrame:
    """originate_year / originate_month from the first payment month (not the origination date)."""
    x = quoted("first_payment_date")
    return df.withColumns({
        "originate_year": F.expr(month_year(x, feed.month_format)),
        "originate_month": F.expr(month_number(x, feed.month_format)),
    })


def with_first_payment_timestamp(df: DataFrame, feed: Feed) -> DataFrame:
    """first_payment_date_formatted: midnight UTC on the first day of the first payment month."""
    x = quoted("first_payment_date")
    return df.withColumn("first_payment_date_formatted", F.expr(month_start_timestamp(x, feed.month_format)))


def contract_expressions(feed: Feed, seller_rules: SellerRules = ()) -> dict[str, str]:
    """Published contract columns as SQL over the bound text fields of `feed`."""
    exprs = {c: quoted(c) for c in CONTRACT_TEXT_COLUMNS if c != "agency_id"}
    exprs.update({c: finite_double(quoted(c)) for c in CONTRACT_DOUBLE_COLUMNS})
    first_payment = quoted("first_payment_date")
    exprs.update({
        "agency_id": f"'{agency_id_for(feed.agency)}'",
        "credit_score": integer_value(quoted("credit_score")),
        "channel": recode_channel(quoted("channel"), feed.agency),
        "seller_name": folded_seller(quoted("seller_name"), seller_rules),
        "originate_year": month_year(first_payment, feed.month_format),
        "originate_month": month_number(first_payment, feed.month_format),
        "first_payment_date_formatted": month_start_timestamp(first_payment, feed.month_format),
    })
    return exprs


def contract_base(lines: DataFrame, feed: Feed, keep: tuple[str, ...] = (), seller_rules: SellerRules = ()) -> DataFrame:
    """Cleaned origination rows with every step but imputation.

    credit_score holds the raw score (its integer value or null), so the
    result has the 18 published columns and can feed medians and imputation.
    All cleaning happens in one projection over the bound fields.
    """
    bound = bind_layout(lines, feed, fields=_SHARED_FIELDS, keep=keep)
    exprs = contract_expressions(feed, seller_rules)
    return bound.selectExpr(*[quoted(c) for c in keep], *[f"{exprs[c]} AS {c}" for c in CONTRACT_COLUMNS])


def _every_agency(per_agency: DataFrame) -> DataFrame:
    """One row per known agency id, agencies without rows getting a null median and 0 scores."""
    agencies = per_agency.sparkSession.createDataFrame([(a,) for a in sorted(AGENCY_IDS.values())], "agency_id string")
    joined = agencies.join(per_agency, on="agency_id", how="left")
    return joined.select("agency_id", "median_score", F.coalesce("scored", F.lit(0)).cast("long").alias("scored"))


def median_credit_score(contracts: DataFrame) -> DataFrame:
    """Lower median of known scores per agency: (agency_id, median_score, scored)."""
    return _every_agency(exact_lower_quantile(contracts, ["agency_id"], "credit_score",
                                              include_empty_groups=False))


def score_histogram(contracts: DataFrame) -> DataFrame:
    """(agency_id, credit_score, n): how many rows carry each raw score, null scores included."""
    return contracts.groupBy("agency_id", "credit_score").agg(F.count(F.lit(1)).alias("n"))


def median_from_histograms(histograms: DataFrame) -> DataFrame:
    """The same medians as `median_credit_score`, from (agency_id, credit_score, n) histogram rows."""
    return _every_agency(exact_lower_quantile(histograms, ["agency_id"], "credit_score",
                                              include_empty_groups=False, weight="n"))


def median_credit_score_approx(contracts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """One-pass approximate median per agency (rank error at most n / accuracy) and exact n."""
    return _every_agency(contracts.groupBy("agency_id").agg(
        F.percentile_approx(F.col("credit_score").cast("int"), 0.5, accuracy).cast("int").alias("median_score"),
        F.count("credit_score").alias("scored"),
    ))


def impute_credit_score(contracts: DataFrame, medians: DataFrame | None = None,
                        flag: str | None = None, raw: str | None = None) -> DataFrame:
    """Fill null credit scores with the row's own agency median; known scores never change.

    The medians table has one row per agency id, a set of two known values,
    so broadcasting it is always safe.
    """
    if medians is None:
        medians = median_credit_score(contracts)
    m = F.broadcast(medians.select(F.col("agency_id").alias("_agency"), F.col("median_score").alias("_median")))
    joined = contracts.join(m, F.col("agency_id") == F.col("_agency"), "left")
    extra = {}
    if raw:
        extra[raw] = F.col("credit_score")
    if flag:
        extra[flag] = F.col("credit_score").isNull()
    filled = joined.withColumns(extra).withColumn("credit_score", F.coalesce("credit_score", "_median"))
    return filled.drop("_agency", "_median")


def unify_origination(lines: DataFrame, feed: Feed) -> DataFrame:
    """One agency's cleaned origination rows, scores filled with that agency's own median."""
    return impute_credit_score(contract_base(lines, feed))


def union_origination(freddie: DataFrame, fannie: DataFrame) -> DataFrame:
    """Both agencies' cleaned rows, duplicates kept, after a name and type check."""
    return checked_union(freddie, fannie)


def contract_rows(origination_lines: dict[Feed, DataFrame], keep: tuple[str, ...] = (),
                  seller_rules: SellerRules = ()) -> DataFrame:
    """Unified pre-imputation contract rows of every given origination feed."""
    parts = [contract_base(lines, feed, keep=keep, seller_rules=seller_rules) for feed, lines in origination_lines.items()]
    return reduce(checked_union, parts)


def build_loan_contract(origination_lines: dict[Feed, DataFrame], seller_rules: SellerRules = ()) -> DataFrame:
    """The 18-column loan contract table: parsed, typed, recoded, scores imputed."""
    return impute_credit_score(contract_rows(origination_lines, seller_rules=seller_rules)).select(*CONTRACT_COLUMNS)
