"""Likelihood that a loan falls three months behind, from its terms at origination.

A logistic regression without penalty over every labelled loan. Such a fit meets the labels' overall share
by construction, so its probabilities can be added up. Each term enters centred within plausible bounds; a
missing or implausible one enters as its own 0/1 feature, so loans that lack terms are scored as well.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import delinquency_level_col
from .loans import LOAN_KEY

SERIOUS_MONTHS = 3
#: Lowest and highest plausible value of each numeric term; the middle stands in for others.
TERM_BOUNDS = {
    "credit_score": (300, 850), "original_loan_term": (60, 480), "original_cltv": (1, 200), "original_dti": (1, 65),
    "original_upb": (1_000, 5_000_000), "original_ltv": (1, 200), "original_interest_rate": (0.1, 20), "originate_year": (1950, 2100),
}
#: Codes that become 0/1 features.
TERM_CODES = {"channel": ("R", "B", "C", "N"), "loan_purpose": ("P", "C", "N", "R"), "first_time_homebuyer_flag": ("Y", "N")}
MAX_ITERATIONS = 100


def serious_delinquency(performance: DataFrame) -> DataFrame:
    """Per loan with monthly rows: whether any row is three or more months behind."""
    late = F.coalesce(delinquency_level_col("cur_delinquency") >= SERIOUS_MONTHS, F.lit(False))
    return performance.where(F.col("loan_seq_no").isNotNull()).groupBy(*LOAN_KEY).agg(F.max(late).alias("delinquent"))


def loan_terms(contracts: DataFrame) -> DataFrame:
    """One row per loan with its features as doubles.

    Of a loan's repeated rows the largest plausible value of each term counts.
    """
    aggregates = []
    for term, (low, high) in TERM_BOUNDS.items():
        value = F.col(term).cast("double")
        aggregates.append(F.max(F.when(value.between(low, high), (value - (low + high) / 2) / (high - low))).alias(term))
    for term, codes in TERM_CODES.items():
        aggregates += [F.max(F.coalesce(F.col(term) == code, F.lit(False)).cast("double")).alias(f"{term}_{code}") for code in codes]
    terms = contracts.where(F.col("loan_seq_no").isNotNull()).groupBy(*LOAN_KEY).agg(*aggregates)
    missing = {f"no_{term}": F.col(term).isNull().cast("double") for term in TERM_BOUNDS}
    squares = {f"{term}_squared": F.coalesce(F.col(term) * F.col(term), F.lit(0.0)) for term in TERM_BOUNDS}
    agency = (F.col("agency_id") == "0").cast("double")
    return terms.withColumns({**missing, **squares, "agency": agency}).na.fill(0.0, list(TERM_BOUNDS))


def scored_loans(loans: DataFrame) -> DataFrame:
    """Loans (features of `loan_terms` and a nullable boolean `delinquent`) with the learned probability.

    If only one label occurs, every loan gets its share (0 or 1); without any label, one half.
    """
    features = [c for c in loans.columns if c not in (*LOAN_KEY, "delinquent")]
    shares = loans.agg(F.avg(F.col("delinquent").cast("double"))).first()[0]
    if shares in (None, 0.0, 1.0):
        return loans.select(*LOAN_KEY, "delinquent", F.lit(0.5 if shares is None else shares).alias("probability"))
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(
        loans.withColumn("label", F.col("delinquent").cast("double")))
    model = LogisticRegression(regParam=0.0, maxIter=MAX_ITERATIONS, tol=1e-8).fit(rows.where(F.col("label").isNotNull()))
    return model.transform(rows).select(*LOAN_KEY, "delinquent", vector_to_array("probability")[1].alias("probability"))
