"""Laws the jobs must keep on the shared test data."""

from __future__ import annotations

from collections import Counter

from compare import spark_rows

from loanlake.feeds import ALL_FEEDS
from loanlake.operators.layout import accepted_lines, rejected_lines
from loanlake.plans import audits, origination, performance
from loanlake.sources.lines import read_line_table


def test_accepted_plus_rejected_equals_all_lines(spark, sf_dir):
    for feed in ALL_FEEDS:
        lines = read_line_table(spark, sf_dir, feed)
        assert accepted_lines(lines, feed).count() + rejected_lines(lines, feed).count() == lines.count()
    for row in audits.bind_layout(spark, sf_dir).collect():
        assert row["lines"] == row["accepted"] + row["rejected"]


def test_results_do_not_depend_on_shuffle_width(spark, sf_dir):
    jobs = [origination.median_credit_score, origination.median_credit_score_by_year,
            origination.seller_share_by_year, performance.latest_loan_status,
            performance.delinquency_rate_by_month, audits.duplicate_month_audit]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for width in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results[width] = [Counter(spark_rows(job(spark, sf_dir))) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]


def test_union_counts_add_up(spark, sf_dir):
    total = origination.union_origination(spark, sf_dir).count()
    assert total == (origination.unify_freddie_origination(spark, sf_dir).count()
                     + origination.unify_fannie_origination(spark, sf_dir).count())


def test_summary_laws(spark, sf_dir):
    by_year = {r["originate_year"]: r["loan_count"] for r in origination.avg_rate_by_year(spark, sf_dir).collect()}
    per_agency = Counter()
    for r in origination.avg_rate_by_year_agency(spark, sf_dir).collect():
        per_agency[r["originate_year"]] += r["loan_count"]
    per_state = Counter()
    for r in origination.rate_by_state_year(spark, sf_dir).collect():
        per_state[r["originate_year"]] += r["loan_count"]
    assert dict(per_agency) == by_year == dict(per_state)
    shares = Counter()
    for r in origination.seller_share_by_year(spark, sf_dir).collect():
        shares[r["originate_year"]] += r["loan_share"]
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())


def test_imputation_keeps_known_scores(spark, sf_dir):
    for r in origination.impute_credit_score(spark, sf_dir).collect():
        if r["raw_score"] is not None:
            assert r["credit_score"] == r["raw_score"] and not r["imputed"]
        else:
            assert r["imputed"]
