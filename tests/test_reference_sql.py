"""Every job with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest
from compare import duck_rows, duckdb_over, multiset_difference, spark_rows, type_mismatches
from conftest import ALL_TABLES

from loanlake.plans import audits, credit, origination, performance, publish
from loanlake.plans.reference_sql import oracle_queries

JOBS = {
    "avg_rate_by_year": origination.avg_rate_by_year,
    "avg_rate_by_year_agency": origination.avg_rate_by_year_agency,
    "rate_by_state_year": origination.rate_by_state_year,
    "avg_rate_by_quarter_range": origination.avg_rate_by_quarter_range,
    "rate_series": origination.rate_series,
    "seller_share_by_year": origination.seller_share_by_year,
    "channel_mix_by_year": origination.channel_mix_by_year,
    "original_upb_by_state_year": origination.original_upb_by_state_year,
    "median_credit_score_by_year": origination.median_credit_score_by_year,
    "median_credit_score": origination.median_credit_score,
    "impute_credit_score": origination.impute_credit_score,
    "build_loan_contract": origination.build_loan_contract,
    "union_origination": origination.union_origination,
    "read_warehouse_table": publish.read_warehouse_table,
    "unify_freddie_origination": origination.unify_freddie_origination,
    "unify_fannie_origination": origination.unify_fannie_origination,
    "project_contract": origination.project_contract,
    "cast_contract": origination.cast_contract,
    "tag_agency": origination.tag_agency,
    "recode_channel": origination.recode_channel,
    "canonical_seller": origination.canonical_seller,
    "origination_year_month": origination.origination_year_month,
    "first_payment_timestamp": origination.first_payment_timestamp,
    "load_freddie_origination": origination.load_freddie_origination,
    "load_fannie_origination": origination.load_fannie_origination,
    "load_freddie_performance": performance.load_freddie_performance,
    "load_fannie_performance": performance.load_fannie_performance,
    "scan_delimited": audits.scan_delimited,
    "conform_loan_contract": origination.conform_loan_contract,
    "conform_monthly_performance": performance.conform_monthly_performance,
    "conform_msa_mapping": performance.conform_msa_mapping,
    "build_loan_performance": performance.build_loan_performance,
    "union_performance": performance.union_performance,
    "write_jdbc_overwrite": publish.write_catalog_overwrite,
    "write_partitioned_performance": publish.write_partitioned_performance,
    "project_performance": performance.project_performance,
    "cast_performance": performance.cast_performance,
    "freddie_report_period": performance.freddie_report_period,
    "fannie_report_period": performance.fannie_report_period,
    "outstanding_balance_by_month": performance.outstanding_balance_by_month,
    "delinquency_rate_by_month": performance.delinquency_rate_by_month,
    "servicer_balance_by_month": performance.servicer_balance_by_month,
    "terminated_loans_by_year": performance.terminated_loans_by_year,
    "latest_loan_status": performance.latest_loan_status,
    "loan_history_summary": performance.loan_history_summary,
    "loan_maturity": performance.loan_maturity,
    "loan_month_enriched": performance.loan_month_enriched,
    "vintage_termination_rates": performance.vintage_termination_rates,
    "delinquency_by_metro": performance.delinquency_by_metro,
    "msa_enriched_contracts": origination.msa_enriched_contracts,
    "bind_layout": audits.bind_layout,
    "quarantine_malformed_lines": audits.quarantine_malformed_lines,
    "release_inventory": audits.release_inventory,
    "scan_quarter_range": audits.scan_quarter_range,
    "duplicate_key_audit": audits.duplicate_key_audit,
    "duplicate_month_audit": audits.duplicate_month_audit,
    "orphan_loan_audit": audits.orphan_loan_audit,
    "write_declared_table": publish.write_declared_table,
    "publish_declared_tables": publish.publish_declared_tables,
    "loan_age_delinquency_curve": performance.loan_age_delinquency_curve,
    "servicer_transfer_audit": performance.servicer_transfer_audit,
    "delinquency_roll_rates": credit.delinquency_roll_rates,
    "vintage_prepayment_speed": credit.vintage_prepayment_speed,
    "loss_severity_by_year": credit.loss_severity_by_year,
    "deferred_principal_by_month": credit.deferred_principal_by_month,
    "unusable_value_audit": audits.unusable_value_audit,
    "seller_rule_coverage": origination.seller_rule_coverage,
}
STREAMED = {"stream_latest_loan_status", "stream_quarantine_lines"}
NAMES = sorted(n for n in oracle_queries() if n not in STREAMED)


def test_every_statement_has_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} data")
    con = duckdb_over(data_dir, ALL_TABLES)
    df = JOBS[name](spark, data_dir)
    got = spark_rows(df)
    cols, want = duck_rows(con, oracle_queries()[name])
    assert list(df.columns) == cols
    assert type_mismatches(df.schema, con.sql(oracle_queries()[name]).types) == []
    assert multiset_difference(got, want) == []
