"""Credit jobs on small landed tables whose results follow by hand. All loans and lines are made up for the tests."""

from __future__ import annotations

import math

import pytest
from fixtures import FREDDIE_ORIGINATION_LINES, golden_lines, write_tables

from loanlake.operators.delinquency_model import scored_loans
from loanlake.plans import audits, credit, origination, publish


def freddie_month(loan: str, month: str, upb: str = "", dq: str = "0", age: str = "", left: str = "", code: str = "", rate: str = "",
                  **fields: str) -> str:
    row = [""] * 26
    row[:11] = [loan, month, upb, dq, age, left, "", "", code, "", rate]
    for position, value in fields.items():
        row[int(position[1:])] = value
    return "|".join(row)


def fannie_month(loan: str, month: str, **fields: str) -> str:
    row = [""] * 31
    row[:2] = [loan, month]
    for position, value in fields.items():
        row[int(position[1:])] = value
    return "|".join(row)


def folder(tmp_path, name: str, **lines: list[str]) -> str:
    return write_tables(str(tmp_path / name), lines)


def rows(df) -> set[tuple]:
    return {tuple(row) for row in df.collect()}


def test_roll_rates_over_gaps_years_and_restatements(spark, tmp_path):
    data = folder(tmp_path, "rolls", freddie_perf_lines=[
        freddie_month("A", "200511", dq="00"), freddie_month("A", "200512", dq=" 1"), freddie_month("A", "200601", dq=""),
        freddie_month("A", "200603", dq="2"), freddie_month("A", "200604", dq="2", code="01"),
        freddie_month("B", "200511", dq="0"), freddie_month("B", "200512", dq="0"), freddie_month("B", "200512", dq="0", upb="5"),
        freddie_month("", "200511"), freddie_month("", "200512"), freddie_month("C", "200513")])
    assert rows(credit.delinquency_roll_rates(spark, data)) == {
        ("0", 2005, "0", "1", 1, 0.5), ("0", 2005, "0", "0", 1, 0.5), ("0", 2006, "1", None, 1, 1.0), ("0", 2006, "2", "ended", 1, 1.0)}


def test_prepayment_speed(spark, tmp_path):
    data = folder(tmp_path, "speed", freddie_orig_lines=[FREDDIE_ORIGINATION_LINES[0]], freddie_perf_lines=[
        freddie_month("F1", "200504", upb="1000", rate="0", left="10"), freddie_month("F1", "200505", upb="800", rate="12", left="9"),
        freddie_month("F1", "200506", upb="700", rate="12", left="8", code="03"),
        freddie_month("X", "200504", upb="1000", rate="0", left="2"), freddie_month("X", "200505", code="01"),
        freddie_month("Y", "200504", upb="1000", rate="0", left="1"), freddie_month("Y", "200505", upb="5")])
    got = {row[:4]: row[4:] for row in rows(credit.vintage_prepayment_speed(spark, data))}
    assert got[("0", 2005, 2005, 5)] == pytest.approx((1, 900.0, 100.0, 1 / 9))
    assert got[("0", None, 2005, 5)] == pytest.approx((1, 500.0, 500.0, 1.0))
    scheduled = 800 * 1.01 - 800 * 0.01 / (1 - 1.01 ** -9)
    assert got[("0", 2005, 2005, 6)] == pytest.approx((1, scheduled, 0.0, 0.0)) and len(got) == 3


def test_loss_severity(spark, tmp_path):
    data = folder(tmp_path, "loss", freddie_perf_lines=[
        freddie_month("A", "200501", upb="1000"), freddie_month("A", "200502", upb="900"), freddie_month("A", "200503", upb="0"),
        freddie_month("A", "200504", upb="0", code=" 03 ", f13="10", f14="500", f15="n/a", f16="60"), freddie_month("A", "200505", upb="77"),
        freddie_month("B", "200504", upb="5", code="09", f14="C"), freddie_month("C", "200504", upb="5", code="01", f14="5")],
        fannie_perf_lines=[fannie_month("N", "04/2006", f12="15", f17="1", f21="2", f22="3", f25="4")])
    assert rows(credit.loss_severity_by_year(spark, data)) == {
        ("0", 2005, 2, 1, 900.0, 60.0, 510.0, 0.5), ("1", 2006, 1, 0, None, None, None, None)}


def test_deferred_principal(spark, tmp_path):
    data = folder(tmp_path, "deferred", freddie_perf_lines=[
        freddie_month("A", "200501", upb="100", f7=" Y ", f11="50"), freddie_month("B", "200501", upb="100", f11="0"),
        freddie_month("A", "200502", f11="50")], fannie_perf_lines=[fannie_month("N", "01/2005", f4="10", f11="N", f26="5")])
    assert rows(credit.deferred_principal_by_month(spark, data)) == {
        ("0", 2005, 1, 2, 1, 1, 50.0, 0.25), ("0", 2005, 2, 1, 0, 1, 50.0, None), ("1", 2005, 1, 1, 0, 1, 5.0, 0.5)}


def test_delinquency_model_is_calibrated_and_better_than_the_share(spark, sf_dir):
    scored = credit.serious_delinquency_model(spark, sf_dir).collect()
    assert all(0 <= row.probability <= 1 for row in scored) and len({row[:2] for row in scored}) == len(scored)
    known = [row for row in scored if row.delinquent is not None]
    share = sum(row.delinquent for row in known) / len(known)
    loss = lambda of: -sum(math.log(of(row) if row.delinquent else 1 - of(row)) for row in known) / len(known)
    assert abs(sum(row.probability for row in known) / len(known) - share) < 0.01
    assert loss(lambda row: row.probability) < loss(lambda row: share)


@pytest.mark.parametrize("label, probability", [(None, 0.5), (False, 0.0), (True, 1.0)])
def test_delinquency_model_without_both_labels(spark, label, probability):
    loans = spark.createDataFrame([("0", "A", 1.0, label)], "agency_id string, loan_seq_no string, term double, delinquent boolean")
    assert rows(scored_loans(loans)) == {("0", "A", label, probability)}


def test_scorecard_reads_published_tables_only(spark, tmp_path):
    lines = golden_lines()
    lines["freddie_perf_lines"] += [freddie_month("F2", "200601", upb="150000", dq=" 3 "), freddie_month("F2", "200602", upb="n/a"),
                                    freddie_month("F4", "200601", code="  ")]
    data = write_tables(str(tmp_path / "landed"), lines)
    publish.full_refresh(spark, data, str(tmp_path / "out"))
    got = {row[:2]: row[2:] for row in rows(credit.vintage_scorecard(spark, str(tmp_path / "nothing-here"), str(tmp_path / "out")))}
    assert got[("0", 2005)] == (2, 1, 1, 400000.0, 150000.0, 0.375)
    assert got[("0", None)] == (1, 0, 0, 200000.0, None, None)


def test_unusable_values(spark, tmp_path):
    line = FREDDIE_ORIGINATION_LINES[0].split("|")
    line[0], line[1], line[12], line[21] = "﻿700", "200513", " 4.5 ", " "
    data = folder(tmp_path, "unusable", freddie_orig_lines=["|".join(line)] * 2, fannie_perf_lines=[fannie_month("N", "13/2005", f4="NaN")])
    assert rows(audits.unusable_value_audit(spark, data)) == {
        ("0", "credit_score", "﻿700", 2), ("0", "first_payment_date", "200513", 2), ("0", "original_loan_term", " ", 2),
        ("1", "report_period", "13/2005", 1), ("1", "cur_actual_upb", "NaN", 1)}


def test_seller_rules_of_the_caller(spark, tmp_path):
    names = ["Crédit  Foncier, S.A.", "CRÉDIT-FONCIER", "wells fargo", "O'Brien \\ Sons", "", "Other"]
    lines = []
    for name in names:
        line = FREDDIE_ORIGINATION_LINES[0].split("|")
        line[23] = name
        lines.append("|".join(line))
    data = folder(tmp_path, "sellers", freddie_orig_lines=lines)
    rules = (("credit foncier", "FONCIER"), ("O'BRIEN", "O'BRIEN \\ SONS"), ("WELLS", "never reached"))
    got = rows(origination.seller_rule_coverage(spark, data, rules, str(tmp_path / "out")))
    folded = ["FONCIER", "FONCIER", "WELLS FARGO", "O'BRIEN \\ SONS", None, "Other"]
    assert got == {("0", name or None, new, rule, 1) for name, new, rule in zip(names, folded, (1, 1, 0, 2, None, None))}
    published = spark.read.parquet(str(tmp_path / "out/loan_contract"))
    assert sorted(str(row.seller_name) for row in published.collect()) == sorted(map(str, folded))
    with pytest.raises(ValueError, match="every name"):
        origination.seller_rule_coverage(spark, data, ((" - ", "X"),))


def test_releases_outside_a_range_are_skipped_before_reading(spark, sf_dir):
    plan = audits.scan_quarter_range(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan and "StringStartsWith(file_name," in plan


def test_full_refresh_reads_every_line_table_once(spark, sf_dir, tmp_path, monkeypatch):
    read, opened = publish.read_line_table, []
    monkeypatch.setattr(publish, "read_line_table", lambda spark, folder, feed: opened.append(feed.table) or read(spark, folder, feed))
    staged, plans = publish.stage_lines, []

    def stage(parts, path):
        plans.extend(part._jdf.queryExecution().executedPlan().toString() for part in parts)
        return staged(parts, path)

    monkeypatch.setattr(publish, "stage_lines", stage)
    publish.full_refresh(spark, sf_dir, str(tmp_path / "out"))
    assert len(opened) == len(set(opened)) == 4 and len(plans) == 5 and all(plan.count("FileScan") == 1 for plan in plans)


def test_stored_types_are_read_back(spark, sf_dir, tmp_path):
    assert publish.read_warehouse_table(spark, sf_dir, str(tmp_path / "out")).schema == publish.LOAN_CONTRACT_SCHEMA
