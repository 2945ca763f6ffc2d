"""Hand-checked rows: contracts, the yearly summary, performance and maturity."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import FANNIE_ORIGINATION_LINES, golden_lines, write_tables

from loanlake.plans import origination, performance


@pytest.fixture(scope="module")
def golden_dir(scratch):
    return write_tables(f"{scratch}/golden", golden_lines())


def by_loan(df, *cols):
    return {r["loan_seq_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_contract_rows(spark, golden_dir):
    rows = by_loan(origination.build_loan_contract(spark, golden_dir),
                   "agency_id", "credit_score", "channel", "originate_year", "originate_month",
                   "original_interest_rate", "seller_name")
    assert rows == {
        "F1": ("0", 700, "R", 2005, 3, 5.5, "WELLS FARGO"),
        "F2": ("0", 700, "N", 2005, 12, 6.0, "FLOWERGALLERY LLC"),
        "F3": ("0", 640, "N", 2006, 1, None, "OTHER"),
        "F4": ("0", 780, "X", None, None, 7.0, "FARGO STATE BANK"),
        "N1": ("1", 720, "B", 2005, 3, 5.0, "WELLS FARGO"),
        "N2": ("1", 760, "C", 2006, 1, 6.25, "OTHER"),
        "N3": ("1", 720, "T", 2007, 2, None, '"ACME'),
    }


def test_first_payment_timestamp_is_utc_midnight(spark, golden_dir):
    rows = by_loan(origination.build_loan_contract(spark, golden_dir), "first_payment_date",
                   "first_payment_date_formatted")
    assert rows["F1"] == ("200503", dt.datetime(2005, 3, 1))
    assert rows["N3"] == ("02/2007", dt.datetime(2007, 2, 1))
    assert rows["F4"] == ("200513", None)


def test_yearly_summary(spark, golden_dir):
    got = {r["originate_year"]: (r["avg_interest_rate"], r["loan_count"])
           for r in origination.avg_rate_by_year(spark, golden_dir).collect()}
    assert got == {2005: (5.5, 3), 2006: (6.25, 1), 2007: (None, 0), None: (7.0, 1)}


def test_rate_series_orders_null_year_last(spark, golden_dir):
    years = [r["originate_year"] for r in origination.rate_series(spark, golden_dir).collect()]
    assert years == [2005, 2006, 2007, None]


def test_medians_are_lower_medians_per_agency(spark, golden_dir):
    got = {r["agency_id"]: (r["median_score"], r["scored"])
           for r in origination.median_credit_score(spark, golden_dir).collect()}
    assert got == {"0": (700, 3), "1": (720, 2)}


def test_performance_rows(spark, golden_dir):
    rows = {(r["loan_seq_no"], r["report_period_year"], r["report_period_month"]):
            (r["agency_id"], r["cur_actual_upb"], r["cur_deferred_upb"], r["net_sale_proceeds"],
             r["zero_balance_code"])
            for r in performance.build_loan_performance(spark, golden_dir).collect()}
    assert rows == {
        ("F1", 2005, 12): ("0", 198000.5, 0.0, None, None),
        ("F1", 2006, 1): ("0", 0.0, 0.0, None, "01"),
        ("N1", 2005, 12): ("1", 197500.25, None, None, None),
        ("N1", 2006, 1): ("1", None, None, 150000.0, "09"),
    }


def test_maturity_compares_months_as_dates(spark, golden_dir):
    rows = by_loan(performance.loan_maturity(spark, golden_dir), "maturity_date")
    assert rows["N1"] == (dt.date(2040, 2, 1),)
    assert rows["F1"] == (dt.date(2035, 2, 1),)
    assert rows["N2"] == (None,) and rows["N3"] == (None,) and rows["F4"] == (None,)


def test_wrong_widths_are_set_aside(spark, scratch):
    lines = golden_lines()
    lines["fannie_acq_lines"] += ["N9|B|SHORT", FANNIE_ORIGINATION_LINES[0] + "|extra", ""]
    folder = write_tables(f"{scratch}/widths", lines)
    assert origination.load_fannie_origination(spark, folder).count() == 3
    from loanlake.plans import audits

    bad = audits.malformed_lines(spark, folder).filter("feed = 'fannie_acq_lines'").collect()
    assert sorted(r["width"] for r in bad) == [1, 3, 26]
    counts = audits.bind_layout(spark, folder).filter("feed = 'fannie_acq_lines'").collect()[0]
    assert (counts["lines"], counts["accepted"], counts["rejected"]) == (6, 3, 3)


def test_repeated_lines_survive_and_nan_rates_do_not_count(spark, scratch):
    lines = golden_lines()
    lines["fannie_acq_lines"].append(FANNIE_ORIGINATION_LINES[1])
    lines["fannie_acq_lines"].append(FANNIE_ORIGINATION_LINES[1].replace("|6.25|", "|NaN|").replace("N2|", "N4|"))
    folder = write_tables(f"{scratch}/repeats", lines)
    assert origination.union_origination(spark, folder).count() == 9
    got = {r["originate_year"]: r["loan_count"] for r in origination.avg_rate_by_year(spark, folder).collect()}
    assert got[2006] == 2


def test_blank_scores_of_one_agency_stay_null(spark, scratch):
    lines = golden_lines()
    lines["fannie_acq_lines"] = [
        "|".join(f if i != 12 else "" for i, f in enumerate(line.split("|"))) for line in FANNIE_ORIGINATION_LINES
    ]
    folder = write_tables(f"{scratch}/blank_scores", lines)
    scores = {r["loan_seq_no"]: r["credit_score"] for r in origination.build_loan_contract(spark, folder).collect()}
    assert scores["N1"] is None and scores["N2"] is None
    assert scores["F2"] == 700


def test_agency_without_lines_still_has_a_median_row(spark, scratch):
    lines = golden_lines()
    lines["fannie_acq_lines"] = []
    folder = write_tables(f"{scratch}/no_fannie", lines)
    got = {r["agency_id"]: (r["median_score"], r["scored"])
           for r in origination.median_credit_score(spark, folder).collect()}
    assert got == {"0": (700, 3), "1": (None, 0)}
