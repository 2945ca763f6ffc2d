"""Archives, quarter ranges, publishing and the incremental jobs, on rows the tests build."""

from __future__ import annotations

import os
import zipfile
from collections import Counter
from pathlib import Path

import pytest
from compare import multiset_difference, spark_rows
from fixtures import (
    FREDDIE_ORIGINATION_LINES,
    FREDDIE_PERFORMANCE_LINES,
    golden_lines,
    write_tables,
    zip_bytes,
)

from loanlake.plans import audits, origination, performance, publish
from loanlake.sources.releases import check_range
from loanlake.streaming import refresh, status

FREDDIE_ZIP = zip_bytes({
    "historical_data1_Q12005.txt": FREDDIE_ORIGINATION_LINES,
    "historical_data1_time_Q12005.txt": FREDDIE_PERFORMANCE_LINES + [""],
})


@pytest.fixture(scope="module")
def zipped_dir(scratch):
    lines = golden_lines()
    lines["freddie_orig_lines"] = []
    lines["freddie_perf_lines"] = []
    manifest = ("landing/freddie/delivery_000/MANIFEST.txt", b"release manifest\n")
    archive = ("landing/freddie/delivery_000/historical_data1_Q12005.zip", FREDDIE_ZIP)
    return write_tables(f"{scratch}/zipped", lines, archives=[archive, manifest])


def test_full_refresh_reads_archives_like_plain_files(spark, scratch, zipped_dir):
    plain = write_tables(f"{scratch}/plain", golden_lines())
    zipped_summary = spark_rows(publish.full_refresh(spark, zipped_dir, f"{scratch}/out_zipped"))
    plain_summary = spark_rows(publish.full_refresh(spark, plain, f"{scratch}/out_plain"))
    assert multiset_difference(zipped_summary, plain_summary) == []
    a = spark.read.parquet(f"{scratch}/out_zipped/loan_contract")
    b = spark.read.parquet(f"{scratch}/out_plain/loan_contract")
    assert multiset_difference(spark_rows(a), spark_rows(b)) == []
    again = spark_rows(publish.full_refresh(spark, zipped_dir, f"{scratch}/out_zipped"))
    assert multiset_difference(again, zipped_summary) == []
    assert spark.read.parquet(f"{scratch}/out_zipped/loan_contract").count() == 7


def test_quarter_ranges(spark, scratch):
    folder = write_tables(f"{scratch}/quarters", golden_lines())
    assert audits.scan_quarter_range(spark, folder, "2005Q1", "2005Q1").count() == 11
    assert audits.scan_quarter_range(spark, folder, "2005Q2", "2006Q1").count() == 0
    with pytest.raises(ValueError):
        check_range("2006Q1", "2005Q1")
    with pytest.raises(ValueError):
        audits.scan_quarter_range(spark, folder, "2006Q1", "2005Q1")


def test_partitioned_performance_reads_back_and_prunes(spark, scratch):
    folder = write_tables(f"{scratch}/partitioned", golden_lines())
    back = publish.write_partitioned_performance(spark, folder, f"{scratch}/part_out")
    assert multiset_difference(spark_rows(back), spark_rows(performance.build_loan_performance(spark, folder))) == []
    only = back.filter("agency_id = '1' AND report_period_year = 2006")
    assert [r["loan_seq_no"] for r in only.collect()] == ["N1"]
    assert os.path.isdir(f"{scratch}/part_out/loan_performance/agency_id=1/report_period_year=2006")


def test_declared_summary_types(spark, scratch):
    folder = write_tables(f"{scratch}/declared", golden_lines())
    back = publish.write_declared_table(spark, folder, f"{scratch}/declared_out")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "decimal(18,6)", "decimal(18,6)"]


def _land(folder: Path, name: str, lines: list[str], when: int) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_text("".join(line + "\n" for line in lines))
    os.utime(path, (when, when))


def test_incremental_refresh_reimputes_and_is_idempotent(spark, scratch):
    root = Path(scratch) / "incremental"
    landing, out, ckpt = root / "landing", str(root / "out"), str(root / "ckpt")
    for table, lines in golden_lines().items():
        from fixtures import FILES

        _land(landing / table, FILES[table], lines, 1_140_000_000)
    summary = spark_rows(refresh.incremental_refresh(spark, str(landing), None, out, ckpt))
    scores = {r["loan_seq_no"]: r["credit_score"] for r in spark.read.parquet(f"{out}/loan_contract").collect()}
    assert scores["F2"] == 700
    again = spark_rows(refresh.incremental_refresh(spark, str(landing), None, out, ckpt))
    assert multiset_difference(summary, again) == []
    # A later Freddie release with two scores of 800 moves Freddie's median to 780.
    extra = [line.replace("|F1|", f"|F{i}|").replace("700|", "800|", 1) for i, line in ((8, FREDDIE_ORIGINATION_LINES[0]),
                                                                                      (9, FREDDIE_ORIGINATION_LINES[0]))]
    _land(landing / "freddie_orig_lines", "historical_data1_Q22005.txt", extra, 1_150_000_000)
    refresh.incremental_refresh(spark, str(landing), None, out, ckpt)
    scores = {r["loan_seq_no"]: r["credit_score"] for r in spark.read.parquet(f"{out}/loan_contract").collect()}
    assert scores["F2"] == 780
    assert spark.read.parquet(f"{out}/loan_contract").count() == 9
    assert refresh.read_published_performance(spark, out).count() == 4


def test_latest_status_absorbs_late_restatements(spark, scratch):
    root = Path(scratch) / "status"
    landing, out, ckpt = root / "landing", str(root / "out"), str(root / "ckpt")
    _land(landing / "perf", "historical_data1_time_Q12005.txt", FREDDIE_PERFORMANCE_LINES, 1_140_000_000)
    first = {r["loan_seq_no"]: r["cur_actual_upb"] for r in status.maintain_latest_status(
        spark, str(landing), out, ckpt).collect()}
    assert first == {"F1": 0.0}
    restated = FREDDIE_PERFORMANCE_LINES[1].replace("|0|X|", "|5.25|X|")
    _land(landing / "perf", "historical_data1_time_Q12005_r2.txt", [restated], 1_170_000_000)
    latest = status.maintain_latest_status(spark, str(landing), out, ckpt).collect()
    assert [(r["loan_seq_no"], r["cur_actual_upb"]) for r in latest] == [("F1", 5.25)]
    again = status.maintain_latest_status(spark, str(landing), out, ckpt).collect()
    assert [(r["loan_seq_no"], r["cur_actual_upb"]) for r in again] == [("F1", 5.25)]


def test_streamed_archive_landing_lands_each_archive_once(spark, scratch):
    root = Path(scratch) / "archive_stream"
    arrive = root / "arrive" / "freddie" / "delivery_000"
    arrive.mkdir(parents=True)
    (arrive / "historical_data1_Q12005_000.zip").write_bytes(FREDDIE_ZIP)
    (arrive / "MANIFEST.txt").write_text("release manifest\n")
    args = (str(root / "arrive"), str(root / "landed"), str(root / "inventory"), str(root / "ckpt"))
    first = {(r["member"]): (r["archives"], r["line_count"]) for r in status.land_archives_continuously(spark, *args).collect()}
    assert first == {"historical_data1_Q12005.txt": (1, 4), "historical_data1_time_Q12005.txt": (1, 3)}
    (arrive / "historical_data1_Q12005_001.zip").write_bytes(FREDDIE_ZIP)
    second = {(r["member"]): (r["archives"], r["line_count"]) for r in status.land_archives_continuously(spark, *args).collect()}
    assert second == {"historical_data1_Q12005.txt": (2, 8), "historical_data1_time_Q12005.txt": (2, 6)}
    third = {(r["member"]): (r["archives"], r["line_count"]) for r in status.land_archives_continuously(spark, *args).collect()}
    assert third == second
    assert zipfile.is_zipfile(arrive / "historical_data1_Q12005_001.zip")


def test_landed_text_files_give_the_same_contracts(spark, scratch):
    from fixtures import FILES

    from loanlake.feeds import ORIGINATION_FEEDS
    from loanlake.operators.contract import build_loan_contract
    from loanlake.sources.lines import feed_lines, read_landed_text

    root = Path(scratch) / "landed_text"
    for table, lines in golden_lines().items():
        _land(root / table, FILES[table], lines + ["a|b\r"], 1_140_000_000)
    landed = read_landed_text(spark, str(root))
    assert landed.filter("line = 'a|b\r'").count() == 4
    from_text = build_loan_contract({feed: feed_lines(landed, feed) for feed in ORIGINATION_FEEDS})
    folder = write_tables(f"{scratch}/landed_table", golden_lines())
    assert multiset_difference(spark_rows(from_text),
                               spark_rows(origination.build_loan_contract(spark, folder))) == []


def test_split_fields_round_trip(spark, scratch):
    lines = golden_lines()
    lines["fannie_acq_lines"] += ["", "|", "a,b,c", '"x|y"', "é|é|é"]
    folder = write_tables(f"{scratch}/round_trip", lines)
    rows = audits.scan_delimited(spark, folder).collect()
    assert sorted("|".join(r["fields"]) for r in rows) == sorted(lines["fannie_acq_lines"])
    assert sorted(len(r["fields"]) for r in rows)[:3] == [1, 1, 2]


def test_dashboard_series_reads_the_published_summary(spark, scratch):
    folder = write_tables(f"{scratch}/dashboard", golden_lines())
    out = f"{scratch}/dashboard_out"
    series = publish.dashboard_rate_series(spark, folder, out).collect()
    assert [r["originate_year"] for r in series] == [2005, 2006, 2007, None]
    expected = {r["originate_year"]: r["avg_interest_rate"] for r in origination.rate_series(spark, folder).collect()}
    for r in series:
        want = expected[r["originate_year"]]
        assert (r["avg_interest_rate"] is None) == (want is None)
        if want is not None:
            assert abs(r["avg_interest_rate"] - want) <= 5e-7


def test_latest_status_snapshots_give_the_same_table(spark, scratch):
    root = Path(scratch) / "status_snapshots"
    landing = root / "landing"
    results = {}
    for every in (1, 100):
        out, ckpt = str(root / f"out{every}"), str(root / f"ckpt{every}")
        for i, line in enumerate(FREDDIE_PERFORMANCE_LINES + [FREDDIE_PERFORMANCE_LINES[1].replace("|0|X|", "|7.5|X|")]):
            _land(landing / f"w{every}", f"historical_data1_time_Q{i + 1}2005.txt", [line], 1_140_000_000 + i)
            table = status.maintain_latest_status(spark, str(landing / f"w{every}"), out, ckpt, snapshot_every=every)
        results[every] = spark_rows(table)
        if every == 1:
            assert os.path.isdir(f"{out}/status_snapshots")
    assert results[1] == results[100]
    assert [(r[1], r[4]) for r in results[1]] == [("F1", 7.5)]


def test_incremental_tables_equal_full_refresh_tables(spark, scratch, zipped_dir):
    from fixtures import FILES

    root = Path(scratch) / "incremental_vs_full"
    landing, archive_landing = root / "landing", root / "archives"
    plain = golden_lines()
    for i, table in enumerate(("fannie_acq_lines", "fannie_perf_lines")):
        _land(landing / table, FILES[table], plain[table], 1_140_000_000 + i)
    archive = archive_landing / "freddie" / "delivery_000" / "historical_data1_Q12005.zip"
    archive.parent.mkdir(parents=True)
    archive.write_bytes(FREDDIE_ZIP)
    out, ckpt = str(root / "out"), str(root / "ckpt")
    refresh.incremental_refresh(spark, str(landing), str(archive_landing), out, ckpt, 1)
    full_out = f"{scratch}/full_for_incremental"
    publish.full_refresh(spark, zipped_dir, full_out)
    for table in ("loan_contract", "avg_rate_us_by_year"):
        a = spark_rows(spark.read.parquet(f"{out}/{table}"))
        b = spark_rows(spark.read.parquet(f"{full_out}/{table}"))
        assert multiset_difference(a, b) == [], table
    inc_perf = spark_rows(refresh.read_published_performance(spark, out))
    full_perf = spark_rows(spark.read.parquet(f"{full_out}/loan_performance"))
    assert multiset_difference(inc_perf, full_perf) == []
    inc_q = spark_rows(refresh.read_quarantine(spark, out))
    full_q = spark_rows(spark.read.parquet(f"{full_out}/quarantine"))
    assert multiset_difference(inc_q, full_q) == []


def test_batch_rerun_after_a_crash_does_not_duplicate(spark, scratch):
    from fixtures import FILES

    root = Path(scratch) / "crash"
    landing, out, ckpt = root / "landing", str(root / "out"), root / "ckpt"
    for i, (table, lines) in enumerate(golden_lines().items()):
        _land(landing / table, FILES[table], lines, 1_140_000_000 + i)
    refresh.incremental_refresh(spark, str(landing), None, out, str(ckpt), 2)
    before = {t: Counter(spark_rows(spark.read.parquet(f"{out}/{t}"))) for t in ("loan_contract",)}
    perf_before = Counter(spark_rows(refresh.read_published_performance(spark, out)))
    # Simulate a crash after the last batch wrote its folders but before its commit was recorded.
    commits = sorted((ckpt / "text_stream" / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()
    refresh.incremental_refresh(spark, str(landing), None, out, str(ckpt), 2)
    assert Counter(spark_rows(spark.read.parquet(f"{out}/loan_contract"))) == before["loan_contract"]
    assert Counter(spark_rows(refresh.read_published_performance(spark, out))) == perf_before


def test_database_write_errors_propagate(spark):
    from loanlake.sinks.tables import write_jdbc_overwrite

    df = spark.createDataFrame([(2005, 5.5)], "originate_year int, avg_interest_rate double")
    # An address no driver accepts: the write must fail loudly, not be skipped.
    with pytest.raises(Exception, match="(?i)driver|jdbc"):
        write_jdbc_overwrite(df, "jdbc:unknown-database://nowhere/none", "avg_rate_us_by_year",
                             column_types="avg_interest_rate DECIMAL(18,6)")


def test_full_refresh_from_raw_files_equals_full_refresh_from_tables(spark, scratch, zipped_dir):
    from fixtures import FILES

    root = Path(scratch) / "raw_files"
    plain = golden_lines()
    for table in ("fannie_acq_lines", "fannie_perf_lines"):
        _land(root / "landing" / table, FILES[table], plain[table], 1_141_214_400)
    archive = root / "archives" / "freddie" / "delivery_000" / "historical_data1_Q12005.zip"
    archive.parent.mkdir(parents=True)
    archive.write_bytes(FREDDIE_ZIP)
    (archive.parent / "MANIFEST.txt").write_text("release manifest\n")
    from_files = publish.full_refresh_from_files(spark, str(root / "landing"), str(root / "archives"),
                                                 str(root / "out"))
    from_tables = publish.full_refresh(spark, zipped_dir, f"{scratch}/out_tables_for_files")
    assert multiset_difference(spark_rows(from_files), spark_rows(from_tables)) == []
    a = spark_rows(spark.read.parquet(str(root / "out" / "loan_contract")))
    b = spark_rows(spark.read.parquet(f"{scratch}/out_tables_for_files/loan_contract"))
    assert multiset_difference(a, b) == []


def test_lines_of_unknown_members_are_quarantined(spark, scratch):
    # A made-up archive: one member has a name that no feed uses.
    packed = zip_bytes({"historical_data1_Q12005.txt": FREDDIE_ORIGINATION_LINES, "Acquisition_2018Q3_000.txt": ["a|b", "c"]})
    folder = write_tables(f"{scratch}/unknown_member", {}, archives=[("landing/freddie/d/x.zip", packed)])
    publish.full_refresh(spark, folder, f"{scratch}/unknown_out")
    root = Path(scratch) / "unknown_stream"
    (root / "archives" / "freddie").mkdir(parents=True)
    (root / "archives" / "freddie" / "x.zip").write_bytes(packed)
    _land(root / "landing", "notes.txt", ["not a release"], 1_140_000_000)
    refresh.incremental_refresh(spark, str(root / "landing"), str(root / "archives"), str(root / "out"), str(root / "ckpt"))
    unknown = [("Acquisition_2018Q3_000.txt", "a|b", 2), ("Acquisition_2018Q3_000.txt", "c", 1)]
    for out, more in ((f"{scratch}/unknown_out", []), (str(root / "out"), [("notes.txt", "not a release", 1)])):
        rows = refresh.read_quarantine(spark, out).collect()
        assert sorted((r["file_name"], r["line"], r["width"]) for r in rows) == unknown + more
        assert {(r["feed"], r["expected"]) for r in rows} == {(None, None)}
        assert spark.read.parquet(f"{out}/loan_contract").count() == len(FREDDIE_ORIGINATION_LINES)


def test_idle_refresh_writes_nothing(spark, scratch):
    from fixtures import FILES

    root = Path(scratch) / "idle"
    for table, lines in golden_lines().items():
        _land(root / "landing" / table, FILES[table], lines, 1_140_000_000)
    args = (str(root / "landing"), None, str(root / "out"), str(root / "ckpt"))

    def written():
        return {str(p): p.stat().st_mtime_ns for p in (root / "out").rglob("*") if p.is_file()}

    summary = spark_rows(refresh.incremental_refresh(spark, *args))
    before = written()
    assert multiset_difference(summary, spark_rows(refresh.incremental_refresh(spark, *args))) == []
    assert before and written() == before


def test_huge_values_do_not_stop_a_report(spark, scratch):
    # Made-up lines: a rate and a balance of 30 digits.
    huge = "9" * 30
    lines = golden_lines()
    lines["freddie_orig_lines"].append(FREDDIE_ORIGINATION_LINES[0].replace("|200000|80|5.5|", f"|{huge}|80|{huge}|"))
    lines["freddie_perf_lines"].append(FREDDIE_PERFORMANCE_LINES[0].replace("198000.50", huge))
    folder = write_tables(f"{scratch}/huge", lines)
    rates = {r["originate_year"]: r for r in origination.avg_rate_by_year(spark, folder).collect()}
    known = origination.avg_rate_by_year(spark, write_tables(f"{scratch}/not_huge", golden_lines())).collect()
    count = {r["originate_year"]: r["loan_count"] for r in known}[2005] + 1
    assert rates[2005]["loan_count"] == count and rates[2005]["avg_interest_rate"] == pytest.approx(1e30 / count)
    stored = {r["originate_year"]: r["avg_interest_rate"] for r in publish.write_declared_table(
        spark, folder, f"{scratch}/huge_out").collect()}
    assert stored[2005] is None and stored[2006] is not None
    balances = performance.outstanding_balance_by_month(spark, folder).collect()
    assert max(r["total_upb"] or 0 for r in balances) == pytest.approx(1e30)
    assert max(r["upb"] or 0 for r in origination.seller_share_by_year(spark, folder).collect()) == pytest.approx(1e30)
