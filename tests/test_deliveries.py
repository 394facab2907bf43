"""CSV deliveries and month bundles; the files' odd texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.plans import jobs
from churnwise.sources import tables
from churnwise.sources.scans import bundle_totals, scan_month_bundle
from tests import rows

COLUMNS = ["party_id", "vst_dtm", "page_cd", "sty_tms", "sesn_id", "login_yn", "new_vst_yn", "tlcom_co_cd", "bounce_yn", "ymd", "new_sesn_id", "new_sty_tms"]


def line(names, values):
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if set(v) & set(',"\n') or v != v.strip() else v
    return ",".join(quoted(str(values.get(n, ""))) for n in names) + "\n"


def test_files_of_different_column_order_read_alike(spark, tmp_path):
    odd = ' a "b", c\r\nd '
    views = [{"party_id": 7, "vst_dtm": "20210105100000123", "page_cd": odd, "sty_tms": "1.5", "sesn_id": "#", "tlcom_co_cd": "01", "ymd": "20210105"},
             {"party_id": "", "vst_dtm": "20210205100000123", "page_cd": "é가", "new_sty_tms": "-2"}]
    folder = tmp_path / "log.csv"
    for i, (names, view) in enumerate(zip(([*COLUMNS], ["", *COLUMNS[::-1], "extra", "extra"]), views)):
        (folder / f"month={i}").mkdir(parents=True)
        (folder / f"month={i}" / "part.csv").write_bytes((line(names, {n: n for n in names}) + 2 * line(names, view | {"": 5})).encode())
    (folder / "empty.csv").write_text("")
    found = tables.scan_csv(spark, str(folder), "app_log")
    assert found.schema == tables.schemas.APP_LOG
    got = sorted((r.vst_dtm, r.party_id, r.page_cd, r.sty_tms, r.sesn_id, r.login_yn, r.tlcom_co_cd, r.new_sty_tms) for r in found.collect())
    assert got == 2 * [("20210105100000123", 7, odd, 1.5, "#", None, "01", None)] + 2 * [("20210205100000123", None, "é가", None, None, None, None, -2.0)]


def test_a_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("party_id,ymd\n1,20210101\n")
    with pytest.raises(ValueError, match="vst_dtm"):
        tables.scan_csv(spark, str(tmp_path), "app_log")


def test_jobs_take_csv_deliveries(spark, sf0001, tmp_path):
    for name in ("app_log", "page_codes", "member_days", "goal_missions"):
        tables.read_table(spark, sf0001, name).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / f"{name}.csv"))
    for job in (jobs.churn_label_table, jobs.user_month_feature_table):
        from_csv, from_parquet = job(spark, str(tmp_path)), job(spark, sf0001)
        assert from_csv.exceptAll(from_parquet).isEmpty() and from_csv.count() == from_parquet.count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.read_table(spark, str(tmp_path / "nowhere"), "app_log")


def test_bundle_covers_its_months(spark):
    log = rows.app_log(spark, [(p, f"2020-{m:02d}-{d} 10:00:00", "P", 1, "s") for p, m, d in ((1, 5, 31), (1, 6, "01"), (2, 6, 30), (None, 6, 30), (1, 8, 31), (1, 9, "01"))])
    days = rows.member_days(spark, [{"party_id": p, "dt": d} for p, d in ((1, 20200601), (1, 20200601), (None, 20200731), (1, 20200901))])
    awards = rows.goal_missions(spark, [("1", "20200501", "1", "#"), ("#", "20200630", "1", "#"), ("1", "20200631", "1", "#"), ("1", "#", "1", "#")])
    bundle = scan_month_bundle(log, days, awards)
    assert [t.count() for t in bundle[:3]] == [4, 3, 2] and bundle.app_log.columns == log.columns
    month = lambda m: dt.date(2020, m, 1)
    assert {tuple(r) for r in bundle_totals(bundle).collect()} == {
        ("app_log", month(6), 3, 2), ("app_log", month(7), 0, 0), ("app_log", month(8), 1, 1),
        ("member_days", month(6), 2, 1), ("member_days", month(7), 1, 0), ("member_days", month(8), 0, 0),
        ("goal_missions", month(5), 1, 1), ("goal_missions", month(6), 1, 0), ("goal_missions", month(7), 0, 0), ("goal_missions", month(8), 0, 0)}
    first = scan_month_bundle(log, days, awards, "2020-05", "2020-05", "2020-05")
    assert first.months["goal_missions"] == ("2020-05", "2020-05") and first.goal_missions.count() == 1
