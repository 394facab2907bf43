"""Builders of small raw-table rows for tests; every value here is made up for the tests."""

from __future__ import annotations

from churnwise import schemas


def app_log(spark, rows):
    """rows: (party_id, 'yyyy-MM-dd HH:mm:ss', page_cd, dwell, session) -> raw page views."""
    out = []
    for party, when, page, dwell, session in rows:
        digits = when.replace("-", "").replace(" ", "").replace(":", "") + "000"
        out.append((party, digits, page, float(dwell), session, "Y", "N", "01", "N", digits[:8], session, float(dwell)))
    return spark.createDataFrame(out, schemas.APP_LOG)


def page_codes(spark, rows):
    """rows: (page_cd, menu_nm_1, menu_nm_2) -> a catalogue."""
    return spark.createDataFrame([(i + 1, c1, c2, f"page {code}", code) for i, (code, c1, c2) in enumerate(rows)],
                                 schemas.PAGE_CODES)


def member_days(spark, rows):
    """rows: dicts of member_days columns; absent columns get ordinary values."""
    base = {"age": 40, "vtlt_age": "41", "vtlt_age_eff_dt": 99991231, "cur_mbrsh_pd_goal_achv_cnt": 1,
            "cur_mbrsh_pd_goal_alct_cnt": 2, "cur_mbrsh_pd_goal_not_achv_cnt": 1, "mbr_scrb_dt": 20200101,
            "cur_mbrsh_rwrd_st_cd": "Bronze", "gender_cd": "F", "push_alarm_yn": "Y", "fee_yn": "N", "fcip_yn": "N",
            "ip_insr_cd": "N", "lst_vst_dt": 20210301, "geographical_area": "A01", "mkt_psnl_info_clct_agre_yn": "Y",
            "cancelled_dt": None}
    names = [f.name for f in schemas.MEMBER_DAYS.fields]
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], schemas.MEMBER_DAYS)


def goal_missions(spark, rows):
    """rows: (party_id, applied, points, effective) as delivered text."""
    return spark.createDataFrame([(p, a, v, e, "APP") for p, a, v, e in rows], schemas.GOAL_MISSIONS)
