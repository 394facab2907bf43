"""Declared schemas of the four raw inputs, bound by column name when read."""

from pyspark.sql import types as T

APP_LOG = T.StructType([
    T.StructField("party_id", T.LongType()),
    T.StructField("vst_dtm", T.StringType()),
    T.StructField("page_cd", T.StringType()),
    T.StructField("sty_tms", T.DoubleType()),
    T.StructField("sesn_id", T.StringType()),
    T.StructField("login_yn", T.StringType()),
    T.StructField("new_vst_yn", T.StringType()),
    T.StructField("tlcom_co_cd", T.StringType()),
    T.StructField("bounce_yn", T.StringType()),
    T.StructField("ymd", T.StringType()),
    T.StructField("new_sesn_id", T.StringType()),
    T.StructField("new_sty_tms", T.DoubleType()),
])

PAGE_CODES = T.StructType([
    T.StructField("No", T.LongType()),
    T.StructField("menu_nm_1", T.StringType()),
    T.StructField("menu_nm_2", T.StringType()),
    T.StructField("page_nm", T.StringType()),
    T.StructField("page_cd", T.StringType()),
])

MEMBER_DAYS = T.StructType([
    T.StructField("party_id", T.LongType()),
    T.StructField("dt", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("vtlt_age", T.StringType()),
    T.StructField("vtlt_age_eff_dt", T.IntegerType()),
    T.StructField("cur_mbrsh_pd_goal_achv_cnt", T.IntegerType()),
    T.StructField("cur_mbrsh_pd_goal_alct_cnt", T.IntegerType()),
    T.StructField("cur_mbrsh_pd_goal_not_achv_cnt", T.IntegerType()),
    T.StructField("mbr_scrb_dt", T.IntegerType()),
    T.StructField("cur_mbrsh_rwrd_st_cd", T.StringType()),
    T.StructField("gender_cd", T.StringType()),
    T.StructField("push_alarm_yn", T.StringType()),
    T.StructField("fee_yn", T.StringType()),
    T.StructField("fcip_yn", T.StringType()),
    T.StructField("ip_insr_cd", T.StringType()),
    T.StructField("lst_vst_dt", T.IntegerType()),
    T.StructField("geographical_area", T.StringType()),
    T.StructField("mkt_psnl_info_clct_agre_yn", T.StringType()),
    T.StructField("cancelled_dt", T.IntegerType()),
])

GOAL_MISSIONS = T.StructType([
    T.StructField("party_id", T.StringType()),
    T.StructField("p_event_apl_dte", T.StringType()),
    T.StructField("points_value", T.StringType()),
    T.StructField("points_effective_dte", T.StringType()),
    T.StructField("conn_equip", T.StringType()),
])

TABLES = {
    "app_log": APP_LOG,
    "page_codes": PAGE_CODES,
    "member_days": MEMBER_DAYS,
    "goal_missions": GOAL_MISSIONS,
}

# The first ten page-view columns, party_id to ymd: the compact log format.
APP_LOG_COMPACT_COLUMNS = [f.name for f in APP_LOG.fields[:10]]
APP_LOG_ALL_COLUMNS = [f.name for f in APP_LOG.fields]
