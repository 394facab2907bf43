"""Ingestion of the raw deliveries into typed, month-partitioned tables with a quarantine.

Each ingest reads its input with the declared schema (bound by column name), splits rows into
accepted and rejected by a per-row rule, writes the accepted rows partitioned by month and the
rejected rows with their reason to a quarantine table, and reports the counts. Both outputs are
written by Spark's job commit, so a failed run leaves no partial table behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import yes_no_bool
from churnwise.functions.dates import SENTINEL_DATE, add_compact_millis, try_compact_timestamp, try_yyyymmdd

MISSING = "#"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


@dataclass
class IngestResult:
    table_path: str
    quarantine_path: str
    rows_read: int
    rows_written: int
    rows_quarantined: int

    def report(self) -> dict[str, int]:
        return {"rows_read": self.rows_read, "rows_written": self.rows_written, "rows_quarantined": self.rows_quarantined}


def _write_split(marked: DataFrame, accepted_cols: list, raw_cols: list[str], partition: str,
                 out_dir: str) -> IngestResult:
    """Write accepted rows partitioned by ``partition`` and rejected rows with their reason."""
    table_path, quarantine_path = f"{out_dir}/table", f"{out_dir}/quarantine"
    read = Observation()
    accepted = marked.observe(read, F.count(F.lit(1)).alias("rows")).where(F.col("_reason").isNull()).select(*accepted_cols)
    rejected = marked.where(F.col("_reason").isNotNull()).select(*raw_cols, F.col("_reason").alias("reason"))
    # Each task writes a part of one month of bounded size; writing as read, it would sort all the months that it holds.
    accepted.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(table_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    spark = marked.sparkSession
    written = spark.read.parquet(table_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return IngestResult(table_path, quarantine_path, read.get["rows"], written, quarantined)


APP_LOG_TYPED = T.StructType([
    T.StructField("party_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ts_full", T.TimestampNTZType()), T.StructField("page_cd", T.StringType()),
    T.StructField("sty_tms", T.DoubleType()), T.StructField("sesn_id", T.StringType()),
    T.StructField("login", T.BooleanType()), T.StructField("new_visit", T.BooleanType()),
    T.StructField("tlcom_co_cd", T.StringType()), T.StructField("bounced", T.BooleanType()),
    T.StructField("log_date", T.DateType()), T.StructField("new_sesn_id", T.StringType()),
    T.StructField("new_sty_tms", T.DoubleType()), T.StructField("month", T.DateType()),
])


def typed_app_log(app_log: DataFrame) -> DataFrame:
    """Typed page views with ``_reason`` 'bad_time' on rows whose visit time is unusable or in 1970."""
    ts = try_compact_timestamp("vst_dtm")
    bad = ts.isNull() | (F.year(ts) == 1970)
    return app_log.select(
        "*",
        ts.alias("ts"),
        add_compact_millis(ts, "vst_dtm").alias("ts_full"),
        F.nullif(F.col("sesn_id"), F.lit(MISSING)).alias("_sesn_id"),
        yes_no_bool("login_yn").alias("login"),
        yes_no_bool("new_vst_yn").alias("new_visit"),
        yes_no_bool("bounce_yn").alias("bounced"),
        try_yyyymmdd("ymd").alias("log_date"),
        F.nullif(F.col("new_sesn_id"), F.lit(MISSING)).alias("_new_sesn_id"),
        F.trunc(F.to_date(ts), "month").alias("month"),
        F.when(bad, F.lit("bad_time")).alias("_reason"),
    )


def ingest_app_log(app_log: DataFrame, out_dir: str) -> IngestResult:
    marked = typed_app_log(app_log)
    accepted = ["party_id", "ts", "ts_full", "page_cd", "sty_tms", F.col("_sesn_id").alias("sesn_id"), "login",
                "new_visit", "tlcom_co_cd", "bounced", "log_date", F.col("_new_sesn_id").alias("new_sesn_id"),
                "new_sty_tms", "month"]
    return _write_split(marked, accepted, app_log.columns, "month", out_dir)


MEMBER_DAYS_TYPED = T.StructType([
    T.StructField("party_id", T.LongType()), T.StructField("dt", T.DateType()), T.StructField("age", T.IntegerType()),
    T.StructField("health_age", T.IntegerType()), T.StructField("assessed_on", T.DateType()),
    T.StructField("goals_achieved", T.IntegerType()), T.StructField("goals_allocated", T.IntegerType()),
    T.StructField("signup", T.DateType()), T.StructField("tier", T.StringType()), T.StructField("gender_cd", T.StringType()),
    T.StructField("push_alarm", T.BooleanType()), T.StructField("fee_paid", T.BooleanType()),
    T.StructField("insured_product", T.BooleanType()), T.StructField("paid_before_cutoff", T.BooleanType()),
    T.StructField("last_visit", T.DateType()), T.StructField("cancelled", T.DateType()), T.StructField("month", T.DateType()),
])


def _sentinel_date(c: str):
    return F.when(F.col(c) != SENTINEL_DATE, try_yyyymmdd(c))


def ingest_member_days(member_days: DataFrame, out_dir: str) -> IngestResult:
    """Typed snapshots: sentinel dates and the unknown health age become null; rows without a member are quarantined."""
    dt = _sentinel_date("dt")
    marked = member_days.select(
        "*",
        dt.alias("_dt"),
        F.col("vtlt_age").try_cast("int").alias("_health_age"),
        _sentinel_date("vtlt_age_eff_dt").alias("_assessed_on"),
        _sentinel_date("mbr_scrb_dt").alias("_signup"),
        F.nullif(F.col("cur_mbrsh_rwrd_st_cd"), F.lit(MISSING)).alias("_tier"),
        yes_no_bool("push_alarm_yn").alias("_push"), yes_no_bool("fee_yn").alias("_fee"),
        yes_no_bool("fcip_yn").alias("_fcip"), yes_no_bool("ip_insr_cd").alias("_ip"),
        _sentinel_date("lst_vst_dt").alias("_last_visit"), _sentinel_date("cancelled_dt").alias("_cancelled"),
        F.trunc(dt, "month").alias("_month"),
        F.when(F.col("party_id").isNull(), F.lit("no_member")).alias("_reason"),
    )
    accepted = ["party_id", F.col("_dt").alias("dt"), "age", F.col("_health_age").alias("health_age"),
                F.col("_assessed_on").alias("assessed_on"), F.col("cur_mbrsh_pd_goal_achv_cnt").alias("goals_achieved"),
                F.col("cur_mbrsh_pd_goal_alct_cnt").alias("goals_allocated"), F.col("_signup").alias("signup"),
                F.col("_tier").alias("tier"), "gender_cd", F.col("_push").alias("push_alarm"), F.col("_fee").alias("fee_paid"),
                F.col("_fcip").alias("insured_product"), F.col("_ip").alias("paid_before_cutoff"),
                F.col("_last_visit").alias("last_visit"), F.col("_cancelled").alias("cancelled"), F.col("_month").alias("month")]
    return _write_split(marked, accepted, member_days.columns, "month", out_dir)


GOAL_MISSIONS_TYPED = T.StructType([
    T.StructField("party_id", T.LongType()), T.StructField("applied", T.DateType()), T.StructField("effective", T.DateType()),
    T.StructField("points", T.DoubleType()), T.StructField("conn_equip", T.StringType()),
    T.StructField("applied_month", T.DateType()),
])


def ingest_goal_missions(goal_missions: DataFrame, out_dir: str) -> IngestResult:
    """Typed awards: '#' becomes null; a present value that does not parse sends the row to quarantine."""
    cols = {c: F.nullif(F.col(c), F.lit(MISSING)) for c in goal_missions.columns}
    applied, effective = try_yyyymmdd(cols["p_event_apl_dte"]), try_yyyymmdd(cols["points_effective_dte"])
    bad = ((cols["party_id"].isNotNull() & (~cols["party_id"].rlike(r"^[0-9]+$") | cols["party_id"].try_cast("bigint").isNull()))
           | (cols["p_event_apl_dte"].isNotNull() & applied.isNull())
           | (cols["points_effective_dte"].isNotNull() & effective.isNull())
           | (cols["points_value"].isNotNull() & ~cols["points_value"].rlike(DECIMAL_PATTERN)))
    marked = goal_missions.select(
        "*",
        F.when(~bad, cols["party_id"].cast("bigint")).alias("_party_id"),
        F.when(~bad, applied).alias("_applied"),
        F.when(~bad, effective).alias("_effective"),
        F.when(~bad, cols["points_value"].cast("double")).alias("_points"),
        cols["conn_equip"].alias("_conn_equip"),
        F.when(~bad, F.trunc(applied, "month")).alias("applied_month"),
        F.when(bad, F.lit("unparsable")).alias("_reason"),
    )
    accepted = [F.col("_party_id").alias("party_id"), F.col("_applied").alias("applied"), F.col("_effective").alias("effective"),
                F.col("_points").alias("points"), F.col("_conn_equip").alias("conn_equip"), "applied_month"]
    return _write_split(marked, accepted, goal_missions.columns, "applied_month", out_dir)


def read_ingested(spark: SparkSession, result: IngestResult, schema: T.StructType) -> DataFrame:
    """The ingested table read back with its typed schema (partition column last)."""
    return spark.read.schema(schema).parquet(result.table_path)
