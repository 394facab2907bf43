"""Restarted jobs end equal to uninterrupted ones: streams after new files arrive, the backfill after a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import missions
from churnwise.operators.sessions import session_summary
from churnwise.operators.events import clean_events
from churnwise.plans import jobs
from churnwise.plans.backfill import StopRequested, backfill_session_features
from churnwise.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows


def _deliver(table, folder: str, parts: list[int], files: int = 4) -> None:
    """Write the chosen parts of the table (split by a hash of each row) as new files in the folder."""
    tagged = table.withColumn("_part", F.pmod(F.xxhash64(*table.columns), F.lit(files)))
    for part in parts:
        tagged.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_backfill_resumes_after_a_stop(spark, sf0001):
    stopped = tempfile.mkdtemp(prefix="backfill-", dir="/tmp")
    with pytest.raises(StopRequested):
        backfill_session_features(spark, sf0001, stopped, "2020-01", "2020-04", stop_after=2)
    resumed = backfill_session_features(spark, sf0001, stopped, "2020-01", "2020-04")
    clean = tempfile.mkdtemp(prefix="backfill-", dir="/tmp")
    straight = backfill_session_features(spark, sf0001, clean, "2020-01", "2020-04")
    assert_same_rows(spark_rows(resumed), spark_rows(straight))
    a = spark.read.parquet(f"{stopped}/table").drop("visits_d1", "visits_d2", "dwell_d1", "dwell_d2")
    b = spark.read.parquet(f"{clean}/table").drop("visits_d1", "visits_d2", "dwell_d1", "dwell_d2")
    assert_same_rows(spark_rows(a), spark_rows(b))
    assert sum(r.rows for r in resumed.collect()) > 0


def test_ingest_quarantines_bad_times(spark):
    raw = spark.createDataFrame(
        [(1, "20210105100000123", "P1", 1.0, "#", "Y", "N", "01", "N", "20210105", "#", 1.0),
         (2, "19700101000000000", "P1", 1.0, "s", "Y", "N", "01", "N", "20210105", "s-1", 1.0),
         (3, "2021013210000012x", "P1", 1.0, "s", "Y", "N", "01", "N", "bad", "s-1", 1.0)], schemas.APP_LOG)
    from churnwise.sources import ingest

    result = ingest.ingest_app_log(raw, tempfile.mkdtemp(prefix="ingest-", dir="/tmp"))
    assert result.report() == {"rows_read": 3, "rows_written": 1, "rows_quarantined": 2}
    row = ingest.read_ingested(spark, result, ingest.APP_LOG_TYPED).collect()[0]
    assert row.sesn_id is None and row.login is True and row.new_visit is False
    reasons = {r.reason for r in spark.read.parquet(result.quarantine_path).collect()}
    assert reasons == {"bad_time"}


def test_resumed_backfill_reads_no_view_again(spark, sf0001, tmp_path, monkeypatch):
    with pytest.raises(StopRequested):
        backfill_session_features(spark, sf0001, str(tmp_path), "2020-01", "2020-02", stop_after=1)
    monkeypatch.setattr("churnwise.plans.jobs.valid_views", lambda *_: pytest.fail("views were read again"))
    assert all(r["rows"] > 0 for r in backfill_session_features(spark, sf0001, str(tmp_path), "2020-01", "2020-02").collect())
