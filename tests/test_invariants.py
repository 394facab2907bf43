"""Properties that hold on the test tables whatever their values."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise.plans import jobs


def test_exit_shares_sum_to_100(spark, sf001):
    umf = jobs.user_month_features(spark, sf001)
    sums = umf.where(F.col("exit_share").isNotNull()).groupBy("party_id", "month").agg(F.sum("exit_share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100) > 0.05 * 13).count() == 0
    keys = umf.groupBy("party_id", "month").agg(F.countDistinct("category").alias("n")).select("n").distinct().collect()
    assert len(keys) == 1


def test_lookups_keep_row_counts(spark, sf001):
    assert jobs.attach_categories(spark, sf001).count() == jobs.clean_events(spark, sf001).count()


def test_session_filter_partitions_sessions(spark, sf001):
    kept = jobs.drop_uncategorised_sessions(spark, sf001).select("party_id", "month", "session_id").distinct()
    dropped = jobs.uncategorised_session_keys(spark, sf001)
    total = jobs.session_summary(spark, sf001).count()
    assert kept.count() + dropped.count() == total
    assert kept.join(dropped, ["party_id", "month", "session_id"]).count() == 0


def test_class_exit_shares_sum_to_100_per_class(spark, sf001):
    rows = jobs.class_exit_share(spark, sf001).groupBy("class").agg(F.sum("share").alias("s")).collect()
    assert {r["class"] for r in rows} == {0, 1}
    assert all(abs(r.s - 100) < 1e-6 for r in rows)


def test_approximate_uv_is_close(spark, sf001):
    exact = jobs.page_monthly_uv(spark, sf001)
    approx = jobs.approx_page_monthly_uv(spark, sf001).withColumnRenamed("mean_uv", "approx")
    joined = exact.join(approx, ["cat1", "page_cd"])
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("approx") - F.col("mean_uv")) > F.col("mean_uv") * 0.15 + 0.05).count() == 0


def test_repartitioned_input_changes_nothing(spark, sf001):
    from churnwise.operators.events import clean_events
    from churnwise.operators.labels import next_month_churn
    from churnwise.sources.tables import read_app_log

    a = next_month_churn(clean_events(read_app_log(spark, sf001)))
    b = next_month_churn(clean_events(read_app_log(spark, sf001).repartition(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
