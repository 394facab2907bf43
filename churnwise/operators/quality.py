"""Data checks: lookup cardinality and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"))


def _orphan_rows(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Rows whose key matches no lookup row; rows are counted per key first, so the anti-join meets one row per key."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_key.join(lookup.select(key).distinct(), key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def cardinality_check(name: str, rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """One row: repeated lookup keys and rows without a match, joined on the check name."""
    dup = _duplicate_keys(lookup, key).withColumn("check_name", F.lit(name))
    orphans = _orphan_rows(rows, lookup, key).withColumn("check_name", F.lit(name))
    return dup.join(orphans, "check_name").select("check_name", "duplicate_keys", "orphan_rows")


def join_cardinality_check(views: DataFrame, page_codes: DataFrame, snapshot: DataFrame, fail: bool = True) -> DataFrame:
    """Unique-key and orphan counts of the page and member lookups; the job fails if a key repeats.

    ``passed`` is true when no key repeats. With ``fail`` a failed check raises when the result
    is computed, so a run that depends on the lookups stops there.
    """
    checks = cardinality_check("page_codes.page_cd", views, page_codes, "page_cd").unionByName(
        cardinality_check("member_snapshot.party_id", views, snapshot, "party_id"))
    ok = F.col("duplicate_keys") == 0
    passed = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("lookup has repeated keys: "), F.col("check_name"))).cast("boolean")) if fail else ok
    return checks.select("check_name", "duplicate_keys", "orphan_rows", passed.alias("passed"))


def _as_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        text = c.cast("string")
        plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ".0")
        return F.when(text.contains("E"), plain).otherwise(text)
    return c.cast("string")


def profile_columns(table: DataFrame) -> DataFrame:
    """Per column: non-null rows, whether nulls occur, distinct non-null values, the most frequent value.

    The table is unpivoted to (column, value) and counted per pair with map-side combining; the
    most frequent value is found by a max count per column and a second pass over the pairs that
    reach it (ties to the smallest text), so no column's values are ever sorted in one task.
    """
    fields = table.schema.fields
    pairs = table.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top_count"))
    tops = counts.where(F.col("value").isNotNull()).join(
        stats.select("column_name", F.col("top_count").alias("n")), ["column_name", "n"], "inner").groupBy(
        "column_name").agg(F.min("value").alias("top_value"))
    out = stats.join(tops, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        (F.coalesce("nulls", F.lit(0)) > 0).alias("has_null"),
        F.col("distinct_count").cast("bigint"),
        "top_value",
        F.col("top_count").cast("bigint"),
    )
