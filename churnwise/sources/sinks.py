"""Monthly outputs: one partition per month, rewritten month by month, and consolidation of drifting schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def write_monthly(df: DataFrame, path: str, month_col: str = "month", fmt: str = "parquet") -> None:
    """Write ``df`` as one partition per month, replacing only the months present in ``df``.

    Dynamic partition overwrite stages the new files and swaps in only the partitions written, so
    other months stay untouched and a failed write leaves the previous partition readable.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(month_col).format(fmt).save(path))


def read_monthly(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset exists at ``path``, through Spark's file system layer (any URI scheme)."""
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def consolidate_months(frames: list[DataFrame], feature_prefixes: tuple[str, ...] = ("visited_", "exit_share_", "dwell_")) -> DataFrame:
    """Merge monthly wide outputs whose feature columns differ into one table.

    Frames are appended by column name. A feature column absent from a month means no member
    used that category then: it becomes 0 on rows where some feature of the same metric is
    present, and stays null on rows that had nothing categorised to count.
    """
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    out = []
    for c in merged.columns:
        prefix = next((p for p in feature_prefixes if c.startswith(p)), None)
        if prefix is None:
            out.append(F.col(f"`{c}`"))
            continue
        same_metric = [F.col(f"`{o}`") for o in merged.columns if o.startswith(prefix)]
        counted = F.coalesce(*same_metric).isNotNull() if len(same_metric) > 1 else F.col(f"`{c}`").isNotNull()
        out.append(F.coalesce(F.col(f"`{c}`"), F.when(counted, F.lit(0)).cast(merged.schema[c].dataType)).alias(c))
    return merged.select(*out)


def consolidate_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each monthly output on its own (schemas differ) and consolidate them."""
    return consolidate_months([spark.read.parquet(p) for p in paths])
