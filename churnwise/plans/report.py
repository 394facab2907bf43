"""Stacking small result tables into one long report table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_COLUMNS = ["metric", "direction", "rank", "page_cd", "bin", "bin_start"]
NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)


def stack_table(name: str, table: DataFrame) -> DataFrame:
    """One row per measure of each row: table, class, category, detail (other keys), measure, value."""
    cols = table.columns
    keys = [c for c in KEY_COLUMNS if c in cols]
    measures = [f.name for f in table.schema.fields
                if isinstance(f.dataType, NUMERIC) and f.name not in keys and f.name != "class"]
    klass = F.col("class").cast("int") if "class" in cols else F.lit(None).cast("int")
    category = F.col("cat1") if "cat1" in cols else F.lit(None).cast("string")
    detail = (F.concat_ws(";", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])
              if keys else F.lit(None).cast("string"))
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    return table.select(F.lit(name).alias("table"), klass.alias("class"), category.alias("category"),
                        detail.alias("detail"), pairs.alias("p")).select("table", "class", "category", "detail", "p.*")


def stack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, table in tables.items():
        part = stack_table(name, table)
        out = part if out is None else out.unionByName(part)
    return out
