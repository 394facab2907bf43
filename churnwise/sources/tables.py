"""Readers of the raw inputs.

Every input is read with its declared schema; Parquet binds the schema by column name, so a
delivery whose columns come in another order still reads correctly. CSV deliveries are bound by the
names in each file's header for the same reason.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import schemas


HEADER_READS = 16  # files whose header is read at the same time


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw inputs (app_log, page_codes, member_days, goal_missions).

    It is ``<name>.parquet`` in the data folder or, where there is none, the CSV delivery ``<name>.csv``.
    """
    try:
        return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        try:
            return scan_csv(spark, csv_path(data_dir, name), name)
        except AnalysisException:
            raise error from None


def read_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log")


def read_page_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_codes")


def read_member_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_days")


def read_goal_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goal_missions")


def csv_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.csv"


def csv_files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The delivered files below ``path``, grouped by the column names in their first line.

    Only the first line of each file is read, by small jobs that run side by side.
    """
    files = sorted(spark.read.option("recursiveFileLookup", True).text(path).inputFiles())

    def header(file: str) -> tuple[str, ...]:
        first = spark.read.text(file).first()
        return tuple(next(csv.reader([first.value.removeprefix("\ufeff")]), ())) if first else ()

    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READS) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if names:
                groups.setdefault(names, []).append(file)
    return groups


def scan_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read all headed CSV files of one input kind below ``path``, each by its own header.

    Columns are bound by name, so their order may differ between files; others, such as a saved row number under an
    empty name, are left out. Text is kept as delivered, with spaces, doubled quotes and line breaks inside quotes; empty text is
    null, as the files don't tell the two apart. A file that lacks a column is an error, and so is a value that
    does not fit its column's type. Since line breaks may stand inside quotes, a file is read by one task:
    large months should be delivered in several files. Empty files are skipped.
    """
    schema = schemas.TABLES[name]
    parts = []
    for header, files in csv_files_by_header(spark, path).items():
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise ValueError(f"{name}: columns {missing} are missing from {files[0]}")
        # Names by position, since a delivery may repeat or leave empty the names of columns that are not read.
        text = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(header))])
        rows = spark.read.schema(text).options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                                               ignoreTrailingWhiteSpace=False, mode="FAILFAST").csv(files)
        parts.append(rows.select([F.nullif(F.col(f"_{header.index(f.name)}"), F.lit("")).cast(f.dataType).alias(f.name)
                                  for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
