"""Delimited text sources and table sinks."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               string_cols: Sequence[str] = ()) -> DataFrame:
    """UTF-8 comma-separated file with a header.

    With a schema, nothing is inferred. Without one, the column types are inferred and
    then the columns in ``string_cols`` (codes) are forced back to text before the real
    read, so their leading zeros survive.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred = reader.option("inferSchema", True).csv(path).schema
    keys = set(string_cols)
    fields = [T.StructField(f.name, T.StringType() if f.name in keys else f.dataType, True)
              for f in inferred.fields]
    return reader.option("inferSchema", False).schema(T.StructType(fields)).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
                   quote: str = '"', schema: T.StructType | str | None = None) -> DataFrame:
    """Semicolon (or other) separated text, in UTF-8 or Latin-1."""
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("encoding", encoding).option("quote", quote))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def peek_columns(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> list[str]:
    """Column names from the header line only (no data scan)."""
    return (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
            .option("inferSchema", False).csv(path).columns)


def resolve_alias(columns: Iterable[str], any_of: Sequence[str], name: str) -> str:
    """First column whose lower-cased name contains any of ``any_of``; raises if none."""
    for c in columns:
        low = c.lower()
        if any(k in low for k in any_of):
            return c
    raise ValueError(f"no column for {name}: none contains any of {list(any_of)}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> str:
    """Overwrite a table. CSV output gets a header and UTF-8, Parquet is the default
    between stages."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table and continue from the written copy, with the same columns in the same
    order (also when there are no rows)."""
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_by_period(df: DataFrame, path: str, col: str, periods: Sequence[int]) -> DataFrame:
    """One table per requested period (also when empty) plus one all-periods table.

    The all-periods table, ``<path>/all``, is partitioned by ``col``; each ``<path>/<col>_<period>``
    is made from it. Returns a report with one row per requested period, rows written and
    ``ok`` / ``empty``; empty periods are also logged.
    """
    spark = df.sparkSession
    everything = written(df, f"{path}/all", [col])
    counts = everything.where(F.col(col).isin(list(periods))).groupBy(col).count()
    found = {r[col]: r["count"] for r in counts.collect()}  # one row per period
    for p in periods:
        write_table(everything.where(F.col(col) == p), f"{path}/{col}_{p}")
        if not found.get(p):
            log.warning("no rows for %s %s in %s", col, p, path)
    rows = [(int(p), int(found.get(p, 0)), "ok" if found.get(p) else "empty") for p in periods]
    return spark.createDataFrame(rows, f"{col} int, n_rows bigint, status string")
