"""A table kept up to date with a folder of files, of which only new and changed ones are read.

A manifest remembers size, time and content of every loaded file and the load that its rows
come from. Each load adds its rows in a folder of its own and becomes visible with its entries
in the manifest, so one that breaks off changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.session import materialize
from urnestat.sources.files import written
from urnestat.sources.keyed import KeyedTable
from urnestat.sources.workbook import read_workbooks

SOURCE = "source_file"
MANIFEST = f"{SOURCE} string, length long, modified timestamp, digest decimal(38,0), n_rows long, load int, checked int"


class FolderTable:
    """The rows that ``read`` gives for the files of ``folder``, stored under ``path``.

    ``read`` takes a list of paths and returns rows with the file's name in ``source_file``;
    names are unique in the folder. Files that are gone keep their rows.
    """

    def __init__(self, spark: SparkSession, folder: str, path: str, read: Callable[[list[str]], DataFrame]):
        self.spark, self.folder, self.path, self.read_files = spark, folder, path.rstrip("/"), read
        self._manifest = KeyedTable(spark, f"{self.path}/manifest", [SOURCE])

    def manifest(self) -> DataFrame:
        try:
            return self._manifest.read()
        except AnalysisException:  # nothing has been loaded yet
            return self.spark.createDataFrame([], MANIFEST)

    def rows(self) -> DataFrame:
        """The current rows of all files."""
        current = self.manifest().where("n_rows > 0").select(SOURCE, "load")
        return self.spark.read.parquet(f"{self.path}/rows").join(current, [SOURCE, "load"], "left_semi").drop("load")

    def load(self) -> DataFrame:
        """Read what is new or changed; ``(source_file, status, n_rows_before, n_rows_after)``
        of every file in the folder. A file whose size and time are the same isn't opened, and
        one that was written again with the same rows counts as ``unchanged``."""
        # A copy, since one query would take the manifest before and after for the same table.
        known = materialize(self.manifest())
        # The content isn't among the columns, so only the folder is listed.
        listed = (self.spark.read.format("binaryFile").load(self.folder)
                  .select("path", F.element_at(F.split("path", "/"), -1).alias(SOURCE), "length", F.col("modificationTime").alias("modified")))
        same = ["length", "modified"]
        touched = listed.join(known.select(SOURCE, *same), [SOURCE, *same], "left_anti").collect()
        before = known.select(SOURCE, F.col("digest").alias("old_digest"), F.col("n_rows").alias("n_rows_before"), F.col("load").alias("old_load"))
        report = listed.select(SOURCE).join(before, SOURCE, "left")
        if touched:
            number = 1 + (known.agg(F.max("checked")).first()[0] or 0)
            rows = written(self.read_files([f["path"] for f in touched]), f"{self.path}/rows/load={number}")
            values = [c for c in rows.columns if c != SOURCE]
            digest = F.sum(F.xxhash64(F.to_json(F.struct(*values))).cast("decimal(38,0)"))
            found = rows.groupBy(SOURCE).agg(digest.alias("digest"), F.count("*").alias("n_rows"))
            seen = self.spark.createDataFrame([(f[SOURCE], f["length"], f["modified"]) for f in touched], f"{SOURCE} string, length long, modified timestamp")
            entries = seen.join(found, SOURCE, "left").join(before, SOURCE, "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
            kept = (F.col("old_load").isNotNull() & F.col("digest").eqNullSafe(F.col("old_digest"))
                    & (F.col("n_rows") == F.col("n_rows_before")))
            self._manifest.merge(entries.select(SOURCE, *same, "digest", "n_rows", F.when(kept, F.col("old_load")).otherwise(number).alias("load"),
                                                F.lit(number).alias("checked")), number)
        after = self.manifest().select(SOURCE, F.col("n_rows").alias("n_rows_after"), F.col("load").alias("new_load"))
        status = (F.when(F.col("old_load").isNull(), "new").when(F.col("old_load") != F.col("new_load"), "changed").otherwise("unchanged"))
        return materialize(report.join(after, SOURCE).select(
            SOURCE, status.alias("status"), F.coalesce("n_rows_before", F.lit(0)).alias("n_rows_before"), "n_rows_after"))


def workbook_table(spark: SparkSession, folder: str, path: str) -> FolderTable:
    """Every filled row of the .xlsx workbooks in ``folder``, kept up to date under ``path``."""
    return FolderTable(spark, folder, path, lambda files: read_workbooks(spark, files).where("size(cells) > 0"))
