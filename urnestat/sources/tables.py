"""Access to the raw input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Named Parquet tables under one folder (``<root>/<name>.parquet``).

    Reads are lazy; filters and projections applied by the jobs are pushed into the
    Parquet scan by Catalyst.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Path usable by a file stream source: the table's folder, or a glob matching the
        table when it is stored as a single file."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p) and fs.getFileStatus(p).isFile():
            return f"{self.root}/{name}.parq[u]et"
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def ballot_sheets(self) -> DataFrame:
        return self.read("ballot_sheets")

    def station_feed(self) -> DataFrame:
        return self.read("station_feed")

    def census_sheets(self) -> DataFrame:
        return self.read("census_sheets")

    def labour_cube(self) -> DataFrame:
        return self.read("labour_cube")

    def crime_facts(self) -> DataFrame:
        return self.read("crime_facts")

    def candidate_parties(self) -> DataFrame:
        return self.read("candidate_parties")

    def party_blocs(self) -> DataFrame:
        return self.read("party_blocs")
