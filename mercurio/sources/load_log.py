"""Loads of files into several tables that become visible together, or not at all.

A load writes its rows into a folder of its own in each table and then adds its files to the log,
in one small file. Readers take only rows of the newest logged load of each file. So a load that
stops half-way leaves nothing to be seen and its files stay pending; a file that arrives again
replaces all its earlier rows, in every table, at one moment. Nothing is deleted or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mercurio.operators import bounded_broadcast, latest_per_key

LOG_SCHEMA = "file string, fingerprint string, load string, number long"
FILE_BROADCAST_MAX_ROWS = 500_000


class LoadLog:
    """The log at ``path`` and the tables loaded under it; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def newest(self) -> DataFrame:
        """``(file, number, fingerprint, load)`` of the load that counts for each file."""
        try:
            logged = self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        except AnalysisException:  # nothing loaded yet
            logged = self.spark.createDataFrame([], LOG_SCHEMA)
        return latest_per_key(logged, ["file"], ["number"], ["fingerprint", "load"])

    def pending(self, files: DataFrame) -> DataFrame:
        """Those of ``files`` (``file``, ``fingerprint``) that are new or have changed."""
        known = self.newest().select("file", "fingerprint").withColumn("_known", F.lit(True))
        same = files["file"].eqNullSafe(known["file"]) & files["fingerprint"].eqNullSafe(known["fingerprint"])
        return files.join(known, same, "left_anti")

    def add(self, files: DataFrame, tables: dict[str, DataFrame]) -> None:
        """Write the rows of ``files`` (``file``, ``fingerprint``) to each table path, then log the load."""
        load = f"load-{uuid.uuid4().hex}"
        number = (self.newest().agg(F.max("number")).first()[0] or 0) + 1
        for path, rows in tables.items():
            rows.write.parquet(f"{path}/load={load}")
        entries = files.select("file", "fingerprint", F.lit(load).alias("load"), F.lit(number).cast("long").alias("number"))
        entries.coalesce(1).write.mode("append").parquet(self.path)  # one file, so it is there as a whole or not

    def read(self, path: str) -> DataFrame:
        """Rows of the table at ``path`` that count: those of each file's newest load."""
        counts = bounded_broadcast(self.newest().select("file", "load"), FILE_BROADCAST_MAX_ROWS)
        rows = self.spark.read.parquet(path)
        return rows.join(counts, ["file", "load"], "left_semi").select(*[c for c in rows.columns if c != "load"])
