"""Keep the current invoice-lines table up to date from a stream of loaded workbooks.

Loads arrive as Parquet files of invoice lines in a landing folder. A Structured
Streaming query reads them and, in ``foreachBatch``, upserts each micro-batch into the
current-lines table:

* the table is Parquet partitioned by ``source_file``, so a workbook is one partition;
* each batch touches only the partitions of the workbooks it carries: their stored rows
  are unioned with the batch, the newest load per workbook is kept (an older load never
  replaces a newer one) and repeated rows collapse;
* the stored rows are first saved beside the stream's checkpoint, and the merge reads them
  there, so the dynamic partition overwrite never reads the files it is replacing.

The merge is idempotent: replaying a batch after a failure rewrites the same partitions
with the same rows, and the stream's checkpoint makes a restart resume after the last
committed batch. From the saved rows, a replay still knows which results the removed rows
belonged to. Refreshers run after each upsert to bring derived result tables up to
date for the rows the batch touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)
from pyspark.sql.utils import AnalysisException

from mercurio.operators.current import LINE_COLUMNS, each_line_once, latest_loads, release_kept, write_partitions

LINE_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("row_no", LongType()),
    StructField("loaded_at", TimestampNTZType()), StructField("invoice_no", StringType()),
    StructField("customer_tax_id", StringType()), StructField("sold_at", TimestampNTZType()),
    StructField("item", StringType()), StructField("description", StringType()),
    StructField("seller", StringType()), StructField("city", StringType()),
    StructField("department", StringType()), StructField("product_line", StringType()),
    StructField("qty", DecimalType(12, 2)), StructField("net", DecimalType(18, 4)),
    StructField("unit_cost", DecimalType(18, 4)),
])

# What tells the current rows from others.
LINE_KEYS = ("source_file", "row_no", "loaded_at")

# A refresher gets the session, the current table's path, the rows the batch touched
# before and after the merge and the micro-batch id, and updates its own
# results.
Refresher = Callable[[SparkSession, str, DataFrame, int], None]


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current-lines table with its columns in the usual order, or None if not written yet.

    Columns that the table was not kept for are NULL.
    """
    try:
        return spark.read.schema(LINE_SCHEMA).parquet(table_path).select(*LINE_COLUMNS)
    except AnalysisException:
        return None


def _is_written(spark: SparkSession, folder: str) -> bool:
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def upsert_current_lines(batch: DataFrame, table_path: str, replaced_path: str) -> tuple[DataFrame, DataFrame]:
    """Merge one batch of loaded lines into the current table; returns the touched rows.

    These are the touched workbooks' rows from after the merge and from before it, for refreshers
    to find what changed. Both are read from written tables. The rows from before are saved in
    ``replaced_path``, a folder of this batch alone; when the batch is replayed they are taken
    from there, as the table may already hold the merged rows. The table holds the columns of the batch.
    """
    spark = batch.sparkSession
    columns = batch.columns
    # A micro-batch carries a bounded number of workbooks; naming them lets the reads of
    # the stored table prune to exactly their partitions.
    loads = latest_loads(batch).collect()
    touched = F.col("source_file").isin([r.source_file for r in loads])
    if not _is_written(spark, replaced_path):
        stored = read_current_table(spark, table_path)
        before = batch.limit(0) if stored is None else stored.where(touched).select(*columns)
        # Appending to what an interrupted attempt left is safe: repeated rows collapse in the merge.
        before.write.mode("append").parquet(replaced_path)
    before = spark.read.schema(batch.schema).parquet(replaced_path)
    loads += latest_loads(before).collect()
    newest = latest_loads(spark.createDataFrame(loads, "source_file string, loaded_at timestamp_ntz").coalesce(1))
    current = before.unionByName(batch).join(F.broadcast(newest), ["source_file", "loaded_at"], "left_semi")
    merged = each_line_once(current.select(*columns), copies_by=["source_file"])
    # A landing file holds one load or a few, so its lines are written from where they are read.
    write_partitions(merged, table_path, ["source_file"])
    return read_current_table(spark, table_path).where(touched).select(*columns), before


def start_current_lines_stream(spark: SparkSession, landing_dir: str, table_path: str,
                               checkpoint_dir: str, refreshers: Sequence[Refresher] = (),
                               max_files_per_trigger: int = 1_000,
                               available_now: bool = True, columns: Sequence[str] = LINE_COLUMNS):
    """Start the stream that keeps ``table_path`` current; returns the StreamingQuery.

    Landing files are read in arrival order; ``max_files_per_trigger`` bounds a batch.
    With ``available_now`` the query processes what has landed and stops. A table that only serves
    some results can be kept to the ``columns`` they need; ``LINE_KEYS`` must be among them.
    """
    stream = (spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(landing_dir)
              # Every pass over a micro-batch reads all columns selected here.
              .select(*columns))

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        try:
            merged, before = upsert_current_lines(batch, table_path, f"{checkpoint_dir}/replaced_rows/{batch_id}")
            for refresh in refreshers:
                refresh(spark, table_path, merged.unionByName(before), batch_id)
        finally:
            # Small sides persisted for this batch's joins are not needed by the next one.
            release_kept()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
