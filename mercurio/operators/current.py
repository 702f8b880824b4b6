"""The current invoice lines: the latest load of every workbook, each stored row once.

Workbooks are loaded again when they are corrected, and some rows are stored twice.
Every report reads the *current* lines: for each ``source_file`` only the rows with
that file's greatest ``loaded_at``, and among them one row per ``(source_file, row_no)``
(rows equal in those keys and ``loaded_at`` are copies).

Plan shape: one small aggregate of the newest load per file (two columns, partial
aggregation map-side), a broadcast semi join when that aggregate is provably small,
then a hash DISTINCT over ``(source_file, row_no)`` and the columns the caller reads.
Because every kept column is a grouping key, a report's filters (a year, a date range)
are pushed below the DISTINCT into the Parquet scan; because copies are combined
map-side, a row stored millions of times never lands whole in one task.
"""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of workbooks whose newest-load table is broadcast to every task.
# At about 60 bytes a row this keeps the broadcast under ~30 MB.
DEFAULT_BROADCAST_MAX_ROWS = 500_000

# Largest number of repeated line keys (8 bytes each) that is broadcast to every task.
REPEATED_MAX_KEYS = 4_000_000

# Flags that stand for more repeated keys than that; 64 to a row, so at most 4 million rows are broadcast.
KEY_FLAGS = 1 << 28

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 40

LINE_COLUMNS = ("source_file", "row_no", "loaded_at", "invoice_no", "customer_tax_id",
                "sold_at", "item", "description", "seller", "city", "department",
                "product_line", "qty", "net", "unit_cost")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the session's checkpoint folder.

    Used for intermediate results read more than once (a size check and a join, several
    passes): later reads scan the written table instead of re-running the plan over the
    large input, and the lineage is cut, so a lost executor never forces a recompute
    from the start. Without a checkpoint folder the frame is persisted and computed once
    instead (see :func:`keep`).
    """
    root = df.sparkSession.sparkContext.getCheckpointDir()
    if not root:
        df = keep(df)
        df.count()
        return df
    path = f"{root.rstrip('/')}/mercurio-{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[written] = path
    return written


# Folder of every frame that materialize() wrote and nobody has discarded yet.
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_KEPT: list[DataFrame] = []


def discard(written: DataFrame) -> None:
    """Free what :func:`materialize` made for ``written``; call it once nothing reads it."""
    path = _WRITTEN.pop(written, None)
    if path is None:
        written.unpersist()
        return
    jvm = written.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(written.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def keep(df: DataFrame) -> DataFrame:
    """Persist a small intermediate result (memory, spilling to disk) for repeated reads.

    Unlike :func:`materialize` the lineage is kept: a lost executor recomputes its part.
    Long-running callers free these with :func:`release_kept`.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _KEPT.append(kept)
    return kept


def release_kept() -> None:
    """Unpersist every intermediate result persisted by :func:`keep` so far."""
    while _KEPT:
        _KEPT.pop().unpersist()


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal values of ``columns`` together, for writing partitioned tables.

    Adaptive execution splits values too large for one task and joins small ones.
    """
    return df.hint("rebalance", *columns)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    write_partitions(clustered(df, *partition_cols), path, partition_cols)


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """As :func:`overwrite_partitions`, but every task writes the rows it has, so that none are moved.

    For rows that mostly lie together already; else each task adds a small file to every partition.
    """
    with unsorted_writes(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(path))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, a task keeps the files of up to ``OPEN_FILES`` partitions open instead of sorting its rows by partition."""
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def bounded_broadcast(small: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark ``small`` for broadcast only after counting that it holds at most ``max_rows``.

    The frame is persisted first, so the count and the join share one computation of
    it. Beyond the bound it is returned unmarked and the join shuffles on its keys,
    with adaptive execution splitting skewed partitions.
    """
    if max_rows is None:
        return small
    small = keep(small)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(in_few_tasks(small))
    return small


def in_few_tasks(small: DataFrame) -> DataFrame:
    """Read a persisted ``small`` in one task per core, as most of its many partitions are nearly empty."""
    return small.coalesce(small.sparkSession.sparkContext.defaultParallelism)


def latest_loads(lines: DataFrame) -> DataFrame:
    """``(source_file, loaded_at)`` of the newest load of every workbook."""
    return lines.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def each_line_once(lines: DataFrame, max_keys: int = REPEATED_MAX_KEYS, copies_by: Sequence[str] = ()) -> DataFrame:
    """The distinct rows of ``lines``, without moving the lines whose key is unique.

    Equal rows have equal keys, so a line whose ``(source_file, row_no)`` occurs once has no
    copy. Two keys with the same hash only send their lines through the DISTINCT as well.
    More than ``max_keys`` repeated keys are broadcast as ``KEY_FLAGS`` flags, which let some
    other lines through the DISTINCT, too. What the DISTINCT returns is put together by ``copies_by``,
    if given, for writing a table partitioned by it.
    """
    key = F.xxhash64("source_file", "row_no")
    repeated = keep(lines.groupBy(key.alias("line_key")).agg(F.count(F.lit(1)).alias("stored"))
                    .where(F.col("stored") > 1).select("line_key"))
    same_key = key == F.col("line_key")
    if repeated.limit(max_keys + 1).count() > max_keys:
        flag = F.pmod(F.col("line_key"), F.lit(KEY_FLAGS))
        repeated = repeated.select(F.shiftright(flag, 6).alias("flag_row"), F.expr("1L").alias("one"), (flag % 64).cast("int").alias("bit")).groupBy(
            "flag_row").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("flags"))
        own = F.pmod(key, F.lit(KEY_FLAGS))
        same_key = (F.shiftright(own, 6) == F.col("flag_row")) & (F.getbit("flags", (own % 64).cast("int")) == 1)
    else:
        repeated = in_few_tasks(repeated)
    repeated = F.broadcast(repeated)
    once = lines.join(repeated, same_key, "left_semi").distinct()
    return lines.join(repeated, same_key, "left_anti").unionByName(clustered(once, *copies_by) if copies_by else once)


def current_lines(lines: DataFrame, columns: Sequence[str] | None = None,
                  distinct: bool = True,
                  broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Keep the newest load of each workbook; with ``distinct`` each stored row once.

    ``columns`` narrows the result (``source_file`` and ``row_no`` are always kept) so the
    de-duplication shuffles only what the report reads; without it see :func:`each_line_once`. ``distinct=False`` skips the
    de-duplication for callers whose result does not change under repeated rows
    (maxima, minima, distinct counts, semi and anti joins).
    """
    newest = bounded_broadcast(latest_loads(lines), broadcast_max_rows)
    current = lines.join(newest, on=["source_file", "loaded_at"], how="left_semi").select(*lines.columns)
    if columns is not None:
        keep = ["source_file", "row_no"] + [c for c in columns if c not in ("source_file", "row_no")]
        current = current.select(*keep)
    if distinct:
        current = each_line_once(current) if columns is None else current.distinct()
    return current
