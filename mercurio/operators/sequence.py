"""Global rank and running total over a table too large to sort in one task.

A window without PARTITION BY moves every row to a single task. Instead the rows are
range-partitioned on the ordering, each partition numbers and sums its own rows, and a
tiny table of per-partition counts and totals (one row per partition) gives every
partition its offset. The range-partitioned frame is written once first, so both uses
read the same partition assignment even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercurio.operators.current import materialize


def ranked_running_sum(df: DataFrame, order: Sequence[Column], measure: str,
                       rank_col: str = "rank", running_col: str = "running",
                       partitions: int | None = None) -> DataFrame:
    """Add a 1-based global ``rank_col`` by ``order`` and the running sum of ``measure``.

    ``order`` must be a total order (include a unique key last) so ranks are stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    parted = materialize(parted)
    local_w = Window.partitionBy("_part").orderBy(*order)
    local = (parted
             .withColumn("_local_rank", F.row_number().over(local_w))
             .withColumn("_local_sum", F.sum(measure).over(
                 local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    totals = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(measure).alias("_s"))
    # One row per partition: a single-task window over it is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"))
    out = local.join(F.broadcast(offsets), "_part")
    return (out.withColumn(rank_col, (F.col("_n_before") + F.col("_local_rank")).cast("int"))
            .withColumn(running_col, F.col("_s_before") + F.col("_local_sum"))
            .drop("_part", "_local_rank", "_local_sum", "_n_before", "_s_before"))
