"""Exact k-th smallest value per key without sorting a whole key in one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY value)`` sends every value of a
key to one task; a key holding a third of all rows would then be sorted by a single
core. Here the values are first counted per distinct value (combined map-side) and the
counts range-partitioned by key and value, so a frequent key lies in many partitions, in
the order of its values. One total per key and partition tells which partition holds the
wanted rank; only the counts of that partition are ranked. Every step is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercurio.operators.current import materialize


def kth_smallest(df: DataFrame, keys: Sequence[str], value: str, fraction: float,
                 partitions: int | None = None) -> DataFrame:
    """Per key: ``n`` (non-NULL values) and ``kth``, the ``ceil(fraction * n)``-th smallest value.

    Ranks start at 1; ``fraction`` 0.5 gives the lower median. Rows with a NULL key are left out.
    ``partitions`` is the number of value ranges, by default that of the session's shuffles.
    """
    keys = list(keys)
    split = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.select(*keys, F.col(value).cast("double").alias("_v")).dropna()
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    # Written once, as a range partitioning computed again could cut elsewhere.
    ranged = materialize(counts.repartitionByRange(split, *keys, "_v").withColumn("_part", F.spark_partition_id()))

    up_to_here = (Window.unboundedPreceding, Window.currentRow)
    of_key = Window.partitionBy(*keys)
    totals = ranged.groupBy(*keys, "_part").agg(F.sum("_c").alias("_in_part")).select(
        "*", F.sum("_in_part").over(of_key).alias("n"),
        (F.sum("_in_part").over(of_key.orderBy("_part").rowsBetween(*up_to_here)) - F.col("_in_part")).alias("_before"))
    rank = F.greatest(F.ceil(F.col("n") * F.lit(fraction)), F.lit(1)) - F.col("_before")
    wanted = totals.select(*keys, "_part", "n", "_in_part", rank.alias("_rank")).where(
        F.col("_rank").between(1, F.col("_in_part")))

    in_part = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(*up_to_here)
    ranked = ranged.join(wanted, [*keys, "_part"]).withColumn("_through", F.sum("_c").over(in_part))
    return ranked.where((F.col("_through") >= F.col("_rank")) & (F.col("_through") - F.col("_c") < F.col("_rank"))).select(
        *keys, "n", F.col("_v").alias("kth"))
