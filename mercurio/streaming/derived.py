"""Result tables kept up to date from the current-lines table after each streamed batch.

Each refresher keeps, beside its result, the share of every workbook in it: the same
measures per workbook and key. After a batch, only the shares of the workbooks it touched are
computed from the current table, so a line is read when its workbook is loaded and not again
with every later batch. The partitions of the result that the batch could have changed (the
sale months, years or key buckets of the touched rows, before and after the merge) are then
put together from the shares and replaced. A re-loaded workbook thus removes its old
contribution and adds its new one, and recomputing is idempotent, so a replayed batch changes
nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mercurio import params
from mercurio.functions import nonempty, trimmed_key, unit_price
from mercurio.functions.measures import sum_or_zero
from mercurio.operators import bounded_broadcast, latest_per_key
from mercurio.plans.pricing import real_sales
from mercurio.operators.current import overwrite_partitions
from mercurio.streaming.current_table import LINE_KEYS, read_current_table

KEY_BUCKETS = 64
AFFECTED_BROADCAST_MAX_ROWS = 1_000_000


def _affected(changed: DataFrame, expr: F.Column, name: str) -> DataFrame:
    return changed.select(expr.alias(name)).where(F.col(name).isNotNull()).distinct()


def _days(changed: DataFrame) -> DataFrame:
    """The distinct sale days, so that a month is formatted once per day and not per line."""
    return changed.select(F.to_date("sold_at").alias("sale_date")).distinct()


def _current(spark: SparkSession, table_path: str) -> DataFrame:
    table = read_current_table(spark, table_path)
    if table is None:
        raise ValueError(f"no current lines at {table_path}")
    return table


def _updated_shares(spark: SparkSession, table_path: str, changed: DataFrame, result_path: str,
                    share: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the shares of the workbooks in ``changed`` up to date; returns those of all workbooks.

    ``share`` computes them from current lines, with ``source_file`` among its keys. They are stored in
    a folder of the result that readers of the result pass over. Without one, all workbooks are computed.
    """
    shares_path = f"{result_path}/_workbooks"
    lines = _current(spark, table_path)
    schema = share(lines).schema
    try:
        spark.read.schema(schema).parquet(shares_path)
    except AnalysisException:
        changed = lines
    workbooks = changed.select("source_file").distinct().collect()
    shares = share(lines.where(F.col("source_file").isin([r.source_file for r in workbooks])))
    touched = spark.createDataFrame(workbooks, "source_file string")
    overwrite_partitions(_with_markers(shares, touched, "source_file"), shares_path, ["source_file"])
    key = next(c for c in schema.names if c != "source_file")
    return spark.read.schema(schema).parquet(shares_path).where(F.col(key).isNotNull())


def daily_net_by_city(lines: DataFrame, late_days: int = params.LATE_DAYS) -> DataFrame:
    """Per (city, sale day): net of lines loaded in time, and counts of on-time and late lines.

    A line is on time when loaded before the end of its sale day plus ``late_days`` days.
    """
    return _city_days(lines, late_days)


def _city_days(lines: DataFrame, late_days: int, *keys: str) -> DataFrame:
    kept = lines.where(F.col("sold_at").isNotNull() & F.col("city").isNotNull())
    day = F.to_date("sold_at")
    deadline = F.date_add(day, 1 + late_days).cast("timestamp_ntz")
    on_time = F.col("loaded_at") < deadline
    return kept.groupBy(*keys, "city", day.alias("sale_date")).agg(
        sum_or_zero(F.when(on_time, F.col("net"))).alias("net"),
        F.count(F.when(on_time, 1)).alias("on_time_lines"),
        F.count(F.when(~on_time, 1)).alias("late_lines"))


def _added_city_days(shares: DataFrame) -> DataFrame:
    return shares.groupBy("city", "sale_date").agg(
        F.sum("net").cast("decimal(28,4)").alias("net"), F.sum("on_time_lines").alias("on_time_lines"),
        F.sum("late_lines").alias("late_lines"))


def seller_running_net(lines: DataFrame) -> DataFrame:
    """Per (seller, sale day): net, and the seller's net from 1 January to that day."""
    return _with_running_net(_seller_days(lines))


def _seller_days(lines: DataFrame, *keys: str) -> DataFrame:
    kept = lines.where(F.col("sold_at").isNotNull() & F.col("seller").isNotNull())
    return kept.groupBy(*keys, "seller", F.to_date("sold_at").alias("sale_date")).agg(sum_or_zero("net").alias("net"))


def _with_running_net(daily: DataFrame) -> DataFrame:
    w = (Window.partitionBy("seller", F.year("sale_date")).orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("ytd_net", F.sum("net").over(w).cast("decimal(38,4)"))


def last_price_per_item(lines: DataFrame) -> DataFrame:
    """Latest real sale per item key with its unit price and source row."""
    return _with_last_price(_last_sales(lines, "item"))


def _last_sales(lines: DataFrame, *keys: str) -> DataFrame:
    sales = real_sales(lines).withColumn("item", nonempty(trimmed_key("item"))).where(F.col("item").isNotNull())
    return _latest_sales(sales, *keys)


def _latest_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return latest_per_key(sales, keys, ["sold_at", "source_file", "row_no"], ["net", "qty"])


def _with_last_price(last: DataFrame) -> DataFrame:
    return last.select("item", F.col("sold_at").alias("last_sold_at"), unit_price().alias("last_unit_price"),
                       "source_file", "row_no")


def month_of(c: str = "sold_at") -> F.Column:
    return F.date_format(c, "yyyy-MM")


def refresh_daily_net_by_city(result_path: str, late_days: int = params.LATE_DAYS,
                              final_path: str | None = None):
    """Refresher of the daily city results, partitioned by sale month.

    Only the months holding rows the batch touched are recomputed.

    With ``final_path``, each sale day is also published there once it is final: when
    the newest load seen is past the day's lateness deadline (end of day plus
    ``late_days``), so any line still to come for it would count as late. Days are
    published under the micro-batch that closed them, and a replayed batch rewrites the
    same partition, so a restart never publishes a day twice.
    """
    def refresh(spark: SparkSession, table_path: str, changed: DataFrame, batch_id: int) -> None:
        shares = _updated_shares(spark, table_path, changed, result_path,
                                 lambda lines: _city_days(lines, late_days, "source_file"))
        touched = bounded_broadcast(_affected(_days(changed), month_of("sale_date"), "sale_month"),
                                    AFFECTED_BROADCAST_MAX_ROWS)
        scope = shares.withColumn("sale_month", month_of("sale_date")).join(touched, "sale_month", "left_semi")
        result = _added_city_days(scope).withColumn("sale_month", month_of("sale_date"))
        overwrite_partitions(_with_markers(result, touched, "sale_month"), result_path, ["sale_month"])
        if final_path:
            _publish_final_days(spark, shares, changed, batch_id, final_path, late_days)
    return refresh


def _closed_through(spark: SparkSession, final_path: str, before_batch: int):
    """Last sale day published by batches before ``before_batch`` (None if none)."""
    try:
        marks = spark.read.parquet(f"{final_path}/_marks").where(F.col("batch_id") < before_batch)
    except AnalysisException:
        return None
    return marks.agg(F.max("closed_through")).first()[0]


def _publish_final_days(spark: SparkSession, shares: DataFrame, changed: DataFrame, batch_id: int,
                        final_path: str, late_days: int) -> None:
    newest = changed.agg(F.max("loaded_at")).first()[0]
    if newest is None:
        return
    previous = _closed_through(spark, final_path, batch_id)
    # A day is final once its deadline, end of day plus ``late_days``, has passed.
    closed_through = newest.date() - dt.timedelta(days=late_days + 1)
    if previous is not None and previous >= closed_through:
        return
    window = F.col("sale_date") <= F.lit(closed_through)
    if previous is not None:
        window = window & (F.col("sale_date") > F.lit(previous))
    days = _added_city_days(shares.where(window))
    overwrite_partitions(days.withColumn("closed_by_batch", F.lit(batch_id)), f"{final_path}/days",
                         ["closed_by_batch"])
    mark = spark.createDataFrame([(batch_id, closed_through)], "batch_id long, closed_through date")
    overwrite_partitions(mark, f"{final_path}/_marks", ["batch_id"])


def refresh_seller_running_net(result_path: str):
    """Refresher of the seller running totals, partitioned by year and a seller hash bucket.

    A seller's running total depends only on that seller's lines of the year, so only the
    (year, bucket) partitions holding rows the batch touched are recomputed.
    """
    def refresh(spark: SparkSession, table_path: str, changed: DataFrame, batch_id: int) -> None:
        parts = ["sale_year", "seller_bucket"]
        shares = _updated_shares(spark, table_path, changed, result_path,
                                 lambda lines: _seller_days(lines, "source_file"))
        touched = _affected_parts(changed, {"sale_year": F.year("sold_at"), "seller_bucket": _bucket(F.col("seller"))})
        touched = bounded_broadcast(touched, AFFECTED_BROADCAST_MAX_ROWS)
        scope = (shares.withColumn("sale_year", F.year("sale_date")).withColumn("seller_bucket", _bucket(F.col("seller")))
                 .join(touched, parts, "left_semi"))
        daily = scope.groupBy("seller", "sale_date").agg(F.sum("net").cast("decimal(28,4)").alias("net"))
        result = (_with_running_net(daily).withColumn("sale_year", F.year("sale_date"))
                  .withColumn("seller_bucket", _bucket(F.col("seller"))))
        overwrite_partitions(_with_markers(result, touched, parts), result_path, parts)
    return refresh


def _bucket(key: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def refresh_last_price(result_path: str):
    """Refresher of the latest sale per item, partitioned by a hash bucket of the item key."""
    def refresh(spark: SparkSession, table_path: str, changed: DataFrame, batch_id: int) -> None:
        buckets = bounded_broadcast(_affected(changed, _bucket(nonempty(trimmed_key("item"))), "bucket"), KEY_BUCKETS)
        shares = _updated_shares(spark, table_path, changed, result_path,
                                 lambda lines: _last_sales(lines, "item", "source_file"))
        scope = shares.withColumn("bucket", _bucket(F.col("item"))).join(buckets, "bucket", "left_semi")
        result = _with_last_price(_latest_sales(scope, "item")).withColumn("bucket", _bucket(F.col("item")))
        overwrite_partitions(_with_markers(result, buckets, "bucket"), result_path, ["bucket"])
    return refresh


def _with_markers(result: DataFrame, parts: DataFrame, cols) -> DataFrame:
    """Dynamic overwrite only replaces partitions that receive rows; a partition whose
    rows all disappeared would keep its old files. So every touched partition gets one marker
    row, NULL except for the partition columns, dropped again by :func:`read_result`. Marking
    only the empty ones would compute ``result`` a second time to find them."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    markers = parts.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in cols else F.col(f.name)
                             for f in result.schema.fields])
    return result.unionByName(markers)


def _affected_parts(changed: DataFrame, exprs: dict) -> DataFrame:
    """Distinct partition values of the touched rows, rows with a NULL value left out."""
    cols = [e.alias(n) for n, e in exprs.items()]
    cond = F.lit(True)
    for n in exprs:
        cond = cond & F.col(n).isNotNull()
    return changed.select(*cols).where(cond).distinct()


def read_result(spark: SparkSession, result_path: str, key: str, columns: list[str]) -> DataFrame:
    """A refreshed result table without its partition column and marker rows."""
    return spark.read.parquet(result_path).where(F.col(key).isNotNull()).select(*columns)


DAILY_NET_BY_CITY_COLUMNS = ["city", "sale_date", "net", "on_time_lines", "late_lines"]
SELLER_RUNNING_NET_COLUMNS = ["seller", "sale_date", "net", "ytd_net"]
LAST_PRICE_COLUMNS = ["item", "last_sold_at", "last_unit_price", "source_file", "row_no"]

# Columns of the current lines that each result is computed from.
DAILY_NET_BY_CITY_INPUT = (*LINE_KEYS, "sold_at", "city", "net")
SELLER_RUNNING_NET_INPUT = (*LINE_KEYS, "sold_at", "seller", "net")
LAST_PRICE_INPUT = (*LINE_KEYS, "sold_at", "item", "qty", "net")
