"""List prices over time: which price applied from when to when, and how far sales lie below it.

The history is a stored Parquet table with one row per list, code and version that names a
price, partitioned by list and by ``BUCKETS`` groups of codes. Versions that repeat a price
are kept too, marked as not starting a period, so a version that arrives late can split a
period it falls into: any order of arrival gives the same table. A merge reads and replaces
only the partitions of the codes it brings; merging the same version again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mercurio import params
from mercurio.functions import nonempty, trimmed_key
from mercurio.functions.numbers import PRICE, read_plain_number
from mercurio.operators import bounded_broadcast, first_per_key
from mercurio.operators.current import discard, materialize, overwrite_partitions
from mercurio.plans import sql

BUCKETS = 32
PERIODS_BROADCAST_MAX_ROWS = 1_000_000
_STORED = ("item string, valid_from date, row_no long, list_price decimal(18,4), starts boolean, valid_to date, "
           "change_pct double, list_name string, bucket int")
HISTORY_COLUMNS = ["list_name", "item", "valid_from", "valid_to", "list_price", "change_pct"]


def grouped_price(text: Column | str) -> Column:
    """A typed price whose thousands may be grouped either way: ``$ 12.500`` and ``12,500.00`` are 12500.

    The last separator is the decimal point if both kinds occur, or if it is the only one and not
    followed by exactly three digits. Text that then is no plain number gives NULL.
    """
    kept = F.regexp_replace(text, r"[^0-9,.\-]", "")
    digits = F.translate(kept, ",.", "")
    before, after = (F.regexp_extract(kept, r"^(.*)[,.]([^,.]*)$", group) for group in (1, 2))
    both = F.contains(kept, F.lit(",")) & F.contains(kept, F.lit("."))
    single = (F.length(kept) - F.length(digits) == 1) & ~after.rlike("^[0-9]{3}$")
    return read_plain_number(F.when(both | single, F.concat(F.translate(before, ",.", ""), F.lit("."), after)).otherwise(digits), PRICE)


def version_prices(price_rows: DataFrame) -> DataFrame:
    """The price each list version gives a code: its first row with a readable price."""
    rows = price_rows.select("list_name", nonempty(trimmed_key("item")).alias("item"), "valid_from", "row_no",
                             grouped_price("price_text").alias("list_price"))
    return first_per_key(rows.where(F.col("item").isNotNull() & F.col("list_price").isNotNull()),
                         ["list_name", "item", "valid_from"], ["row_no"], ["list_price"])


def with_periods(prices: DataFrame) -> DataFrame:
    """Mark the versions that start a period of another price, with its end and the change in percent."""
    versions = Window.partitionBy("list_name", "item").orderBy("valid_from")
    before = F.lag("list_price").over(versions)
    marked = prices.withColumn("_before", before).withColumn("starts", ~F.col("list_price").eqNullSafe(F.col("_before")))
    later = versions.rowsBetween(1, Window.unboundedFollowing)
    old, new = F.col("_before").cast("double"), F.col("list_price").cast("double")
    return marked.withColumn("valid_to", F.min(F.when(F.col("starts"), F.col("valid_from"))).over(later)).withColumn(
        "change_pct", F.when(old != 0, (new - old) / old * 100)).drop("_before")


def merge_price_versions(price_rows: DataFrame, path: str) -> None:
    """Merge list versions, in any order and also late ones, into the stored history at ``path``."""
    spark = price_rows.sparkSession
    fresh = materialize(version_prices(price_rows).withColumn("bucket", F.pmod(F.xxhash64("item"), F.lit(BUCKETS)).cast("int")))
    columns = fresh.columns
    try:
        stored = spark.read.schema(_STORED).parquet(path)
    except AnalysisException:  # nothing stored yet
        stored = None
    if stored is not None:
        lists = [row["list_name"] for row in fresh.select("list_name").distinct().collect()]
        touched = fresh.select("list_name", "bucket").distinct()
        kept = stored.where(F.col("list_name").isin(lists)).join(touched, ["list_name", "bucket"], "left_semi").select(*columns)
        both = kept.unionByName(fresh)
    else:
        both = fresh
    prices = first_per_key(both, ["list_name", "item", "valid_from"], ["row_no"], ["list_price", "bucket"])
    merged = materialize(with_periods(prices))
    overwrite_partitions(merged.select(*[part.split()[0] for part in _STORED.split(", ")]), path, ["list_name", "bucket"])
    discard(fresh)
    discard(merged)


def read_price_history(spark: SparkSession, path: str) -> DataFrame:
    """The periods of the stored history: one row per list, code and period of one price."""
    return spark.read.schema(_STORED).parquet(path).where("starts").select(*HISTORY_COLUMNS)


def price_history(price_rows: DataFrame) -> DataFrame:
    """The periods that ``price_rows`` alone give, without a stored table."""
    return with_periods(version_prices(price_rows)).where("starts").select(*HISTORY_COLUMNS)


def discount_by_seller_month(lines: DataFrame, history: DataFrame, list_name: str = params.LIST_NAME) -> DataFrame:
    """Net and list value of each seller's sales per month, and how far the first lies below the second.

    Lines are summed per seller, item and day before the prices are joined: a price is the same all
    day, and an item with a tenth of all lines then has few rows. Lines of items without a price on
    their day are only counted.
    """
    sold = lines.where((F.col("qty") > 0) & F.col("net").isNotNull() & F.col("sold_at").isNotNull() & F.col("seller").isNotNull())
    days = sold.groupBy("seller", trimmed_key("item").alias("item"), F.to_date("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("net").alias("net"), F.sum("qty").alias("qty"))
    periods = history.where(F.col("list_name") == list_name).select(F.col("item").alias("_item"), "valid_from", "valid_to", "list_price")
    in_force = (F.col("item") == F.col("_item")) & (F.col("valid_from") <= F.col("day")) & (
        F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    priced = days.join(bounded_broadcast(periods, PERIODS_BROADCAST_MAX_ROWS), in_force, "left")
    known = F.col("list_price").isNotNull()

    def total(value: Column, to: str) -> Column:
        return F.coalesce(F.sum(F.when(known, value)), F.lit(0)).cast(to)

    months = priced.groupBy("seller", F.trunc("day", "month").alias("month_start")).agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("priced_lines"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unpriced_lines"),
        total(F.col("net"), "decimal(28,4)").alias("net"),
        total(F.col("qty") * F.col("list_price"), "decimal(38,6)").alias("list_value"))
    value = F.col("list_value").cast("double")
    return months.withColumn("discount_pct", F.when(value != 0, (F.col("list_value") - F.col("net")).cast("double") / value * 100))


_KEPT = "regexp_replace(price_text, '[^0-9,.\\-]', '', 'g')"
_DIGITS = "replace(replace(kept, ',', ''), '.', '')"

_HISTORY_CTES = f"""
typed AS (SELECT list_name, {sql.trimmed_key('item')} AS item, valid_from, row_no, {_KEPT} AS kept FROM price_rows),
split AS (SELECT *, regexp_extract(kept, '^(.*)[,.]([^,.]*)$', 1) AS head, regexp_extract(kept, '^(.*)[,.]([^,.]*)$', 2) AS tail FROM typed),
numbers AS (SELECT *, CASE WHEN contains(kept, ',') AND contains(kept, '.')
                             OR length(kept) - length({_DIGITS}) = 1 AND NOT regexp_full_match(tail, '[0-9]{{3}}')
                           THEN replace(replace(head, ',', ''), '.', '') || '.' || tail ELSE {_DIGITS} END AS number FROM split),
versions AS (SELECT list_name, item, valid_from, CAST(number AS DECIMAL(18,4)) AS list_price FROM numbers
             WHERE item <> '' AND regexp_full_match(number, '-?[0-9]+(\\.[0-9]+)?')
             QUALIFY row_number() OVER (PARTITION BY list_name, item, valid_from ORDER BY row_no) = 1),
changes AS (SELECT *, lag(list_price) OVER (PARTITION BY list_name, item ORDER BY valid_from) AS before FROM versions),
history AS (SELECT list_name, item, valid_from, lead(valid_from) OVER (PARTITION BY list_name, item ORDER BY valid_from) AS valid_to,
                   list_price, CASE WHEN before <> 0 THEN (list_price - before)::DOUBLE / before::DOUBLE * 100 END AS change_pct
            FROM changes WHERE before IS DISTINCT FROM list_price)"""

PRICE_HISTORY_SQL = f"WITH {_HISTORY_CTES} SELECT * FROM history"

DISCOUNT_BY_SELLER_MONTH_SQL = f"""
WITH {sql.CURRENT_LINES}, {_HISTORY_CTES},
sold AS (SELECT l.seller, date_trunc('month', l.sold_at)::DATE AS month_start, l.net, l.qty, h.list_price
         FROM lines l LEFT JOIN history h ON h.list_name = '{params.LIST_NAME}' AND h.item = {sql.trimmed_key('l.item')}
              AND h.valid_from <= l.sold_at::DATE AND (h.valid_to IS NULL OR l.sold_at::DATE < h.valid_to)
         WHERE l.qty > 0 AND l.net IS NOT NULL AND l.sold_at IS NOT NULL AND l.seller IS NOT NULL),
sums AS (SELECT seller, month_start, count(list_price) AS priced_lines, count(*) - count(list_price) AS unpriced_lines,
                coalesce(sum(net) FILTER (WHERE list_price IS NOT NULL), 0) AS net, coalesce(sum(qty * list_price), 0) AS list_value
         FROM sold GROUP BY ALL)
SELECT *, CASE WHEN list_value <> 0 THEN (list_value - net)::DOUBLE / list_value::DOUBLE * 100 END AS discount_pct FROM sums
"""
