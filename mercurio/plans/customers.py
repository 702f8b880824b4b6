"""Customer follow-up: who bought regularly and has stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio import params
from mercurio.functions import ts_lit
from mercurio.functions.calendar import months_before
from mercurio.functions.measures import sum_or_zero
from mercurio.plans import sql


def lost_customers(lines: DataFrame, as_of: dt.date = params.CUSTOMERS_AS_OF, quiet_months: int = params.QUIET_MONTHS,
                   active_months: int = params.ACTIVE_MONTHS) -> DataFrame:
    """Customers without a purchase in the ``quiet_months`` before ``as_of`` who used to buy.

    They bought in at least ``active_months`` calendar months of the twelve months before the
    quiet span. Returns are no purchases, and counter sales without a tax id belong to nobody.
    Each customer comes with the last purchase, its seller, and the net of those twelve months.

    Lines are first combined per customer and month, so a customer with a large share of all
    lines never lands in one task.
    """
    quiet_from = months_before(as_of, quiet_months)
    regular = (F.col("sold_at") >= ts_lit(months_before(quiet_from, 12))) & (F.col("sold_at") < ts_lit(quiet_from))
    bought = lines.where((F.col("qty") > 0) & (F.col("sold_at") < ts_lit(as_of)) & F.col("customer_tax_id").isNotNull())
    monthly = bought.groupBy("customer_tax_id", F.trunc(F.to_date("sold_at"), "month").alias("month")).agg(
        F.max(F.struct("sold_at", "source_file", "row_no", "seller")).alias("last"),
        F.max(regular.cast("int")).alias("active"), sum_or_zero(F.when(regular, F.col("net"))).alias("net"))
    customers = monthly.groupBy("customer_tax_id").agg(
        F.max("last").alias("last"), F.sum("active").alias("active_months"), F.sum("net").alias("net_12m"))
    return customers.where((F.col("last.sold_at") < ts_lit(quiet_from)) & (F.col("active_months") >= active_months)).select(
        "customer_tax_id", F.col("last.sold_at").alias("last_sold_at"), F.col("last.seller").alias("last_seller"),
        "active_months", F.col("net_12m").cast("decimal(28,4)").alias("net_12m"))


LOST_CUSTOMERS_SQL = f"""
WITH {sql.CURRENT_LINES},
t AS (SELECT DATE '{params.CUSTOMERS_AS_OF}' AS as_of,
             DATE '{params.CUSTOMERS_AS_OF}' - INTERVAL {params.QUIET_MONTHS} MONTH AS quiet_from),
k AS (SELECT l.*, t.quiet_from, sold_at >= quiet_from - INTERVAL 12 MONTH AND sold_at < quiet_from AS regular
      FROM lines l, t WHERE qty > 0 AND sold_at < as_of AND customer_tax_id IS NOT NULL),
last AS (SELECT customer_tax_id, seller FROM k
         QUALIFY row_number() OVER (PARTITION BY customer_tax_id ORDER BY sold_at DESC, source_file DESC, row_no DESC) = 1)
SELECT customer_tax_id, max(sold_at) AS last_sold_at, any_value(last.seller) AS last_seller,
       count(DISTINCT date_trunc('month', sold_at)) FILTER (WHERE regular) AS active_months,
       CAST(coalesce(sum(net) FILTER (WHERE regular), 0) AS DECIMAL(28,4)) AS net_12m
FROM k JOIN last USING (customer_tax_id) GROUP BY customer_tax_id
HAVING max(sold_at) < any_value(quiet_from) AND active_months >= {params.ACTIVE_MONTHS}
"""
