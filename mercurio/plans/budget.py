"""Budget against actual sales, per month of one year, with running totals and ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercurio import params
from mercurio.functions import in_years, ratio
from mercurio.functions.measures import sum_or_zero
from mercurio.functions.numbers import truncate_long
from mercurio.plans import sql
from mercurio.sources.workbooks import budget_by_month


def budget_vs_actual(lines: DataFrame, cells: DataFrame, year: int) -> DataFrame:
    """Months 1 to 12 of ``year``: prior-year net, budget, actual net, running sums, ratios.

    attainment = actual / budget, cum_vs_prior = actual_cum / prior_cum and
    cum_vs_budget = actual_cum / budget_cum, from unrounded amounts and NULL on a zero
    divisor; the six amounts are truncated toward zero last.
    """
    kept = lines.where(in_years("sold_at", year - 1, year))
    yr = F.year("sold_at")
    sales = kept.groupBy(F.month("sold_at").cast("int").alias("mon")).agg(
        sum_or_zero(F.when(yr == year - 1, F.col("net"))).alias("prior"),
        sum_or_zero(F.when(yr == year, F.col("net"))).alias("actual"))
    months = sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("mon"))
    joined = (months.join(sales, "mon", "left").join(budget_by_month(cells, year), "mon", "left")
              .select("mon", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                               for c in ("prior", "budget", "actual")]))
    # Twelve rows in all: the running sums are a window over one tiny partition. Amounts
    # stay exact decimals until the ratios, so truncation never sees rounding error.
    w = Window.orderBy("mon").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = joined.select("mon", "prior", "budget", "actual",
                        *[F.sum(c).over(w).alias(f"{c}_cum") for c in ("prior", "budget", "actual")])
    amounts = ["prior", "prior_cum", "budget", "budget_cum", "actual", "actual_cum"]
    return cum.select(
        F.lit(year).cast("int").alias("yr"), "mon",
        *[truncate_long(c).alias(c) for c in amounts],
        ratio(F.col("actual"), F.col("budget")).alias("attainment"),
        ratio(F.col("actual_cum"), F.col("prior_cum")).alias("cum_vs_prior"),
        ratio(F.col("actual_cum"), F.col("budget_cum")).alias("cum_vs_budget"))


_NUM = "^-?[0-9]+(\\.[0-9]+)?$"

BUDGET_VS_ACTUAL_SQL = f"""
WITH {sql.CURRENT_LINES},
s AS (SELECT month(sold_at) AS mon,
             coalesce(sum(CASE WHEN year(sold_at) = {params.YEAR - 1} THEN net END), 0) AS prior,
             coalesce(sum(CASE WHEN year(sold_at) = {params.YEAR} THEN net END), 0) AS actual
      FROM lines WHERE year(sold_at) IN ({params.YEAR - 1}, {params.YEAR}) GROUP BY 1),
books AS (SELECT DISTINCT file, sheet_no FROM sheet_cells
          WHERE sheet = 'Ppto año' AND row_no = 3 AND col_no = 4 AND {sql.strip_ws('value')} = '{params.YEAR}'),
b AS (SELECT c.row_no - 6 AS mon,
             sum(coalesce(CASE WHEN regexp_matches({sql.strip_ws('c.value')}, '{_NUM}')
                               THEN TRY_CAST({sql.strip_ws('c.value')} AS DECIMAL(38,18)) END, 0)) AS budget
      FROM sheet_cells c JOIN books k ON c.file = k.file AND c.sheet_no = k.sheet_no
      WHERE c.sheet = 'Ppto año' AND c.col_no = 7 AND c.row_no BETWEEN 7 AND 18 GROUP BY 1),
m AS (SELECT CAST(r AS INTEGER) AS mon FROM range(1, 13) t(r)),
j AS (SELECT m.mon, coalesce(s.prior, 0) AS prior, coalesce(b.budget, 0) AS budget,
             coalesce(s.actual, 0) AS actual
      FROM m LEFT JOIN s ON m.mon = s.mon LEFT JOIN b ON m.mon = b.mon),
c AS (SELECT *, sum(prior) OVER (ORDER BY mon) AS prior_cum, sum(budget) OVER (ORDER BY mon) AS budget_cum,
             sum(actual) OVER (ORDER BY mon) AS actual_cum FROM j)
SELECT {params.YEAR} AS yr, mon, CAST(trunc(prior) AS BIGINT) AS prior, CAST(trunc(prior_cum) AS BIGINT) AS prior_cum,
       CAST(trunc(budget) AS BIGINT) AS budget, CAST(trunc(budget_cum) AS BIGINT) AS budget_cum,
       CAST(trunc(actual) AS BIGINT) AS actual, CAST(trunc(actual_cum) AS BIGINT) AS actual_cum,
       CAST(actual AS DOUBLE) / nullif(CAST(budget AS DOUBLE), 0) AS attainment,
       CAST(actual_cum AS DOUBLE) / nullif(CAST(prior_cum AS DOUBLE), 0) AS cum_vs_prior,
       CAST(actual_cum AS DOUBLE) / nullif(CAST(budget_cum AS DOUBLE), 0) AS cum_vs_budget
FROM c
"""
