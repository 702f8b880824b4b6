"""Learned reports: product-line classification and monthly demand forecasts.

Both are fitted with grouped aggregates, so training scales with the number of lines
and the fitted model is a small table joined back to the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercurio import params
from mercurio.functions import nonempty, strip_ws, trimmed_key, ts_lit
from mercurio.functions.calendar import months_before
from mercurio.functions.measures import sum_or_zero
from mercurio.operators import bounded_broadcast
from mercurio.operators.current import materialize
from mercurio.plans.inventory import keyed

MODEL_BROADCAST_MAX_ROWS = 2_000_000


def _features(lines: DataFrame) -> DataFrame:
    """Item key, code family (leading letters of the key) and first description word."""
    key = nonempty(trimmed_key("item"))
    return lines.select(
        "*", key.alias("f_item"),
        nonempty(F.regexp_extract(key, "^[A-Z]+", 0)).alias("f_prefix"),
        # The first word: cut at the first plain space (a byte search), then at any other
        # whitespace, so long descriptions are never decoded whole.
        nonempty(F.upper(F.regexp_extract(F.substring_index(strip_ws("description"), " ", 1),
                                          r"^[^\t\n\x0B\f\r\x85\p{Z}]+", 0))).alias("f_word"))


FEATURES = ("f_item", "f_prefix", "f_word")


def fit_votes(train: DataFrame) -> DataFrame:
    """``(feature, value, label)``: the most frequent label per value of every feature.

    The three features are stacked into one column so a single aggregate counts them
    all; ties go to the smallest label.
    """
    stacked = train.select("product_line", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])).alias("fv"))
    counts = (stacked.where(F.col("fv.value").isNotNull())
              .groupBy(F.col("fv.feature").alias("feature"), F.col("fv.value").alias("value"), "product_line")
              .agg(F.count(F.lit(1)).alias("n")))
    # One row per (feature, value, label): each window holds at most one row per label.
    ranked = counts.withColumn("_r", F.row_number().over(
        Window.partitionBy("feature", "value").orderBy(F.desc("n"), F.asc("product_line"))))
    return ranked.where(F.col("_r") == 1).select("feature", "value", F.col("product_line").alias("label"))


def product_line_classifier(lines: DataFrame, cutoff: dt.date = params.CLASSIFIER_CUTOFF) -> DataFrame:
    """Predicted product line of every line missing one, and of labelled lines sold from ``cutoff``.

    The model is learnt from labelled lines sold before ``cutoff``: the most frequent
    line per item code, backed off to the code's family prefix, then to the first word
    of the description, then to the overall most frequent line. ``labeled`` marks the
    held-out lines whose true product line is known.
    """
    # Lines with their three features, written once: the model and the predictions both read them.
    feats = materialize(_features(lines).select("source_file", "row_no", "sold_at", "product_line", *FEATURES))
    train = feats.where(F.col("product_line").isNotNull() & (F.col("sold_at") < ts_lit(cutoff)))
    votes = bounded_broadcast(fit_votes(train), MODEL_BROADCAST_MAX_ROWS)
    overall = train.groupBy("product_line").agg(F.count(F.lit(1)).alias("n"))
    top = overall.orderBy(F.desc("n"), "product_line").limit(1).select(F.col("product_line").alias("by_all"))
    holdout = F.col("product_line").isNotNull() & (F.col("sold_at") >= ts_lit(cutoff))
    targets = feats.where(F.col("product_line").isNull() | holdout).withColumn("labeled", holdout)
    for f in FEATURES:
        model = votes.where(F.col("feature") == f).select(F.col("value").alias(f), F.col("label").alias(f"by_{f}"))
        targets = targets.join(model, f, "left")
    # ``top`` is a single row, so broadcasting it is always safe.
    targets = targets.crossJoin(F.broadcast(top))
    predicted = F.coalesce("by_f_item", "by_f_prefix", "by_f_word", "by_all")
    return targets.select("source_file", "row_no", F.coalesce("labeled", F.lit(False)).alias("labeled"),
                          predicted.alias("predicted"))


def monthly_demand_forecast(lines: DataFrame, stock_rows: DataFrame, as_of: dt.date,
                            horizon: int = params.FORECAST_MONTHS, alpha: float = 0.3) -> DataFrame:
    """Units forecast per item for the ``horizon`` months from ``as_of``'s month, with stock cover.

    The forecast is simple exponential smoothing of the complete months before
    ``as_of`` (months without sales count 0), written in closed form: a weighted mean
    of the monthly units with weight ``alpha * (1 - alpha) ** age``. It is one grouped
    aggregate per item over its whole history, so a long one never runs through a
    sequential loop. The forecast is flat over the horizon and never below 0, also where
    returns exceed sales; ``months_of_cover`` divides total stock by it.
    """
    s = dt.date(as_of.year, as_of.month, 1)
    kept = keyed(lines.where(F.col("sold_at") < ts_lit(s)))
    monthly = kept.groupBy("item", F.trunc(F.to_date("sold_at"), "month").alias("m")).agg(
        sum_or_zero("qty").alias("units"))
    first = monthly.groupBy("item").agg(F.min("m").alias("first_m"))
    last_m = F.lit(months_before(s, 1))
    spine = first.select("item", F.explode(F.sequence("first_m", last_m, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    series = spine.join(monthly, ["item", "m"], "left").withColumn(
        "units", F.coalesce(F.col("units"), F.lit(0)).cast("double"))
    age = F.months_between(last_m, F.col("m")).cast("int")
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), age)
    fitted = series.groupBy("item").agg(
        F.greatest(F.lit(0.0), F.sum(weight * F.col("units")) / F.sum(weight)).alias("level"),
        F.count(F.lit(1)).alias("history_months"),
        F.sum(F.when(age < 12, F.col("units"))).alias("units_last_12m"))
    stock = keyed(stock_rows).groupBy("item").agg(sum_or_zero("stock").alias("stock"))
    joined = fitted.join(stock, "item", "left")
    months = F.sequence(F.lit(s), F.lit(months_before(s, -(horizon - 1))), F.expr("INTERVAL 1 MONTH"))
    out = joined.select("*", F.explode(months).alias("forecast_month"))
    cover = F.when(F.col("level") > 0, F.coalesce(F.col("stock"), F.lit(0)).cast("double") / F.col("level"))
    return out.select("item", "forecast_month", F.col("level").alias("forecast_units"),
                      "history_months", F.coalesce("units_last_12m", F.lit(0.0)).alias("units_last_12m"),
                      F.coalesce(F.col("stock"), F.lit(0)).cast("decimal(22,2)").alias("stock"),
                      cover.alias("months_of_cover"))
