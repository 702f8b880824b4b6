"""Held-out accuracy of the classifier and a brute-force check of the forecast."""

import datetime as dt

from pyspark.sql import functions as F

from mercurio import jobs
from mercurio.operators import current_lines
from mercurio.plans import learning
from mercurio.sources import read_table


def test_classifier_holdout_accuracy(spark, sf_dir):
    pred = jobs.product_line_classifier(spark, sf_dir)
    lines = current_lines(read_table(spark, sf_dir, "invoice_lines"))
    truth = lines.select("source_file", "row_no", "product_line", "sold_at")
    joined = pred.join(truth, ["source_file", "row_no"])
    rows = joined.collect()
    assert len(rows) == pred.count()
    assert all(r.predicted is not None for r in rows)
    holdout = [r for r in rows if r.labeled]
    assert holdout and all(r.sold_at >= dt.datetime(2025, 7, 1) for r in holdout)
    accuracy = sum(r.predicted == r.product_line for r in holdout) / len(holdout)
    assert accuracy >= 0.95
    unlabeled = [r for r in rows if not r.labeled]
    assert all(r.product_line is None for r in unlabeled)
    assert lines.where(F.col("product_line").isNull()).count() == len(unlabeled)
    seen = {r.product_line for r in lines.where(F.col("sold_at") < dt.datetime(2025, 7, 1)).select("product_line").distinct().collect()}
    assert {r.predicted for r in rows} <= seen


def test_forecast_is_exponential_smoothing(spark):
    # Made-up history: item A sells 10, 0 (no line), 20 units in the three months before the as-of month.
    rows = [("A", dt.datetime(2025, 5, 3), 10.0), ("A", dt.datetime(2025, 7, 9), 20.0),
            ("A", dt.datetime(2025, 8, 2), 99.0)]
    lines = spark.createDataFrame(rows, "item string, sold_at timestamp_ntz, qty double")
    stock = spark.createDataFrame([(1, "A", 30.0)], "row_no long, item string, stock double")
    out = learning.monthly_demand_forecast(lines, stock, dt.date(2025, 8, 15), horizon=2, alpha=0.5).collect()
    assert [r.forecast_month for r in out] == [dt.date(2025, 8, 1), dt.date(2025, 9, 1)]
    weights = [0.5 * 0.5 ** 2, 0.5 * 0.5, 0.5]
    level = (weights[0] * 10 + weights[1] * 0 + weights[2] * 20) / sum(weights)
    assert abs(out[0].forecast_units - level) < 1e-9
    assert abs(out[0].months_of_cover - 30.0 / level) < 1e-9
