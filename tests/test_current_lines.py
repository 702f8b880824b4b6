"""Current lines keep every distinct row, and only lines with repeated keys are compared whole."""

import pytest

from mercurio.operators.current import each_line_once

ROWS = [("a.xlsx", 1, "x"), ("a.xlsx", 1, "x"), ("a.xlsx", 1, "y"), ("a.xlsx", 2, "x"), ("b.xlsx", 1, None),
        ("b.xlsx", 1, None), ("b.xlsx", None, "z"), (None, None, "z"), (None, None, "z")]


@pytest.mark.parametrize("max_keys", [0, 100])
def test_each_distinct_row_stays_once(spark, max_keys):
    lines = spark.createDataFrame(ROWS, "source_file string, row_no long, item string")
    got = [tuple(r) for r in each_line_once(lines, max_keys).collect()]
    assert len(got) == len(set(got)) and set(got) == set(ROWS)


@pytest.mark.parametrize("max_keys", [0, 100])
def test_lines_with_unique_keys_are_not_shuffled(spark, max_keys):
    lines = spark.createDataFrame(ROWS, "source_file string, row_no long, item string")
    branches = each_line_once(lines, max_keys)._jdf.queryExecution().optimizedPlan().children()
    unique, repeated = (branches.apply(i).toString() for i in range(2))
    assert "Aggregate [source_file" in repeated and "Aggregate [source_file" not in unique
