"""Money measures of an invoice line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_cost(unit_cost: Column | str = "unit_cost", qty: Column | str = "qty") -> Column:
    """Cost of the whole line: unit cost times units, exact in decimal."""
    return _col(unit_cost) * _col(qty)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles, NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != F.lit(0.0), numerator.cast("double") / den)


def margin_pct(net: Column | str = "net", cost: Column | None = None) -> Column:
    """Margin on revenue, ``(net - cost) / net * 100``; NULL on a zero or NULL operand."""
    net = _col(net)
    cost = line_cost() if cost is None else cost
    return ratio(net - cost, net) * F.lit(100.0)


def unit_price(net: Column | str = "net", qty: Column | str = "qty") -> Column:
    """Invoiced price of one unit, ``net / qty`` as a double; NULL when qty is 0."""
    return ratio(_col(net), _col(qty))


def sum_or_zero(c: Column | str) -> Column:
    """Sum where NULL terms count 0 and an all-NULL or empty group gives 0.

    The zero is added after the sum so the result keeps the sum's decimal type.
    """
    return F.coalesce(F.sum(_col(c)), F.lit(0))
