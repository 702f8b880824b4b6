"""Ordering operators: top N overall, top N per group, and first or latest row per key.

"Latest row per key" is written as an aggregate of ``max(struct(order..., payload...))``
instead of a window: the aggregate combines map-side, so a key holding a tenth of all
lines is reduced in every task before the shuffle instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a full key order, so ties are decided)."""
    if n < 1:
        raise ValueError(f"top N needs a positive N, got {n}")
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1 to ``n`` within each group, numbered in ``rank_col``.

    Spark plans the rank filter as a group limit before the shuffle, so each task keeps
    only its local top ``n`` per group.
    """
    if n < 1:
        raise ValueError(f"top N needs a positive N, got {n}")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def _extreme_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     payload: Sequence[str], agg) -> DataFrame:
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_pick"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_pick._o{i}").alias(c) for i, c in enumerate(order) if c not in keys]
    out += [F.col(f"_pick.{c}").alias(c) for c in payload if c not in order]
    return picked.select(*out)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] = ()) -> DataFrame:
    """For each key, the row greatest in ``order`` (compared left to right).

    Order columns must not be NULL on rows that can win; returns keys, order columns
    and payload columns.
    """
    return _extreme_per_key(df, keys, order, payload, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] = ()) -> DataFrame:
    """For each key, the row least in ``order`` (for instance the lowest ``row_no``)."""
    return _extreme_per_key(df, keys, order, payload, F.min)


def with_total(df: DataFrame, measure: str, total_col: str) -> DataFrame:
    """Add the sum of ``measure`` over all rows of ``df`` to every row.

    The total is a one-row aggregate, so broadcasting it is always safe.
    """
    total = df.agg(F.sum(measure).alias(total_col))
    return df.crossJoin(F.broadcast(total))
