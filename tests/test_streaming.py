"""The current-lines stream and its result tables equal the batch results, also after a restart."""

import datetime as dt
import uuid
from decimal import Decimal
from pathlib import Path

import pytest

from mercurio.operators import current_lines
from mercurio.streaming import current_table, derived
from mercurio.streaming.current_table import LINE_SCHEMA, read_current_table, start_current_lines_stream


def _line(row_no, day, city, seller, item, loaded_at):
    return ("north.xlsx", row_no, loaded_at, "F1", None, dt.datetime(2024, 3, day, 9), item, None, seller, city,
            None, None, Decimal(2), Decimal(10), Decimal(1))


def _written_tables(root):
    return set(Path(root.removeprefix("file:")).glob("mercurio-*"))


def test_restart_between_upsert_and_refresh_forgets_removed_rows(spark):
    root = spark.sparkContext.getCheckpointDir()
    work, tables_before = f"{root}/{uuid.uuid4().hex}", _written_tables(root)
    first, second = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2)
    results = {
        "city": (derived.refresh_daily_net_by_city, derived.daily_net_by_city, derived.DAILY_NET_BY_CITY_COLUMNS),
        "seller": (derived.refresh_seller_running_net, derived.seller_running_net, derived.SELLER_RUNNING_NET_COLUMNS),
        "item": (derived.refresh_last_price, derived.last_price_per_item, derived.LAST_PRICE_COLUMNS)}
    refreshers = [refresh(f"{work}/{key}") for key, (refresh, _, _) in results.items()]

    def land_and_load(rows, *before):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        load(*before)

    def load(*before):
        start_current_lines_stream(spark, f"{work}/landing", f"{work}/current", f"{work}/stream",
                                   [*before, *refreshers]).awaitTermination()

    def stop(*_):
        raise RuntimeError("stopped after the upsert")

    kept = (1, 1, "Cali", "Ana", "A1")
    land_and_load([_line(*kept, first), _line(2, 2, "Pasto", "Luis", "B2", first)])
    assert derived.read_result(spark, f"{work}/city", "city", ["city"]).count() == 2
    # The workbook is loaded again without its second row, and the run stops before the refreshers.
    with pytest.raises(Exception, match="stopped after the upsert"):
        land_and_load([_line(*kept, second)], stop)
    load()

    current = read_current_table(spark, f"{work}/current")
    assert [r.row_no for r in current.collect()] == [1]
    for key, (_, compute, columns) in results.items():
        got = derived.read_result(spark, f"{work}/{key}", key, columns).collect()
        assert got == compute(current_lines(current)).select(*columns).collect()
        assert len(got) == 1
    assert _written_tables(root) == tables_before  # finished batches leave no merged tables


def test_results_are_computed_once_per_batch(spark):
    parts = spark.createDataFrame([(1,), (2,)], "bucket int")
    result = spark.createDataFrame([("A1", 1), ("B2", 1)], "item string, bucket int").localCheckpoint()
    marked = derived._with_markers(result, parts, "bucket")
    assert sorted(marked.collect(), key=str) == sorted([("A1", 1), ("B2", 1), (None, 1), (None, 2)], key=str)
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0


def test_lines_are_read_again_only_for_touched_workbooks(spark, tmp_path):
    lines = spark.createDataFrame([("a", 1, "Cali"), ("b", 1, "Cali"), ("b", 2, "Pasto")],
                                  "source_file string, row_no long, city string")
    current = f"{tmp_path}/current"
    lines.write.partitionBy("source_file").parquet(current)
    read = []

    def share(frame):
        read.append(frame.select("source_file"))
        return frame.groupBy("source_file", "city").count()

    for touched, expected in (("a", {"a", "b"}), ("b", {"b"})):  # nothing is stored before the first call
        shares = derived._updated_shares(spark, current, lines.where(f"source_file = '{touched}'"),
                                         f"{tmp_path}/result", share)
        assert {r.source_file for r in read[-1].collect()} == expected
        assert {(r.source_file, r.city) for r in shares.collect()} == {("a", "Cali"), ("b", "Cali"), ("b", "Pasto")}


def test_streamed_lines_are_written_from_where_they_are_read(spark, tmp_path, monkeypatch):
    plans, write = [], current_table.write_partitions

    def written(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().children())
        write(df, *args)

    monkeypatch.setattr(current_table, "write_partitions", written)
    loaded = dt.datetime(2024, 4, 1)
    rows = [_line(1, 1, "Cali", "Ana", "A1", loaded), _line(2, 2, "Pasto", "Luis", "B2", loaded)]
    batch = spark.createDataFrame([*rows, rows[0]], LINE_SCHEMA)
    merged, _ = current_table.upsert_current_lines(batch, f"{tmp_path}/current", f"{tmp_path}/replaced")
    assert sorted(r.row_no for r in merged.collect()) == [1, 2]
    *unique, copied = ["Rebalance" in plans[0].apply(i).toString() for i in range(plans[0].size())]
    assert unique and not any(unique) and copied


def test_table_for_one_result_keeps_only_the_columns_it_needs(spark):
    work = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    load = dt.datetime(2024, 4, 1)
    lines = spark.createDataFrame([_line(1, 1, "Cali", "Ana", "A1", load), _line(1, 1, "Cali", "Ana", "A1", load),
                                   _line(2, 2, "Pasto", "Luis", "B2", load)], LINE_SCHEMA)
    lines.coalesce(1).write.parquet(f"{work}/landing")
    start_current_lines_stream(spark, f"{work}/landing", f"{work}/current", f"{work}/stream",
                               [derived.refresh_daily_net_by_city(f"{work}/city")],
                               columns=derived.DAILY_NET_BY_CITY_INPUT).awaitTermination()
    assert set(spark.read.parquet(f"{work}/current").columns) == set(derived.DAILY_NET_BY_CITY_INPUT)
    got = derived.read_result(spark, f"{work}/city", "city", derived.DAILY_NET_BY_CITY_COLUMNS)
    assert sorted(got.collect()) == sorted(derived.daily_net_by_city(lines.distinct()).collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
