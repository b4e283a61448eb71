"""Streaming jobs: final results equal the batch answers, across restarts and batch boundaries."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, check_against_sql
from ledgerline.plans import sales_reports, streams
from ledgerline.operators.quality import unreadable_numbers
from ledgerline.plans.cleaned import clean_tab
from ledgerline.plans.snapshots import read_keyed_snapshot
from ledgerline.sources.parquet import read_dataset
from ledgerline.streaming import jobs
from ledgerline.streaming.sources import BATCH_BYTES, batch_bytes_beside, parquet_stream

STREAM_CASES = [
    (streams.streaming_item_validation, streams.STREAMING_ITEM_VALIDATION_SQL),
    (streams.streaming_revenue_by_month, streams.STREAMING_REVENUE_BY_MONTH_SQL),
    (streams.streaming_sales_indicators, streams.STREAMING_SALES_INDICATORS_SQL),
    (streams.streaming_vehicle_sales_snapshot, streams.STREAMING_VEHICLE_SALES_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_final_result_matches_batch(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    check_against_sql(query(spark, folder), sql, folder)


def _split(df, parts: int, folder: str, order_by: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files in ``order_by`` order; returns their folders."""
    # One window over the whole table: fine for the small test tables.
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_by)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i:03d}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_snapshot_stream_survives_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = spark.read.parquet(f"{sf001}/vehicle_sales.parquet")
    staged = _split(source, 4, f"{scratch}/staged", "data_inclusao")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(f"{path}/{name}", f"{landing}/{i:03d}-{name}")
        if i in (1, 3):
            # Stop and restart after the second and the last file.
            jobs.vehicle_sales_snapshot(parquet_stream(spark, landing, source.schema), f"{scratch}/snap",
                                        f"{scratch}/ck")
    got = read_keyed_snapshot(spark, f"{scratch}/snap").collect()
    assert_same_rows(got, source.collect())


def test_item_validation_restart_has_no_loss_or_repeat(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = spark.read.parquet(f"{sf001}/shop_sale_items.parquet").withColumn("__n", F.monotonically_increasing_id())
    staged = _split(source, 3, f"{scratch}/staged", "__n")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    schema = source.drop("__n").schema
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(f"{path}/{name}", f"{landing}/{i:03d}-{name}")
        jobs.validate_items(parquet_stream(spark, landing, schema), f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/clean").collect()
    expected = clean_tab(spark, sf001, "ItensVendas").collect()
    assert_same_rows(got, expected)
    numbers = ("Quantidade", "ValorUnitario", "ValorTotal", "Desconto", "TotalComDesconto")
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert_same_rows(bad, unreadable_numbers(source.drop("__n"), "ItensVendas", list(numbers)).collect())
    assert len(bad) > 100


def test_dealership_days_close_after_lateness(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = spark.read.parquet(f"{sf001}/vehicle_sales.parquet")
    _split(source, 6, f"{scratch}/staged", "data_inclusao")
    landing = f"{scratch}/staged/*"
    jobs.dealership_daily_revenue(parquet_stream(spark, landing, source.schema), f"{scratch}/daily", f"{scratch}/ck")
    daily = spark.read.parquet(f"{scratch}/daily")
    assert daily.count() > 100
    # Every emitted (dealership, day) appears once and never exceeds the batch total.
    assert daily.count() == daily.select("id_concessionarias", "dia").distinct().count()
    exact = source.groupBy("id_concessionarias", F.col("data_venda").cast("date").alias("dia")).agg(
        F.count(F.lit(1)).alias("all_sales"))
    exact = exact.withColumnRenamed("id_concessionarias", "e_id").withColumnRenamed("dia", "e_dia")
    cond = daily["id_concessionarias"].eqNullSafe(exact["e_id"]) & (daily["dia"] == exact["e_dia"])
    over = daily.join(exact, cond, "left").where(F.col("all_sales").isNull() | (F.col("sales") > F.col("all_sales")))
    assert over.count() == 0


def test_stream_indicators_equal_batch_flagship(spark, sf001):
    got = streams.streaming_sales_indicators(spark, sf001).collect()
    assert got == sales_reports.sales_indicators(spark, sf001).collect()


def test_running_revenue_restarts_without_double_counting(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = spark.read.parquet(f"{sf001}/shop_sale_items.parquet").withColumn("__n", F.monotonically_increasing_id())
    staged = _split(source, 3, f"{scratch}/staged", "__n")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    schema = source.drop("__n").schema
    static = (clean_tab(spark, sf001, "Produtos"), clean_tab(spark, sf001, "Vendas"), clean_tab(spark, sf001, "Clientes"))
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(f"{path}/{name}", f"{landing}/{i:03d}-{name}")
        # Each wave is a fresh start of the job on the same checkpoint.
        jobs.revenue_by_month(parquet_stream(spark, landing, schema), *static, f"{scratch}/months", f"{scratch}/ck")
    got = read_dataset(spark, f"{scratch}/months").collect()
    assert_same_rows(got, sales_reports.revenue_by_month(spark, sf001).collect())


def test_indicator_batches_are_read_once(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = spark.read.parquet(f"{sf0001}/shop_sale_items.parquet")
    source.repartition(2).write.parquet(f"{scratch}/landing")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    items = parquet_stream(spark, f"{scratch}/landing", source.schema).withColumn("Quantidade", counted("Quantidade"))
    static = (clean_tab(spark, sf0001, tab) for tab in ("Produtos", "Vendas", "Clientes"))
    jobs.sales_indicators(items, *static, f"{scratch}/indicators", f"{scratch}/ck")
    assert read_dataset(spark, f"{scratch}/indicators").collect() == sales_reports.sales_indicators(spark, sf0001).collect()
    assert read.value == source.count()


def test_batches_grow_with_the_tables_they_are_joined_to(spark, sf0001, monkeypatch):
    assert batch_bytes_beside(spark, sf0001, "shop_sales") == BATCH_BYTES
    monkeypatch.setattr("ledgerline.streaming.sources.BATCH_BYTES", 1)
    sizes = [os.path.getsize(f"{sf0001}/{table}.parquet") for table in ("shop_sales", "shop_customers")]
    assert batch_bytes_beside(spark, sf0001, "shop_sales", "shop_customers") == sum(sizes)
