"""Versions across snapshots, forgotten customers, lookup datasets and revenue counted once; all rows are made up."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import aggregates, dealership, joins, returning
from ledgerline.plans import erasure, history, star_schema
from ledgerline.plans.sales_job import SalesLayers
from ledgerline.plans.workspace import run_folder
from ledgerline.sinks.parquet import drop_older_versions, replace_dataset
from ledgerline.sources.parquet import read_dataset

DAYS = [dt.date(2024, 1, day) for day in range(1, 7)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_across_snapshots(spark):
    location = f"{run_folder(spark, 'history-test')}/t"
    table = lambda *rows: spark.createDataFrame(rows, "id long, `a.b` string, n double")
    snapshots = [
        table((1, "x", 1.0), (2, None, None), (3, "z", 3.0)),
        table((1, "x", 1.0), (2, None, 2.0), (4, "w", None)),
        table(),
        table((1, "x", 1.0), (3, "z", 3.0)),
    ]
    for day, snapshot in zip(DAYS, snapshots):
        history.add_snapshot(snapshot, day, location, "id")
    want = [(1, "x", 1.0, DAYS[0], DAYS[2]), (1, "x", 1.0, DAYS[3], None), (2, None, None, DAYS[0], DAYS[1]), (2, None, 2.0, DAYS[1], DAYS[2]),
            (3, "z", 3.0, DAYS[0], DAYS[1]), (3, "z", 3.0, DAYS[3], None), (4, "w", None, DAYS[1], DAYS[2])]
    assert rows_of(history.read_history(spark, location)) == sorted(want, key=str)
    for day, snapshot in zip(DAYS, snapshots):
        assert rows_of(history.read_snapshot(spark, location, day)) == rows_of(snapshot)

    history.add_snapshot(snapshots[3], DAYS[3], location, "id")
    assert rows_of(history.read_history(spark, location)) == sorted(want, key=str)
    with pytest.raises(ValueError, match="later"):
        history.add_snapshot(snapshots[1], DAYS[1], location, "id")

    # A corrected snapshot of the same day replaces the first one, and a new column starts new versions where it is filled.
    history.add_snapshot(table((1, "y", 1.0)), DAYS[3], location, "id")
    assert rows_of(history.read_snapshot(spark, location, DAYS[3])) == [(1, "y", 1.0)]
    wider = table((1, "y", 1.0), (5, "v", 5.0)).withColumn("extra", F.when(F.col("id") == 5, "new"))
    history.add_snapshot(wider, DAYS[4], location, "id")
    held = history.read_history(spark, location).where("valid_to IS NULL")
    assert rows_of(held.select("id", "extra", "valid_from")) == [(1, None, DAYS[3]), (5, "new", DAYS[4])]


def stored_sales(spark):
    """Datasets in which customer 5 bought twice, and customer 9 only occurs in a sale."""
    root = run_folder(spark, "erasure-test")
    layers, wide = SalesLayers.under(root), f"{root}/wide"
    customers = spark.createDataFrame([(5, "Ana", "SP", "F", "Gold"), (5, "Ana", "SP", "F", "Silver"), (6, "Rui", "RJ", "M", None),
                                       (None, "Eva", None, None, None)], "ClienteID long, Cliente string, Estado string, Sexo string, Status string")
    sales = spark.createDataFrame([(1, 5, 10.0), (2, 5, 20.0), (3, 6, 30.0), (4, None, 40.0), (5, 9, 50.0)], "VendasID long, ClienteID long, Total double")
    for tab, rows in (("Clientes", customers), ("Vendas", sales)):
        replace_dataset(rows, layers.raw_tab(tab))
        replace_dataset(rows.toDF(*[c.lower() for c in rows.columns]), layers.silver_tab(tab))
    joined = joins.left_join_null_safe(read_dataset(spark, layers.silver_tab("Vendas")), read_dataset(spark, layers.silver_tab("Clientes")), "clienteid")
    replace_dataset(joined, wide)
    return layers, wide


def test_erased_customers_leave_their_sales(spark, caplog):
    layers, wide = stored_sales(spark)
    before = read_dataset(spark, wide)
    revenue = before.groupBy("vendasid").agg(F.sum("total"))
    want = rows_of(revenue)
    # The ids come from a dataset that loses them.
    ids = read_dataset(spark, layers.raw_tab("Vendas")).where("ClienteID IN (5, 9)").select("ClienteID")
    found = {r.dataset: (r.erased, r.rows) for r in erasure.erase_customers(spark, ids, layers, wide).collect()}
    assert found == {"raw/Clientes": (2, 2), "silver/Clientes": (2, 2), "raw/Vendas": (3, 5), "silver/Vendas": (3, 5), "wide": (5, 7)}
    after = read_dataset(spark, wide)
    assert after.columns == before.columns
    assert rows_of(after.groupBy("vendasid").agg(F.sum("total"))) == want
    assert {tuple(r) for r in after.select(*erasure.PERSONAL_COLUMNS).distinct().collect()} == {
        (6, "Rui", "RJ", "M", None), (None, "Eva", None, None, None), (None,) * 5}
    assert rows_of(read_dataset(spark, layers.raw_tab("Vendas"))) == [
        (1, None, 10.0), (2, None, 20.0), (3, 6, 30.0), (4, None, 40.0), (5, None, 50.0)]
    for location in (wide, layers.raw_tab("Clientes"), layers.silver_tab("Vendas")):
        assert drop_older_versions(spark, location) == []  # no stored copy but the current one

    ids = spark.createDataFrame([(5,), (9,), (5,), (None,)], "id long")
    again = erasure.erase_customers(spark, ids, layers, wide)
    assert {r.erased for r in again.collect()} == {0}


def test_older_copies_of_other_processes_are_named(spark, caplog, monkeypatch):
    layers, wide = stored_sales(spark)
    monkeypatch.setattr("ledgerline.sinks.parquet._written", {})  # as if an earlier process had written the datasets
    with caplog.at_level(logging.WARNING):
        erasure.erase_customers(spark, spark.createDataFrame([(6,)], "id long"), layers, wide)
    assert sum("remove" in message and "version=" in message for message in caplog.messages) == 5


def test_lookup_datasets_never_add_rows(spark):
    day = dt.datetime(2024, 1, 5)
    sales = spark.createDataFrame([(1, 2, 3, None, 9.0), (1, 2, 3, day, 8.0), (1, 2, 3, day, 8.0), (2, None, None, None, None), (None, 1, 1, day, 1.0)],
                                  "vendasid long, vendedorid long, clienteid long, data timestamp_ntz, total double")
    items = spark.createDataFrame([(7, 1), (7, 1), (8, 2), (8, None), (9, 99)], "produtoid long, vendasid long").select(
        "*", *[F.lit(1.5).alias(c) for c in ("quantidade", "valortotal", "totalcomdesconto")])
    tabs = {"ItensVendas": items, "Vendas": sales, "Produtos": spark.createDataFrame([(7, "a"), (7, "b"), (None, "c")], "produtoid long, produto string"),
            "Clientes": spark.createDataFrame([(3, "Ana")], "clienteid long, cliente string"),
            "Vendedores": spark.createDataFrame([(2, None), (2, "Bia")], "VendedorID long, Vendedor string")}
    root = run_folder(spark, "star-test")
    facts = star_schema.write_star_schema(spark, tabs, root)
    assert rows_of(facts.select("produtoid", "vendasid", "vendedorid", "clienteid", "data")) == sorted(
        [(7, 1, 2, 3, day)] * 2 + [(8, 2, None, None, None), (8, None, None, None, None), (9, 99, None, None, None)], key=str)
    for name, key in star_schema.LOOKUPS.values():
        lookup = read_dataset(spark, f"{root}/{name}")
        assert lookup.count() == lookup.where(F.col(key).isNotNull()).select(key).distinct().count()
        assert facts.join(lookup, key, "left").count() == 5
    assert rows_of(read_dataset(spark, f"{root}/sellers")) == [(2, "Bia")]


def test_revenue_counted_once(spark):
    january, march = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 1)
    items = spark.createDataFrame([(7, 1, 10.0), (7, 1, 10.0), (8, 2, 0.5), (8, None, 4.0), (8, 3, None)], "produtoid long, vendasid long, valortotal double")
    products = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "produtoid long, produto string")
    sales = spark.createDataFrame([(1, 1, march), (1, 1, january), (2, 2, january), (None, 1, march), (4, 1, None)], "vendasid long, clienteid long, data timestamp_ntz")
    customers = spark.createDataFrame([(1, "Ana"), (2, "Rui"), (2, "Rui")], "clienteid long, cliente string")
    sums = joins.sums_per_sale(items, products, sales, customers, ("valortotal",), sale_columns=("data",))
    assert rows_of(aggregates.revenue_overcount(sums, items, sales)) == [("2024-01", 41.0, 20.5, 20.5), ("2024-03", 44.0, 0.0, 44.0)]


def test_paid_against_list_prices(spark):
    sales = spark.createDataFrame([(1, 1, 5, 10), (2, 1, 5, None), (3, 1, None, 7), (4, 2, 5, None), (5, None, None, 3), (6, 99, 98, 1)],
                                  "id_vendas long, id_veiculos long, id_concessionarias long, paid int")
    sales = sales.select("*", F.col("paid").cast("decimal(12,2)").alias("valor_pago"), F.lit("sale").alias("data_inclusao")).drop("paid")
    vehicles = spark.createDataFrame([(1, "Uno", 12), (2, "Gol", None)], "id_veiculos long, nome string, valor int")
    dealers = spark.createDataFrame([(5, "Norte", "dealer")], "id_concessionarias long, concessionaria string, data_inclusao string")
    joined = dealership.joined_vehicle_sales(sales, vehicles.withColumn("valor", F.col("valor").cast("decimal(12,2)")), dealers)
    assert joined.count() == 6 and {r[0] for r in joined.select("data_inclusao").collect()} == {"sale"}
    got = {tuple(r)[:2]: tuple(r)[2:5] + tuple(None if v is None else float(v) for v in tuple(r)[5:]) for r in dealership.paid_against_list(joined).collect()}
    assert got == {(1, 5): ("Uno", "Norte", 2, 10.0, 12.0), (1, None): ("Uno", None, 1, 7.0, 12.0), (2, 5): ("Gol", "Norte", 1, 0.0, None),
                   (None, None): (None, None, 1, 3.0, None), (99, 98): (None, None, 1, 1.0, None)}


def test_return_scores_learn_who_comes_back(spark):
    # Even customers buy every 60 days, odd ones bought once, in different months.
    start = dt.datetime(2020, 1, 1)
    sales = [(c, start + dt.timedelta(days=c + 60 * i)) for c in range(0, 60, 2) for i in range(24)]
    sales += [(c, start + dt.timedelta(days=20 * c)) for c in range(1, 60, 2)]
    sales = spark.createDataFrame(sales * 2 + [(None, start), (99, None)], "clienteid long, data timestamp_ntz")
    customers = returning.purchase_days(sales)
    last_day = (start + dt.timedelta(days=58 + 60 * 23)).date()
    errors = returning.held_out_errors(customers, last_day).first()
    assert errors.model_error < 0.5 * errors.one_rate_error and errors.buyers_score > errors.others_score + 0.5
    scores = {r.clienteid: r.probability for r in returning.return_scores(customers, last_day, returning.learn(customers, last_day)).collect()}
    assert set(scores) == set(range(60)) and all(0 <= p <= 1 for p in scores.values())
    assert min(scores[c] for c in range(0, 60, 2)) > max(scores[c] for c in range(1, 60, 2))


def test_return_scores_of_a_short_history(spark):
    customers = returning.purchase_days(spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "clienteid long, data timestamp_ntz"))
    day = dt.date(2024, 1, 1)
    assert [tuple(r) for r in returning.return_scores(customers, day, returning.learn(customers, day)).collect()] == [(1, 0.5, 0.0)]
