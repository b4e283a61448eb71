"""Export files with different headers, listed snapshots, and what changed between two snapshots; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.events import with_previous_step
from ledgerline.operators.purchases import repeat_purchase_rate
from ledgerline.plans import sales_job, snapshots
from ledgerline.plans.jobs import serving_table_in
from ledgerline.plans.workspace import run_folder
from ledgerline.sinks.parquet import replace_dataset
from ledgerline.sources.parquet import read_dataset
from ledgerline.sources.sheets import read_tab_exports

FILES = {
    "Clientes": ["ClienteID,Cliente,Estado,Sexo,Status\n1,Ana,SP,f,gold\n", 'Status,Cliente,Sexo,ClienteID,Estado\nsilver,"Silva, Rui",m,2,RJ\n'],
    "Vendedores": ["VendedorID,Vendedor\n1,Bia\n"],
    "Produtos": ["ProdutoID,Produto,Preco,Cor\n10,Bike,1000,red\n", "Obs,Preco,Produto,Obs,ProdutoID\nx,50.5,Capacete,y,11\n", ""],
    "Vendas": ["VendasID,VendedorID,ClienteID,Data,Total\n100,1,1,15/01/2024,1000\n", "Data,VendasID,VendedorID,Total,ClienteID\n2024-02-03,101,1,202,2\n"],
    "ItensVendas": ["ProdutoID,VendasID,Quantidade,ValorUnitario,ValorTotal,Desconto,TotalComDesconto\n10,100,1,1000,1000,0,1000\n",
                    "TotalComDesconto,Desconto,ValorTotal,ValorUnitario,Quantidade,VendasID,ProdutoID\n202,0,202,50.5,4,101,11\n"],
}


def export(files) -> str:
    root = tempfile.mkdtemp(prefix="exports-")
    for tab, texts in files.items():
        os.makedirs(f"{root}/{tab}")
        for i, text in enumerate(texts):
            with open(f"{root}/{tab}/{i}.csv", "w", encoding="utf-8") as out:
                out.write(text)
    return root


def test_cells_follow_the_header_of_their_own_file(spark):
    root = export(FILES)
    customers = read_tab_exports(spark, f"{root}/Clientes", "Clientes")
    assert sorted((r.ClienteID, r.Cliente, r.Estado, r.Sexo, r.Status) for r in customers.collect()) == [
        ("1", "Ana", "SP", "f", "gold"), ("2", "Silva, Rui", "RJ", "m", "silver")]
    products = read_tab_exports(spark, f"{root}/Produtos", "Produtos")
    assert sorted((r.ProdutoID, r.Produto, r.Preco, r.Cor) for r in products.collect()) == [
        ("10", "Bike", "1000", "red"), ("11", "Capacete", "50.5", None)]
    with pytest.raises(ValueError, match="repeats a header"):
        read_tab_exports(spark, f"{root}/Produtos")


def test_daily_run_from_exports(spark):
    root = run_folder(spark, "exports-test")
    layers, serving = sales_job.SalesLayers.under(root), serving_table_in(spark, root)
    row = [("Capacete", 4.0, "Ana", 1000.0, "2024-01", 1000.0)]
    assert [tuple(r) for r in sales_job.sales_run_from_exports(spark, export(FILES), layers, serving).collect()] == row
    raw = {tab: read_dataset(spark, layers.raw_tab(tab)).count() for tab in sales_job.SALES_TABS}
    assert raw == {"Clientes": 2, "Vendedores": 1, "Produtos": 2, "Vendas": 2, "ItensVendas": 2}
    silver = {r.tab: r.rows for r in sales_job.build_silver(spark, layers).collect()}
    assert silver == raw
    more = FILES["Clientes"] + ["ClienteID,Cliente,Estado,Sexo,Status\n3,Eva,SP,f,gold\n"]
    for broken, message in (({"Vendas": ["VendasID,VendedorID,ClienteID,Data,Total\n"]}, "no data rows"),
                            ({"Vendas": FILES["Vendas"] + ["VendasID,Data\n1,2\n"]}, "missing"),
                            ({"Vendas": ["VendasID,Data,VendedorID,ClienteID,Total,Total\n1,2,3,4,5,6\n"]}, "repeated")):
        with pytest.raises(ValueError, match=message):
            sales_job.sales_run_from_exports(spark, export({**FILES, "Clientes": more, **broken}), layers, serving)
        assert read_dataset(spark, layers.raw_tab("Clientes")).count() == 2
        assert [tuple(r) for r in serving.read(spark).collect()] == row


def test_listed_tables_are_copied_though_one_is_missing(spark):
    tables = {"a": spark.createDataFrame([(1, None), (2, "x")], "id int, `odd.name` string"),
              "empty": spark.createDataFrame([], "id int"), "kept": spark.createDataFrame([], "id int")}
    root = run_folder(spark, "listed")
    replace_dataset(spark.createDataFrame([(7,)], "id int"), f"{root}/kept")
    names = ["gone", *tables]
    with pytest.raises(RuntimeError, match="gone"):
        snapshots.snapshot_listed_tables(tables.__getitem__, names, root)
    found = snapshots.describe_snapshots(spark, names, root)
    assert sorted(map(tuple, found.collect())) == [("a", 1, "id", 2, 2), ("a", 2, "odd.name", 2, 1), ("kept", 1, "id", 1, 1)]
    tables["a"] = tables["a"].withColumn("new", F.lit(1))
    snapshots.snapshot_listed_tables(tables.__getitem__, ["a"], root)
    assert snapshots.describe_snapshots(spark, ["a"], root).count() == 3


def test_changes_between_snapshots(spark):
    schema = "n string, id long, there double"
    before = spark.createDataFrame([("a", 1, 1.0), ("b", 2, None), (None, 3, None), ("d", 4, float("nan"))], schema)
    after = spark.createDataFrame([("a", 1, 1.0), ("B", 2, 0.0), ("c", 5, None), ("d", 4, float("nan"))], schema)
    changes = lambda x, y: sorted(map(tuple, snapshots.snapshot_changes(x, y, "id").collect()))
    assert changes(before, after) == [(2, "changed", ["n", "there"]), (3, "removed", None), (5, "added", None)]
    assert changes(after, before) == [(2, "changed", ["n", "there"]), (3, "added", None), (5, "removed", None)]
    assert changes(before, before) == []
    assert changes(before, before.withColumn("extra", F.when(F.col("id") == 1, 5))) == [(1, "changed", ["extra"])]


def test_repeat_purchases_within_ninety_days(spark):
    day = lambda n, hour=0: dt.datetime(2024, 1, 10, hour) + dt.timedelta(days=n)
    sales = [(1, 1, day(0)), (1, 2, day(90, 23)),  # the ninetieth day still counts
             (2, 3, day(0, 23)), (2, 4, day(91)),
             (3, 5, day(0)), (3, 6, day(0, 20)), (3, None, day(0, 9)),  # all on one day
             (4, 7, day(0)), (4, 7, day(5)), (4, 7, None),  # one sale, corrected
             (5, None, day(31)), (5, None, day(33)), (None, 8, day(0)), (6, 9, None)]
    got = repeat_purchase_rate(spark.createDataFrame(sales, "clienteid long, vendasid long, data timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == [("2024-01", 4, 1, 0.25), ("2024-02", 1, 1, 1.0)]


def test_previous_step_of_a_hot_user(spark):
    start = dt.datetime(2024, 1, 1)
    # A third of the events belong to one user; times tie often, and long runs of one type cross midnight.
    events = [(i % 400, start + dt.timedelta(hours=(i * 7) % 97), 1 if i % 3 == 0 else i % 11, "view" if i % 13 else ("buy", "click")[i % 2])
              for i in range(600)]
    events += [events[0], events[5], (1, None, 1, "view"), (2, start, None, "view"), (3, start, 1, None)]
    got = with_previous_step(spark.createDataFrame(events, "event_id long, ts timestamp_ntz, user_id long, event_type string"))
    want = []
    for i, ts, user, kind in events:
        known = None not in (ts, user, kind)
        before = [(t, j, k) for j, t, u, k in events if known and u == user and None not in (t, k) and k != kind and t < ts]
        t, j, k = max(before, default=(None, None, None))
        want.append((i, ts, user, kind, j, k, t))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
