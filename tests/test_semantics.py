"""Semantics on small tabs built here, including odd rows (nulls, blanks, repeats, bad values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import to_timestamp_or_null
from ledgerline.functions.numeric import to_double_strict, to_numeric_or_null
from ledgerline.functions.text import capitalize
from ledgerline.operators import aggregates, cleaning, indicators, joins
from ledgerline.operators.columns import blanks_to_nulls, drop_missing_required, normalize_column_names
from ledgerline.sources.sheets import keep_expected_columns

CUSTOMERS = [(1, "Ana", "SP", "f", "gOLD"), (2, "Bruno", "RJ", "m", "silver PLUS"), (3, "Ana", "MG", "F", "platinum"),
             (4, "", "BA", "m", "gold"), (None, "Carla", "RS", "f", "silver")]
PRODUCTS = [(10, "Bike", "1000"), (11, "Capacete", "50.5"), (12, "Capacete", "60"), (13, "Luva", "20"),
            (None, "Brinde", "0")]
SALES = [(100, 1, 1, "15/01/2024", "1202"), (101, 2, 2, "03/02/2024", "2000"), (102, 1, 3, "20/02/2024", "760"),
         (103, 2, 4, "31/02/2024", "5000")]
ITEMS = [(10, 100, "1", "1000", "1000", "0", "1000"), (11, 100, "4", "50.5", "202", "0", "202"),
         (10, 101, "2", "1000", "2000", "0", "2000"), (10, 102, "1", "1000", "1000", "600", "400"),
         (12, 102, "6", "60", "360", "0", "360"), (10, 103, "5", "1000", "5000", "0", "5000"),
         (13, 101, "abc", "20", "", "0", ""), (99, 999, "50", "1", "50", "0", "50"), (None, 100, "1", "0", "0", "0", "0")]


@pytest.fixture()
def worked(spark):
    c = spark.createDataFrame(CUSTOMERS, "ClienteID bigint, Cliente string, Estado string, Sexo string, Status string")
    p = spark.createDataFrame(PRODUCTS, "ProdutoID bigint, Produto string, Preco string")
    s = spark.createDataFrame(SALES, "VendasID bigint, VendedorID bigint, ClienteID bigint, Data string, Total string")
    i = spark.createDataFrame(ITEMS, "ProdutoID bigint, VendasID bigint, Quantidade string, ValorUnitario string, "
                                     "ValorTotal string, Desconto string, TotalComDesconto string")
    clean = {tab: cleaning.clean_table(blanks_to_nulls(df), tab)
             for tab, df in (("Clientes", c), ("Produtos", p), ("Vendas", s), ("ItensVendas", i))}
    return clean["ItensVendas"], clean["Produtos"], clean["Vendas"], clean["Clientes"]


def test_customer_rule(worked):
    *_, customers = worked
    got = sorted((r.clienteid, r.sexo, r.status) for r in customers.collect())
    assert got == [(1, "F", "Gold"), (2, "M", "Silver plus"), (3, "F", "Platinum")]


def test_wide_table_keeps_every_item(worked):
    assert joins.sales_wide_table(*worked).count() == 9


def test_grouped_sums(worked):
    wide = joins.sales_wide_table(*worked)
    assert dict(aggregates.quantity_by_product(wide).collect()) == {"Capacete": 10.0, "Bike": 9.0, "Brinde": 1.0,
                                                                     "Luva": 0.0}
    assert dict(aggregates.revenue_by_customer(wide).collect()) == {"Ana": 2562.0, "Bruno": 2000.0}
    assert dict(aggregates.revenue_by_month(wide).collect()) == {"2024-02": 3360.0, "2024-01": 1202.0}


def test_indicator_row(worked):
    row = indicators.sales_indicators(*worked).collect()
    assert [tuple(r) for r in row] == [("Capacete", 10.0, "Ana", 2562.0, "2024-02", 3360.0)]


def test_indicator_row_empty_without_items(worked):
    items, products, sales, customers = worked
    assert indicators.sales_indicators(items.limit(0), products, sales, customers).count() == 0


def test_ties_go_to_smallest_name(spark):
    sums = [(kind, key, 5.0) for kind, keys in (("produto", "ba"), ("cliente", "yx"), ("periodo", "21")) for key in keys]
    row = indicators.fold_winners(spark.createDataFrame(sums, "kind string, key string, value double")).first()
    assert (row.produto_mais_vendido, row.cliente_mais_comprou, row.periodo_maior_venda) == ("a", "x", "1")


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` ClienteID ` int, `Valor Total` int")
    assert normalize_column_names(df).columns == ["clienteid", "valor total"]
    with pytest.raises(ValueError, match="collide"):
        normalize_column_names(spark.createDataFrame([(1, 2)], "A int, `a ` int"))


def test_blank_name_is_not_missing(spark):
    df = spark.createDataFrame([(1, ""), (2, None)], "id bigint, name string")
    assert [r.id for r in drop_missing_required(df, ["id", "name"]).collect()] == [1]


def test_numbers(spark):
    values = [" 1.5 ", "1e3", "1,5", "R$ 5", "1d", "1_000", "NaN", "", None, "inf", "-.5", "+2."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_numeric_or_null("v")).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, None, None, None, None, -0.5, 2.0]
    ok = spark.createDataFrame([("1000",), (" 56.3 ",), (None,), ("",)], "v string")
    assert [r[0] for r in ok.select(to_double_strict("v")).collect()] == [1000.0, 56.3, None, None]
    with pytest.raises(Exception, match="not a plain decimal"):
        spark.createDataFrame([("abc",)], "v string").select(to_double_strict("v")).collect()
    with pytest.raises(Exception, match="plain decimal"):
        spark.createDataFrame([("1e999",)], "v string").select(to_double_strict("v")).collect()


def test_dates(spark):
    values = ["03/02/2024", "2024-02-03", "1/2/2020 10:11:12", "2024-02-03 23:59:59 ", "31/02/2023", "2023-13-01",
              "00/00/0000", "unknown", "", None, "2024-2-3", "2023-01-01 24:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_timestamp_or_null("v")).collect()]
    assert got[:4] == [dt.datetime(2024, 2, 3), dt.datetime(2024, 2, 3), dt.datetime(2020, 2, 1, 10, 11, 12),
                       dt.datetime(2024, 2, 3, 23, 59, 59)]
    assert got[4:] == [None] * 8


def test_capitalize_is_not_word_wise(spark):
    df = spark.createDataFrame([("gOLD plus",), (" platinum",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(capitalize("v")).collect()] == ["Gold plus", " platinum", "", None]


def test_join_duplicates_suffixes_and_key_types(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k bigint, status string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k bigint, status string")
    joined = joins.left_join_null_safe(left, right, "k")
    assert joined.columns == ["k", "status_x", "status_y"]
    assert sorted((r.status_x, r.status_y) for r in joined.collect()) == [("a", "x"), ("a", "y"), ("b", "z")]
    text_key = spark.createDataFrame([("1", "x")], "k string, other string")
    with pytest.raises(TypeError):
        joins.left_join_null_safe(left, text_key, "k")


def test_sums_do_not_depend_on_partitioning(spark):
    items = spark.createDataFrame([(i % 7, i % 50, 0.1 * i, 0.01 * i) for i in range(2000)],
                                  "produtoid bigint, vendasid bigint, quantidade double, valortotal double")
    products = spark.range(7).select(F.col("id").alias("produtoid"), F.format_string("p%d", "id").alias("produto"))
    sales = spark.range(50).select(F.col("id").alias("vendasid"), (F.col("id") % 3).alias("clienteid"),
                                   F.lit("2024-01-01").cast("timestamp_ntz").alias("data"))
    customers = spark.range(3).select(F.col("id").alias("clienteid"), F.format_string("c%d", "id").alias("cliente"))
    one, many = (indicators.indicator_sums(i, products, sales, customers).collect() for i in (items.coalesce(1), items.repartition(16)))
    assert len(one) == 11 and sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_expected_headers(spark):
    df = spark.createDataFrame([(1, "Bike", "10", "n1", "n2")], "a bigint, b string, c string, d string, e string")
    tab = df.toDF("ProdutoID", "Produto", "Preco", "Obs", "Obs")
    assert keep_expected_columns(tab, "Produtos").columns == ["ProdutoID", "Produto", "Preco"]
    twice = df.toDF("ProdutoID", "Produto", "Preco", "Preco", "Obs")
    with pytest.raises(ValueError, match="repeated"):
        keep_expected_columns(twice, "Produtos")
    with pytest.raises(ValueError, match="known header"):
        keep_expected_columns(tab, "Planilha")


def test_cleaning_is_idempotent(worked):
    *_, customers = worked
    again = cleaning.clean_customers(customers)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, customers.collect()))


def test_no_python_udf_in_flagship_plan(worked):
    plan = indicators.sales_indicators(*worked)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from ledgerline.plans import analytics, cleaned, quality, sales_reports
    queries = [cleaned.clean_sales, cleaned.month_bucket, sales_reports.revenue_by_month,
               quality.late_entered_sales, analytics.dealership_monthly_revenue]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [sorted(map(str, q(spark, sf001).collect())) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/Sao_Paulo"]


def test_flagship_plan_never_pairs_items_and_sales(spark, sf001):
    from ledgerline.plans import sales_reports
    plan = sales_reports.sales_indicators(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    # Item rows are summed up per sale id before that exchange, and carry the number of their sales in the other one.
    assert plan.count("Exchange hashpartitioning(__sale") <= 4


def test_indicators_with_many_items_and_sales_without_an_id(spark):
    # Made-up tabs: 100,000 items and as many sales lack a sale id, which makes ten billion pairs.
    n = 100_000
    items = spark.range(n).select(
        F.lit(None).cast("bigint").alias("vendasid"), (F.col("id") % 4).alias("produtoid"),
        F.lit(1.0).alias("quantidade"), F.lit(0.5).alias("valortotal"))
    sales = spark.range(n).select(
        F.lit(None).cast("bigint").alias("vendasid"), (F.col("id") % 5).alias("clienteid"),
        F.when(F.col("id") < n // 4, F.lit("2023-05-01")).otherwise(F.lit("2024-01-01")).cast("timestamp_ntz").alias("data"))
    customers = spark.createDataFrame([(0, "a"), (1, "b"), (2, "b"), (3, "c"), (4, "d")], "clienteid bigint, cliente string")
    products = spark.createDataFrame([(0, "p"), (1, "q"), (2, "q"), (3, "r")], "produtoid bigint, produto string")
    tabs = items, products, sales, customers
    assert [tuple(r) for r in indicators.sales_indicators(*tabs).collect()] == [
        ("q", n * n / 2, "b", n * n / 5, "2024-01", 0.375 * n * n)]
    assert sorted(tuple(r) for r in indicators.yearly_indicators(*tabs).collect()) == [
        (2023, "q", n * n / 8, "b", n * n / 20, "2023-05", 0.125 * n * n),
        (2024, "q", 3 * n * n / 8, "b", 3 * n * n / 20, "2024-01", 0.375 * n * n)]


def test_empty_tab_fails_ingest_and_writes_nothing(spark):
    from ledgerline.plans.sales_job import ingest_sheet
    from ledgerline.plans.workspace import run_folder
    from ledgerline.sources.parquet import read_dataset
    location = f"{run_folder(spark, 'empty-tab')}/Vendedores"
    empty = spark.createDataFrame([], "VendedorID bigint, Vendedor string")
    with pytest.raises(ValueError, match="no data rows"):
        ingest_sheet(empty, "Vendedores", location)
    with pytest.raises(Exception):
        read_dataset(spark, location).collect()


def test_gold_without_winner_publishes_nothing(spark, worked):
    from ledgerline.plans.sales_job import SalesLayers, build_gold
    from ledgerline.plans.workspace import run_folder
    from ledgerline.sinks.parquet import replace_dataset
    from ledgerline.sinks.serving import CatalogServingTable
    root = run_folder(spark, "no-winner")
    layers = SalesLayers.under(root)
    items, products, sales, customers = worked
    # No readable sale date anywhere, so no month can win.
    undated = sales.withColumn("data", F.lit(None).cast("timestamp_ntz"))
    for tab, df in (("ItensVendas", items), ("Produtos", products), ("Vendas", undated), ("Clientes", customers)):
        replace_dataset(df, layers.silver_tab(tab))
    serving = CatalogServingTable("indicadores_sem_vencedor", f"{root}/serving")
    with pytest.raises(ValueError, match="no indicator row"):
        build_gold(spark, layers, serving)
    assert spark.catalog.tableExists("indicadores_sem_vencedor") is False
