"""Runnable jobs over the stored tables, each writing into a fresh run folder.

The stored ``shop_*`` tables stand for the spreadsheet tabs, and the
dealership tables for the database tables; the serving table is a Spark
catalog table in the run folder (``sinks.serving.JdbcServingTable`` is the
production choice).  Each function returns what the job left behind, read
back from the written datasets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import dealership
from ledgerline.plans import sales_job, snapshots, star_schema
from ledgerline.plans.cleaned import clean_tab
from ledgerline.plans.sales_reports import CLEAN_TABS_SQL, SALES_INDICATORS_SQL, SALES_WIDE_TABLE_SQL, sales_indicators, wide_table
from ledgerline.plans.workspace import run_folder
from ledgerline.sinks.parquet import replace_dataset
from ledgerline.sinks.serving import CatalogServingTable, publish
from ledgerline.sources.parquet import read_dataset
from ledgerline.tabs import DEALER_TABLES, read_tab, read_table

BUILD_GOLD_SQL = SALES_INDICATORS_SQL
SALES_DAILY_RUN_SQL = SALES_INDICATORS_SQL
PUBLISH_INDICATORS_SQL = f"SELECT * FROM ({SALES_INDICATORS_SQL})\nUNION ALL\nSELECT * FROM ({SALES_INDICATORS_SQL})"
SNAPSHOT_TABLE_SQL = "SELECT * FROM vehicle_sales"
SALES_WIDE_TABLE_JOB_SQL = SALES_WIDE_TABLE_SQL
SNAPSHOT_DATABASE_SQL = """
SELECT 'veiculos' AS table_name, count(*) AS rows FROM dealer_vehicles
UNION ALL SELECT 'concessionarias', count(*) FROM dealerships
UNION ALL SELECT 'vendas', count(*) FROM vehicle_sales"""
INGEST_SHEET_SQL = """
SELECT VendasID, VendedorID, ClienteID, nullif(Data, '') AS Data, CAST(trim(nullif(Total, '')) AS DOUBLE) AS Total
FROM shop_sales"""

VEHICLE_SALES_DAILY_RUN_SQL = """
SELECT s.id_veiculos, s.id_concessionarias, v.nome, d.concessionaria, count(*) AS sales, coalesce(sum(s.valor_pago), 0) AS paid,
       v.valor * count(s.valor_pago) AS list_value
FROM vehicle_sales s LEFT JOIN dealer_vehicles v USING (id_veiculos) LEFT JOIN dealerships d USING (id_concessionarias)
GROUP BY s.id_veiculos, s.id_concessionarias, v.nome, d.concessionaria, v.valor"""
SALES_STAR_SCHEMA_SQL = f"""
WITH {CLEAN_TABS_SQL},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY vendasid ORDER BY
    (vendedorid IS NOT NULL)::INT + (clienteid IS NOT NULL)::INT + (data IS NOT NULL)::INT + (total IS NOT NULL)::INT DESC,
    vendedorid DESC NULLS LAST, clienteid DESC NULLS LAST, data DESC NULLS LAST) AS place FROM cs)
SELECT ci.produtoid, ci.vendasid, ci.quantidade, ci.valortotal, ci.totalcomdesconto, n.vendedorid, n.clienteid, n.data
FROM ci LEFT JOIN numbered n ON n.vendasid = ci.vendasid AND n.place = 1"""


def serving_table_in(spark: SparkSession, root: str) -> CatalogServingTable:
    name = "indicadores_vendas_" + root.rsplit("-", 1)[-1]
    return CatalogServingTable(name=name, location=f"{root}/serving/indicadores_vendas")


def stored_tabs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {tab: read_tab(spark, folder, tab) for tab in sales_job.SALES_TABS}


def ingest_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The sales tab into its raw dataset; returns the raw rows."""
    layers = sales_job.SalesLayers.under(run_folder(spark, "ingest"))
    sales_job.ingest_sheet(read_tab(spark, folder, "Vendas"), "Vendas", layers.raw_tab("Vendas"))
    return read_dataset(spark, layers.raw_tab("Vendas"))


def _ingested_layers(spark: SparkSession, folder: str, name: str) -> sales_job.SalesLayers:
    layers = sales_job.SalesLayers.under(run_folder(spark, name))
    tabs = stored_tabs(spark, folder)
    sales_job.for_each_tab(lambda tab: sales_job.ingest_sheet(tabs[tab], tab, layers.raw_tab(tab)), tabs)
    return layers


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """All five tabs ingested, then cleaned into their datasets; returns (tab, rows)."""
    layers = _ingested_layers(spark, folder, "silver")
    return sales_job.build_silver(spark, layers)


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and cleaned layers, then the indicator dataset and one serving row."""
    layers = _ingested_layers(spark, folder, "gold")
    sales_job.build_silver(spark, layers)
    root = layers.gold.rsplit("/", 1)[0]
    return sales_job.build_gold(spark, layers, serving_table_in(spark, root))


def sales_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily job from the five tabs; returns the indicator row."""
    root = run_folder(spark, "daily")
    layers = sales_job.SalesLayers.under(root)
    return sales_job.sales_daily_run(spark, stored_tabs(spark, folder), layers, serving_table_in(spark, root))


def publish_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs of publishing the indicator row into a serving table that starts absent."""
    root = run_folder(spark, "publish")
    serving = serving_table_in(spark, root)
    row = sales_indicators(spark, folder)
    location = f"{root}/gold/indicadores_vendas"
    replace_dataset(row, location)
    for _ in range(2):
        publish(read_dataset(spark, location), serving)
    return serving.read(spark)


def sales_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The joined item-product-sale-customer table, written once as a dataset for reports to share."""
    location = f"{run_folder(spark, 'wide')}/sales_wide"
    replace_dataset(wide_table(spark, folder), location)
    return read_dataset(spark, location)


def snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle-sales table copied whole into its snapshot dataset."""
    location = f"{run_folder(spark, 'snapshot')}/vendas"
    snapshots.snapshot_table(read_table(spark, folder, DEALER_TABLES["vendas"]), location)
    return read_dataset(spark, location)


def snapshot_database(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed dealership table snapshotted; returns (table_name, rows in its snapshot)."""
    root = run_folder(spark, "snapshot-db")
    sales_job.for_each_tab(
        lambda name: snapshots.snapshot_table(read_table(spark, folder, DEALER_TABLES[name]), f"{root}/{name}"),
        DEALER_TABLES,
    )
    counts = [
        read_dataset(spark, f"{root}/{name}").groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS rows")
        for name in DEALER_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


LISTED_TABLES = ("dealer_vehicles", "dealerships", "vehicle_sales", "customer", "supplier", "nation", "region")


def snapshot_listed_tables(spark: SparkSession, folder: str, tables: tuple[str, ...] = LISTED_TABLES) -> DataFrame:
    """Every listed table of the folder copied whole, whatever its columns; returns what each snapshot holds."""
    root = run_folder(spark, "snapshot-list")
    snapshots.snapshot_listed_tables(lambda table: read_table(spark, folder, table), tables, root)
    return snapshots.describe_snapshots(spark, tables, root)


def vehicle_sales_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The dealership database through all layers: snapshots, the joined sales, and the amounts paid against list prices."""
    root = run_folder(spark, "vehicle-sales")
    sales_job.for_each_tab(
        lambda name: snapshots.snapshot_table(read_table(spark, folder, DEALER_TABLES[name]), f"{root}/raw/{name}"), DEALER_TABLES)
    sales, vehicles, dealers = (read_dataset(spark, f"{root}/raw/{name}") for name in ("vendas", "veiculos", "concessionarias"))
    replace_dataset(dealership.joined_vehicle_sales(sales, vehicles, dealers), f"{root}/silver/vendas")
    replace_dataset(dealership.paid_against_list(read_dataset(spark, f"{root}/silver/vendas")), f"{root}/gold/paid_against_list")
    return read_dataset(spark, f"{root}/gold/paid_against_list")


def sales_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup datasets with unique ids and one fact row per sale item; returns the facts."""
    tabs = {tab: clean_tab(spark, folder, tab) for tab in sales_job.SALES_TABS}
    return star_schema.write_star_schema(spark, tabs, run_folder(spark, "star"))
