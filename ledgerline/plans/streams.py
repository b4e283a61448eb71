"""Streaming queries over the stored tables, each table read as a stream of its files.

Outputs and checkpoints go to a fresh run folder; each function returns the
job's output once the available input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.cleaned import CLEAN_SALE_ITEMS_SQL, clean_tab
from ledgerline.plans.sales_reports import REVENUE_BY_MONTH_SQL, SALES_INDICATORS_SQL
from ledgerline.plans.snapshots import read_keyed_snapshot
from ledgerline.plans.workspace import run_folder
from ledgerline.sources.parquet import read_dataset
from ledgerline.streaming import events, jobs
from ledgerline.streaming.sources import batch_bytes_beside, table_stream
from ledgerline.tabs import DEALER_TABLES, TAB_TABLES

STREAMING_ITEM_VALIDATION_SQL = CLEAN_SALE_ITEMS_SQL
STREAMING_REVENUE_BY_MONTH_SQL = REVENUE_BY_MONTH_SQL
STREAMING_SALES_INDICATORS_SQL = SALES_INDICATORS_SQL
STREAMING_VEHICLE_SALES_SNAPSHOT_SQL = "SELECT * FROM vehicle_sales"
STREAMING_USER_SESSIONS_SQL = """
WITH known AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
apart AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 6 HOURS, true) AS new FROM known),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM apart)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session"""
STREAMING_CLICK_PURCHASES_SQL = """
SELECT DISTINCT c.user_id, c.event_id AS click_id, p.event_id AS purchase_id, c.ts AS click_ts, p.ts AS purchase_ts
FROM events c JOIN events p ON p.user_id = c.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOURS
WHERE c.event_type = 'click' AND p.event_type = 'purchase'"""


def streaming_item_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned items from the item stream; unreadable cells go to the quarantine output."""
    root = run_folder(spark, "item-validation")
    items = table_stream(spark, folder, TAB_TABLES["ItensVendas"])
    jobs.validate_items(items, f"{root}/cleaned", f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/cleaned")


def _static_tabs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return clean_tab(spark, folder, "Produtos"), clean_tab(spark, folder, "Vendas"), clean_tab(spark, folder, "Clientes")


def _items_for_joins(spark: SparkSession, folder: str) -> DataFrame:
    """The item stream, in batches that suit a join to the whole other tabs."""
    beside = batch_bytes_beside(spark, folder, *(TAB_TABLES[tab] for tab in ("Produtos", "Vendas", "Clientes")))
    return table_stream(spark, folder, TAB_TABLES["ItensVendas"], beside)


def streaming_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-months")
    items = _items_for_joins(spark, folder)
    jobs.revenue_by_month(items, *_static_tabs(spark, folder), f"{root}/months", f"{root}/checkpoint")
    return read_dataset(spark, f"{root}/months")


def streaming_sales_indicators(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-indicators")
    items = _items_for_joins(spark, folder)
    jobs.sales_indicators(items, *_static_tabs(spark, folder), f"{root}/indicators", f"{root}/checkpoint")
    return read_dataset(spark, f"{root}/indicators")


def streaming_vehicle_sales_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-snapshot")
    rows = table_stream(spark, folder, DEALER_TABLES["vendas"])
    jobs.vehicle_sales_snapshot(rows, f"{root}/vendas", f"{root}/checkpoint")
    return read_keyed_snapshot(spark, f"{root}/vendas")


def streaming_dealership_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Closed days of amount paid per dealership from the vehicle-sales stream."""
    root = run_folder(spark, "stream-dealers")
    rows = table_stream(spark, folder, DEALER_TABLES["vendas"])
    jobs.dealership_daily_revenue(rows, f"{root}/daily", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/daily")


def streaming_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the users' events, cut at pauses of more than six hours; events may be two months late."""
    root = run_folder(spark, "stream-sessions")
    events.sessions(table_stream(spark, folder, "events"), f"{root}/sessions", f"{root}/checkpoint", late_hours=60 * 24)
    return events.read_sessions(spark, f"{root}/sessions")


def streaming_click_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases within a day after a click of the same user; events may be two months late."""
    root = run_folder(spark, "stream-clicks")
    streams = (table_stream(spark, folder, "events") for _ in range(2))
    events.click_purchases(*streams, f"{root}/matches", f"{root}/checkpoint", lateness="60 days")
    return events.read_click_purchases(spark, f"{root}/matches")
