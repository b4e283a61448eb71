"""The daily sales job: tabs -> raw datasets -> cleaned datasets -> indicator dataset -> serving table.

Every dataset is replaced atomically (see ``sinks.parquet``), so a run that
stops part-way leaves each dataset with its previous or its new complete
contents, and simply running again gives the same layers as one clean run.
The indicator job reads the cleaned datasets only after all five tabs are
written.  The indicator row is written as a dataset first and the serving
table is fed from that dataset, so the joins run once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import clean_table
from ledgerline.operators.columns import blanks_to_nulls, require_nonempty
from ledgerline.operators.indicators import sales_indicators
from ledgerline.sinks.parquet import replace_dataset, write_if_nonempty
from ledgerline.sinks.serving import CatalogServingTable, JdbcServingTable, publish
from ledgerline.sources.parquet import read_dataset
from ledgerline.sources.sheets import apply_column_types, decide_column_types, keep_expected_columns, read_tab_exports
from ledgerline.tabs import KNOWN_HEADERS

log = logging.getLogger(__name__)

SALES_TABS = tuple(KNOWN_HEADERS)

T = TypeVar("T")


def for_each_tab(step: Callable[[str], T], tabs: Iterable[str]) -> dict[str, T]:
    """Run ``step`` for every tab, submitting the tabs' Spark jobs concurrently.

    The tabs are independent, so their jobs share the cluster instead of
    queueing behind each other.  Every step is awaited; the first failure is
    raised after all of them have finished, and each tab's datasets keep their
    previous contents if its own step failed.
    """
    tabs = list(tabs)
    with ThreadPoolExecutor(max_workers=max(1, len(tabs))) as pool:
        futures = {tab: pool.submit(step, tab) for tab in tabs}
    return {tab: future.result() for tab, future in futures.items()}


@dataclass(frozen=True)
class SalesLayers:
    """Root locations of the raw, cleaned and indicator layers."""

    raw: str
    silver: str
    gold: str

    def raw_tab(self, tab: str) -> str:
        return f"{self.raw.rstrip('/')}/{tab}"

    def silver_tab(self, tab: str) -> str:
        return f"{self.silver.rstrip('/')}/{tab}"

    @property
    def indicators(self) -> str:
        return f"{self.gold.rstrip('/')}/indicadores_vendas"

    @classmethod
    def under(cls, root: str) -> SalesLayers:
        root = root.rstrip("/")
        return cls(raw=f"{root}/raw", silver=f"{root}/silver", gold=f"{root}/gold")


def ingest_sheet(tab_rows: DataFrame, tab: str, location: str) -> int:
    """One tab -> its raw dataset: header check, blanks to null, types from the values, empty tab refused.

    One aggregate pass decides the types and counts the rows (so an empty tab
    fails before anything is written); one more pass writes.  Returns the rows written.
    """
    rows = blanks_to_nulls(keep_expected_columns(tab_rows, tab))
    count, types = decide_column_types(rows)
    if count == 0:
        raise ValueError(f"tab {tab!r} has a header but no data rows")
    return replace_dataset(apply_column_types(rows, types), location)


def build_silver_tab(spark: SparkSession, layers: SalesLayers, tab: str) -> int:
    """One raw dataset -> its cleaned dataset; a failing strict cast keeps the previous cleaned data."""
    cleaned = clean_table(read_dataset(spark, layers.raw_tab(tab)), tab)
    return replace_dataset(cleaned, layers.silver_tab(tab))


def build_silver(spark: SparkSession, layers: SalesLayers, tabs: tuple[str, ...] = SALES_TABS) -> DataFrame:
    """Clean every raw tab into its own dataset; returns (tab, rows written)."""
    counts = for_each_tab(lambda tab: build_silver_tab(spark, layers, tab), tabs)
    return spark.createDataFrame(list(counts.items()), "tab string, rows bigint")


def build_gold(spark: SparkSession, layers: SalesLayers, serving: JdbcServingTable | CatalogServingTable) -> DataFrame:
    """Cleaned datasets -> indicator row -> indicator dataset -> serving table.

    Without a winner the job fails, keeping the previous indicator dataset and
    appending nothing.
    """
    silver = {tab: read_dataset(spark, layers.silver_tab(tab)) for tab in ("ItensVendas", "Produtos", "Vendas", "Clientes")}
    row = sales_indicators(silver["ItensVendas"], silver["Produtos"], silver["Vendas"], silver["Clientes"])
    if write_if_nonempty(row, layers.indicators) == 0:
        raise ValueError("no indicator row: no item, no named product or customer, or no readable date")
    published = read_dataset(spark, layers.indicators)
    publish(published, serving)
    return published


def sales_daily_run(spark: SparkSession, tabs: Mapping[str, DataFrame], layers: SalesLayers,
                    serving: JdbcServingTable | CatalogServingTable) -> DataFrame:
    """The whole daily job over the five tabs; returns the published indicator row."""
    missing = [t for t in SALES_TABS if t not in tabs]
    if missing:
        raise ValueError(f"missing tabs: {missing}")
    raw = for_each_tab(lambda tab: ingest_sheet(tabs[tab], tab, layers.raw_tab(tab)), SALES_TABS)
    log.info("raw rows per tab: %s", raw)
    build_silver(spark, layers)
    return build_gold(spark, layers, serving)


def sales_run_from_exports(spark: SparkSession, exports: str, layers: SalesLayers,
                           serving: JdbcServingTable | CatalogServingTable) -> DataFrame:
    """The whole daily job from a folder that holds one folder of export files per tab; returns the indicator row.

    All headers are checked, and every tab must have a data row, before anything is
    written; a run that fails there leaves every dataset as it was.
    """
    tabs = for_each_tab(lambda tab: read_tab_exports(spark, f"{exports.rstrip('/')}/{tab}", tab), SALES_TABS)
    for_each_tab(lambda tab: require_nonempty(tabs[tab], tab), SALES_TABS)
    return sales_daily_run(spark, tabs, layers, serving)
