"""Datasets for dashboards: one fact row per sale item, and lookup datasets in which every id occurs once.

The tabs repeat ids (corrections, rows pasted twice), and each repetition would
multiply revenue in a join.  Here a join by id never adds a row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.columns import normalize_column_names
from ledgerline.plans.sales_job import for_each_tab
from ledgerline.sinks.parquet import replace_dataset
from ledgerline.sources.parquet import read_dataset

# Lookup dataset of each tab, and its id.
LOOKUPS = {
    "Produtos": ("products", "produtoid"),
    "Vendas": ("sales", "vendasid"),
    "Clientes": ("customers", "clienteid"),
    "Vendedores": ("sellers", "vendedorid"),
}
FACTS = "sale_items"


def one_row_per_id(rows: DataFrame, key: str) -> DataFrame:
    """One whole row for every id that is not null: the one with the most cells filled, then the one with the largest values."""
    others = [c for c in rows.columns if c != key]
    filled = reduce(lambda x, y: x + y, [F.col(c).isNotNull().cast("int") for c in others], F.lit(0))
    kept = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(filled.alias("__filled"), *others)).alias("__kept"))
    return kept.select(*[key if c == key else F.col("__kept").getField(c).alias(c) for c in rows.columns])


def write_star_schema(spark: SparkSession, tabs: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write the lookup datasets and then the facts below ``root``, from the cleaned tabs; returns the facts.

    Each item row is one fact, those that look alike included.  It takes seller, customer and
    date from the sale kept in the lookup dataset; they are null if the sale is unknown.
    """
    root = root.rstrip("/")

    def write_lookup(tab: str) -> None:
        name, key = LOOKUPS[tab]
        replace_dataset(one_row_per_id(normalize_column_names(tabs[tab]), key), f"{root}/{name}")

    for_each_tab(write_lookup, LOOKUPS)
    sales = read_dataset(spark, f"{root}/sales").select("vendasid", "vendedorid", "clienteid", "data")
    items = tabs["ItensVendas"].select("produtoid", "vendasid", "quantidade", "valortotal", "totalcomdesconto")
    facts = items.join(sales, "vendasid", "left").select(*items.columns, "vendedorid", "clienteid", "data")
    replace_dataset(facts, f"{root}/{FACTS}")
    return read_dataset(spark, f"{root}/{FACTS}")
