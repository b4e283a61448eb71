"""The five spreadsheet tabs of the sales workbook and where their tables live.

Each tab has a fixed header row.  Stored tables are named after their role
(``shop_customers`` holds the ``Clientes`` tab) inside a folder the caller
names; the three dealership database tables sit beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Known header row of every tab of the sales workbook, in column order.
KNOWN_HEADERS: dict[str, tuple[str, ...]] = {
    "Clientes": ("ClienteID", "Cliente", "Estado", "Sexo", "Status"),
    "Vendedores": ("VendedorID", "Vendedor"),
    "Produtos": ("ProdutoID", "Produto", "Preco"),
    "Vendas": ("VendasID", "VendedorID", "ClienteID", "Data", "Total"),
    "ItensVendas": (
        "ProdutoID",
        "VendasID",
        "Quantidade",
        "ValorUnitario",
        "ValorTotal",
        "Desconto",
        "TotalComDesconto",
    ),
}

# Tab name -> stored table name.
TAB_TABLES: dict[str, str] = {
    "Clientes": "shop_customers",
    "Vendedores": "shop_sellers",
    "Produtos": "shop_products",
    "Vendas": "shop_sales",
    "ItensVendas": "shop_sale_items",
}

# Id column of each tab (its first column).
TAB_IDS: dict[str, str] = {tab: headers[0] for tab, headers in KNOWN_HEADERS.items()}

# Dealership database table name -> stored table name.
DEALER_TABLES: dict[str, str] = {
    "veiculos": "dealer_vehicles",
    "concessionarias": "dealerships",
    "vendas": "vehicle_sales",
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One stored table of the folder, as a lazy Parquet scan.

    The columns are those of all its files together, so a column that newer files
    have added is read too; it is null in the rows of older files.
    """
    return spark.read.option("mergeSchema", True).parquet(table_path(folder, table))


def read_tab(spark: SparkSession, folder: str, tab: str) -> DataFrame:
    """One spreadsheet tab as stored, by its exact tab name."""
    if tab not in TAB_TABLES:
        raise ValueError(f"unknown tab {tab!r}; known tabs: {', '.join(TAB_TABLES)}")
    return read_table(spark, folder, TAB_TABLES[tab])
