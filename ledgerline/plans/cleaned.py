"""Cleaning queries over the stored tabs, one per silver rule and column function.

Every function reads the tab as stored, applies the ingest convention that an
empty-string cell is null where the rule expects it, and returns the cleaned
rows lazily.  The ``*_SQL`` constants state the same results in DuckDB SQL
over the stored tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from ledgerline.functions.dates import month_bucket as month_bucket_fn
from ledgerline.functions.dates import month_label as month_label_fn
from ledgerline.functions.dates import to_timestamp_or_null as to_timestamp_fn
from ledgerline.functions.numeric import to_double_strict as to_double_strict_fn
from ledgerline.functions.numeric import to_numeric_or_null as to_numeric_fn
from ledgerline.functions.text import capitalize as capitalize_fn
from ledgerline.functions.text import upper_case as upper_case_fn
from ledgerline.operators import cleaning
from ledgerline.operators import columns as colops
from ledgerline.plans.workspace import run_folder
from ledgerline.sinks.parquet import replace_dataset
from ledgerline.sources.parquet import read_dataset
from ledgerline.tabs import read_tab

# DuckDB: plain decimal test and date reading, shared by the SQL below.
PLAIN_DECIMAL_SQL = "regexp_full_match(trim({x}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
NUMERIC_OR_NULL_SQL = "CASE WHEN " + PLAIN_DECIMAL_SQL + " THEN CAST(trim({x}) AS DOUBLE) END"
TIMESTAMP_OR_NULL_SQL = """CASE
  WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim({x}), '%Y-%m-%d')
  WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(trim({x}), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim({x}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(trim({x}), '%d/%m/%Y')
  WHEN regexp_full_match(trim({x}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(trim({x}), '%d/%m/%Y %H:%M:%S')
END"""


def _num(x: str) -> str:
    return NUMERIC_OR_NULL_SQL.format(x=x)


def _ts(x: str) -> str:
    return TIMESTAMP_OR_NULL_SQL.format(x=x)


def _cap(x: str) -> str:
    return f"upper(substring({x}, 1, 1)) || lower(substring({x}, 2))"


CLEAN_CUSTOMERS_SQL = f"""
SELECT ClienteID AS clienteid, nullif(Cliente, '') AS cliente, nullif(Estado, '') AS estado,
       upper(nullif(Sexo, '')) AS sexo, {_cap("nullif(Status, '')")} AS status
FROM shop_customers
WHERE ClienteID IS NOT NULL AND nullif(Cliente, '') IS NOT NULL
"""

# Strict price: the stored tables hold only plain decimals, blanks and nulls.
CLEAN_PRODUCTS_SQL = f"""
SELECT ProdutoID AS produtoid, nullif(Produto, '') AS produto, {_num("nullif(Preco, '')")} AS preco
FROM shop_products
"""

CLEAN_SALES_SQL = f"""
SELECT VendasID AS vendasid, VendedorID AS vendedorid, ClienteID AS clienteid,
       {_ts("nullif(Data, '')")} AS data, {_num("nullif(Total, '')")} AS total
FROM shop_sales
"""

CLEAN_SALE_ITEMS_SQL = f"""
SELECT ProdutoID AS produtoid, VendasID AS vendasid,
       {_num("Quantidade")} AS quantidade, {_num("ValorUnitario")} AS valorunitario,
       {_num("ValorTotal")} AS valortotal, {_num("Desconto")} AS desconto,
       {_num("TotalComDesconto")} AS totalcomdesconto
FROM shop_sale_items
"""

NORMALIZE_COLUMN_NAMES_SQL = """
SELECT ProdutoID AS produtoid, VendasID AS vendasid, Quantidade AS quantidade,
       ValorUnitario AS valorunitario, ValorTotal AS valortotal, Desconto AS desconto,
       TotalComDesconto AS totalcomdesconto
FROM shop_sale_items
"""

DROP_MISSING_REQUIRED_SQL = """
SELECT * FROM shop_customers WHERE ClienteID IS NOT NULL AND Cliente IS NOT NULL
"""

REQUIRE_NONEMPTY_SQL = "SELECT * FROM shop_sellers"

CLEAN_TABLE_SQL = "SELECT * FROM shop_sellers"

UPPER_CASE_SQL = "SELECT ClienteID, Sexo, upper(Sexo) AS sexo_upper FROM shop_customers"

CAPITALIZE_SQL = f"SELECT ClienteID, Status, {_cap('Status')} AS status_cap FROM shop_customers"

TO_DOUBLE_STRICT_SQL = "SELECT ProdutoID, Preco, " + _num("nullif(Preco, '')") + " AS preco_parsed FROM shop_products"

TO_NUMERIC_OR_NULL_SQL = f"SELECT VendasID, ProdutoID, ValorTotal, {_num('ValorTotal')} AS valortotal_parsed FROM shop_sale_items"

TO_TIMESTAMP_OR_NULL_SQL = f"SELECT VendasID, Data, {_ts('Data')} AS data_parsed FROM shop_sales"

MONTH_BUCKET_SQL = f"""
SELECT VendasID, data, CAST(date_trunc('month', data) AS DATE) AS month_start
FROM (SELECT VendasID, {_ts('Data')} AS data FROM shop_sales)
"""

MONTH_LABEL_SQL = f"""
SELECT VendasID, strftime(data, '%Y-%m') AS periodo
FROM (SELECT VendasID, {_ts('Data')} AS data FROM shop_sales)
"""


def ingested_tab(spark: SparkSession, folder: str, tab: str) -> DataFrame:
    """A stored tab with the ingest convention applied: empty-string cells become null."""
    return colops.blanks_to_nulls(read_tab(spark, folder, tab))


def clean_tab(spark: SparkSession, folder: str, tab: str) -> DataFrame:
    """A stored tab cleaned by its silver rule."""
    return cleaning.clean_table(ingested_tab(spark, folder, tab), tab)


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    return colops.normalize_column_names(read_tab(spark, folder, "ItensVendas"))


def drop_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    return colops.drop_missing_required(read_tab(spark, folder, "Clientes"), ["ClienteID", "Cliente"])


def require_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    return colops.require_nonempty(read_tab(spark, folder, "Vendedores"), "Vendedores")


def write_silver(spark: SparkSession, cleaned: DataFrame, tab: str) -> DataFrame:
    """Write a cleaned tab as its silver dataset in a new run folder; returns the written rows.

    Writing evaluates every column, so a strict rule that fails stops the
    job here, before anything is replaced.
    """
    location = f"{run_folder(spark, 'silver')}/{tab}"
    replace_dataset(cleaned, location)
    return read_dataset(spark, location)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return write_silver(spark, clean_tab(spark, folder, "Clientes"), "Clientes")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return write_silver(spark, clean_tab(spark, folder, "Produtos"), "Produtos")


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return write_silver(spark, clean_tab(spark, folder, "Vendas"), "Vendas")


def clean_sale_items(spark: SparkSession, folder: str) -> DataFrame:
    return write_silver(spark, clean_tab(spark, folder, "ItensVendas"), "ItensVendas")


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The sellers tab through the rule picker: it has no rule, so it passes unchanged (with a warning)."""
    return write_silver(spark, cleaning.clean_table(read_tab(spark, folder, "Vendedores"), "Vendedores"), "Vendedores")


def upper_case(spark: SparkSession, folder: str) -> DataFrame:
    df = read_tab(spark, folder, "Clientes")
    return df.select("ClienteID", "Sexo", upper_case_fn("Sexo").alias("sexo_upper"))


def capitalize(spark: SparkSession, folder: str) -> DataFrame:
    df = read_tab(spark, folder, "Clientes")
    return df.select("ClienteID", "Status", capitalize_fn("Status").alias("status_cap"))


def to_double_strict(spark: SparkSession, folder: str) -> DataFrame:
    df = read_tab(spark, folder, "Produtos")
    return df.select("ProdutoID", "Preco", to_double_strict_fn("Preco", "Preco").alias("preco_parsed"))


def to_numeric_or_null(spark: SparkSession, folder: str) -> DataFrame:
    df = read_tab(spark, folder, "ItensVendas")
    return df.select("VendasID", "ProdutoID", "ValorTotal", to_numeric_fn("ValorTotal").alias("valortotal_parsed"))


def to_timestamp_or_null(spark: SparkSession, folder: str) -> DataFrame:
    df = read_tab(spark, folder, "Vendas")
    return df.select("VendasID", "Data", to_timestamp_fn("Data").alias("data_parsed"))


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    df = read_tab(spark, folder, "Vendas").select("VendasID", to_timestamp_fn("Data").alias("data"))
    return df.select("VendasID", "data", month_bucket_fn("data").alias("month_start"))


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    df = read_tab(spark, folder, "Vendas")
    return df.select("VendasID", month_label_fn(to_timestamp_fn("Data")).alias("periodo"))


