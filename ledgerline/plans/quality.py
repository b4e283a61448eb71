"""Data-quality queries over the stored tabs, with DuckDB SQL stating the result where it is exact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality
from ledgerline.plans.cleaned import (
    CLEAN_SALE_ITEMS_SQL,
    CLEAN_SALES_SQL,
    TIMESTAMP_OR_NULL_SQL,
    clean_tab,
)
from ledgerline.plans.workspace import run_folder
from ledgerline.sinks.parquet import replace_dataset
from ledgerline.sources.parquet import read_dataset
from ledgerline.tabs import TAB_IDS, read_tab

PLAIN = "regexp_full_match(trim({x}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"


def _ref_sql(name: str, src: str, skey: str, tgt: str, tkey: str) -> str:
    return f"""SELECT '{name}' AS reference,
       count(*) FILTER (WHERE s.{skey} IS NULL) AS null_refs,
       count(*) FILTER (WHERE s.{skey} IS NOT NULL AND t.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN s.{skey} IS NOT NULL AND t.k IS NULL THEN s.{skey} END) AS orphan_ids
FROM {src} s LEFT JOIN (SELECT DISTINCT {tkey} AS k FROM {tgt} WHERE {tkey} IS NOT NULL) t ON s.{skey} = t.k"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join([
    _ref_sql("item_product", "shop_sale_items", "ProdutoID", "shop_products", "ProdutoID"),
    _ref_sql("item_sale", "shop_sale_items", "VendasID", "shop_sales", "VendasID"),
    _ref_sql("sale_customer", "shop_sales", "ClienteID", "shop_customers", "ClienteID"),
    _ref_sql("sale_seller", "shop_sales", "VendedorID", "shop_sellers", "VendedorID"),
])


def _dup_sql(tab: str, table: str, key: str) -> str:
    return f"""SELECT '{tab}' AS tab, {key} AS id, count(*) AS rows, count(DISTINCT t) AS versions
FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"""


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dup_sql("Clientes", "shop_customers", "ClienteID"),
    _dup_sql("Vendedores", "shop_sellers", "VendedorID"),
    _dup_sql("Produtos", "shop_products", "ProdutoID"),
    _dup_sql("Vendas", "shop_sales", "VendasID"),
])


def _bad_number_sql(tab: str, table: str, column: str) -> str:
    return f"""SELECT '{tab}' AS tab, '{column}' AS column_name, CAST({table}.{TAB_IDS[tab]} AS BIGINT) AS row_id,
       {column} AS bad_value, 'not a number' AS reason
FROM {table} WHERE nullif({column}, '') IS NOT NULL AND NOT {PLAIN.format(x=column)}"""


QUARANTINE_BAD_VALUES_SQL = "\nUNION ALL\n".join(
    [
        """SELECT 'Clientes' AS tab, 'ClienteID' AS column_name, ClienteID AS row_id, CAST(NULL AS VARCHAR) AS bad_value,
       'missing required' AS reason FROM shop_customers WHERE ClienteID IS NULL""",
        """SELECT 'Clientes', 'Cliente', ClienteID, NULL, 'missing required' FROM shop_customers WHERE nullif(Cliente, '') IS NULL""",
        _bad_number_sql("Produtos", "shop_products", "Preco"),
        _bad_number_sql("Vendas", "shop_sales", "Total"),
        f"""SELECT 'Vendas', 'Data', VendasID, Data, 'not a date' FROM shop_sales
WHERE nullif(Data, '') IS NOT NULL AND ({TIMESTAMP_OR_NULL_SQL.format(x='Data')}) IS NULL""",
    ]
    + [_bad_number_sql("ItensVendas", "shop_sale_items", c)
       for c in ("Quantidade", "ValorUnitario", "ValorTotal", "Desconto", "TotalComDesconto")]
)

_BLANK = "regexp_full_match({x}, '[[:space:]\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{0085}}]*')"


def _profile_sql(tab: str, table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        blank = f"count(*) FILTER (WHERE {_BLANK.format(x=name)})" if is_text else "0"
        parts.append(f"""SELECT '{tab}' AS tab, '{name}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {name} IS NULL) AS nulls, {blank} AS blanks,
       count(DISTINCT {name}) AS distinct_values FROM {table}""")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("Clientes", "shop_customers", [("ClienteID", False), ("Cliente", True), ("Estado", True),
                                                 ("Sexo", True), ("Status", True)]),
    _profile_sql("Vendedores", "shop_sellers", [("VendedorID", False), ("Vendedor", True)]),
    _profile_sql("Produtos", "shop_products", [("ProdutoID", False), ("Produto", True), ("Preco", True)]),
    _profile_sql("Vendas", "shop_sales", [("VendasID", False), ("VendedorID", False), ("ClienteID", False),
                                           ("Data", True), ("Total", True)]),
    _profile_sql("ItensVendas", "shop_sale_items", [("ProdutoID", False), ("VendasID", False), ("Quantidade", True),
                                                    ("ValorUnitario", True), ("ValorTotal", True), ("Desconto", True),
                                                    ("TotalComDesconto", True)]),
])

SALE_TOTAL_RECONCILIATION_SQL = f"""
WITH cs AS ({CLEAN_SALES_SQL}), ci AS ({CLEAN_SALE_ITEMS_SQL}),
cand AS (SELECT DISTINCT vendasid, total FROM cs WHERE vendasid IS NOT NULL),
per AS (SELECT vendasid, count(*) AS items,
               CAST(coalesce(sum(CAST(round(valortotal, 4) AS DECIMAL(18,4))), 0) AS DOUBLE) AS item_sum
        FROM ci WHERE vendasid IS NOT NULL GROUP BY vendasid)
SELECT c.vendasid, c.total, coalesce(p.items, 0) AS items, coalesce(p.item_sum, 0.0) AS item_sum,
       c.total - coalesce(p.item_sum, 0.0) AS difference
FROM cand c LEFT JOIN per p ON c.vendasid = p.vendasid
WHERE c.total IS NULL OR abs(c.total - coalesce(p.item_sum, 0.0)) > 0.005"""

LATE_ENTERED_SALES_SQL = f"""
WITH cs AS ({CLEAN_SALES_SQL}),
r AS (SELECT DISTINCT vendasid, data FROM cs WHERE vendasid IS NOT NULL AND data IS NOT NULL),
p AS (SELECT vendasid, data, max(data) OVER (ORDER BY vendasid RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT vendasid, data, prior_max, CAST(date_diff('day', CAST(data AS DATE), CAST(prior_max AS DATE)) AS INTEGER) AS days_late
FROM p WHERE date_diff('day', CAST(data AS DATE), CAST(prior_max AS DATE)) > 30"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
WITH cs AS ({CLEAN_SALES_SQL}), ci AS ({CLEAN_SALE_ITEMS_SQL}),
h AS (SELECT clienteid, count(DISTINCT vendasid) AS sales, min(data) AS first_sale, max(data) AS last_sale
      FROM cs WHERE clienteid IS NOT NULL GROUP BY clienteid),
per AS (SELECT vendasid, count(*) AS items, sum(CAST(round(valortotal, 4) AS DECIMAL(18,4))) AS revenue
        FROM ci WHERE vendasid IS NOT NULL GROUP BY vendasid),
o AS (SELECT DISTINCT clienteid, vendasid FROM cs WHERE clienteid IS NOT NULL AND vendasid IS NOT NULL),
b AS (SELECT o.clienteid, sum(per.items) AS items, sum(per.revenue) AS revenue FROM o JOIN per ON o.vendasid = per.vendasid
      GROUP BY o.clienteid)
SELECT h.clienteid, h.sales, h.first_sale, h.last_sale, CAST(coalesce(b.items, 0) AS BIGINT) AS items,
       coalesce(CAST(b.revenue AS DOUBLE), 0.0) AS revenue
FROM h LEFT JOIN b ON h.clienteid = b.clienteid"""


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {tab: read_tab(spark, folder, tab) for tab in TAB_IDS}


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    t = _stored(spark, folder)
    return quality.orphan_references(t["ItensVendas"], t["Produtos"], t["Vendas"], t["Clientes"], t["Vendedores"])


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _stored(spark, folder)
    return quality.duplicate_keys({tab: (t[tab], TAB_IDS[tab]) for tab in ("Clientes", "Vendedores", "Produtos", "Vendas")})


def quarantine_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine dataset to a new run folder and returns what was written."""
    t = _stored(spark, folder)
    bad = quality.quarantine_bad_values(t["Clientes"], t["Produtos"], t["Vendas"], t["ItensVendas"])
    location = f"{run_folder(spark, 'quarantine')}/quarantine"
    replace_dataset(bad, location)
    return read_dataset(spark, location)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _stored(spark, folder)
    return reduce(DataFrame.unionByName, [quality.column_profile(df, tab) for tab, df in t.items()])


def sale_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sale_total_reconciliation(clean_tab(spark, folder, "Vendas"), clean_tab(spark, folder, "ItensVendas"))


def late_entered_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_entered_sales(clean_tab(spark, folder, "Vendas"))


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_purchase_summary(clean_tab(spark, folder, "Vendas"), clean_tab(spark, folder, "ItensVendas"))
