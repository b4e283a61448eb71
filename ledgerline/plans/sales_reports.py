"""Sales reports over the cleaned tabs: the wide table, grouped sums, winners and the indicator row.

Each ``*_SQL`` constant states the query's result in DuckDB SQL over the
stored tables (registered as views under their names); tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label
from ledgerline.functions.text import blank_to_null
from ledgerline.operators import aggregates, indicators, joins, ranking
from ledgerline.plans.cleaned import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SALE_ITEMS_SQL,
    CLEAN_SALES_SQL,
    clean_tab,
)
from ledgerline.staging import Stage
from ledgerline.tabs import read_tab, read_table

# DuckDB: the four cleaned tabs and the wide table built from them.
CLEAN_TABS_SQL = f"""
ci AS ({CLEAN_SALE_ITEMS_SQL}),
cp AS ({CLEAN_PRODUCTS_SQL}),
cs AS ({CLEAN_SALES_SQL}),
cc AS ({CLEAN_CUSTOMERS_SQL})"""

ITEMS_PRODUCTS_SQL = """
SELECT ci.*, cp.produto, cp.preco
FROM ci LEFT JOIN cp ON ci.produtoid IS NOT DISTINCT FROM cp.produtoid"""

ITEMS_SALES_SQL = f"""
SELECT ip.*, cs.vendedorid, cs.clienteid, cs.data, cs.total
FROM ({ITEMS_PRODUCTS_SQL}) ip LEFT JOIN cs ON ip.vendasid IS NOT DISTINCT FROM cs.vendasid"""

WIDE_SQL = f"""
SELECT isl.*, cc.cliente, cc.estado, cc.sexo, cc.status
FROM ({ITEMS_SALES_SQL}) isl LEFT JOIN cc ON isl.clienteid IS NOT DISTINCT FROM cc.clienteid"""


def _sum_sql(x: str) -> str:
    return f"CAST(coalesce(sum(CAST(round({x}, 4) AS DECIMAL(18,4))), 0) AS DOUBLE)"


def _with_wide(body: str) -> str:
    return f"WITH {CLEAN_TABS_SQL},\nwide AS ({WIDE_SQL})\n{body}"


JOIN_ITEMS_PRODUCTS_SQL = f"WITH {CLEAN_TABS_SQL}\n{ITEMS_PRODUCTS_SQL}"
JOIN_ITEMS_SALES_SQL = f"WITH {CLEAN_TABS_SQL}\n{ITEMS_SALES_SQL}"
JOIN_SALES_CUSTOMERS_SQL = f"WITH {CLEAN_TABS_SQL}\n{WIDE_SQL}"
SALES_WIDE_TABLE_SQL = JOIN_SALES_CUSTOMERS_SQL

QUANTITY_BY_PRODUCT_SQL = _with_wide(
    f"SELECT produto, {_sum_sql('quantidade')} AS qtd_vendida FROM wide WHERE produto IS NOT NULL GROUP BY produto"
)
REVENUE_BY_CUSTOMER_SQL = _with_wide(
    f"SELECT cliente, {_sum_sql('valortotal')} AS valor_total_comprado FROM wide WHERE cliente IS NOT NULL GROUP BY cliente"
)
REVENUE_BY_MONTH_SQL = _with_wide(
    f"SELECT strftime(data, '%Y-%m') AS periodo, {_sum_sql('valortotal')} AS valor_periodo "
    "FROM wide WHERE data IS NOT NULL GROUP BY 1"
)
TOP_PRODUCT_SQL = _with_wide(
    f"SELECT produto AS produto_mais_vendido, {_sum_sql('quantidade')} AS qtd_vendida FROM wide "
    "WHERE produto IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"
)
TOP_CUSTOMER_SQL = _with_wide(
    f"SELECT cliente AS cliente_mais_comprou, {_sum_sql('valortotal')} AS valor_total_comprado FROM wide "
    "WHERE cliente IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"
)
TOP_MONTH_SQL = _with_wide(
    f"SELECT strftime(data, '%Y-%m') AS periodo_maior_venda, {_sum_sql('valortotal')} AS valor_periodo FROM wide "
    "WHERE data IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"
)
INDICATORS_FROM_WIDE_SQL = f"""
p AS (SELECT produto AS produto_mais_vendido, {_sum_sql('quantidade')} AS qtd_vendida FROM wide
      WHERE produto IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
c AS (SELECT cliente AS cliente_mais_comprou, {_sum_sql('valortotal')} AS valor_total_comprado FROM wide
      WHERE cliente IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
m AS (SELECT strftime(data, '%Y-%m') AS periodo_maior_venda, {_sum_sql('valortotal')} AS valor_periodo FROM wide
      WHERE data IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT * FROM p CROSS JOIN c CROSS JOIN m"""
SALES_INDICATORS_SQL = f"WITH {CLEAN_TABS_SQL},\nwide AS ({WIDE_SQL}),{INDICATORS_FROM_WIDE_SQL}"
ASSEMBLE_INDICATOR_ROW_SQL = SALES_INDICATORS_SQL

SALES_INDICATORS_MAPPED_SQL = f"""
WITH wide AS (
  SELECT p_name AS produto, c_name AS cliente, o_orderdate AS data,
         l_quantity AS quantidade, l_extendedprice AS valortotal
  FROM lineitem
  LEFT JOIN part     ON l_partkey  IS NOT DISTINCT FROM p_partkey
  LEFT JOIN orders   ON l_orderkey IS NOT DISTINCT FROM o_orderkey
  LEFT JOIN customer ON o_custkey  IS NOT DISTINCT FROM c_custkey
),{INDICATORS_FROM_WIDE_SQL}"""

TOP_PRODUCTS_BY_UNITS_SQL = _with_wide(
    f"""SELECT CAST(row_number() OVER (ORDER BY qtd_vendida DESC, produto) AS INTEGER) AS rank, produto, qtd_vendida
FROM (SELECT produto, {_sum_sql('quantidade')} AS qtd_vendida FROM wide WHERE produto IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10"""
)
TOP_CUSTOMERS_BY_REVENUE_SQL = _with_wide(
    f"""SELECT CAST(row_number() OVER (ORDER BY valor_total_comprado DESC, cliente) AS INTEGER) AS rank, cliente,
       valor_total_comprado
FROM (SELECT cliente, {_sum_sql('valortotal')} AS valor_total_comprado FROM wide WHERE cliente IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10"""
)
REVENUE_BY_STATE_SQL = _with_wide(
    f"""SELECT upper(trim(estado)) AS estado, {_sum_sql('valortotal')} AS revenue, {_sum_sql('quantidade')} AS units
FROM wide WHERE nullif(upper(trim(estado)), '') IS NOT NULL GROUP BY 1"""
)
REVENUE_BY_SELLER_SQL = _with_wide(
    f"""SELECT vendedorid, {_sum_sql('valortotal')} AS revenue, {_sum_sql('quantidade')} AS units,
       count(DISTINCT vendasid) AS sales
FROM wide WHERE vendedorid IS NOT NULL GROUP BY 1"""
)
SELLER_MONTHLY_REVENUE_SQL = _with_wide(
    f"""SELECT w.vendedorid, s.vendedor, w.periodo, w.revenue, w.units, w.sales
FROM (SELECT vendedorid, strftime(data, '%Y-%m') AS periodo, {_sum_sql('valortotal')} AS revenue,
             {_sum_sql('quantidade')} AS units, count(DISTINCT vendasid) AS sales
      FROM wide WHERE vendedorid IS NOT NULL AND data IS NOT NULL GROUP BY 1, 2) w
LEFT JOIN (SELECT VendedorID, min(nullif(Vendedor, '')) AS vendedor FROM shop_sellers GROUP BY 1) s ON s.VendedorID = w.vendedorid"""
)
REVENUE_OVERCOUNT_BY_MONTH_SQL = _with_wide(
    """SELECT m.periodo, CAST(m.reported AS DOUBLE) AS reported, CAST(coalesce(o.once, 0) AS DOUBLE) AS counted_once,
       CAST(m.reported - coalesce(o.once, 0) AS DOUBLE) AS excess
FROM (SELECT periodo, coalesce(sum(amount), 0) AS reported FROM (
        SELECT strftime(data, '%Y-%m') AS periodo, CAST(round(valortotal, 4) AS DECIMAL(18,4)) AS amount FROM wide
        UNION ALL SELECT strftime(data, '%Y-%m'), 0 FROM cs) WHERE periodo IS NOT NULL GROUP BY 1) m
LEFT JOIN (SELECT strftime(f.data, '%Y-%m') AS periodo, sum(CAST(round(ci.valortotal, 4) AS DECIMAL(18,4))) AS once
           FROM ci JOIN (SELECT vendasid, min(data) AS data FROM cs GROUP BY 1) f ON f.vendasid = ci.vendasid GROUP BY 1) o
  ON o.periodo = m.periodo"""
)
REVENUE_CUBE_STATE_MONTH_SQL = _with_wide(
    f"""SELECT 'state_month' AS level, k.estado, k.periodo, {_sum_sql('valortotal')} AS revenue
FROM (SELECT nullif(upper(trim(estado)), '') AS estado, strftime(data, '%Y-%m') AS periodo, valortotal FROM wide) k
WHERE k.estado IS NOT NULL AND k.periodo IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'state', k.estado, NULL, {_sum_sql('valortotal')}
FROM (SELECT nullif(upper(trim(estado)), '') AS estado, valortotal FROM wide) k WHERE k.estado IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', NULL, k.periodo, {_sum_sql('valortotal')}
FROM (SELECT strftime(data, '%Y-%m') AS periodo, valortotal FROM wide) k WHERE k.periodo IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'all', NULL, NULL, {_sum_sql('valortotal')} FROM wide"""
)
YEARLY_INDICATORS_SQL = _with_wide(
    f"""SELECT y.ano, p.produto_mais_vendido, p.qtd_vendida, c.cliente_mais_comprou, c.valor_total_comprado,
       m.periodo_maior_venda, m.valor_periodo
FROM (SELECT DISTINCT CAST(year(data) AS INTEGER) AS ano FROM wide WHERE data IS NOT NULL) y
LEFT JOIN (SELECT ano, produto AS produto_mais_vendido, qtd_vendida FROM (
    SELECT CAST(year(data) AS INTEGER) AS ano, produto, {_sum_sql('quantidade')} AS qtd_vendida,
           row_number() OVER (PARTITION BY CAST(year(data) AS INTEGER) ORDER BY {_sum_sql('quantidade')} DESC, produto) AS r
    FROM wide WHERE data IS NOT NULL AND produto IS NOT NULL GROUP BY 1, 2) WHERE r = 1) p ON p.ano = y.ano
LEFT JOIN (SELECT ano, cliente AS cliente_mais_comprou, valor_total_comprado FROM (
    SELECT CAST(year(data) AS INTEGER) AS ano, cliente, {_sum_sql('valortotal')} AS valor_total_comprado,
           row_number() OVER (PARTITION BY CAST(year(data) AS INTEGER) ORDER BY {_sum_sql('valortotal')} DESC, cliente) AS r
    FROM wide WHERE data IS NOT NULL AND cliente IS NOT NULL GROUP BY 1, 2) WHERE r = 1) c ON c.ano = y.ano
LEFT JOIN (SELECT ano, periodo AS periodo_maior_venda, valor_periodo FROM (
    SELECT CAST(year(data) AS INTEGER) AS ano, strftime(data, '%Y-%m') AS periodo, {_sum_sql('valortotal')} AS valor_periodo,
           row_number() OVER (PARTITION BY CAST(year(data) AS INTEGER) ORDER BY {_sum_sql('valortotal')} DESC, strftime(data, '%Y-%m')) AS r
    FROM wide WHERE data IS NOT NULL GROUP BY 1, 2) WHERE r = 1) m ON m.ano = y.ano"""
)


def cleaned_sales_tabs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Cleaned (items, products, sales, customers)."""
    return (
        clean_tab(spark, folder, "ItensVendas"),
        clean_tab(spark, folder, "Produtos"),
        clean_tab(spark, folder, "Vendas"),
        clean_tab(spark, folder, "Clientes"),
    )


WIDE_COLUMNS = (
    "produtoid", "vendasid", "quantidade", "valorunitario", "valortotal", "desconto", "totalcomdesconto",
    "produto", "preco", "vendedorid", "clienteid", "data", "total", "cliente", "estado", "sexo", "status",
)


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales table over the cleaned tabs, built with one shuffle of the item rows.

    Same rows and columns as ``joins.sales_wide_table`` (cleaned customers
    never have a null id); sales meet customers before the items arrive.
    """
    lines = joins.report_lines(
        *cleaned_sales_tabs(spark, folder),
        item_columns=("quantidade", "valorunitario", "valortotal", "desconto", "totalcomdesconto"),
        product_columns=("produto", "preco"),
        sale_columns=("vendedorid", "clienteid", "data", "total"),
        customer_columns=("cliente", "estado", "sexo", "status"),
    )
    return lines.select(*WIDE_COLUMNS)


def join_items_products(spark: SparkSession, folder: str) -> DataFrame:
    items, products, _, _ = cleaned_sales_tabs(spark, folder)
    return joins.join_items_products(items, products)


def join_items_sales(spark: SparkSession, folder: str) -> DataFrame:
    items, products, sales, _ = cleaned_sales_tabs(spark, folder)
    return joins.join_items_sales(joins.join_items_products(items, products), sales)


def join_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    return wide_table(spark, folder)


def sale_sums_of(spark: SparkSession, folder: str, *measures: str, **columns: tuple[str, ...]) -> DataFrame:
    """Measures summed per sale, with the sale and customer columns a report groups by."""
    return joins.sums_per_sale(*cleaned_sales_tabs(spark, folder), measures, **columns)


def quantity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.quantity_by_product(joins.sums_per_product(*cleaned_sales_tabs(spark, folder), ("quantidade",)))


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.revenue_by_customer(sale_sums_of(spark, folder, "valortotal", customer_columns=("cliente",)))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.revenue_by_month(sale_sums_of(spark, folder, "valortotal", sale_columns=("data",)))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    sums = sale_sums_of(spark, folder, "valortotal", "quantidade", customer_columns=("estado",))
    return aggregates.revenue_by_state(sums)


def revenue_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    sums = sale_sums_of(spark, folder, "valortotal", "quantidade", sale_columns=("vendedorid",))
    return aggregates.revenue_by_seller(sums)


def seller_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and sales per seller and month, with one of the seller's names (the first by code point)."""
    sums = sale_sums_of(spark, folder, "valortotal", "quantidade", sale_columns=("vendedorid", "data"))
    names = read_tab(spark, folder, "Vendedores").groupBy(F.col("VendedorID").alias("vendedorid")).agg(
        F.min(blank_to_null(F.col("Vendedor"))).alias("vendedor"))
    months = aggregates.revenue_by_seller(sums.where(F.col("data").isNotNull()), month_label("data"))
    return months.join(names, "vendedorid", "left").select("vendedorid", "vendedor", "periodo", "revenue", "units", "sales")


def revenue_overcount_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How far repeated sale, product and customer rows inflate each month's revenue."""
    items, products, sales, customers = cleaned_sales_tabs(spark, folder)
    sums = joins.sums_per_sale(items, products, sales, customers, ("valortotal",), sale_columns=("data",))
    return aggregates.revenue_overcount(sums, items, sales)


def revenue_cube_state_month(spark: SparkSession, folder: str) -> DataFrame:
    sums = sale_sums_of(spark, folder, "valortotal", sale_columns=("data",), customer_columns=("estado",))
    return aggregates.revenue_cube_state_month(sums)


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_product(quantity_by_product(spark, folder))


def top_customer(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_customer(revenue_by_customer(spark, folder))


def top_month(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_month(revenue_by_month(spark, folder))


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_k(quantity_by_product(spark, folder), "produto", "qtd_vendida", 10)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_k(revenue_by_customer(spark, folder), "cliente", "valor_total_comprado", 10)


def assemble_indicator_row(spark: SparkSession, folder: str) -> DataFrame:
    """The three winners picked separately, then put side by side; customer and month share one table of sums."""
    sums = sale_sums_of(spark, folder, "valortotal", sale_columns=("data",), customer_columns=("cliente",))
    sums = Stage(spark, "sale-sums").keep(sums)
    return indicators.assemble_indicator_row(
        top_product(spark, folder), ranking.top_customer(aggregates.revenue_by_customer(sums)),
        ranking.top_month(aggregates.revenue_by_month(sums)))


def sales_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: the indicator row over the four cleaned tabs, with items summed up before they meet the sales."""
    return indicators.sales_indicators(*cleaned_sales_tabs(spark, folder))


def yearly_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.yearly_indicators(*cleaned_sales_tabs(spark, folder))


def mapped_sales_tabs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The line-item star schema renamed onto the cleaned sales tabs' columns."""
    items = read_table(spark, folder, "lineitem").select(
        F.col("l_partkey").alias("produtoid"),
        F.col("l_orderkey").alias("vendasid"),
        F.col("l_quantity").cast("double").alias("quantidade"),
        F.col("l_extendedprice").cast("double").alias("valortotal"),
    )
    products = read_table(spark, folder, "part").select(
        F.col("p_partkey").alias("produtoid"), F.col("p_name").alias("produto")
    )
    sales = read_table(spark, folder, "orders").select(
        F.col("o_orderkey").alias("vendasid"),
        F.col("o_custkey").alias("clienteid"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("data"),
    )
    customers = read_table(spark, folder, "customer").select(
        F.col("c_custkey").alias("clienteid"), F.col("c_name").alias("cliente")
    )
    return items, products, sales, customers


def sales_indicators_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator row over lineitem, part, orders and customer."""
    return indicators.sales_indicators(*mapped_sales_tabs(spark, folder))
