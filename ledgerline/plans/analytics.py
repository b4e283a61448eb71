"""Analytical queries: estimates, baskets, identity groups, dealership revenue and column typing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import baskets, dealership, estimates, identity, purchases
from ledgerline.operators.events import with_previous_step
from ledgerline.plans.cleaned import CLEAN_SALE_ITEMS_SQL, CLEAN_SALES_SQL, clean_tab, ingested_tab
from ledgerline.sources.sheets import infer_column_types as infer_types_of
from ledgerline.tabs import TAB_TABLES, DEALER_TABLES, KNOWN_HEADERS, read_tab, read_table

BASKETS_SQL = f"""ci AS ({CLEAN_SALE_ITEMS_SQL}),
b AS (SELECT DISTINCT vendasid, produtoid FROM ci WHERE vendasid IS NOT NULL AND produtoid IS NOT NULL)"""

PRODUCT_PAIR_COUNTS_SQL = f"""WITH {BASKETS_SQL}
SELECT x.produtoid AS product_a, y.produtoid AS product_b, count(*) AS sales
FROM b x JOIN b y ON x.vendasid = y.vendasid AND x.produtoid < y.produtoid
GROUP BY 1, 2"""

FREQUENT_PRODUCT_SETS_SQL = f"""WITH {BASKETS_SQL},
n AS (SELECT count(DISTINCT vendasid) AS baskets FROM b),
s1 AS (SELECT [produtoid] AS items, count(*) AS support FROM b GROUP BY produtoid),
f1 AS (SELECT items[1] AS p FROM s1, n WHERE support * 100 >= baskets),
bf AS (SELECT b.* FROM b JOIN f1 ON b.produtoid = f1.p),
s2 AS (SELECT [x.produtoid, y.produtoid] AS items, count(*) AS support
       FROM bf x JOIN bf y ON x.vendasid = y.vendasid AND x.produtoid < y.produtoid GROUP BY 1),
s3 AS (SELECT [x.produtoid, y.produtoid, z.produtoid] AS items, count(*) AS support
       FROM bf x JOIN bf y ON x.vendasid = y.vendasid AND x.produtoid < y.produtoid
       JOIN bf z ON y.vendasid = z.vendasid AND y.produtoid < z.produtoid GROUP BY 1),
alls AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(len(items) AS INTEGER) AS size, support FROM alls, n WHERE support * 100 >= baskets"""

_WS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE keyed AS (
  SELECT ClienteID AS id,
         nullif(lower(regexp_replace(regexp_replace(nfc_normalize(Cliente), '{_WS}+', ' ', 'g'), '^ | $', '', 'g')), '') AS nk,
         nullif(upper(trim(Estado)), '') AS sk
  FROM shop_customers WHERE ClienteID IS NOT NULL
),
links AS (SELECT DISTINCT id, nk, sk FROM keyed WHERE nk IS NOT NULL AND sk IS NOT NULL),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM links a JOIN links b ON a.nk = b.nk AND a.sk = b.sk),
reach(src, dst) AS (
  SELECT id, id FROM (SELECT DISTINCT id FROM keyed)
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
lab AS (SELECT src AS id, min(dst) AS label FROM reach GROUP BY src)
SELECT id AS clienteid, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM lab"""

DEALERSHIP_MONTHLY_REVENUE_SQL = """
SELECT s.id_concessionarias, d.concessionaria, CAST(date_trunc('month', s.data_venda) AS DATE) AS mes,
       count(*) AS sales, CAST(coalesce(sum(s.valor_pago), 0) AS DECIMAL(22,2)) AS valor
FROM vehicle_sales s LEFT JOIN dealerships d ON s.id_concessionarias = d.id_concessionarias
GROUP BY 1, 2, 3"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH cs AS ({CLEAN_SALES_SQL}),
sales AS (SELECT clienteid, CAST(min(data) AS DATE) AS day FROM cs WHERE clienteid IS NOT NULL AND vendasid IS NOT NULL
          GROUP BY clienteid, vendasid
          UNION ALL SELECT clienteid, CAST(data AS DATE) FROM cs WHERE clienteid IS NOT NULL AND vendasid IS NULL),
firsts AS (SELECT clienteid, min(day) AS day FROM sales WHERE day IS NOT NULL GROUP BY clienteid)
SELECT strftime(f.day, '%Y-%m') AS periodo, count(*) AS customers, count(*) FILTER (again) AS repeaters,
       count(*) FILTER (again) / count(*) AS rate
FROM (SELECT f.*, EXISTS (SELECT 1 FROM sales s WHERE s.clienteid = f.clienteid AND s.day > f.day AND s.day <= f.day + 90) AS again
      FROM firsts f) f
GROUP BY 1"""

EVENT_PREVIOUS_STEP_SQL = """
WITH known AS (SELECT DISTINCT event_id, ts, user_id, event_type FROM events
               WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
best AS (SELECT e.event_id, e.ts, e.user_id, e.event_type,
                max(struct_pack(ts := p.ts, id := p.event_id, kind := p.event_type)) AS p
         FROM known e JOIN known p ON p.user_id = e.user_id AND p.ts < e.ts AND p.event_type <> e.event_type
         GROUP BY ALL)
SELECT e.event_id, e.ts, e.user_id, e.event_type, b.p.id, b.p.kind, b.p.ts
FROM events e LEFT JOIN best b USING (event_id, ts, user_id, event_type)"""


def _infer_sql(tab: str, table: str) -> str:
    parts = []
    for pos, name in enumerate(KNOWN_HEADERS[tab], start=1):
        v = f"nullif(CAST({name} AS VARCHAR), '')"
        decision = f"""CASE WHEN typeof(any_value({name})) IN ('BIGINT', 'INTEGER') THEN 'bigint'
  WHEN count({v}) = 0 THEN 'string'
  WHEN count({v}) = count(*) FILTER (WHERE regexp_full_match(trim({v}), '[+-]?[0-9]+') AND TRY_CAST(trim({v}) AS BIGINT) IS NOT NULL) THEN 'bigint'
  WHEN count({v}) = count(*) FILTER (WHERE regexp_full_match(trim({v}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
  ELSE 'string' END"""
        parts.append(f"SELECT '{table}' AS tab, '{name}' AS column_name, {pos} AS position, {decision} AS inferred_type FROM {table}")
    return "\nUNION ALL\n".join(parts)


INFER_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    _infer_sql(tab, table) for tab, table in {
        "Clientes": "shop_customers", "Vendedores": "shop_sellers", "Produtos": "shop_products",
        "Vendas": "shop_sales", "ItensVendas": "shop_sale_items",
    }.items()
)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_month(clean_tab(spark, folder, "Vendas"))


def approx_item_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_item_value_quantiles(clean_tab(spark, folder, "ItensVendas"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_products(read_tab(spark, folder, "ItensVendas"))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pair_counts(clean_tab(spark, folder, "ItensVendas"))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_product_sets(clean_tab(spark, folder, "ItensVendas"))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return identity.customer_identity_groups(read_tab(spark, folder, "Clientes"))


def dealership_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dealership.dealership_monthly_revenue(
        read_table(spark, folder, DEALER_TABLES["vendas"]), read_table(spark, folder, DEALER_TABLES["concessionarias"])
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type each column of the five tabs would get at ingest."""
    return reduce(
        DataFrame.unionByName, [infer_types_of(ingested_tab(spark, folder, tab), table) for tab, table in TAB_TABLES.items()]
    )


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first purchase, the share of customers who buy again within 90 days."""
    return purchases.repeat_purchase_rate(clean_tab(spark, folder, "Vendas"))


def event_previous_step(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the same user's latest earlier event of another type."""
    return with_previous_step(read_table(spark, folder, "events").select("event_id", "ts", "user_id", "event_type"))
