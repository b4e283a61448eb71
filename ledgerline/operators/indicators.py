"""The indicator row: best-selling product, top customer and strongest month.

The three sums equal those over the wide sales table, but items are summed up before
they meet the sales: revenue per sale id, and units per product times the number of
sales rows that an item would pair with.  An id that many items and many sales share,
or lack, therefore costs one row per item and one per sale, never one per pair.
Winners are then picked by a global ``min(struct(-value, key))``, which breaks ties
towards the smallest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label
from ledgerline.functions.numeric import AMOUNT_TYPE, rounded_amount
from ledgerline.operators.joins import sums_per_product, sums_per_sale

INDICATOR_COLUMNS = (
    "produto_mais_vendido",
    "qtd_vendida",
    "cliente_mais_comprou",
    "valor_total_comprado",
    "periodo_maior_venda",
    "valor_periodo",
)

_KINDS = (
    ("produto", "produto_mais_vendido", "qtd_vendida"),
    ("cliente", "cliente_mais_comprou", "valor_total_comprado"),
    ("periodo", "periodo_maior_venda", "valor_periodo"),
)


def assemble_indicator_row(product: DataFrame, customer: DataFrame, month: DataFrame) -> DataFrame:
    """Three one-row winners side by side in six columns; no row if any winner is missing.

    The winners are stacked and folded into one row by a global aggregate, so
    no cross join is planned.
    """
    stacked = (
        product.select(F.lit("produto").alias("kind"), F.col("produto_mais_vendido").alias("key"),
                       F.col("qtd_vendida").cast("double").alias("value"))
        .unionByName(customer.select(F.lit("cliente").alias("kind"), F.col("cliente_mais_comprou").alias("key"),
                                     F.col("valor_total_comprado").cast("double").alias("value")))
        .unionByName(month.select(F.lit("periodo").alias("kind"), F.col("periodo_maior_venda").alias("key"),
                                  F.col("valor_periodo").cast("double").alias("value")))
    )
    return fold_winners(stacked)


def fold_winners(candidates: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """(kind, key, value) candidates -> one row per ``by`` group with the best of each kind.

    Best is the largest value, smallest key on ties.  Without ``by``, a kind
    with no candidate means no row.
    """
    picks = []
    for kind, key_name, value_name in _KINDS:
        best = F.min(F.when(F.col("kind") == kind, F.struct((-F.col("value")).alias("neg"), F.col("key").alias("key"))))
        picks.append(best.alias(kind))
    folded = candidates.groupBy(*by).agg(*picks)
    out: list[Column | str] = list(by)
    for kind, key_name, value_name in _KINDS:
        out.append(F.col(f"{kind}.key").alias(key_name))
        out.append((-F.col(f"{kind}.neg")).cast("double").alias(value_name))
    result = folded.select(*out)
    if not by:
        result = result.where(
            F.col("produto_mais_vendido").isNotNull()
            & F.col("cliente_mais_comprou").isNotNull()
            & F.col("periodo_maior_venda").isNotNull()
        )
    return result


def indicator_sums(
    items: DataFrame, products: DataFrame, sales: DataFrame, customers: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Units per product name, revenue per customer name and per month: (``by``..., kind, key, value).

    ``by`` names columns of the sales.  Null keys are left out; values are exact
    decimal sums of amounts rounded to four places.
    """
    sales = sales.withColumn("periodo", month_label("data"))
    revenue = sums_per_sale(items, products, sales, customers, ("valortotal",), ("periodo", *by), ("cliente",))
    revenue = revenue.groupingSets([[*by, "cliente"], [*by, "periodo"]], *by, "cliente", "periodo").agg(
        _total("valortotal"), F.grouping("periodo").alias("no_month"))
    units = sums_per_product(items, products, sales, customers, ("quantidade",), by).groupBy(*by, "produto").agg(_total("quantidade"))
    kind = F.when(F.col("no_month") == 1, "cliente").otherwise("periodo").alias("kind")
    return (
        revenue.select(*by, kind, F.coalesce("cliente", "periodo").alias("key"), "value")
        .unionByName(units.select(*by, F.lit("produto").alias("kind"), F.col("produto").alias("key"), "value"))
        .where(F.col("key").isNotNull())
    )


def _total(amount: str) -> Column:
    return F.coalesce(F.sum(rounded_amount(amount)), F.lit(0).cast(AMOUNT_TYPE)).alias("value")


def sales_indicators(items: DataFrame, products: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: best-selling product name, top customer name and best month, with their amounts.

    Inputs are the four cleaned tabs.  No row when any of the three has no candidate.
    """
    return fold_winners(indicator_sums(items, products, sales, customers))


def yearly_indicators(items: DataFrame, products: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The indicator row for each calendar year of the sale date (rows without a date count nowhere).

    A year whose rows carry no product or customer name keeps its row with nulls for
    that part.
    """
    dated = sales.where(F.col("data").isNotNull()).withColumn("ano", F.year("data"))
    sums = indicator_sums(items, products, dated, customers, ("ano",)).where(F.col("ano").isNotNull())
    return fold_winners(sums, ["ano"])
