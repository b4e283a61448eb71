"""Grouped sums over the wide sales table.

Every amount is rounded to four decimals and summed as a decimal, so a sum
is exact and does not depend on how the rows are partitioned; it is returned
as a double.  Null group keys are left out (an orphan item or an unreadable
date cannot win), null values are skipped and an all-null group sums to 0.
All aggregates are hash aggregates with a partial (map-side) step, so a hot
key such as a house account is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label
from ledgerline.functions.numeric import rounded_amount, sum_amount
from ledgerline.functions.text import state_key


def quantity_by_product(wide: DataFrame) -> DataFrame:
    """Units sold per product name (names compared exactly)."""
    return (
        wide.where(F.col("produto").isNotNull())
        .groupBy("produto")
        .agg(sum_amount("quantidade").alias("qtd_vendida"))
    )


def revenue_by_customer(wide: DataFrame) -> DataFrame:
    """Line amount before discount per customer name."""
    return (
        wide.where(F.col("cliente").isNotNull())
        .groupBy("cliente")
        .agg(sum_amount("valortotal").alias("valor_total_comprado"))
    )


def revenue_by_month(wide: DataFrame) -> DataFrame:
    """Line amount before discount per calendar month of the sale date, labelled 'yyyy-MM'."""
    return (
        wide.where(F.col("data").isNotNull())
        .groupBy(month_label("data").alias("periodo"))
        .agg(sum_amount("valortotal").alias("valor_periodo"))
    )


def revenue_by_state(wide: DataFrame) -> DataFrame:
    """Revenue and units per customer state (trimmed, upper-cased; empty left out)."""
    return (
        wide.withColumn("estado", state_key("estado"))
        .where(F.col("estado").isNotNull())
        .groupBy("estado")
        .agg(sum_amount("valortotal").alias("revenue"), sum_amount("quantidade").alias("units"))
    )


def revenue_by_seller(wide: DataFrame, period: Column | None = None) -> DataFrame:
    """Revenue, units and number of distinct sales per seller id, known seller or not; also per ``periodo`` if given."""
    return (
        wide.where(F.col("vendedorid").isNotNull())
        .groupBy("vendedorid", *([] if period is None else [period.alias("periodo")]))
        .agg(
            sum_amount("valortotal").alias("revenue"),
            sum_amount("quantidade").alias("units"),
            F.count_distinct("vendasid").alias("sales"),
        )
    )


def revenue_cube_state_month(wide: DataFrame) -> DataFrame:
    """Revenue per (state, month), per state, per month and in total, in one grouping-sets pass.

    A rolled-up key is null and ``level`` names the grouping.  Rows whose own
    key is missing are left out of the groupings that use that key but still
    count in the total.
    """
    keyed = wide.select(
        state_key("estado").alias("estado"),
        month_label("data").alias("periodo"),
        "valortotal",
    )
    cube = keyed.groupingSets(
        [["estado", "periodo"], ["estado"], ["periodo"], []], "estado", "periodo"
    ).agg(
        sum_amount("valortotal").alias("revenue"),
        F.grouping("estado").alias("g_estado"),
        F.grouping("periodo").alias("g_periodo"),
    )
    keep = ~((F.col("g_estado") == 0) & F.col("estado").isNull()) & ~(
        (F.col("g_periodo") == 0) & F.col("periodo").isNull()
    )
    level = (
        F.when((F.col("g_estado") == 0) & (F.col("g_periodo") == 0), "state_month")
        .when(F.col("g_estado") == 0, "state")
        .when(F.col("g_periodo") == 0, "month")
        .otherwise("all")
    )
    return cube.where(keep).select(level.alias("level"), "estado", "periodo", "revenue")


def revenue_overcount(sale_sums: DataFrame, items: DataFrame, sales: DataFrame) -> DataFrame:
    """Per month of a sale: the revenue that the reports show, the items' amounts counted once, and the excess.

    ``sale_sums`` holds the wide table's ``valortotal`` per sale with its ``data``.  Counted once,
    an item belongs to the month of its sale's earliest date; items without a known,
    dated sale are left out.  Items are summed per sale before they meet the sales.
    """
    nothing = F.lit(0).cast("decimal(38,4)")
    dated = sales.where(F.col("data").isNotNull())
    first = dated.where(F.col("vendasid").isNotNull()).groupBy("vendasid").agg(F.min("data").alias("data"))
    per_sale = items.groupBy("vendasid").agg(F.sum(rounded_amount("valortotal")).alias("once"))
    parts = (
        dated.select("data", nothing.alias("reported"), nothing.alias("once")),
        sale_sums.where(F.col("data").isNotNull()).select("data", F.col("valortotal").alias("reported"), nothing.alias("once")),
        per_sale.join(first, "vendasid").select("data", nothing.alias("reported"), "once"),
    )
    sums = parts[0].union(parts[1]).union(parts[2]).groupBy(month_label("data").alias("periodo")).agg(
        F.coalesce(F.sum("reported"), nothing).alias("reported"), F.coalesce(F.sum("once"), nothing).alias("once"))
    return sums.select(
        "periodo", F.col("reported").cast("double").alias("reported"), F.col("once").cast("double").alias("counted_once"),
        (F.col("reported") - F.col("once")).cast("double").alias("excess"))
