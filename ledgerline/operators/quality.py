"""Data-quality reports over the tabs as stored: references, repeats, unreadable cells, profiles.

Each report is a join plus a grouped aggregate, so it runs on the executors
with map-side combining; wide tabs are unpivoted into (column, value) pairs
so one aggregate covers every column without a pass per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.dates import to_timestamp_or_null
from ledgerline.functions.numeric import PLAIN_DECIMAL_PATTERN, sum_amount
from ledgerline.functions.text import blank_to_null, is_blank


def reference_check(source: DataFrame, source_key: str, target: DataFrame, target_key: str, name: str) -> DataFrame:
    """Null and dangling references from ``source.source_key`` to ``target.target_key``.

    One row: reference, null_refs, orphan_rows, orphan_ids.  Both sides are
    reduced to one row per id before the join, so a hot or missing id is
    combined before it is shuffled.
    """
    keys = target.select(F.col(target_key).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    refs = source.groupBy(F.col(source_key).alias("__id")).agg(F.count(F.lit(1)).alias("__rows"))
    joined = refs.join(keys, refs["__id"] == keys["__ref"], "left")
    orphan = F.col("__id").isNotNull() & F.col("__ref").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("__id").isNull(), F.col("__rows"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_ids"),
    ).select(F.lit(name).alias("reference"), "null_refs", "orphan_rows", "orphan_ids")


def orphan_references(items: DataFrame, products: DataFrame, sales: DataFrame, customers: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """The four id references between the sales tabs, as stored."""
    checks = [
        reference_check(items, "ProdutoID", products, "ProdutoID", "item_product"),
        reference_check(items, "VendasID", sales, "VendasID", "item_sale"),
        reference_check(sales, "ClienteID", customers, "ClienteID", "sale_customer"),
        reference_check(sales, "VendedorID", sellers, "VendedorID", "sale_seller"),
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_ids(df: DataFrame, tab: str, id_column: str) -> DataFrame:
    """Ids on two or more rows: how many rows, and how many distinct whole rows among them."""
    whole_row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (
        df.where(F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("versions"))
        .where(F.col("rows") >= 2)
        .select(F.lit(tab).alias("tab"), "id", "rows", "versions")
    )


def duplicate_keys(tabs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``duplicate_ids`` for every (tab -> (rows, id column)) entry."""
    return reduce(DataFrame.unionByName, [duplicate_ids(df, tab, key) for tab, (df, key) in tabs.items()])


def _cells(df: DataFrame, tab: str, columns: list[str]) -> DataFrame:
    """(tab, column_name, row_id, value) for the named text columns; row_id is the first column."""
    row_id = df.columns[0]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c in columns])
    return df.select(F.col(f"`{row_id}`").cast("bigint").alias("row_id"), F.inline(pairs)).select(
        F.lit(tab).alias("tab"), "column_name", "row_id", "value"
    )


def unreadable_numbers(df: DataFrame, tab: str, columns: list[str]) -> DataFrame:
    """Non-empty cells of the named columns that are not plain decimal numbers."""
    cells = _cells(df, tab, columns)
    value = blank_to_null(F.col("value"))
    bad = value.isNotNull() & ~F.trim(value).rlike(PLAIN_DECIMAL_PATTERN)
    return cells.where(bad).select(
        "tab", "column_name", "row_id", F.col("value").alias("bad_value"), F.lit("not a number").alias("reason")
    )


def unreadable_dates(df: DataFrame, tab: str, column: str) -> DataFrame:
    """Non-empty date cells that no accepted layout reads."""
    cells = _cells(df, tab, [column])
    value = blank_to_null(F.col("value"))
    bad = value.isNotNull() & to_timestamp_or_null(value).isNull()
    return cells.where(bad).select(
        "tab", "column_name", "row_id", F.col("value").alias("bad_value"), F.lit("not a date").alias("reason")
    )


def missing_required(df: DataFrame, tab: str, columns: list[str]) -> DataFrame:
    """One row per required cell that is null or empty."""
    cells = _cells(df, tab, columns)
    return cells.where(blank_to_null(F.col("value")).isNull()).select(
        "tab", "column_name", "row_id", F.lit(None).cast("string").alias("bad_value"),
        F.lit("missing required").alias("reason"),
    )


def quarantine_bad_values(customers: DataFrame, products: DataFrame, sales: DataFrame, items: DataFrame) -> DataFrame:
    """Every cell the cleaning rules cannot read, and every required customer cell that is missing."""
    parts = [
        missing_required(customers, "Clientes", ["ClienteID", "Cliente"]),
        unreadable_numbers(products, "Produtos", ["Preco"]),
        unreadable_numbers(sales, "Vendas", ["Total"]),
        unreadable_dates(sales, "Vendas", "Data"),
        unreadable_numbers(
            items, "ItensVendas", ["Quantidade", "ValorUnitario", "ValorTotal", "Desconto", "TotalComDesconto"]
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def column_profile(df: DataFrame, tab: str) -> DataFrame:
    """Per column: rows, nulls, blank text cells and distinct non-null values (compared exactly).

    The tab is unpivoted to (column, value) so a single aggregate profiles
    every column; values are compared as text (each column keeps one type,
    so the text form is exact).
    """
    text_columns = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    pairs = F.array(*[
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            F.col(f"`{c}`").cast("string").alias("value"),
            F.lit(c in text_columns).alias("is_text"),
        )
        for i, c in enumerate(df.columns)
    ])
    cells = df.select(F.inline(pairs))
    profile = cells.groupBy("position", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("is_text") & is_blank("value")).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return profile.select(F.lit(tab).alias("tab"), "column_name", "rows", "nulls", "blanks", "distinct_values")


def sale_total_reconciliation(sales: DataFrame, items: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Sale headers whose total is missing or differs from the sum of their item amounts.

    Items are summed per sale id before the join, so only one row per sale
    crosses the shuffle to meet the headers.
    """
    candidates = sales.where(F.col("vendasid").isNotNull()).select("vendasid", "total").distinct()
    per_sale = items.where(F.col("vendasid").isNotNull()).groupBy("vendasid").agg(
        F.count(F.lit(1)).alias("items"), sum_amount("valortotal").alias("item_sum")
    )
    joined = candidates.join(per_sale, "vendasid", "left").select(
        "vendasid",
        "total",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("item_sum", F.lit(0.0)).alias("item_sum"),
    )
    joined = joined.withColumn("difference", F.col("total") - F.col("item_sum"))
    return joined.where(F.col("total").isNull() | (F.abs("difference") > tolerance))


def late_entered_sales(sales: DataFrame, min_days: int = 30) -> DataFrame:
    """Sales whose date is more than ``min_days`` before the latest date of any smaller sale id.

    A running maximum over sale ids, computed without a global window: ids are
    cut at their quantiles into as many buckets of about equal row count as there
    are shuffle partitions; inside a bucket a window gives the maximum over
    smaller ids, and a small per-bucket table carries the maximum of all earlier
    buckets.  How densely the ids are numbered makes no difference.
    """
    rows = sales.where(F.col("vendasid").isNotNull() & F.col("data").isNotNull()).select("vendasid", "data").distinct()
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [part / parts for part in range(parts)]
    cuts = rows.agg(F.percentile_approx("vendasid", shares, 100 * parts)).first()[0] or [0]
    splits = [float("-inf"), *sorted({float(cut) for cut in cuts}), float("inf")]
    place = Bucketizer(splits=splits, inputCol="__id", outputCol="bucket")
    rows = place.transform(rows.withColumn("__id", F.col("vendasid").cast("double"))).drop("__id")
    within = Window.partitionBy("bucket").orderBy("vendasid").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("local_prior", F.max("data").over(within))
    per_bucket = rows.groupBy("bucket").agg(F.max("data").alias("bucket_max"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: small enough for a single-partition window.
    carried = per_bucket.select("bucket", F.max("bucket_max").over(earlier).alias("carried_max"))
    rows = rows.join(carried, "bucket", "left")
    prior = F.greatest("local_prior", "carried_max")
    days = F.datediff(prior.cast("date"), F.col("data").cast("date"))
    return (
        rows.select("vendasid", "data", prior.alias("prior_max"), days.cast("int").alias("days_late"))
        .where(F.col("days_late") > min_days)
    )


def customer_purchase_summary(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer id of the sales tab: sales, first and last date, items bought and their revenue.

    Items are aggregated per sale id first; each customer's distinct sale ids
    then pick up those per-sale totals, so an item counts once per customer
    even when its sale id is on several of that customer's rows.
    """
    buyers = sales.where(F.col("clienteid").isNotNull())
    header = buyers.groupBy("clienteid").agg(
        F.count_distinct("vendasid").alias("sales"),
        F.min("data").alias("first_sale"),
        F.max("data").alias("last_sale"),
    )
    per_sale = items.where(F.col("vendasid").isNotNull()).groupBy("vendasid").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.round("valortotal", 4).cast("decimal(34,4)")).alias("revenue"),
    )
    owned = buyers.where(F.col("vendasid").isNotNull()).select("clienteid", "vendasid").distinct()
    bought = owned.join(per_sale, "vendasid").groupBy("clienteid").agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue")
    )
    return header.join(bought, "clienteid", "left").select(
        "clienteid",
        "sales",
        "first_sale",
        "last_sale",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )
