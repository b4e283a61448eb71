"""Left joins that keep every left row, with null keys matching null keys.

The sales tabs are joined the way a spreadsheet user expects: a missing id on
both sides still pairs up, repeated ids multiply rows, and a column name that
both sides carry gets ``_x`` (left) and ``_y`` (right) suffixes.  Joining a
text key to a numeric key is refused instead of silently cast.

``eqNullSafe`` still plans as an equi-join (Spark rewrites it into a
coalesced key plus a null flag), so Catalyst picks broadcast or sort-merge
from the measured size of each side, and adaptive execution splits skewed
key partitions at run time.  No join here carries a broadcast hint: sales and
customers grow with the data, and products are small enough that the size
threshold broadcasts them anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from ledgerline.functions.numeric import rounded_amount

_RIGHT_KEY = "__right_key"
_SALE_KEY = ["__sale", "__no_sale"]


def _key_family(t: DataType) -> str:
    if isinstance(t, NumericType):
        return "numeric"
    if isinstance(t, StringType):
        return "text"
    return t.simpleString()


def left_join_null_safe(
    left: DataFrame, right: DataFrame, key: str, suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Every left row once per right row with an equal key (null equals null), or once with nulls.

    The key appears once, with the left side's values.
    """
    lt = left.schema[key].dataType
    rt = right.schema[key].dataType
    if _key_family(lt) != _key_family(rt):
        raise TypeError(
            f"cannot join on {key!r}: left key is {lt.simpleString()}, right key is {rt.simpleString()}"
        )
    shared = (set(left.columns) & set(right.columns)) - {key}
    if shared:
        left = left.withColumnsRenamed({c: c + suffixes[0] for c in shared})
        right = right.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    right = right.withColumnRenamed(key, _RIGHT_KEY)
    joined = left.join(right, left[key].eqNullSafe(right[_RIGHT_KEY]), "left")
    return joined.drop(_RIGHT_KEY)


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned sale items with product name and price, by product id."""
    return left_join_null_safe(items, products, "produtoid")


def join_items_sales(items_products: DataFrame, sales: DataFrame) -> DataFrame:
    """Adds the sale header (seller, customer, date, total), by sale id."""
    return left_join_null_safe(items_products, sales, "vendasid")


def join_sales_customers(items_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds the customer columns, by customer id: the wide sales table."""
    return left_join_null_safe(items_sales, customers, "clienteid")


def sales_wide_table(
    items: DataFrame, products: DataFrame, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Items -> products -> sales -> customers, all left joins with null-safe keys."""
    return join_sales_customers(
        join_items_sales(join_items_products(items, products), sales), customers
    )


def sale_lines_with_customer(sales: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    """Sales joined to customers first, keeping only the named columns.

    Used by reports that need the wide table's rows but only a few of its
    columns.  Joining the (smaller) sales to customers before the (largest)
    items table means the item rows are shuffled once, by sale id, instead of
    twice.  This regrouping of left joins gives the same rows as the wide
    table as long as no customer row has a null id, which the customer
    cleaning rule guarantees.
    """
    return left_join_null_safe(sales, customers, "clienteid").select(*columns)


def report_lines(
    items: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    item_columns: tuple[str, ...] = (),
    product_columns: tuple[str, ...] = (),
    sale_columns: tuple[str, ...] = (),
    customer_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The wide table's rows (same multiplicities), with only the named columns.

    Sales meet customers first, items meet that result on sale id (the only
    shuffle of item rows) and products come last, after the shuffle.  Left
    joins whose conditions read only item columns commute, so the rows equal
    ``sales_wide_table``'s whenever customer ids are never null.
    """
    sale_cols = [c for c in sale_columns if c not in ("vendasid", "clienteid")]
    sale_side = sale_lines_with_customer(
        sales.select("vendasid", "clienteid", *sale_cols),
        customers.select("clienteid", *customer_columns),
        ["vendasid", *[c for c in sale_columns if c != "vendasid"], *customer_columns],
    )
    item_cols = [c for c in item_columns if c not in ("produtoid", "vendasid")]
    lines = left_join_null_safe(items.select("produtoid", "vendasid", *item_cols), sale_side, "vendasid")
    return left_join_null_safe(lines, products.select("produtoid", *product_columns), "produtoid")


def _with_sale_key(df: DataFrame) -> DataFrame:
    """Adds the sale id as a pair that is never null, so grouping and joining by it share one shuffle."""
    return df.withColumns({"__sale": F.coalesce("vendasid", F.lit(0)), "__no_sale": F.col("vendasid").isNull()})


def sums_per_sale(
    items: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    measures: tuple[str, ...],
    sale_columns: tuple[str, ...] = (),
    customer_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The wide table's measures summed per sale id before sales join, for reports grouped by sale or customer.

    Grouped sums over these rows equal those over the wide table, but an id that
    many items and many sales share, or lack, costs one row per sale instead of
    one per pair.  Repeated product ids count as often as the wide table repeats
    their items.
    """
    copies = products.groupBy("produtoid").agg(F.count(F.lit(1)).alias("__copies"))
    lines = left_join_null_safe(items.select("produtoid", "vendasid", *measures), copies, "produtoid")
    times = F.coalesce("__copies", F.lit(1))
    sums = _with_sale_key(lines).groupBy(*_SALE_KEY).agg(*[F.sum(rounded_amount(m) * times).alias(m) for m in measures])
    headers = sale_lines_with_customer(
        sales.select("vendasid", "clienteid", *sale_columns),
        customers.select("clienteid", *customer_columns),
        ["vendasid", *sale_columns, *customer_columns],
    )
    return sums.join(_with_sale_key(headers), _SALE_KEY, "left").drop(*_SALE_KEY)


def sums_per_product(
    items: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    measures: tuple[str, ...],
    sale_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The wide table's measures with product names, for reports grouped by product.

    Sales are counted per id before the join, so every item stays one row and its
    measures are multiplied by the number of sales it would pair with.  With
    ``sale_columns`` (such as the year) it is one row for each of their values.
    """
    headers = sale_lines_with_customer(
        sales.select("vendasid", "clienteid", *sale_columns), customers.select("clienteid"), ["vendasid", *sale_columns])
    pairs = _with_sale_key(headers).groupBy(*_SALE_KEY, *sale_columns).agg(F.count(F.lit(1)).alias("__pairs"))
    lines = _with_sale_key(items.select("produtoid", "vendasid", *measures)).join(pairs, _SALE_KEY, "left")
    times = F.coalesce("__pairs", F.lit(1))
    sums = lines.groupBy("produtoid", *sale_columns).agg(*[F.sum(rounded_amount(m) * times).alias(m) for m in measures])
    return left_join_null_safe(sums, products.select("produtoid", "produto"), "produtoid")
