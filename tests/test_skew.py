"""A hot join key (a third of all item rows) is split across tasks, and results stay whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import aggregates, joins


def test_hot_sale_id_is_split_and_counted(spark):
    # Made-up tabs: a third of the items share sale id 1 and a third have no sale id.
    n = 30000
    items = spark.range(n).select(
        F.col("id").alias("rowid"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 3 == 1, F.lit(None))
        .otherwise(F.col("id")).cast("bigint").alias("vendasid"),
        (F.col("id") % 50).alias("produtoid"),
        F.lit(1.0).alias("quantidade"),
        F.lit(2.0).alias("valortotal"),
    )
    sales = spark.range(n).select(
        F.col("id").alias("vendasid"), (F.col("id") % 97).alias("clienteid"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("data"))
    customers = spark.range(97).select(F.col("id").alias("clienteid"), F.format_string("c%d", "id").alias("cliente"))
    products = spark.range(50).select(F.col("id").alias("produtoid"), F.format_string("p%d", "id").alias("produto"))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = joins.report_lines(items, products, sales, customers, item_columns=("quantidade", "valortotal"),
                                   product_columns=("produto",), customer_columns=("cliente",))
        result = aggregates.revenue_by_customer(lines)
        rows = dict(result.collect())
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    # Every item with a sale counts once: sale 1 holds a third of the rows.
    expected: dict[str, float] = {}
    for i in range(n):
        sale = 1 if i % 3 == 0 else (None if i % 3 == 1 else i)
        if sale is not None:
            name = f"c{sale % 97}"
            expected[name] = expected.get(name, 0.0) + 2.0
    assert rows == expected


def test_sums_do_not_pair_items_and_sales_without_an_id(spark):
    # Made-up tabs: 4,000 items and 3,000 sales have no sale id; sale 1 is on two rows, product 0 as well.
    items = spark.range(4002).select(
        F.when(F.col("id") >= 4000, F.lit(1)).cast("bigint").alias("vendasid"), (F.col("id") % 2).alias("produtoid"),
        F.lit(1.0).alias("quantidade"), F.lit(0.5).alias("valortotal"))
    sales = spark.range(3002).select(
        F.when(F.col("id") >= 3000, F.lit(1)).cast("bigint").alias("vendasid"), (F.col("id") % 3).alias("clienteid"))
    customers = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "clienteid bigint, cliente string")
    products = spark.createDataFrame([(0, "p"), (0, "q"), (1, "r")], "produtoid bigint, produto string")
    tabs = items, products, sales, customers
    by_sale = joins.sums_per_sale(*tabs, ("valortotal",), customer_columns=("cliente",))
    assert by_sale.count() == 3002
    # Each sale without an id meets 2,000 items twice and 2,000 once; each row of sale 1 meets three lines.
    assert dict(aggregates.revenue_by_customer(by_sale).collect()) == {
        "a": 1000 * 3000.0 + 1.5, "b": 1000 * 3000.0 + 1.5, "c": 1000 * 3000.0}
    by_product = aggregates.quantity_by_product(joins.sums_per_product(*tabs, ("quantidade",)))
    assert dict(by_product.collect()) == dict.fromkeys("pqr", 2000 * 3000.0 + 2)


def test_late_sales_with_sparse_ids(spark):
    from ledgerline.operators.quality import late_entered_sales
    rows = spark.range(1000).select(
        (F.col("id") * 10**12).alias("vendasid"),
        F.when(F.col("id") == 700, F.lit("2024-01-01")).otherwise(F.lit("2024-06-01")).cast("timestamp_ntz").alias("data"))
    assert [r.vendasid for r in late_entered_sales(rows).collect()] == [700 * 10**12]
    assert late_entered_sales(rows.limit(0)).count() == 0
