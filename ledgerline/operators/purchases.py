"""How customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label


def repeat_purchase_rate(sales: DataFrame, within_days: int = 90) -> DataFrame:
    """(periodo, customers, repeaters, rate): the share of each month's new customers who buy again in time.

    ``sales`` are cleaned sales.  Rows of a customer with the same sale id are one sale
    on its earliest date; a row without an id is a sale of its own.  A customer's first
    purchase is on their earliest sale day, and they buy again if they have a sale on a
    later day, ``within_days`` after it at most.  Rows without a customer or a date
    don't count.

    A customer is reduced to different sale days before they are gathered, so a house
    account with any number of sales stays a short list.
    """
    dated = sales.where(F.col("clienteid").isNotNull() & F.col("data").isNotNull())
    own = F.when(F.col("vendasid").isNull(), F.col("data"))  # tells sales without an id apart by their date
    days = dated.groupBy("clienteid", "vendasid", own).agg(F.min("data").cast("date").alias("day"))
    customers = days.groupBy("clienteid").agg(F.sort_array(F.collect_set("day")).alias("days"))
    first, second = F.col("days")[0], F.try_element_at("days", F.lit(2))
    return (
        customers.groupBy(month_label(first).alias("periodo"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(second <= F.date_add(first, within_days)).alias("repeaters"))
        .withColumn("rate", F.col("repeaters") / F.col("customers"))
    )
