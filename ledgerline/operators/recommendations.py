"""Which products a customer is likely to buy next, learned from what customers have bought.

A product that many customers buy is likely for everyone.  Two products are related if
their buyers overlap by more than that alone explains, and each product a customer has
raises the chance of those related to it.  Few buyers prove little, so their overlap
counts for less.

Every step is a join along purchases, so the work grows with the purchases and no table
of all customers by all products is ever made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.staging import Stage

TOP = 10
RELATED = 30  # products that a product can speak for
DOUBT = 50  # as if each product had so many more buyers, who show no relation
PURCHASES_A_TASK = 100_000  # each brings up to RELATED candidates


def bought_products(items: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """The different (clienteid, produtoid): an item of a sale of the customer holds the product, and it is on the list."""
    known = products.select("produtoid").where(F.col("produtoid").isNotNull()).distinct()
    baskets = items.select("vendasid", "produtoid").where(F.col("vendasid").isNotNull()).distinct().join(known, "produtoid", "left_semi")
    buyers = sales.select("vendasid", "clienteid").where(F.col("clienteid").isNotNull()).distinct()
    return buyers.join(baskets, "vendasid").select("clienteid", "produtoid").distinct()


def by_buyers(bought: DataFrame, products: DataFrame) -> DataFrame:
    """(produtoid, place, buyers) of every listed product, the most bought one first."""
    known = products.select("produtoid").where(F.col("produtoid").isNotNull()).distinct()
    counted = known.join(bought.groupBy("produtoid").agg(F.count(F.lit(1)).alias("buyers")), "produtoid", "left")
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last("buyers"), "produtoid"))  # one row a product
    return counted.select("produtoid", place.alias("place"), F.coalesce("buyers", F.lit(0)).alias("buyers"))


def carts(bought: DataFrame, popular: DataFrame, top: int = TOP) -> DataFrame:
    """(clienteid, size, owned, new): what each customer has bought, and the ``top`` most bought products that they have not.

    Of the first ``top`` and as many more as the customer has bought, enough are new.  The
    rows are dealt by customer, few enough to a task that all their candidates fit in its memory.
    """
    sizes = bought.groupBy("clienteid").agg(F.count(F.lit(1)).alias("size")).agg(F.sum("size"), F.max("size")).first()
    purchases, largest = (n or 0 for n in sizes)
    first = popular.where(F.col("place") <= largest + top).agg(F.array_sort(F.collect_list(F.struct("place", "produtoid"))).alias("first"))
    owned = bought.repartition(purchases // PURCHASES_A_TASK + 1, "clienteid").groupBy("clienteid").agg(F.collect_list("produtoid").alias("owned"))
    new = F.slice(F.array_except(F.slice("first.produtoid", F.lit(1), F.size("owned") + top), "owned"), 1, top)
    return owned.crossJoin(F.broadcast(first)).select("clienteid", F.size("owned").alias("size"), "owned", new.alias("new"))


def related_products(bought: DataFrame, popular: DataFrame, customers: int) -> DataFrame:
    """(produtoid, other, raised): by how much having a product raises the chance of its most related ones.

    Each pair of products is counted once and then read in both directions.
    """
    both = bought.join(bought.withColumnRenamed("produtoid", "other"), "clienteid").where("produtoid < other")
    counted = both.groupBy("produtoid", "other").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.select(F.explode(F.array(
        F.struct("produtoid", "other", "n"), F.struct(F.col("other").alias("produtoid"), F.col("produtoid").alias("other"), "n"))).alias("pair"))
    usual = popular.select(F.col("produtoid").alias("other"), (F.col("buyers") / customers).alias("usual"))
    raised = (F.col("n") - F.col("buyers") * F.col("usual")) / (F.col("buyers") + DOUBT)
    strongest = F.row_number().over(Window.partitionBy("produtoid").orderBy(F.desc("raised"), "other"))
    return (
        pairs.select("pair.*").join(popular.select("produtoid", "buyers"), "produtoid").join(usual, "other")
        .select("produtoid", "other", raised.alias("raised")).where("raised > 0")
        .withColumn("rank", strongest).where(F.col("rank") <= RELATED).drop("rank")
    )


def recommended(bought: DataFrame, products: DataFrame, top: int = TOP) -> DataFrame:
    """(clienteid, position, produtoid): up to ``top`` products for each customer of ``bought``, none they have.

    A customer gets fewer only if fewer are left on the list.  What products say about
    others is stored first: it is small next to the purchases, so it goes to the
    customers, and their many candidates never leave the task that ranks them.
    """
    stage = Stage(bought.sparkSession, "recommendations")
    popular = stage.keep(by_buyers(bought, products))
    customers = bought.select("clienteid").distinct().count() or 1
    itself = popular.select("produtoid", F.col("produtoid").alias("other"), F.lit(0.0).alias("raised"))
    says = stage.keep(
        related_products(bought, popular, customers).select(F.lit(True).alias("has"), "*", F.lit(False).alias("owned"))
        .union(itself.select(F.lit(True), "*", F.lit(True))).union(itself.select(F.lit(False), "*", F.lit(False))))
    mark = lambda has: lambda product: F.struct(F.lit(has).alias("has"), product.alias("produtoid"))
    asked = carts(bought, popular, top).select(
        "clienteid", "size", F.inline(F.concat(F.transform("owned", mark(True)), F.transform("new", mark(False)))))
    candidates = asked.join(says, ["has", "produtoid"]).groupBy("clienteid", "size", F.col("other").alias("produtoid")).agg(
        F.sum("raised").alias("raised"), F.bool_or("owned").alias("owned"))
    likely = F.round(F.col("size") * (F.col("buyers") / customers) + F.col("raised"), 12)
    order = Window.partitionBy("clienteid").orderBy(F.desc("likely"), "produtoid")
    return (
        candidates.where(~F.col("owned")).join(popular, "produtoid").select("clienteid", "produtoid", likely.alias("likely"))
        .withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
        .select("clienteid", "position", "produtoid")
    )


def held_out_hits(bought: DataFrame, products: DataFrame, top: int = TOP) -> DataFrame:
    """(held_out, hits, most_bought_hits): purchases kept from learning, and how many of them are recommended.

    A fifth of all purchases is held out, by a hash.  ``most_bought_hits`` counts those
    among the ``top`` most bought products that the customer was not known to have.
    """
    held = F.pmod(F.xxhash64("clienteid", "produtoid"), F.lit(5)) == 0
    known, asked = bought.where(~held), bought.where(held)
    asked = asked.join(known.select("clienteid").distinct(), "clienteid", "left_semi")
    plain = carts(known, by_buyers(known, products), top).select("clienteid", F.explode("new").alias("produtoid"))
    key = ["clienteid", "produtoid"]
    return (
        asked.join(recommended(known, products, top).select(*key, F.lit(1).alias("hit")), key, "left")
        .join(plain.select(*key, F.lit(1).alias("plain")), key, "left")
        .agg(F.count(F.lit(1)).alias("held_out"), F.count("hit").alias("hits"), F.count("plain").alias("most_bought_hits"))
    )
