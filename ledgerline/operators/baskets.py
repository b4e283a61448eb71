"""Products bought together: pair counts and frequent product sets.

A basket is the set of distinct non-null product ids among item rows with
the same non-null sale id; repeated lines count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

BLOCK = 1000  # products of a basket whose pairs one task makes


def baskets(items: DataFrame) -> DataFrame:
    """Distinct (vendasid, produtoid) pairs."""
    return (
        items.where(F.col("vendasid").isNotNull() & F.col("produtoid").isNotNull())
        .select("vendasid", "produtoid")
        .distinct()
    )


def product_pair_counts(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """(product_a, product_b, sales) for every pair of different ids sharing a basket, a < b.

    A self-join on sale id: each basket produces each of its pairs once
    (a < b), and every produced pair is an output pair, so the work is
    bounded by the size of the answer.  The first products of a basket with more than
    ``block`` products are dealt out to blocks of about that size, and each block
    meets all its products, so several tasks share the pairs of one huge basket.
    """
    b = baskets(items)
    large = b.groupBy("vendasid").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    sized = b.join(large, "vendasid", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    left = sized.select("vendasid", F.pmod(F.hash("produtoid"), "blocks").alias("block"), F.col("produtoid").alias("product_a"))
    right = sized.select("vendasid", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("produtoid").alias("product_b"))
    pairs = left.join(right, ["vendasid", "block"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sales"))


def frequent_product_sets(items: DataFrame, min_percent: int = 1) -> DataFrame:
    """Every set of one, two or three ids contained in at least ``min_percent``% of all baskets.

    Level-wise (Apriori) with DataFrame joins and exact integer thresholds
    (support * 100 >= baskets * min_percent):

    1. single ids are counted and the frequent ones kept;
    2. baskets are cut down to frequent ids.  There are at most
       100 / min_percent times the mean basket size of those, so even an
       oversized basket (such as all orphan items under one sale id) yields
       a bounded number of pairs;
    3. pairs are counted by a self-join of the cut baskets on sale id;
    4. a triple is a candidate only if its three pairs are frequent, and its
       support is counted by matching candidates against each basket's pairs.

    No basket is ever gathered into one row.
    """
    b = baskets(items)
    spark = b.sparkSession
    ensure_checkpoint_dir(spark)
    n = b.select(F.count_distinct("vendasid")).first()[0]
    empty = spark.createDataFrame([], "items array<bigint>, size int, support bigint")
    if not n:
        return empty
    frequent = F.col("support") * F.lit(100) >= F.lit(n * min_percent)

    singles = b.groupBy("produtoid").agg(F.count(F.lit(1)).alias("support")).where(frequent)
    cut = b.join(singles.select("produtoid"), "produtoid").checkpoint(eager=True)

    left = cut.select("vendasid", F.col("produtoid").alias("a"))
    right = cut.select("vendasid", F.col("produtoid").alias("b"))
    basket_pairs = left.join(right, "vendasid").where(F.col("a") < F.col("b"))
    pairs = basket_pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("support")).where(frequent)
    pairs = pairs.checkpoint(eager=True)

    # Candidate triples a < b < c whose three pairs are all frequent.
    ab = pairs.select("a", "b")
    ac = pairs.select("a", F.col("b").alias("c"))
    bc = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    candidates = ab.join(ac, "a").where(F.col("b") < F.col("c")).join(bc, ["b", "c"], "left_semi")
    # Each basket's frequent pairs (a, b) extended by a candidate c, kept when c is in the basket.
    frequent_basket_pairs = basket_pairs.join(pairs.select("a", "b"), ["a", "b"], "left_semi")
    extended = frequent_basket_pairs.join(candidates, ["a", "b"])
    contained = extended.join(
        cut.select("vendasid", F.col("produtoid").alias("c")), ["vendasid", "c"], "left_semi"
    )
    triples = contained.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("support")).where(frequent)

    return (
        singles.select(F.array("produtoid").alias("items"), "support")
        .unionByName(pairs.select(F.array("a", "b").alias("items"), "support"))
        .unionByName(triples.select(F.array("a", "b", "c").alias("items"), "support"))
        .select("items", F.size("items").alias("size"), F.col("support").cast("bigint").alias("support"))
    )
