"""How likely each customer is to buy again soon, learned from everyone's purchase days."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WITHIN_DAYS = 90
PERIODS = 8  # periods learned from, a quarter of a year apart
UNKNOWN = 0.5  # everyone's probability while the history is too short to learn from

FEATURES = ("purchases", "last_year", "last_quarter", "days_since_last", "days_since_first", "season1", "season2", "season3")


def purchase_days(sales: DataFrame) -> DataFrame:
    """(clienteid, days): the different days on which each customer bought, at most one for each day of the calendar."""
    dated = sales.where(F.col("clienteid").isNotNull() & F.col("data").isNotNull())
    return dated.groupBy("clienteid").agg(F.collect_set(F.col("data").cast("date")).alias("days"))


def _as_of(customers: DataFrame, today: dt.date, periods: list[int]) -> DataFrame:
    """What was known of each customer so many quarters before ``today``, and whether they bought in the 90 days after."""
    cuts = F.array(*[F.struct(F.lit(today - dt.timedelta(days=round(p * 365.25 / 4))).alias("cut"), F.lit(p).alias("period")) for p in periods])
    rows = customers.select("clienteid", "days", F.inline(cuts)).withColumn("known", F.filter("days", lambda d: d <= F.col("cut")))
    since = lambda days: F.size(F.filter("known", lambda d: d > F.date_sub("cut", days)))
    return rows.where(F.size("known") > 0).select(
        "clienteid", "period",
        F.log1p(F.size("known")).alias("purchases"),
        F.log1p(since(365)).alias("last_year"),
        F.log1p(since(WITHIN_DAYS)).alias("last_quarter"),
        F.log1p(F.datediff("cut", F.array_max("known"))).alias("days_since_last"),
        F.log1p(F.datediff("cut", F.array_min("known"))).alias("days_since_first"),
        *[(F.col("period") % 4 == s).cast("double").alias(f"season{s}") for s in (1, 2, 3)],
        F.exists("days", lambda d: (d > F.col("cut")) & (d <= F.date_add("cut", WITHIN_DAYS))).cast("double").alias("bought"),
    )


def learn(customers: DataFrame, today: dt.date) -> Column:
    """The chance of buying, by a logistic regression over the last two years' periods that had ended by ``today``."""
    examples = _as_of(customers, today, list(range(1, PERIODS + 1)))
    if examples.isEmpty():
        return F.lit(UNKNOWN)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    model = LogisticRegression(featuresCol="features", labelCol="bought", family="binomial", regParam=0.001, maxIter=50).fit(rows)
    weighted = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)]
    return 1 / (1 + F.exp(-reduce(lambda x, y: x + y, weighted, F.lit(float(model.intercept)))))


def return_scores(customers: DataFrame, today: dt.date, chance: Column) -> DataFrame:
    """(clienteid, probability, bought): the chance that each customer known by ``today`` buys in the 90 days after, and whether they did."""
    return _as_of(customers, today, [0]).select("clienteid", chance.alias("probability"), "bought")


def held_out_errors(customers: DataFrame, last_day: dt.date) -> DataFrame:
    """One row on the last 90 days, predicted from the days before them alone.

    (model_error, one_rate_error, buyers_score, others_score): the mean squared error of the
    probabilities, that of giving everyone the share of buyers in the period before, and the mean
    probability of those who bought and those who didn't.
    """
    today = last_day - dt.timedelta(days=WITHIN_DAYS)
    before = customers.withColumn("days", F.filter("days", lambda d: d <= F.lit(today)))
    scores = return_scores(customers, today, learn(before, today))
    rate = _as_of(before, today, [1]).agg(F.coalesce(F.avg("bought"), F.lit(UNKNOWN)).alias("rate"))
    return scores.join(F.broadcast(rate)).agg(  # one row
        F.avg((F.col("probability") - F.col("bought")) ** 2).alias("model_error"),
        F.avg((F.col("rate") - F.col("bought")) ** 2).alias("one_rate_error"),
        F.avg(F.when(F.col("bought") == 1, F.col("probability"))).alias("buyers_score"),
        F.avg(F.when(F.col("bought") == 0, F.col("probability"))).alias("others_score"),
    )
