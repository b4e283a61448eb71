"""Segments, tier model, forecast and anomalies: checked against brute force and held-out data."""

from __future__ import annotations

import random
import statistics

from ledgerline.operators import recommendations


def test_recommended_products(spark):
    # Made-up purchases: customers of even number buy from the first ten products, others from the next ten; all buy product 20.
    rng = random.Random(5)
    bought = {(c, p) for c in range(200) for p in [20, *rng.sample(range(10 * (c % 2), 10 * (c % 2) + 10), 6)]}
    bought |= {(999, p) for p in range(24)} | {(998, 23)}
    rows = spark.createDataFrame(sorted(bought), "clienteid long, produtoid long")
    products = spark.createDataFrame([(p,) for p in [*range(25), 3, None]], "produtoid long")
    got = recommendations.recommended(rows, products).collect()
    lists = {}
    for r in sorted(got):
        lists.setdefault(r.clienteid, []).append(r.produtoid)
        assert r.position == len(lists[r.clienteid]) and (r.clienteid, r.produtoid) not in bought
    assert {c: len(set(p)) for c, p in lists.items()} == {c: 10 for c in [*range(200), 998]} | {999: 1}
    for c in range(200):  # the rest of the customer's own ten come first
        assert set(lists[c][:4]) == {p for p in range(10 * (c % 2), 10 * (c % 2) + 10) if (c, p) not in bought}
    hits = recommendations.held_out_hits(rows, products).first()
    assert hits.held_out > 200 and hits.hits > hits.most_bought_hits > 0
    assert recommendations.recommended(rows.limit(0), products).count() == 0


def test_recommendation_candidates_stay_with_their_customer(spark):
    # Made-up purchases; every product a customer has brings many candidates, so only the purchases themselves may be shuffled.
    rows = spark.createDataFrame([(c, (c * 7 + k) % 40) for c in range(60) for k in range(5)], "clienteid long, produtoid long")
    products = spark.range(40).withColumnRenamed("id", "produtoid")
    plan = recommendations.recommended(rows, products)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") <= 1
