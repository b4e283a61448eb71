"""Analytical queries: exact ones against DuckDB, estimates against brute-force exact answers."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql, duck
from ledgerline.operators.baskets import product_pair_counts
from ledgerline.plans import analytics
from ledgerline.plans.cleaned import CLEAN_SALE_ITEMS_SQL, CLEAN_SALES_SQL

EXACT = [
    (analytics.product_pair_counts, analytics.PRODUCT_PAIR_COUNTS_SQL),
    (analytics.frequent_product_sets, analytics.FREQUENT_PRODUCT_SETS_SQL),
    (analytics.customer_identity_groups, analytics.CUSTOMER_IDENTITY_GROUPS_SQL),
    (analytics.dealership_monthly_revenue, analytics.DEALERSHIP_MONTHLY_REVENUE_SQL),
    (analytics.infer_column_types, analytics.INFER_COLUMN_TYPES_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exact_analytics_match_duckdb(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    check_against_sql(query(spark, folder), sql, folder)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_customer_estimates_within_two_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.periodo: r.customers_est for r in analytics.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        f"WITH cs AS ({CLEAN_SALES_SQL}) SELECT strftime(data, '%Y-%m'), count(DISTINCT clienteid) "
        "FROM cs WHERE data IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= max(1, 0.02 * n), (month, got[month], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_item_value_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.produtoid: r for r in analytics.approx_item_value_quantiles(spark, folder).collect()}
    values: dict[int, list[float]] = {}
    for pid, v in duck(folder).execute(
            f"WITH ci AS ({CLEAN_SALE_ITEMS_SQL}) SELECT produtoid, valortotal FROM ci "
            "WHERE produtoid IS NOT NULL AND valortotal IS NOT NULL").fetchall():
        values.setdefault(pid, []).append(v)
    assert set(got) == set(values)
    for pid, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[pid]
        assert row.n_values == n
        slack = math.ceil(0.01 * n)
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == est]
            assert positions, (pid, est)
            assert min(abs(p - target) for p in positions) <= slack, (pid, q, est)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_products_share_and_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.produtoid: r.est_rows for r in analytics.approx_top_products(spark, folder).collect()}
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM shop_sale_items").fetchone()[0]
    exact = dict(con.execute(
        "SELECT ProdutoID, count(*) FROM shop_sale_items WHERE ProdutoID IS NOT NULL GROUP BY 1").fetchall())
    must = {p for p, c in exact.items() if c >= 0.02 * n}
    may = {p for p, c in exact.items() if c >= 0.018 * n}
    assert must <= set(got) <= may
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.002 * n
    assert 7 in got


def test_misra_gries_keeps_hot_key_under_pressure(spark):
    # Made-up ids: one hot id and many one-off ids, in many small partitions.
    rows = [(7,)] * 300 + [(i,) for i in range(1000, 1700)]
    df = spark.createDataFrame(rows, "ProdutoID bigint").repartition(5)
    from ledgerline.operators.estimates import approx_top_products
    got = {r.produtoid: r.est_rows for r in approx_top_products(df, k=9).collect()}
    assert set(got) == {7}
    assert abs(got[7] - 300) <= 1000 / 10


def test_pairs_are_ordered_and_positive(spark, sf001):
    pairs = analytics.product_pair_counts(spark, sf001)
    assert pairs.where(F.col("product_a") >= F.col("product_b")).count() == 0
    assert pairs.where(F.col("sales") <= 0).count() == 0


def test_frequent_sets_match_brute_force_with_triples(spark):
    # Made-up baskets: a frequent triple {1, 2, 3}, a hot basket with many ids, repeats and nulls.
    import itertools
    import random
    rnd = random.Random(5)
    rows = []
    for sale in range(400):
        basket = set(rnd.sample(range(1, 40), rnd.randint(1, 5)))
        if sale % 4 == 0:
            basket |= {1, 2, 3}
        rows += [(p, sale) for p in basket]
        if sale % 10 == 0:
            rows.append((next(iter(basket)), sale))  # a repeated line
    rows += [(p, -1) for p in range(1, 200)] + [(None, 5), (7, None)]
    from ledgerline.operators.baskets import frequent_product_sets
    df = spark.createDataFrame(rows, "produtoid bigint, vendasid bigint")
    got = {tuple(r["items"]): r["support"] for r in frequent_product_sets(df).collect()}
    baskets: dict[int, set[int]] = {}
    for p, v in rows:
        if p is not None and v is not None:
            baskets.setdefault(v, set()).add(p)
    n = len(baskets)
    expected = {}
    for size in (1, 2, 3):
        counts: dict[tuple, int] = {}
        for items in baskets.values():
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] = counts.get(combo, 0) + 1
        expected.update({k: v for k, v in counts.items() if v * 100 >= n})
    assert got == expected
    assert (1, 2, 3) in got


def test_identity_groups_follow_long_chains(spark):
    # Made-up customers: ids 1..60 chained pairwise through shared (name, state) keys, plus a loner.
    from ledgerline.operators.identity import customer_identity_groups
    rows = []
    for i in range(1, 60):
        rows += [(i, f"Pessoa {i}", "SP", "F", "gold"), (i + 1, f"pessoa  {i}", " sp", "F", "gold")]
    rows += [(100, "Sozinho", "RJ", "M", "bronze"), (101, "", "RJ", "M", "bronze"), (None, "X", "SP", "F", "gold")]
    df = spark.createDataFrame(rows, "ClienteID bigint, Cliente string, Estado string, Sexo string, Status string")
    got = {r.clienteid: (r.group_id, r.group_size) for r in customer_identity_groups(df).collect()}
    assert {k: v for k, v in got.items() if k <= 60} == {i: (1, 60) for i in range(1, 61)}
    assert got[100] == (100, 1) and got[101] == (101, 1)


def test_pairs_of_a_basket_in_blocks(spark):
    # Made-up items: one basket holds forty products, some of them in other baskets too.
    items = [(-1, p) for p in range(40)] + [(s, p) for s in range(5) for p in (s, s + 1, s + 1, 39)] + [(None, 1), (7, None), (8, 3)]
    found = product_pair_counts(spark.createDataFrame(items, "vendasid long, produtoid long"), block=6)
    want = Counter((a, b) for s in range(-1, 5) for a, b in combinations(sorted({p for t, p in items if t == s}), 2))
    assert {(r.product_a, r.product_b): r.sales for r in found.collect()} == want
