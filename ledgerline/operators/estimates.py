"""One-pass estimates with stated error: distinct counts, quantiles and heavy hitters.

* Distinct customers use Apache DataSketches HLL sketches
  (``hll_sketch_agg``) with 2^16 registers: about 0.3% relative standard
  error, so the 2% bound is six standard errors wide, and small counts are
  exact because a sketch keeps a plain list of hashes until it fills up.
  Each month's sketch is a compact object merged across partitions.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged
  across partitions) with accuracy 10,000: rank error at most n/10,000, well
  inside 1% of n, and the answer is always one of the input values.
* Heavy hitters use a Misra-Gries summary per partition (``mapInPandas``,
  vectorized per Arrow batch) with ``k`` counters; summaries are added up per
  id in a small shuffle.  Each id's count is underestimated by at most
  N/(k+1), so with k = 999 an id with share >= 2% is always reported,
  nothing below 1.8% is, and every estimate is within 0.1% of N.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label
from ledgerline.session import ensure_checkpoint_dir


# The Python functions below run inside executor tasks; ship them by value
# so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def approx_distinct_customers_by_month(sales: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct non-null customer ids per sale month (months with only null ids give 0)."""
    sketch = F.hll_sketch_agg("clienteid", lg_config_k)
    return (
        sales.where(F.col("data").isNotNull())
        .groupBy(month_label("data").alias("periodo"))
        .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("customers_est"))
    )


def approx_item_value_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product id: exact count of line amounts, approximate median and 90th percentile."""
    valued = items.where(F.col("produtoid").isNotNull() & F.col("valortotal").isNotNull())
    quantiles = F.percentile_approx("valortotal", [0.5, 0.9], accuracy)
    return (
        valued.groupBy("produtoid")
        .agg(F.count("valortotal").alias("n_values"), quantiles.alias("q"))
        .select("produtoid", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def _misra_gries(batches: Iterator[pd.DataFrame], key: str, k: int) -> Iterator[pd.DataFrame]:
    """One partition's Misra-Gries summary: at most k (id, count) pairs, plus the row total."""
    counters = pd.Series(dtype="int64")
    rows = 0
    for batch in batches:
        rows += len(batch)
        counts = batch.loc[batch["present"], key].value_counts()
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > k:
            # Subtract the (k+1)-th largest count from every counter and drop
            # the ones that reach zero: the mergeable Misra-Gries step.
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    out = pd.DataFrame({"id": counters.index.astype("int64"), "rows": counters.values.astype("int64"),
                        "is_total": False})
    total = pd.DataFrame({"id": [0], "rows": [rows], "is_total": [True]})
    yield pd.concat([out, total], ignore_index=True)


def approx_top_products(items: DataFrame, key: str = "ProdutoID", min_share: float = 0.02,
                        k: int = 999) -> DataFrame:
    """Ids holding at least ``min_share`` of all rows, with their estimated row counts.

    The per-partition summaries (at most k + 1 rows each) are checkpointed,
    which is the single pass over the items; the row total is then read from
    that small result and the candidates are filtered against it.
    """
    # A null would turn its whole batch into floats, and large ids with it; nulls travel as a flag instead.
    id_ = F.col(key).cast("bigint")
    summaries = items.select(F.coalesce(id_, F.lit(0)).alias(key), id_.isNotNull().alias("present")).mapInPandas(
        lambda it: _misra_gries(it, key, k), "id bigint, rows bigint, is_total boolean"
    )
    ensure_checkpoint_dir(items.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    n = summaries.where(F.col("is_total")).agg(F.sum("rows")).first()[0] or 0
    threshold = (min_share - 1.0 / (k + 1)) * n
    return (
        summaries.where(~F.col("is_total"))
        .groupBy("id")
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") >= F.lit(threshold))
        .select(F.col("id").alias("produtoid"), F.col("rows").alias("est_rows"))
    )
