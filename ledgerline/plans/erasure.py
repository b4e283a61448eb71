"""Forgetting customers: their personal data leaves the stored datasets, their sales stay in the totals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.sales_job import SalesLayers
from ledgerline.sinks.parquet import drop_older_versions, replace_dataset
from ledgerline.sources.parquet import read_dataset
from ledgerline.staging import Stage

log = logging.getLogger(__name__)

# Columns of the wide sales table that tell who bought.
PERSONAL_COLUMNS = ("clienteid", "cliente", "estado", "sexo", "status")


def _erase(rows: DataFrame, listed: DataFrame, location: str, blank: tuple[str, ...]) -> tuple[int, int]:
    """Blank the columns of the listed customers' rows, or drop the rows if there are none to blank; (rows erased, rows left)."""
    marked = rows.withColumn("__id", F.col("clienteid").try_cast("bigint")).join(listed, "__id", "left")
    found = F.col("__listed").isNotNull()
    total, erased = marked.agg(F.count(F.lit(1)), F.count_if(found)).first()
    if erased:
        if blank:
            names = {c.lower() for c in blank}
            kept = marked.select(*[F.when(~found, F.col(c)).alias(c) if c.lower() in names else c for c in rows.columns])
        else:
            kept = marked.where(~found).select(*rows.columns)
        total = replace_dataset(kept, location)
    return erased, total


def erase_customers(spark: SparkSession, ids: DataFrame, layers: SalesLayers, wide: str) -> DataFrame:
    """Erase the customers whose ids are in the only column of ``ids``; (dataset, erased, rows) for each dataset.

    The customers tab loses their rows.  Sales keep theirs without the customer id, and so
    does the wide sales table at ``wide``, without any column about the customer.
    Each dataset is replaced at once, so a run that fails leaves it as it was or
    fully erased, and the next run finishes the rest; datasets without a listed id
    are not written again.

    Replaced versions are removed if this process wrote them.  Those left by earlier
    processes still hold the customers: a warning names them, for the storage's own
    retention to remove.
    """
    targets = {
        "raw/Clientes": (layers.raw_tab("Clientes"), ()),
        "raw/Vendas": (layers.raw_tab("Vendas"), ("clienteid",)),
        "silver/Clientes": (layers.silver_tab("Clientes"), ()),
        "silver/Vendas": (layers.silver_tab("Vendas"), ("clienteid",)),
        "wide": (wide, PERSONAL_COLUMNS),
    }
    # The ids may come from the very datasets that lose them, so they are written first, and removed in the end.
    stage = Stage(spark, "erasure")
    try:
        listed = stage.keep(ids.toDF("id").select(F.col("id").cast("bigint").alias("__id")).where("__id IS NOT NULL").distinct())
        listed = listed.withColumn("__listed", F.lit(True))
        counts = []
        for name, (location, blank) in targets.items():
            counts.append((name, *_erase(read_dataset(spark, location), listed, location, blank)))
            for left in drop_older_versions(spark, location):
                log.warning("an older copy may still hold erased customers; remove %s", left)
    finally:
        stage.drop_before(0)
    return spark.createDataFrame(counts, "dataset string, erased bigint, rows bigint")
