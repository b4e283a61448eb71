"""The streaming jobs.  Each takes a streaming DataFrame (plus static tables where needed),
runs until the available input is consumed, and returns the job's output as a batch DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.numeric import AMOUNT_TYPE
from ledgerline.functions.text import blank_to_null
from ledgerline.operators.cleaning import clean_sale_items
from ledgerline.operators.columns import blanks_to_nulls
from ledgerline.operators.indicators import fold_winners, indicator_sums
from ledgerline.operators.quality import unreadable_numbers
from ledgerline.plans.snapshots import dataset_exists, merge_into_snapshot
from ledgerline.sinks.parquet import replace_dataset
from ledgerline.sources.parquet import read_dataset
from ledgerline.staging import Stage
from ledgerline.streaming.sources import BATCH_BYTES
from ledgerline.tabs import KNOWN_HEADERS


ITEM_MEASURE_HEADERS = ("Quantidade", "ValorUnitario", "ValorTotal", "Desconto", "TotalComDesconto")
SURPLUS = "surplus"

# A micro-batch takes waiting export files up to this size.  They are text, several times as large as stored tables,
# and each is read by one task, so a batch needs many of them to keep a cluster busy.
EXPORT_BATCH_BYTES = 4 * BATCH_BYTES


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def available_now(df: DataFrame, checkpoint: str):
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)


def validate_items(items: DataFrame, cleaned_location: str, quarantine_location: str, checkpoint: str) -> None:
    """Clean streaming sale items and route every unreadable measure cell to a quarantine output.

    Two file-sink queries over the same source, each with its own checkpoint:
    the cleaned rows (as ``clean_sale_items``) and the offending cells.
    """
    cleaned = clean_sale_items(blanks_to_nulls(items))
    bad = unreadable_numbers(items, "ItensVendas", list(ITEM_MEASURE_HEADERS))
    q1 = available_now(cleaned, f"{checkpoint}/cleaned").format("parquet").start(cleaned_location)
    q2 = available_now(bad, f"{checkpoint}/quarantine").format("parquet").start(quarantine_location)
    run(q1)
    run(q2)


def _keep_totals(items: DataFrame, static: tuple[DataFrame, ...], kinds: tuple[str, ...], totals_location: str,
                 checkpoint: str, publish: Callable[[DataFrame], None]) -> None:
    """Add each micro-batch of items to running totals (kind, key, value), then publish them.

    A batch is summed up by itself, against the static cleaned tabs, so a batch with
    many items without a sale id stays cheap.  The totals are a dataset that names the
    last batch in it; a batch that runs again after a restart is not added twice.
    Units and revenue are summed up apart, so a batch that needs both is read and
    cleaned once and kept until its totals are written.
    """
    lines = clean_sale_items(blanks_to_nulls(items)).select("produtoid", "vendasid", "quantidade", "valortotal")
    stage = Stage(items.sparkSession, "static-tabs")  # cleaned once; each batch reads only the columns it needs
    static = tuple(stage.keep(tab) for tab in static)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if len(kinds) > 1:
            batch.persist()
        try:
            fresh = indicator_sums(batch, *static).where(F.col("kind").isin(*kinds))
            if dataset_exists(spark, totals_location):
                before = read_dataset(spark, totals_location)
                last = before.agg(F.max("batch_id")).first()[0]
                fresh = before.drop("batch_id").unionByName(fresh) if last is None or last < batch_id else None
            if fresh is not None:
                totals = fresh.groupBy("kind", "key").agg(F.sum("value").cast(AMOUNT_TYPE).alias("value"))
                replace_dataset(totals.withColumn("batch_id", F.lit(batch_id).cast("bigint")), totals_location)
        finally:
            batch.unpersist()
        publish(read_dataset(spark, totals_location).drop("batch_id"))

    run(available_now(lines, checkpoint).foreachBatch(add).start())


def revenue_by_month(items: DataFrame, products: DataFrame, sales: DataFrame, customers: DataFrame,
                     output_location: str, checkpoint: str) -> None:
    """Running revenue per sale month while items stream in; late items update their month."""

    def publish(totals: DataFrame) -> None:
        replace_dataset(totals.select(F.col("key").alias("periodo"), F.col("value").cast("double").alias("valor_periodo")), output_location)

    _keep_totals(items, (products, sales, customers), ("periodo",), f"{output_location.rstrip('/')}_totals", checkpoint, publish)


def sales_indicators(items: DataFrame, products: DataFrame, sales: DataFrame, customers: DataFrame,
                     output_location: str, checkpoint: str) -> None:
    """Keep the indicator row current while items stream in: after each micro-batch it reflects all items so far."""
    _keep_totals(items, (products, sales, customers), ("produto", "cliente", "periodo"), f"{output_location.rstrip('/')}_totals",
                 checkpoint, lambda totals: replace_dataset(fold_winners(totals), output_location))


def vehicle_sales_snapshot(rows: DataFrame, snapshot_location: str, checkpoint: str,
                           key: str = "id_vendas", order_by: str = "data_inclusao") -> None:
    """Merge each micro-batch of new database rows into the snapshot by primary key.

    The snapshot is partitioned by key range and a batch rewrites only the
    ranges it touches.  The merge is idempotent (the newest version of a key
    wins), so a batch replayed after a restart leaves the snapshot as it was.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_snapshot(batch.sparkSession, batch, snapshot_location, key, order_by)

    run(available_now(rows, checkpoint).foreachBatch(merge).start())


def dealership_daily_revenue(rows: DataFrame, output_location: str, checkpoint: str,
                             lateness: str = "3 days") -> None:
    """Daily amount paid per dealership, each day closed once the lateness allowance has passed.

    Event time is the sale time.  A day is written once, when the watermark
    (latest sale time seen minus ``lateness``) passes its end; rows for an
    already closed day are dropped.  Output: dealership id, day, sales and
    amount paid, appended through the exactly-once file sink.
    """
    # Watermarks need an instant: read the zone-free sale time as UTC, so a
    # one-day window is exactly one calendar day of the typed time whatever
    # the session time zone.
    event = F.concat(F.col("data_venda").cast("string"), F.lit("Z")).cast("timestamp")
    daily = (
        rows.withColumn("__event", event)
        .withWatermark("__event", lateness)
        .groupBy(
            F.window("__event", "1 day").alias("day"),
            F.col("data_venda").cast("date").alias("dia"),
            "id_concessionarias",
        )
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("valor_pago").alias("valor"))
        .select(
            "id_concessionarias",
            "dia",
            "sales",
            F.coalesce("valor", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("valor"),
        )
    )
    run(available_now(daily, checkpoint).outputMode("append").format("parquet").start(output_location))


def tab_export_schema(tab: str) -> StructType:
    """All-text schema of a tab's export files, with one more column that shows whether a line is longer."""
    return StructType([StructField(name, StringType()) for name in (*KNOWN_HEADERS[tab], SURPLUS)])


def literal_path(file_path: str) -> str:
    """A file's path as its metadata gives it, for reading just that file: unquoted, and safe from being read as a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file_path))


def ingest_tab_exports(stream: DataFrame, tab: str, raw_location: str, set_aside_location: str,
                       checkpoint: str, id_columns: tuple[str, ...] | None = None) -> None:
    """Append the rows of newly landed export files to the tab's raw dataset, exactly once.

    ``stream`` has one row per file, with its path in ``source_file``.
    A file counts as good when its first line is
    exactly the tab's known header, without further columns; its other rows are
    appended, but for repeated header lines.  Other files are recorded in
    ``set_aside_location`` and not ingested.  Each batch is written under its own ``batch_id`` partition
    with dynamic overwrite, so a replayed batch replaces its own output.

    First lines are looked up in the files as plain text, so only good files are parsed, and only once.
    """
    headers = KNOWN_HEADERS[tab]
    ids = id_columns if id_columns is not None else tuple(h for h in headers if h.endswith("ID"))
    schema = tab_export_schema(tab)

    def is_header(cell: Callable[[str], Column]) -> Column:
        return reduce(lambda a, b: a & b, (cell(name).eqNullSafe(F.lit(name)) for name in headers), cell(SURPLUS).isNull())

    def append(rows: DataFrame, location: str, batch_id: int) -> None:
        (
            rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(location)
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = [literal_path(row["source_file"]) for row in batch.collect()]  # one row a file
        # The start of a file is read by one task from top to bottom, so its first line has the smallest number.
        starts = spark.read.text(landed).where((F.col("value") != "") & (F.col("_metadata.file_block_start") == 0))
        names = F.from_csv(F.ltrim("value", F.lit("\ufeff")), ", ".join(f"{f.name} string" for f in schema), {"escape": '"'})
        header_line = F.when(F.col("value").contains(headers[0]), names)
        numbered = starts.select(F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("line"),
                                 is_header(lambda name: header_line[name]).alias("is_header"))
        first = numbered.groupBy("source_file").agg(F.min("line").alias("line"), F.min(F.when(F.col("is_header"), F.col("line"))).alias("header"))
        found = first.select("source_file", F.col("header").eqNullSafe(F.col("line")).alias("good")).collect()
        good = [literal_path(row["source_file"]) for row in found if row["good"]]
        if good:
            rows = spark.read.schema(schema).option("header", "false").option("multiLine", "true").option("escape", '"').csv(good)
            append(rows.where(~is_header(F.col)).select(
                *[
                    (F.trim(blank_to_null(F.col(h))).cast("bigint") if h in ids else blank_to_null(F.col(h))).alias(h)
                    for h in headers
                ]
            ), raw_location, batch_id)
        rejected = [(row["source_file"],) for row in found if not row["good"]]
        append(spark.createDataFrame(rejected, "source_file string"), set_aside_location, batch_id)

    run(available_now(stream, checkpoint).foreachBatch(write).start())


def read_tab_export_stream(spark: SparkSession, path: str, tab: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Header-first export files landing in ``path`` as a stream of their paths; their contents are not read here.

    A micro-batch takes many files, which are then read side by side: as many as asked for, or up to ``EXPORT_BATCH_BYTES``.
    """
    limit = ("maxBytesPerTrigger", EXPORT_BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option(*limit)
        .load(path)
        .select(F.col("_metadata.file_path").alias("source_file"))
    )


def read_ingested(spark: SparkSession, raw_location: str) -> DataFrame:
    """The raw rows ingested by ``ingest_tab_exports`` so far."""
    return spark.read.parquet(raw_location).drop("batch_id")


