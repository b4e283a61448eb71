"""Cells and files at the edge of what the readers accept."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.functions.dates import to_timestamp_or_null
from ledgerline.functions.numeric import sum_amount, to_numeric_or_null
from ledgerline.staging import run_folder
from ledgerline.streaming.jobs import ingest_tab_exports, read_ingested, read_tab_export_stream
from ledgerline.streaming.sources import table_stream
from ledgerline.tabs import KNOWN_HEADERS, read_table


def test_line_breaks_and_infinities_are_unreadable(spark):
    df = spark.createDataFrame([("2024-01-01\n", "12\n"), ("2024-01-01", "1e999"), ("1/2/2024", "1e15")], "d string, n string")
    got = df.select(to_timestamp_or_null("d").isNull(), to_numeric_or_null("n")).collect()
    assert [tuple(r) for r in got] == [(True, None), (False, None), (False, 1e15)]


def test_large_amounts_add_up(spark):
    df = spark.createDataFrame([(1e15,), (0.25,), (None,)], "v double")
    assert df.select(sum_amount("v")).first()[0] == 1e15 + 0.25


def test_a_table_of_several_files_streams_whole(spark):
    folder = run_folder(spark, "parts")
    spark.range(90).repartition(3).write.parquet(f"{folder}/numbers.parquet")
    stream = table_stream(spark, folder, "numbers").writeStream.format("memory").queryName("numbers").trigger(availableNow=True)
    stream.option("checkpointLocation", f"{folder}/checkpoint").start().awaitTermination()
    assert spark.table("numbers").agg(F.sum("id")).first()[0] == sum(range(90))


def test_waiting_files_share_a_batch(spark):
    folder, batches = run_folder(spark, "waiting"), []
    spark.range(90).repartition(6).write.parquet(f"{folder}/numbers.parquet")
    for size in (None, 1):  # by default all small files at once; with a size of one byte a file at a time
        stream = table_stream(spark, folder, "numbers", *([] if size is None else [size]))
        query = stream.writeStream.foreachBatch(lambda rows, number: batches.append(rows.count())).trigger(availableNow=True)
        query.option("checkpointLocation", f"{folder}/checkpoint-{size}").start().awaitTermination()
    assert batches[0] == 90 and len(batches) == 7 and sum(batches[1:]) == 90


def test_waiting_export_files_share_a_batch(spark, tmp_path):
    # Made-up export files of one row each.
    for i in range(4):
        Path(tmp_path, f"{i}.csv").write_text(f"{','.join(KNOWN_HEADERS['Vendedores'])}\n{i},Ana\n")
    root = run_folder(spark, "exports")
    stream = read_tab_export_stream(spark, str(tmp_path), "Vendedores")
    ingest_tab_exports(stream, "Vendedores", f"{root}/raw", f"{root}/aside", f"{root}/checkpoint")
    rows = spark.read.parquet(f"{root}/raw")
    assert sorted(r.VendedorID for r in rows.collect()) == [0, 1, 2, 3]
    assert rows.select("batch_id").distinct().count() == 1


def test_a_column_added_by_newer_files_is_read(spark):
    folder = run_folder(spark, "grown")
    spark.createDataFrame([(1, "Ana")], "VendedorID bigint, Vendedor string").write.parquet(f"{folder}/shop_sellers.parquet")
    newer = spark.createDataFrame([(2, "Rui", "Sul")], "VendedorID bigint, Vendedor string, Regiao string")
    newer.write.mode("append").parquet(f"{folder}/shop_sellers.parquet")
    got = read_table(spark, folder, "shop_sellers")
    assert sorted(map(tuple, got.collect())) == [(1, "Ana", None), (2, "Rui", "Sul")]


def test_export_files_need_exactly_the_known_first_line(spark, tmp_path):
    # Made-up export files: one good, one with a further column, one whose header comes second.
    header = ",".join(KNOWN_HEADERS["Vendedores"])
    for name, lines in {"good": [header, "1,Ana"], "wider": [f"{header},Regiao", "2,Rui,Sul"], "late": ["3,Eva", header]}.items():
        Path(tmp_path, f"{name}.csv").write_text("\n".join(lines) + "\n")
    root = run_folder(spark, "exports")
    stream = read_tab_export_stream(spark, str(tmp_path), "Vendedores", max_files_per_trigger=3)
    ingest_tab_exports(stream, "Vendedores", f"{root}/raw", f"{root}/aside", f"{root}/checkpoint")
    assert [tuple(r) for r in read_ingested(spark, f"{root}/raw").collect()] == [(1, "Ana")]
    aside = {Path(r.source_file).stem for r in spark.read.parquet(f"{root}/aside").collect()}
    assert aside == {"wider", "late"}


def test_landed_export_files_are_parsed_once_whatever_their_names(spark, tmp_path):
    # Made-up export files, one of them with a blank line and a byte order mark before its header, one that is no export.
    header = ",".join(KNOWN_HEADERS["Vendedores"])
    texts = {"a b": f"{header}\n1,\"Ana\nLima\"\n", "c [1]{x}": f"\n{header}\n{header}\n2,Rui\n", "d%20e": f"\ufeff{header}\n3,\n", "f g": "x\n4,Eva\n", "none": ""}
    for name, text in texts.items():
        Path(tmp_path, f"{name}.csv").write_text(text)
    root = run_folder(spark, "exports")
    stream = read_tab_export_stream(spark, str(tmp_path), "Vendedores")
    assert stream.columns == ["source_file"]  # contents are left to the ingest, which parses good files only
    ingest_tab_exports(stream, "Vendedores", f"{root}/raw", f"{root}/aside", f"{root}/checkpoint")
    assert sorted(map(tuple, read_ingested(spark, f"{root}/raw").collect())) == [(1, "Ana\nLima"), (2, "Rui"), (3, None)]
    assert [Path(r.source_file).name for r in spark.read.parquet(f"{root}/aside").collect()] == ["f%20g.csv"]
