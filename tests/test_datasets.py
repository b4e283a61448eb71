"""Dataset versions, snapshot merges and large ids, on small made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.operators.estimates import approx_top_products
from ledgerline.plans.snapshots import merge_into_snapshot, read_keyed_snapshot
from ledgerline.sinks import parquet
from ledgerline.sources.parquet import read_dataset


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_old_rows_stay_current_until_the_new_version_is_complete(spark, tmp_path):
    location = str(tmp_path / "set")
    parquet.replace_dataset(spark.range(3), location)
    # All files of a next version are written, but its marker is missing.
    spark.range(9).write.parquet(f"{location}/version=000000000002-unfinished")
    assert ids(read_dataset(spark, location)) == [0, 1, 2]
    parquet.replace_dataset(spark.range(5), location)
    assert ids(read_dataset(spark, location)) == [0, 1, 2, 3, 4]


def test_a_reader_keeps_its_version_and_only_own_old_versions_go(spark, tmp_path):
    location = str(tmp_path / "set")
    parquet.replace_dataset(spark.range(1), location)
    before = read_dataset(spark, location)
    parquet.replace_dataset(spark.range(2), location)
    assert ids(before) == [0]
    parquet.replace_dataset(spark.range(0), location)
    assert read_dataset(spark, location).count() == 0
    assert parquet.write_if_nonempty(spark.range(0), location) == 0
    assert len(os.listdir(location)) == 2


def test_late_older_row_changes_nothing_and_files_follow_the_ranges(spark, tmp_path):
    location = str(tmp_path / "keyed")
    rows = lambda stamp, keys: keys.select("id", F.lit(stamp).alias("at"))
    merge_into_snapshot(spark, rows(5, spark.range(0, 90, 1, 16)), location, "id", "at", range_width=10)
    files = [f for _, _, names in os.walk(location) for f in names if f.endswith(".parquet")]
    assert len(files) == 9
    merge_into_snapshot(spark, rows(4, spark.range(2)).union(rows(6, spark.range(2, 4))), location, "id", "at", range_width=10)
    found = {r["id"]: r["at"] for r in read_keyed_snapshot(spark, location).collect()}
    assert found == {i: 6 if i in (2, 3) else 5 for i in range(90)}


def test_large_ids_beside_nulls_stay_exact(spark):
    large = (1 << 53) + 1
    items = spark.createDataFrame([(large,)] * 5 + [(None,)] * 5, "ProdutoID bigint")
    assert [tuple(r) for r in approx_top_products(items).collect()] == [(large, 5)]
