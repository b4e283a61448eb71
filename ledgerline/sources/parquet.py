"""Reading Parquet datasets written by the sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sinks.parquet import current_path


def read_dataset(spark: SparkSession, location: str) -> DataFrame:
    """A dataset's current rows, with its column names, order and types.

    A location without a dataset is an error (``FileNotFoundError``),
    never an empty result.
    """
    return spark.read.parquet(current_path(spark, location))
