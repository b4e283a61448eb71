"""Stream sources over folders of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.tabs import table_path

# A micro-batch takes waiting files up to this size.  Its fixed cost (planning, state, commits) is then
# paid per gigabyte, not per file, so a backlog of many small files costs no more than a few large ones.
BATCH_BYTES = 1 << 30


def _storage(spark: SparkSession, path: str):
    """The path object of a stored file or folder, and the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_bytes_beside(spark: SparkSession, folder: str, *tables: str) -> int:
    """The batch size for a stream whose every batch is joined to these whole tables.

    A batch as large as the tables keeps the work of reading them again in proportion to the stream.
    """
    sizes = (files.getContentSummary(path).getLength() for path, files in (_storage(spark, table_path(folder, t)) for t in tables))
    return max(BATCH_BYTES, sum(sizes))


def table_stream(spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stored Parquet table read as a stream of its files, whether it is one file or a folder of part files."""
    path = table_path(folder, table)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    target, files = _storage(spark, path)
    if files.getFileStatus(target).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing in ``path``, one micro-batch per ``max_files_per_trigger`` files."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
