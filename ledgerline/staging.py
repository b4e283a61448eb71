"""Intermediate results written once to the shared run folder and read back.

Reading a written table back cuts the lineage, survives the loss of any
executor, and gives the optimizer fresh size estimates.  Loops that build on
their own result use it each round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import ensure_checkpoint_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of the named job, in the session's shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


class Stage:
    """Numbered tables of one run; ``keep`` writes a table, ``drop_before`` removes superseded ones."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_folder(spark, name)
        self.written: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the rows and return them read back."""
        path = f"{self.root}/{len(self.written)}"
        df.write.parquet(path)
        self.written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before(self, n_last: int = 1) -> None:
        """Delete all tables this run wrote except the last ``n_last``."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for i, path in enumerate(self.written[:-n_last] if n_last else self.written):
            if path:
                target = hadoop.Path(path)
                target.getFileSystem(conf).delete(target, True)
                self.written[i] = ""
