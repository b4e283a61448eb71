"""Turn raw documents into packed training sequences, one stored table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, line_quality, near_copies, packing
from ledgerline.llm.columns import free_name
from ledgerline.staging import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents of a source share; drop documents short, repetitive or depleted before or after."""
    counts = free_name(docs, "counts")
    passes = ~line_quality.base_failed(F.col(counts))
    judged = line_quality.without_shared_lines(docs.withColumn(counts, line_quality.text_counts(F.col("text"))), keep_first=passes)
    passed = judged.where(passes & ~F.col("depleted"))
    rest_failed = line_quality.base_failed(line_quality.text_counts(F.col("text")))
    return passed.where(F.when(F.col("share_left") < 1, ~rest_failed).otherwise(True)).select(*docs.columns)


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages learned from the labelled ones, which there must be."""
    model = language.learn(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has both a text and a language, so there is nothing to tell languages by")
    found = language.identified(docs, model)
    unknown = found.where((F.col("lang") == language.UNKNOWN) | (F.col("fit") < language.MIN_FIT)).select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies, once if its row is repeated."""
    groups = near_copies.near_copies(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents, placed in sequences of 2,048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed(packing.token_pieces(docs, ranks))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in ``folder``, storing the result of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
