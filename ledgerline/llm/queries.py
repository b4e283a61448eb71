"""The operators applied to the stored ``documents`` and ``conversations`` tables.

Each function takes (spark, folder) and returns one row per document, piece or
conversation, with digests of the operator's output instead of the output itself.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe,
    chat,
    exact_copies,
    language,
    licenses,
    line_quality,
    near_copies,
    ngrams,
    packing,
    sharding,
    tokenizer_alignment,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its text measures, and whether it passes them and keeps enough of its lines."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    counts = docs.withColumn("counts", line_quality.text_counts(F.col("text")))
    failed = line_quality.base_failed(F.col("counts"))
    judged = line_quality.without_shared_lines(counts, keep_first=~failed)
    return judged.select(
        "doc_id", "counts.*", failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"), "share_left"
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its SimHash and the first document of its group of near copies."""
    found = near_copies.near_copies(documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and read turns and loss text back from the result."""
    done = chat.formatted(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    read = chat.turns_of(F.col("text"))
    learned = chat.learned_text(F.col("text"), F.col("loss_spans"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumns({"turns": read, "learned": learned}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))


def fold(parts: int) -> Column:
    """The fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, folder)
    model = language.learn(docs.where(fold(3) != 1))
    return language.identified(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = documents(spark, folder)
    text = F.coalesce("text", F.lit(""))
    checks = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.crc32(text.cast("binary")).alias("text_crc32")).distinct()
    return sharding.sharded(docs).join(checks, ["doc_id", "text_hash"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of packed 2,048-token sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed(packing.token_pieces(documents(spark, folder), ranks))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded, and decoded again from its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = documents(spark, folder).select("doc_id", bpe.encoded(spark, F.col("text"), ranks).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model of six sevenths of them."""
    docs = documents(spark, folder)
    found = ngrams.scored(docs, docs.where(fold(7) != 2))
    return found.select("doc_id", (fold(7) == 2).alias("held_out"), *[c for c in found.columns if c != "doc_id"])


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per license notice found in a document."""
    found = licenses.scanned(documents(spark, folder))
    return found.select("doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the first one with the same text, and whether it is kept."""
    found = exact_copies.exact_copies(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how the tokens of two vocabularies overlap, and how common its links are."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    found = tokenizer_alignment.aligned(documents(spark, folder), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return tokenizer_alignment.linked(found.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")
