"""Pack tokenized documents into training sequences of fixed capacity.

Harmonic packing: a piece of length capacity // i belongs to class i, and i such
pieces fill a sequence.  Documents may be cut, so each is cut into pieces that
match a class exactly: whole sequences first, then the largest class that fits
into the rest, and so on (about three pieces for the rest of a document).

Every class fills its sequences by itself, a fixed number of pieces each, in the
order of gapless numbers; no task needs to know what another one packs.  Only the
pieces that are too few for another full sequence of their class are left over.
Their number depends on the capacity alone, and they are packed together,
longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import numbered
from ledgerline.llm.tokenizers import RankTokenizer
from ledgerline.staging import Stage

CAPACITY = 2048
END_ID = 1


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """The piece lengths of a document: each is capacity // i for some i, and they add up to ``length``."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        pieces.append(capacity // -(-capacity // rest))
        rest -= pieces[-1]
    return pieces


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) for every piece of ``docs`` (doc_id, text).

    Each text is encoded whole and ends with ``end_id``, so a null or empty text
    is one piece of one token.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(RankTokenizer.load(ranks_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = np.array([*tokenizer.value.encode(text.as_py() or ""), end_id], "<u4")
                start = 0
                for length in cuts(len(ids), capacity):
                    rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids)))
                    start += length
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, start, length, ...) with ``sequence_id`` and ``offset`` added.

    ``length`` must come from ``cuts``; (doc_id, start) is unique.  The pieces of a
    sequence lie side by side from offset 0, and sequences are numbered from 0.
    """
    pieces = Stage(pieces.sparkSession, "packing").keep(pieces)
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    first, classes = 0, []
    for length in sorted(counts, reverse=True):  # under 100 lengths, as set by the capacity
        fit = capacity // length
        classes.append((length, fit, counts[length] // fit * fit, first))
        first += counts[length] // fit
    plan = spark.createDataFrame(classes, "length long, fit long, placed long, first long")
    keyed = pieces.withColumn("piece", F.struct("doc_id", "start"))
    ranked = Stage(spark, "packing").keep(
        numbered(keyed, "length", "piece", "rank").join(F.broadcast(plan), "length").drop("piece"))
    full = ranked.where("rank < placed").withColumns({
        "sequence_id": F.expr("first + rank div fit"), "offset": F.expr("rank % fit * length")})
    out = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    columns, schema = out.columns, out.schema

    def fill(left: pd.DataFrame) -> pd.DataFrame:
        """First fit, longest first."""
        left = left.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        used, at = [], []
        for length in left["length"]:
            n = next((i for i, u in enumerate(used) if u + length <= capacity), len(used))
            if n == len(used):
                used.append(0)
            at.append((first + n, used[n]))
            used[n] += length
        return left.assign(sequence_id=[s for s, _ in at], offset=[o for _, o in at])[columns]

    left = ranked.where("rank >= placed").groupBy().applyInPandas(fill, schema)
    return full.select(*columns).union(left)
