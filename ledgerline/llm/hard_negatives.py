"""Hard negatives: for an anchor and each of its positives, rows of other labels that score almost as high.

Scores are inner products of whole-number vectors, so they are exact and ties are real.

Rows lie in an inverted multi-index.  Either half of the vectors has a codebook of its
own, and a pair of codes is a cell.  For an anchor, a half scores at most its product
with a code's centre plus its length times the code's radius, so the sum of two such
bounds holds for every row of a cell.  A heap visits the cells by falling bound.  It
stops as soon as no further cell can reach what each score window still needs, so the
result is the one that a comparison with all rows gives.

The table is dealt into parts of bounded size by the hash of the id, each with its own
cells and radii, and anchors travel in blocks to every part.  A few thousand rows, taken
by the hash of their id, fit the codebooks.  They are also searched first: what an anchor
finds there is the least that any part has to offer it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.staging import Stage

CODES = 8  # of each half
CELLS_AT_ONCE = 8
PART_ROWS = 16_384
BLOCK_ANCHORS = 128
LANE_BLOCKS = 8  # blocks that meet the same copy of a part
SAMPLE_ROWS = 4_096


class Part(NamedTuple):
    """Some rows in the order of their cells; ``starts`` has the first row of every cell, ``radii`` those of all codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    radii: np.ndarray


class Asked(NamedTuple):
    """Anchors with the windows of scores that they ask for, one row each; ``of`` is what a window belongs to."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    of: np.ndarray


def codebooks(vectors: np.ndarray, codes: int = CODES, rounds: int = 10) -> list[np.ndarray]:
    """The centres of either half of the vectors, by k-means from the first different rows."""
    books = []
    for half in _halves(vectors.astype("f8")):
        _, first = np.unique(half, axis=0, return_index=True)
        centres = half[np.sort(first)[:codes]] if len(half) else np.zeros((1, half.shape[1]))
        for _ in range(rounds):
            code = _nearest(half, centres)
            centres = np.stack([half[code == c].mean(0) if (code == c).any() else x for c, x in enumerate(centres)])
        books.append(centres)
    return books


def _halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, [vectors.shape[-1] // 2], axis=-1)


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * half @ centres.T).argmin(1)


def indexed(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]) -> Part:
    """The rows put into cells."""
    codes, radii = [], []
    for half, centres in zip(_halves(vectors.astype("f8")), books):
        codes.append(code := _nearest(half, centres))
        radii.append(np.zeros(len(centres)))
        np.maximum.at(radii[-1], code, np.linalg.norm(half - centres[code], axis=1))
    cell = codes[0] * len(books[1]) + codes[1]
    order = np.argsort(cell, kind="stable")
    starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
    return Part(ids[order], labels[order], vectors[order], starts, np.concatenate(radii))


def by_bound(first: list[float], second: list[float]) -> Iterator[tuple[float, int, int]]:
    """(sum, i, j) for all pairs of a number of ``first`` and one of ``second``, largest sum first."""
    rank_i, rank_j = (sorted(range(len(x)), key=lambda n: -x[n]) for x in (first, second))
    heap = [(-first[rank_i[0]] - second[rank_j[0]], 0, 0)]
    while heap:
        least, x, y = heappop(heap)
        yield -least, rank_i[x], rank_j[y]
        if y + 1 < len(rank_j):
            heappush(heap, (-first[rank_i[x]] - second[rank_j[y + 1]], x, y + 1))
        if y == 0 and x + 1 < len(rank_i):
            heappush(heap, (-first[rank_i[x + 1]] - second[rank_j[0]], x + 1, 0))


def best_in_windows(part: Part, books: list[np.ndarray], asked: Asked, k: int, same: bool) -> np.ndarray:
    """The ``k`` best rows in each window of scores: columns (number of the anchor, number of the window, id, score).

    Only rows of the anchor's own label count if ``same``, else only those of other
    labels; the anchor itself never does.  Of equal scores the smaller id is better.
    All anchors that ask for a cell at the same time are compared with its rows at once.
    """
    bounds = [half @ centres.T + np.linalg.norm(half, axis=1)[:, None] * radii for half, centres, radii in zip(
        _halves(asked.vectors.astype("f8")), books, np.split(part.radii, [len(books[0])]))]
    cells = [by_bound(x, y) for x, y in zip(*(b.tolist() for b in bounds))]
    need = np.where(asked.low > asked.high, np.inf, asked.low)
    found, searching = np.empty((4, 0), np.int64), list(range(len(asked.ids)))
    while searching:
        least, top, wanted, going = need.min(1), asked.high.max(1), defaultdict(list), []
        for a in searching:
            # scores are whole numbers, so a half leaves room for rounding
            near = [(i, j) for bound, i, j in islice(cells[a], CELLS_AT_ONCE) if bound + 0.5 >= least[a]]
            for i, j in near:
                wanted[i * len(books[1]) + j].append(a)
            if len(near) == CELLS_AT_ONCE:
                going.append(a)
        hits = [found]
        for cell, who in wanted.items():
            rows, who = slice(*part.starts[cell : cell + 2]), np.array(who)
            scores = part.vectors[rows] @ asked.vectors[who].T
            fits = (scores >= least[who]) & (scores <= top[who]) & ((part.labels[rows, None] == asked.labels[who]) == same)
            row, column = np.nonzero(fits & (part.ids[rows, None] != asked.ids[who]))
            score, anchor = scores[row, column], who[column]
            hit, window = np.nonzero((score[:, None] >= need[anchor]) & (score[:, None] <= asked.high[anchor]))
            hits.append(np.stack([anchor[hit], window, part.ids[rows][row[hit]], score[hit].astype(np.int64)]))
        found = np.concatenate(hits, axis=1)
        found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
        group = found[0] * need.shape[1] + found[1]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        last = found[:, place == k - 1]
        need[last[0], last[1]] = np.maximum(need[last[0], last[1]], last[3])
        found, searching = found[:, place < k], going
    return found


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) over ``vectors`` (vec_id, label, embedding).

    A component x counts as floor(scale * x).  The anchors are the rows for which
    ``anchor`` holds.  The positives of an anchor are the other rows of its label with
    the highest scores.  For each of them, the highest rows of other labels are
    returned whose score is within ``window`` percent of the positive's.  Ties go to
    the smaller vec_id.

    Rows take no part if their id, label or vector is null, or a component is null or
    not finite.  A vector shorter than others counts as filled up with zeros.  Rows
    that share a vec_id count as one, the one with the smallest label and components.
    Components so large that a score could pass 2**53 raise an error.
    """
    spark, stage = vectors.sparkSession, Stage(vectors.sparkSession, "hard-negatives")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stage.keep(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .select(F.col("vec_id").cast("long"), anchor.alias("anchor"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "anchor", "row.*"))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    n, size, largest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(squares)).first()
    if (largest or 0) >= 2**53:
        raise ValueError("vectors are too long for exact scores; choose a smaller scale")
    number = "float" if (largest or 0) < 2**24 else "double"  # exact up to the largest possible score
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size or 0) - F.size("vector"))).cast(f"array<{number}>"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "label", "vector").toArrow()
    books = codebooks(_arrays(sample, size or 0)[2])
    shared = spark.sparkContext.broadcast((indexed(*_arrays(sample, size or 0), books), books))
    parts = -(-n // PART_ROWS) or 1

    def build(part: pa.Table) -> pa.Table:
        made = indexed(*_arrays(part, size), books)
        return pa.table({"part": part["part"][:1], **{k: _one(v.ravel()) for k, v in made._asdict().items()}})

    index = stage.keep(
        rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).groupBy("part")
        .applyInArrow(build, f"part long, ids array<long>, labels array<long>, vectors array<{number}>, starts array<long>, radii array<double>"))
    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    window_of = lambda low, high, of: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"), of.cast("long").alias("of"))
    anything = F.array(window_of(F.lit(-(2**53)), F.lit(2**53), F.lit(0)))
    near = stage.keep(_searched(anchors.withColumn("windows", anything), index, parts, shared, 1, positives, same=True)
                      .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    low, high = (F.col("positive_score") * percent / 100 for percent in window)
    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window_of(F.ceil(low), F.floor(high), F.col("positive_id"))).alias("windows"))
    nothing = F.array_repeat(window_of(F.lit(1), F.lit(0), F.lit(0)), F.lit(positives) - F.size("windows"))
    asked = asked.withColumn("windows", F.concat("windows", nothing))
    found = _searched(anchors.join(asked, "vec_id"), index, parts, shared, positives, negatives, same=False)
    return found.withColumnsRenamed({"of": "positive_id", "id": "negative_id", "score": "negative_score"}).join(
        near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _arrays(rows: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of rows with one vector of ``size`` components each."""
    vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors.reshape(rows.num_rows, size)


def _one(values: np.ndarray) -> pa.Array:
    """A column with one row, which holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _searched(anchors: DataFrame, index: DataFrame, parts: int, shared, width: int, k: int, same: bool) -> DataFrame:
    """(anchor_id, of, rank, id, score): the ``k`` best rows in each of the ``width`` ``windows`` (low, high, of) of ``anchors``."""
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    number = anchors.schema["vector"].dataType.elementType.simpleString()

    def pack(block: pa.Table) -> pa.Table:
        """One row for a block of anchors; each window starts at the ``k``-th best score that the sample holds."""
        part, books = shared.value
        windows = block["windows"].combine_chunks().flatten()
        asked = Asked(*_arrays(block, part.vectors.shape[1]), *(windows.field(c).to_numpy().reshape(-1, width) for c in Asked._fields[3:]))
        anchor, window, _, score = best_in_windows(part, books, asked, k, same)
        groups, first, n = np.unique(anchor * width + window, return_index=True, return_counts=True)
        low = asked.low.ravel().copy()
        low[groups[n == k]] = np.maximum(low[groups[n == k]], score[first[n == k] + k - 1])
        return pa.table([_one(x.ravel()) for x in asked._replace(low=low)], names=[f"asked_{c}" for c in Asked._fields])

    packed = (
        anchors.select("vec_id", "label", "vector", "windows", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .groupBy("block").applyInArrow(pack, f"asked_ids array<long>, asked_labels array<long>, asked_vectors array<{number}>, "
                                             "asked_low array<double>, asked_high array<double>, asked_of array<long>"))
    lanes = -(-blocks // LANE_BLOCKS)
    key, tasks = ["part", "lane"], min(parts * lanes, 32 * anchors.sparkSession.sparkContext.defaultParallelism)
    pairs = (
        packed.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "lane": F.pmod(F.xxhash64("asked_ids"), F.lit(lanes))})
        .repartition(tasks, *key)
        .join(index.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).repartition(tasks, *key), key))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                values = [c[n].values.to_numpy(zero_copy_only=False) for c in batch.columns]
                part, asked = Part(*values[: len(Part._fields)]), Asked(*values[len(Part._fields) :])
                part = part._replace(vectors=part.vectors.reshape(len(part.ids), -1))
                asked = Asked(*asked[:2], *(x.reshape(len(asked.ids), -1) for x in asked[2:]))
                anchor, window, found, score = best_in_windows(part, shared.value[1], asked, k, same)
                yield pa.record_batch([pa.array(c) for c in (asked.ids[anchor], asked.of[anchor, window], found, score)],
                                      names=["anchor_id", "of", "id", "score"])

    found = pairs.select(*Part._fields, *packed.columns).mapInArrow(visit, "anchor_id long, of long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
