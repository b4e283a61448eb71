"""Align the tokens of two tokenizers by the bytes of the text they cover.

Both tokenizers cut a text into tokens that end at certain bytes.  Where tokens of
both end at the same byte, the text falls into groups of tokens that cover exactly
the same bytes.  Two tokens are linked if they overlap.

All ends of a block of texts form two sorted lists, and merging them visits every
overlap once.  The merge is partitioned along its path: binary searches on evenly
spaced diagonals find where each piece starts in either list, so all pieces hold the
same number of ends however long a text is or how unevenly it is cut.  Every piece is
worked on by itself and gives the overlaps and shared ends that lie in it.  A group
that crosses a border is stitched together from the shared ends around it.

How many documents hold a link is counted over the whole corpus.  Documents stay in
blocks, and each block asks once for every different pair of tokens it has, so a pair
that occurs in every document costs one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokenizers import RankTokenizer
from ledgerline.staging import Stage

PIECE_ENDS = 1 << 16
CHUNK_BYTES = 2 << 20  # texts aligned at once; a longer text is a chunk of its own
BLOCK_BYTES = 32 << 20  # texts that look their links up together

ALIGNED = ("doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")


def path_starts(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of ``a`` and of ``b`` come before each piece of their merge, and before its end.

    Pieces hold ``piece`` elements, the last one what is left.  Of equal elements that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        early = np.zeros(len(diagonal), bool)
        early[open_] = a[middle[open_]] <= b[(diagonal - middle)[open_] - 1]
        low, high = np.where(early, middle + 1, low), np.where(open_ & ~early, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, ...]:
    """The overlaps that end in one piece, as token numbers (of a, of b), and those whose tokens both end there.

    ``a`` and ``b`` are the ends of all tokens, ``i`` and ``j`` the piece's part of them.
    """
    own_a, own_b = np.arange(i.start, i.stop), np.arange(j.start, j.stop)
    in_b = j.start + np.searchsorted(b[j], a[i])
    in_a = i.start + np.searchsorted(a[i], b[j], "right")
    both = b[in_b] == a[i]
    alone = a[np.maximum(in_a - 1, 0)] != b[j]
    return np.append(own_a, in_a[alone]), np.append(in_b, own_b[alone]), own_a[both], in_b[both]


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens; built once, tables made on first use in a worker."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.ranks, self.pieces, self.model = RankTokenizer(ranks), pieces, None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pieces": self.pieces, "model": None}

    def _open(self) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes_a = pa.array([t for t, _ in sorted(self.ranks.ranks.items(), key=lambda x: x[1])], pa.binary())
        self.bytes_b = pa.array([bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()
                                 for i, n in enumerate(names)], pa.binary())
        self.size = max(len(self.bytes_a), len(names))
        self.written = pa.array([f"{i}{end}" for end in ",|;" for i in range(self.size)])

    def align(self, texts: list[str]) -> list[pa.Array]:
        """n_a, n_b, n_groups, n_links, groups, pairs and times of each text (see ``aligned``)."""
        if self.model is None:
            self._open()
        spaced = pa.array([" " + t if t else "" for t in texts]).cast(pa.binary())
        ids_a, n_a = _flat([self.ranks.encode(" " + t) if t else [] for t in texts])
        ids_b, n_b = _flat(self.model.encode(texts, num_threads=1))
        whole = pc.and_(pc.equal(_joined(self.bytes_a.take(ids_a), n_a), spaced),
                        pc.equal(_joined(self.bytes_b.take(ids_b), n_b), spaced)).to_numpy(zero_copy_only=False)
        ids_a, ids_b = ids_a[np.repeat(whole, n_a)], ids_b[np.repeat(whole, n_b)]
        n_a, n_b = n_a * whole, n_b * whole
        text_of = np.repeat(np.arange(len(texts)), n_a)
        a, b = (np.cumsum(pc.binary_length(t.take(ids)).to_numpy(), dtype=np.int64)
                for t, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b)))
        starts = np.stack(path_starts(a, b), 1).tolist()
        found = [overlaps(a, b, slice(i, k), slice(j, m)) for (i, j), (k, m) in zip(starts, starts[1:])]
        of_a, of_b, last_a, last_b = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 4
        links, times = np.unique((text_of[of_a] * self.size + ids_a[of_a]) * self.size + ids_b[of_b], return_counts=True)
        text, pair = np.divmod(links, self.size**2)
        count = lambda numbers: pa.array(np.bincount(numbers, minlength=len(texts)))
        lists = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts)))).astype(np.int32)
        pairs = pair // self.size << 32 | pair % self.size
        return [pa.array(n_a), pa.array(n_b), count(text_of[last_a]), count(text_of[of_a]),
                self._groups(ids_a, ids_b, last_a, last_b, n_a + n_b),
                pa.ListArray.from_arrays(lists, pa.array(pairs)), pa.ListArray.from_arrays(lists, pa.array(times, pa.int32()))]

    def _groups(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n: np.ndarray) -> pa.Array:
        """Each text's groups, written with the tokens of ``ids_a`` before those of ``ids_b``."""
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        ends_a, ends_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        ends_a[last_a], ends_b[last_b] = self.size, 2 * self.size
        written[np.arange(len(ids_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = ids_a + ends_a
        written[np.arange(len(ids_b)) + np.repeat(last_a + 1, sizes_b)] = ids_b + ends_b
        return pc.utf8_rtrim(_joined(self.written.take(pa.array(written)), n), ";")


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and how many each list has."""
    sizes = np.array([len(x) for x in lists], np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), sizes


def _joined(parts: pa.Array, sizes: np.ndarray) -> pa.Array:
    """The parts of each text joined; ``sizes`` says how many it has."""
    lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), parts)
    return pc.binary_join(lists, pa.scalar("" if parts.type == pa.string() else b"", parts.type))


def aligned(docs: DataFrame, ranks_path: str, piece_model_path: str) -> DataFrame:
    """Both tokenizers' tokens of each row of ``docs`` (doc_id, text), with one space before the text.

    * ``n_a``, ``n_b``: tokens of the rank file and of the piece model;
    * ``groups``: ``a1,a2|b1;a3|b2,b3``, the ids of the groups that cover the same bytes, and their number ``n_groups``;
    * ``pairs``, ``times``: the different links, as ``a << 32 | b``, and how often each occurs; ``n_links`` is their sum;
    * ``block``: the rows that were read together.

    A text has no tokens, only zeros and empty values, if it is null or empty, or if
    the tokens of either side don't give its bytes back.  Strings of special tokens
    are ordinary text.
    """
    with open(piece_model_path, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast(Aligner(RankTokenizer.load(ranks_path).ranks, model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, read = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[1]), 0).to_numpy(zero_copy_only=False) + 1)
            cuts = np.flatnonzero(np.diff(sizes // CHUNK_BYTES, prepend=0))
            for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
                if start < end:
                    texts = [t or "" for t in batch[1][start:end].to_pylist()]
                    block = pa.repeat(task | read // BLOCK_BYTES, end - start)
                    yield pa.record_batch([batch[0][start:end], block, *shared.value.align(texts)],
                                          names=[c.split()[0] for c in ALIGNED.split(", ")])
                    read += int(sizes[end - 1] - (sizes[start - 1] if start else 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def linked(tokens: DataFrame) -> DataFrame:
    """``tokens`` (block, pairs, times and more) with two figures a row in place of these three columns.

    The count of a link is the number of rows that hold it.  ``count_sum`` adds up the
    counts of all links of a row.  ``n_best`` counts its links that no other link of
    the same first token exceeds.  A row without links has 0 in both.
    """
    stage = Stage(tokens.sparkSession, "token-links")
    tokens = stage.keep(tokens)
    asked = stage.keep(tokens.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair")
                       .agg(F.count(F.lit(1)).alias("n")))
    same_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("best", F.col("n") == F.max("n").over(same_first))
    answers = asked.select("block", "pair").join(counts, "pair")
    kept = [f for f in tokens.schema if f.name not in ("block", "pairs", "times")]
    names = [f.name for f in kept]

    def look_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        lists, times = rows["pairs"].combine_chunks(), rows["times"].combine_chunks().flatten().to_numpy()
        ends = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        found = found.sort_by("pair")
        at = np.searchsorted(found["pair"].to_numpy(), lists.flatten().to_numpy())
        sums = [np.append(0, np.cumsum(times * found[c].to_numpy()[at], dtype=np.int64)) for c in ("best", "n")]
        return pa.table([*(rows[n] for n in names), *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)],
                        names=[*names, "n_best", "count_sum"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long, count_sum long"])
    return tokens.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(look_up, schema)
