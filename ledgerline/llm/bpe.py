"""Byte-level BPE encoding and decoding by replaying the merges over a block of texts at once.

A block's texts are split into pieces, and every distinct piece is encoded once.
All distinct pieces lie in one long row of tokens.  An inverted index lists, per
merge, the positions where its token pair stands; merges are taken in rank
order, each applied to all its positions in one step, and only the neighbours of
a merged pair are looked up again.  The ids equal those of merging each piece on
its own, so they do not depend on how texts are grouped into blocks.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokenizers import PATTERN, read_ranks

BLOCK_CHARS = 3_000_000
KNOWN_PIECES = 300_000
_END = -1


class MergeTable:
    """The vocabulary, and which token pairs merge into which token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.size = len(self.tokens) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        # Ranks whose token can form a pair of a still lower rank: their merges are applied one per piece at a time.
        low = [(p, r) for p, r in pairs.items() if r < max(divmod(p, self.size))]
        self.careful = {max(divmod(p, self.size)) for p, _ in low} | {
            x for p, r in low for x in divmod(p, self.size) if r < x}

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token each pair merges into, or -1."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)


def encode_pieces(pieces: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all (non-empty) pieces in a row, and how many each piece has."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes + 1)  # one place between pieces keeps them apart
    token = np.full(int(ends[-1]) + 1 if len(ends) else 1, _END, np.int64)
    inside = np.ones(len(token), bool)
    inside[ends - 1] = inside[-1] = False
    token[inside] = table.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    piece = np.searchsorted(ends, np.arange(len(token)), side="right")
    after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)

    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def note(positions: np.ndarray) -> None:
        """List the positions under the merge of the pair that starts there."""
        merge = table.lookup(token[positions], token[after[positions]])
        order = np.argsort(merge, kind="stable")
        merge, positions = merge[order], positions[order]
        starts = np.flatnonzero(np.diff(merge, prepend=-2))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(merge)]):
            if (rank := int(merge[start])) >= 0:
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(positions[start:end])

    note(np.flatnonzero(inside))
    while waiting:
        rank = heapq.heappop(waiting)
        at = np.sort(np.concatenate(index.pop(rank)))
        at = at[(np.diff(at, prepend=-1) > 0) & (token[at] >= 0)]
        at = at[table.lookup(token[at], token[after[at]]) == rank]
        if not len(at):
            continue
        if rank in table.careful:
            first = np.diff(piece[at], prepend=-1) > 0
            if not first.all():
                index[rank] = [at[~first]]
                heapq.heappush(waiting, rank)
            at = at[first]
        else:  # of pairs that share a token, every other one counts, from the left
            shares = np.zeros(len(at), bool)
            shares[1:] = after[at[:-1]] == at[1:]
            run = np.maximum.accumulate(np.where(shares, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        gone = after[at]
        token[at], token[gone] = rank, _END
        after[at] = after[gone]
        before[after[at]] = at
        left = before[at]
        note(np.concatenate([at, left[left >= 0]]))
    kept = token >= 0
    return token[kept], np.bincount(piece[kept], minlength=len(pieces))


class _Numbers(dict):
    """Numbers keys from 0 in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class BlockEncoder:
    """Encodes blocks of texts and remembers the pieces of earlier blocks, up to ``KNOWN_PIECES``."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.split = regex.compile(PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.seen = _Numbers()
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        if len(self.seen) > KNOWN_PIECES:
            self.forget()
        found, starts = array("q"), [0]
        for text in texts:
            found.extend(map(self.seen.__getitem__, self.split(text)))
            starts.append(len(found))
        new = [p.encode("utf-8") for p in islice(self.seen, len(self.sizes), None)]
        ids, sizes = encode_pieces(new, self.table)
        self.ids, self.sizes = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.sizes, sizes])
        pieces = np.frombuffer(found, np.int64) if found else np.empty(0, np.int64)
        length = self.sizes[pieces]
        ends = np.concatenate([[0], np.cumsum(length)])
        # Each id is as far from the start of its piece here as in the row of distinct pieces.
        shift = (np.cumsum(self.sizes) - self.sizes)[pieces] - ends[:-1]
        return self.ids[np.repeat(shift, length) + np.arange(ends[-1])], np.diff(ends[starts])


def _tables(spark: SparkSession, ranks_path: str):
    """The ranks as a broadcast value (a vocabulary has a fixed size) and a reader of the table in a worker."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    return lambda: MergeTable(ranks.value)


def encoded(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The token ids of each text as an array; a null or empty text has none."""
    table_of = _tables(spark, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BlockEncoder(table_of())
        for texts in batches:
            ids, counts, block, chars = [], [], [], 0
            for i, text in enumerate(texts):
                block.append(text.as_py() or "")
                chars += len(block[-1])
                if chars >= BLOCK_CHARS or i == len(texts) - 1:
                    found, sizes = encoder.encode(block)
                    ids.append(found)
                    counts.append(sizes)
                    block, chars = [], 0
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts or [np.empty(0, np.int64)]))])
            yield pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids or [np.empty(0, np.int32)])))

    return encode(text)


def decoded(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that each array of token ids stands for; null for a null array."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        for arrays in batches:
            yield pa.array(
                [None if a is None else b"".join(map(tokens.__getitem__, a.tolist())) for a in (
                    x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in arrays)], pa.binary())

    return decode(ids)
