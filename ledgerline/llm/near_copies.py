"""Near copies by SimHash: 64-bit fingerprints, linked where at most a few bits differ.

``simhash`` sums up the XXH64 hashes of a text's word shingles bit by bit.

``near_copies`` finds the links through an inverted index over byte positions.
Two fingerprints that differ in three bits differ in three of their eight bytes
at most, so five positional bytes always match.  Indexing single bytes would
list a 256th of all fingerprints per entry; instead an entry holds four
positional bytes at once.  The 14 chosen groups of four positions leave no gap:
whichever three bytes differ, one group avoids them all.  For candidates in the
same entry the matching bytes are counted, pairs under the guaranteed minimum
are dropped, and the rest is verified bit by bit.

Equal fingerprints are handled as one, so exact copies cost nothing however
many there are.  An entry with many fingerprints is cut into chunks that are
compared chunk by chunk in different tasks, and each comparison returns only as
many links as are needed to connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.staging import Stage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CHUNK = 1024
_BLOCK = 1 << 16  # shingles counted at once

#: The 4-sets of byte positions whose numbers cancel out under exclusive or: every 3 positions lie outside one of them.
POSITION_GROUPS = [g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]


def simhash_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; a text without words has 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [
        b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        ones += np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a (signed) long; ``hex`` shows its 64 bits.

    A-Z count as a-z, words are runs of anything but ASCII white space, and a
    text of fewer words than a shingle is one shingle.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash_of(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text)


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` (0 to 3) bits are
    linked, and links are followed; component_id is the smallest doc_id reached,
    the document's own included.  Null, empty and blank texts share fingerprint
    0 and are linked like any others.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    stage = Stage(docs.sparkSession, "near-copies")
    prints = stage.keep(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    first = stage.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")))
    components = connected_components(_links(first, max_bits)).withColumnRenamed("node", "doc")
    named = first.join(components, "doc", "left").select(
        "fingerprint", F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(first: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the first documents of different fingerprints, enough to connect all near ones."""
    masks = [sum(0xFF << 8 * p for p in group) for group in POSITION_GROUPS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = first.select("fingerprint", "doc", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "bytes"))
    key = ["positions", "bytes"]
    sizes = entries.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    dealt = entries.join(sizes, key).select(
        *key, "fingerprint", "doc", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    task = F.struct(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    rows = dealt.select(F.xxhash64(task).alias("task"), "fingerprint", "doc").distinct()
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(_compared(max_bits), "a long, b long").distinct()


def _compared(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            last = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            yield _linked(held[:, :last], max_bits)
            held = held[:, last:]  # the last task may go on in the next batch
        yield _linked(held, max_bits)

    return compare


def _linked(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """For each run of rows with the same task: links that connect its near fingerprints."""
    a, b = [], []
    starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1)) if rows.shape[1] else []
    for start, end in zip(starts, [*starts[1:], rows.shape[1]]):
        prints, docs = rows[1, start:end].view(np.uint64), rows[2, start:end]
        apart = prints[:, None] ^ prints
        same_bytes = (apart[..., None].view(np.uint8) == 0).sum(-1)
        near = (same_bytes >= 8 - max_bits) & (np.bitwise_count(apart) <= max_bits)
        waiting = np.ones(len(docs), bool)
        while waiting.any():
            reached = [int(waiting.argmax())]
            waiting[reached[0]] = False
            for at in reached:
                found = np.flatnonzero(near[at] & waiting)
                waiting[found] = False
                reached += found.tolist()
                a += [docs[at]] * len(found)
                b += docs[found].tolist()
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
