"""Score texts with a word-pair model whose counts lie in a log-frequency Bloom filter.

Counts are kept as powers of two.  A word or word pair seen c times is entered
with every level up to log2(c) + 1; to read a count back, the levels are probed
one after another until one is missing.  The filter never forgets an entry, and a
wrong one is rare and mostly a level too high.

A word is scored given the word before: part of the probability follows the
pair's count, the rest the word's own count, so unseen pairs and words keep some.

The filter grows with the training text.  It is therefore built in small parts
on the workers, and the parts are sent out in segments of at most 128 MB: each
segment is one pass over the texts, so memory stays bounded at any size and
no count is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.staging import Stage

SEGMENT_BYTES = 128_000_000
BITS_PER_ENTRY = 8
PROBES = 5
PAIR_WEIGHT = 0.3
FREQUENT = 50_000  # a word is frequent if it makes up more than one in so many tokens
BLOCK_BYTES = 2_000_000
PART_TOKENS = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_SIGNS = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
END = np.uint64(1)  # the token after the last word of a text


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Tokens:
    """Hashes of the words of texts, each text followed by an end token; A-Z count as a-z."""

    powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        if len(self.powers[0]) <= len(data):
            up, down = np.full((2, len(data) + 1), 1, np.uint64)
            up[1:], down[1:] = _BASE, pow(_BASE, -1, 1 << 64)
            Tokens.powers = np.cumprod(up), np.cumprod(down)
        up, down = self.powers
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SIGNS[_LOWER[data]] * up[: len(data)], out=sums[1:])
        words = mixed((sums[end] - sums[start]) * down[start]) | np.uint64(2)  # never equal to END
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
        self.counts = np.bincount(text, minlength=len(texts)) + 1
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.hash = np.full(len(self.text), END)
        self.hash[np.arange(len(words)) + text] = words
        before = np.roll(self.hash, 1)  # a text's first word follows an end token, too
        self.pairs = mixed(before * _ODD + self.hash)


def blocks(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, Tokens]]:
    """The texts of a batch in blocks of about 2 MB, tokenized, with their ids."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        block.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size > BLOCK_BYTES or i == len(texts) - 1:
            yield ids[first : i + 1], Tokens(block)
            first, block, size = i + 1, [], 0


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def word_counts(train: DataFrame) -> DataFrame:
    """(word, n): how often each word (by hash) and the end token occur in ``train`` (doc_id, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in blocks(*batch.columns):
                words, n = np.unique(tokens.hash, return_counts=True)
                yield pa.record_batch([signed(words), pa.array(n)], names=["word", "n"])

    return train.select("doc_id", "text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    return (grams >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)


def places(grams: np.ndarray, steps: np.ndarray, level: int, probe: int, bits: np.ndarray) -> np.ndarray:
    """Where a probe of a level lies; ``steps`` is a second hash of the grams.

    The offset grows with the square of the probe's number.  Even steps alone could lead
    a gram back to its own places, level after level.
    """
    n = level * PROBES + probe
    return (grams + steps * np.uint64(n) + np.uint64(n * n * _BASE % (1 << 64)) >> np.uint64(32)) * bits >> np.uint64(32)


def filter_parts(train: DataFrame, parts: int) -> DataFrame:
    """(part, bits): the filter's parts, each with the words and pairs whose hash falls into it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in blocks(*batch.columns):
                grams, n = np.unique(np.concatenate([tokens.hash, tokens.pairs]), return_counts=True)
                part = part_of(grams, parts).astype(np.int64)  # in order, as the grams are
                at = np.flatnonzero(np.diff(part, prepend=-1))
                ends = [*at[1:], len(grams)]
                yield pa.record_batch([
                    pa.array(part[at]), pa.array([grams[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
                    pa.array([n[a:b].astype("<u4").tobytes() for a, b in zip(at, ends)], pa.binary())],
                    names=["part", "grams", "n"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        place, grams = pd.factorize(np.frombuffer(b"".join(rows["grams"]), np.uint64))
        n = np.bincount(place, np.frombuffer(b"".join(rows["n"]), "<u4"))
        levels = np.frexp(n)[1]
        size = np.uint64(BITS_PER_ENTRY * -(-int(levels.sum()) // 8) * 8)
        bits, steps = np.zeros(int(size), bool), mixed(grams * _ODD)
        for level in range(1, levels.max() + 1):
            for probe in range(PROBES):
                entered = levels >= level
                bits[places(grams[entered], steps[entered], level, probe, size)] = True
        return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    rows = train.select("doc_id", "text").mapInArrow(gather, "part long, grams binary, n binary")
    return rows.groupBy("part").applyInPandas(build, "part long, bits binary")


class Segment:
    """Some neighbouring parts of the filter."""

    def __init__(self, parts: int, rows: list):
        self.parts = parts
        self.sizes, self.starts = np.zeros(parts, np.uint64), np.zeros(parts, np.uint64)
        at = 0
        for row in rows:
            self.sizes[row["part"]], self.starts[row["part"]] = 8 * len(row["bits"]), 8 * at
            at += len(row["bits"])
        self.bits = np.frombuffer(b"".join(row["bits"] for row in rows), np.uint8)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """How many levels each gram has here; 0 for one of another segment."""
        place, grams = pd.factorize(grams)
        found, steps = np.zeros(len(grams), np.uint8), mixed(grams * _ODD)
        part = part_of(grams, self.parts)
        size, start = self.sizes[part], self.starts[part]
        alive = np.flatnonzero(size)
        level = 0
        while len(alive):
            level += 1
            for probe in range(PROBES):
                bit = start[alive] + places(grams[alive], steps[alive], level, probe, size[alive])
                alive = alive[self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
            found[alive] = level
        return found[place]


def counts_of(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level."""
    return np.where(levels > 1, np.sqrt(2) * 2.0 ** (levels.astype(float) - 1), levels)


def scored(docs: DataFrame, train: DataFrame) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) by what ``train`` (doc_id, text) holds.

    Returns doc_id, n_tokens, n_known (tokens that occur in ``train``),
    train_tokens, ``base_score`` (exact add-one word model) and ``score`` (the
    pair model), both log10 probabilities of the whole text.  A null text counts
    as empty: a single end token.
    """
    spark = docs.sparkSession
    docs, train = docs.select("doc_id", "text"), train.select("doc_id", "text")
    stage = Stage(spark, "ngrams")
    words = stage.keep(word_counts(train))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    below = total + distinct + 1

    # Scores by the pair model, one pass over the texts per segment of the filter.
    parts = total // PART_TOKENS + 1
    built = stage.keep(filter_parts(train, parts))
    sizes = built.select("part", F.length("bits").alias("size")).orderBy("part").toLocalIterator()
    ranges, held = [[0, parts]], 0
    for row in sizes:
        if held and held + row["size"] > SEGMENT_BYTES:
            ranges[-1][1], held = row["part"], 0
            ranges.append([row["part"], parts])
        held += row["size"]
    rows = docs.withColumn("levels", F.lit(None).cast("binary"))
    for number, (first, end) in enumerate(ranges, 1):
        own = built.where((F.col("part") >= first) & (F.col("part") < end)).collect()
        segment = spark.sparkContext.broadcast(Segment(parts, own))
        if number < len(ranges):
            rows = stage.keep(rows.mapInArrow(_probed(segment), rows.schema))
            segment.unpersist()
    # The exact word model.  Fewer than 50,000 words can be frequent, so their counts fit everywhere;
    # the occurrences of all others are joined with the counts.
    often = words.where(F.col("n") > total / FREQUENT).orderBy("word").toPandas()
    frequent = spark.sparkContext.broadcast((often["word"].to_numpy(np.int64), often["n"].to_numpy(np.int64)))
    scores = rows.mapInArrow(
        _summed(segment, frequent, below), "doc_id long, n_tokens long, score double, known long, logs double")
    rare = (
        docs.mapInArrow(_rare_words(frequent), "doc_id long, word long, times long").join(words, "word")
        .groupBy("doc_id").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scores.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(below)))).alias("base_score"), "score")


def _levels(batch: pa.RecordBatch, segment: Segment) -> Iterator[tuple[pa.Array, Tokens, np.ndarray]]:
    """Per block of texts the levels of its words and pairs, those of earlier segments included."""
    done = 0
    for ids, tokens in blocks(batch[0], batch[1]):
        levels = np.stack([segment.levels(tokens.hash), segment.levels(tokens.pairs)], axis=1)
        earlier = batch[2][done : done + len(ids)]
        if earlier.null_count < len(earlier):
            levels |= np.frombuffer(b"".join(earlier.to_pylist()), np.uint8).reshape(-1, 2)
        yield ids, tokens, levels
        done += len(ids)


def _probed(segment):
    """Add a segment's levels to each row's ``levels``."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for _, tokens, levels in _levels(batch, segment.value)
                     for x in np.split(levels, np.cumsum(tokens.counts)[:-1])]
            yield pa.record_batch([batch[0], batch[1], pa.array(found, pa.binary())], names=batch.schema.names)

    return probe


def _found(hashes: np.ndarray, frequent) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word is a frequent one, and its place among them."""
    words = frequent.value[0]
    at = np.minimum(np.searchsorted(words, hashes.view(np.int64)), max(len(words) - 1, 0))
    return (words[at] == hashes.view(np.int64)) if len(words) else np.zeros(len(hashes), bool), at


def _summed(segment, frequent, below: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, tokens, levels in _levels(batch, segment.value):
                word, pair = counts_of(levels[:, 0]), counts_of(levels[:, 1])
                first = np.cumsum(tokens.counts) - tokens.counts
                context = np.roll(word, 1)
                context[first] = word[first + tokens.counts - 1]  # a text starts after an end token
                alone = (word + 1) / below
                follows = np.minimum(pair / np.maximum(context, 1), 1)
                probability = np.where(context > 0, PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * alone, alone)
                known, at = _found(tokens.hash, frequent)
                logs = np.zeros(len(known))
                logs[known] = np.log10(frequent.value[1][at[known]] + 1)
                total = lambda x: pa.array(np.add.reduceat(x, first))
                yield pa.record_batch(
                    [ids, pa.array(tokens.counts), total(np.log10(np.minimum(probability, 1))), total(known.astype(np.int64)), total(logs)],
                    names=["doc_id", "n_tokens", "score", "known", "logs"])

    return score


def _rare_words(frequent):
    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, tokens in blocks(*batch.columns):
                rare = ~_found(tokens.hash, frequent)[0]
                text, words = tokens.text[rare], tokens.hash[rare]
                order = np.lexsort((words, text))
                text, words = text[order], words[order]
                new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | np.concatenate([[True], words[1:] != words[:-1]])[: len(words)])
                times = np.diff([*new, len(words)])
                yield pa.record_batch([ids.take(pa.array(text[new])), signed(words[new]), pa.array(times, pa.int64())],
                                      names=["doc_id", "word", "times"])

    return list_rare
