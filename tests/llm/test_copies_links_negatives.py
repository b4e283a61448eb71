"""Exact copies, tokenizer alignment and hard negatives on small made-up rows, against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerline.llm import exact_copies, hard_negatives, tokenizer_alignment
from ledgerline.llm.tokenizers import RankTokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
ODD = [None, "", " ", " \t", "a b", "a  b", "a\nb", "a b ", "é" * 300, "x y " * 4000, "x  y " * 4000, "a b", "ends in ▁ sign", "a\xa0b",
       "<s> </s> <|endoftext|> <0x41>", "日本 語 \x00 it's 12345"]


def rows(spark, numbered):
    """Documents with columns whose names the operators use themselves."""
    df = spark.createDataFrame(list(numbered), "doc_id long, text string")
    return df.withColumns({c: F.lit("own") for c in ("digest", "row", "salt", "block", "pairs", "keep_id")})


def test_exact_copies(spark):
    docs = [(i, t) for i, t in enumerate(ODD)] + [(4, "a b"), (None, "a b"), (None, "only without an id")]
    random.Random(1).shuffle(docs)
    groups = collections.defaultdict(list)
    for i, t in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    got = exact_copies.exact_copies(rows(spark, docs).repartition(5), salts=2).collect()
    digests = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    assert collections.Counter(r.doc_id for r in got) == collections.Counter(i for i, _ in docs)
    for r in got:
        ids = digests[bytes(r.digest)]
        assert (r.keep_id, r.group_size) == (min((i for i in ids if i is not None), default=None), len(ids))
        assert r.doc_id == r.keep_id or not r.kept
    assert sorted(bytes(r.digest) for r in got if r.kept) == sorted(digests)


def test_exact_copies_of_a_hot_text(spark):
    docs = spark.range(0, 3000, 1, 12).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_copies.exact_copies(docs)
    assert got.where("kept").count() == 2001
    assert got.where("keep_id = 0 and group_size = 1000").count() == 1000


def test_copies_of_no_documents(spark):
    assert exact_copies.exact_copies(rows(spark, [])).collect() == []


def alignments(texts):
    """Groups and links by checking every pair of tokens."""
    ranks, model = RankTokenizer.load(RANKS), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    names = {rank: token for token, rank in ranks.ranks.items()}
    surface = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        spans, whole = [], (" " + text).encode() if text else b""
        for ids, token in ((ranks.encode(" " + text) if text else [], names.get), (model.encode(text or ""), surface)):
            at, side = 0, []
            for i in ids:
                side.append((i, at, at := at + len(token(i))))
            spans.append(side if b"".join(map(token, ids)) == whole else None)
        a, b = spans if None not in spans else ([], [])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
                  for start, end in zip([0, *ends], ends)]
        found.append((len(a), len(b), links, ";".join(groups)))
    return found


@pytest.mark.parametrize("piece", [1, 7, 1 << 16])
def test_alignment_of_two_tokenizers(spark, monkeypatch, piece):
    monkeypatch.setattr(tokenizer_alignment.path_starts, "__defaults__", (piece,))
    rng = random.Random(piece)
    texts = [t if t is None or len(t) < 2000 else t[:900] for t in ODD] + [
        "".join(rng.choice(["the ", "naïve ", "wörd", "12", "\n", "  ", "ing ", "日", "Ab"]) for _ in range(60)) for _ in range(20)]
    want = alignments(texts)
    counts = collections.Counter(link for *_, links, _ in want for link in set(links))
    highest = collections.defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    docs = rows(spark, enumerate(texts))
    got = tokenizer_alignment.linked(tokenizer_alignment.aligned(docs, RANKS, PIECES)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for r, (n_a, n_b, links, groups) in zip(got, want):
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (n_a, n_b, len(links), groups)
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == highest[x[0]] for x in links)


def test_links_of_no_documents(spark):
    assert tokenizer_alignment.linked(tokenizer_alignment.aligned(rows(spark, []), RANKS, PIECES)).collect() == []


def test_pieces_of_a_merge_hold_equal_work():
    rng = np.random.default_rng(1)
    a, b = (np.sort(rng.integers(0, 500, n)) for n in (700, 90))
    i, j = tokenizer_alignment.path_starts(a, b, 50)
    assert (np.diff(i + j)[:-1] == 50).all() and (i[-1], j[-1]) == (700, 90)
    merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
    assert [sum(side == 0 for _, side in merged[:n]) for n in i + j] == i.tolist()


def negatives(vectors):
    """(anchor, positive, rank, negative, scores) by comparing every anchor with every row."""
    known = collections.defaultdict(list)
    for i, label, v in vectors:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            known[i].append((label, [math.floor(256 * x) for x in v]))
    known, found = {i: min(v) for i, v in known.items()}, set()
    for a, (label, q) in known.items():
        if a % 10 == 0:
            score = {i: sum(x * y for x, y in zip(q, v)) for i, (_, v) in known.items()}
            for p in sorted((i for i in known if known[i][0] == label and i != a), key=lambda i: (-score[i], i))[:5]:
                near = [i for i in known if known[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
                near.sort(key=lambda i: (-score[i], i))
                found |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(near[:3], 1)}
    return found


@pytest.mark.parametrize("part_rows", [40, 16_384])
def test_hard_negatives(spark, monkeypatch, part_rows):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 5)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 30)
    rng = np.random.default_rng(part_rows)
    centres = rng.normal(size=(4, 6))
    vectors = [(i, int(rng.integers(4)), (centres[rng.integers(4)] + rng.normal(size=6) * 0.3).tolist()) for i in range(250)]
    vectors += [(300 + i, i % 2, [0.5] * 6) for i in range(60)]  # equal vectors, so equal scores
    vectors += [vectors[10], vectors[20], (30, 3, [1.0] * 6)]  # repeated rows and ids
    vectors += [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [math.nan] * 6), (430, 1, [math.inf] + [0.0] * 5),
                (440, 1, [None] * 6), (None, 1, [1.0] * 6), (450, 1, [1.0, 0.5]), (460, 2, [])]
    df = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<float>")
    vectors = [tuple(r) for r in df.collect()]
    got = hard_negatives.hard_negatives(df.withColumns({"part": F.lit(1), "anchor": F.lit("own")}), F.col("vec_id") % 10 == 0).collect()
    want = negatives(vectors)
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want


def test_negatives_of_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(df, F.lit(True)).collect() == []


def test_vectors_too_long_for_exact_scores(spark):
    df = spark.createDataFrame([(0, 1, [1e30])], "vec_id long, label int, embedding array<float>")
    with pytest.raises(ValueError, match="exact scores"):
        hard_negatives.hard_negatives(df, F.lit(True))
