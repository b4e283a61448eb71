"""Word-pair scores against exact counts, and license notices planted in made-up texts."""

from __future__ import annotations

import collections
import math
import pathlib
import random
import re

import numpy as np
import pytest

from ledgerline.llm import licenses, ngrams


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("segment", [128_000_000, 1])
def test_scores(spark, monkeypatch, segment):
    monkeypatch.setattr(ngrams, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(ngrams, "PART_TOKENS", 2_000)
    monkeypatch.setattr(ngrams, "FREQUENT", 100)
    rng = random.Random(1)
    # Made-up language: each word is mostly followed by the next number.
    def say(n):
        at, out = 0, []
        for _ in range(n):
            at = (at + 1) % 300 if rng.random() < 0.8 else rng.randrange(300)
            out.append(f"W{at}É")
        return "  ".join(out)
    train = [*[say(100) for _ in range(80)], None, "", "one"]
    test = [*[say(40) for _ in range(20)], None, "", "never seen", "one \n"]
    frame = lambda texts: spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    got = {r.doc_id: r for r in ngrams.scored(frame(test), frame(train)).collect()}
    c = collections.Counter(w for t in train for w in tokens(t))
    total, below = sum(c.values()), sum(c.values()) + len(c) + 1
    assert len(got) == len(test)
    for i, text in enumerate(test):
        w = tokens(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(x in c for x in w), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((c[x] + 1) / below) for x in w))
        assert got[i].score <= 0
    assert all(got[i].score > 0.6 * got[i].base_score for i in range(20))


def test_word_hashes_depend_on_the_word_alone():
    texts = [b"one two  three", b"", b" three\ntwo ONE"]
    t = ngrams.Tokens(texts)
    assert t.counts.tolist() == [4, 1, 4]
    assert t.hash[:3].tolist() == t.hash[[7, 6, 5]].tolist()
    assert (t.hash[[3, 4, 8]] == ngrams.END).all() and len(np.unique(t.hash)) == 4


def test_notices_are_found_whole_altered_and_repeated(spark):
    short, long = licenses.NOTICES["Apache-2.0"][:2]
    filler = "under the version of any license there is free software " * 5
    altered = long.replace("you may not", "you can not").replace("this file", "these files")
    texts = [filler + short, short + "\n" + short, filler + altered + filler, filler, None, "", "Released under the MIT License.", long.upper()]
    got = licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[n.license for n in r.notices] for r in got] == [
        ["Apache-2.0"], ["Apache-2.0"] * 2, ["Apache-2.0"], [], [], [], ["MIT"], ["Apache-2.0"]]
    notice = got[0].notices[0]
    assert texts[0][notice.start : notice.end] + "." == short and notice.coverage == 1
    assert 0.8 < got[2].notices[0].coverage < 1


def test_like_licenses_are_told_apart(spark):
    gpl = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Released under the BSD License.": "BSD", "Released under the ISC License.": "ISC", gpl.format("", 2): "GPL-2.0",
        gpl.format("", 3): "GPL-3.0", gpl.format("Affero ", 3): "AGPL-3.0", gpl.format("Lesser ", "2.1"): "LGPL-2.1"}
    got = licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[n.license for n in r.notices] for r in got] == [[name] for name in texts.values()]


def test_tags_links_and_abbreviations_are_found():
    scanner = licenses.Scanner(licenses.NOTICES, 0.8)
    found = {
        "# SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1", "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "SPDX-License-Identifier: CC-BY-NC-4.0": "CC-BY-NC-4.0", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "Licensed under GPLv3": "GPL-3.0", "Released under the LGPLv3 license": "LGPL-3.0", "GNU General Public License v2": "GPL-2.0",
        "GNU Affero General Public License v3.0": "AGPL-3.0", "Released under the BSD 3-Clause License.": "BSD-3-Clause",
        "https://creativecommons.org/licenses/by-sa/4.0/": "CC-BY-SA-4.0", "https://creativecommons.org/publicdomain/zero/1.0/": "CC0-1.0",
    }
    for text, name in found.items():
        assert [n["license"] for n in scanner.scan(f"Some page. {text} More of the page.")] == [name], text
    for text in ("SPDX-License-Identifier: Zlib", "GNU General Public License", "https://creativecommons.org/licenses/by/2.0/",
                 "MIT opened its general license office to the public.", "He was released under bail.", "GPLv3"):
        assert scanner.scan(text) == [], text


def test_notices_with_long_insertions_are_found():
    words = licenses.NOTICES["MIT"][1].split()
    between = " (a remark by the editors of this page on how it was printed in the book) "
    text = between.join(" ".join(words[i : i + 7]) for i in range(0, len(words), 7))
    assert [n["license"] for n in licenses.Scanner(licenses.NOTICES, 0.8).scan(text)] == ["MIT"]


def test_whole_license_texts_are_found(spark):
    folder = pathlib.Path(licenses.__file__).parent / "license_texts"
    whole = {name: (folder / f"{name}.txt").read_text() for name in licenses.WHOLE_TEXTS}
    texts = [*("some words before " * 50 + t + " and some after" * 50 for t in whole.values()), whole["MIT"] + "\n" + whole["MIT"]]
    got = licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [max(r.notices, key=lambda n: n.end - n.start).license for r in got] == [*whole, "MIT"]
    assert all(max(n.end - n.start for n in r.notices) > 0.9 * len(t) for r, t in zip(got, whole.values()))
    assert [n.license for n in got[-1].notices] == ["MIT", "MIT"]


def test_alignment_keeps_the_longest_rising_anchors():
    assert licenses.rising([(0, 3), (1, 1), (2, 2), (3, 0), (4, 5)]) == [(1, 1), (2, 2), (4, 5)]
    a, b = "a the b the c".split(), "x a the y the b the c".split()
    pairs = licenses.aligned(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and len(pairs) >= 4


def test_probes_never_return_to_the_same_places():
    """Steps of a fifth of the number range would repeat every five probes."""
    gram, step, bits = np.array([12345], np.uint64), np.array([(1 << 64) // 5], np.uint64), np.uint64(8_000_000)
    found = {int(ngrams.places(gram, step, level, probe, bits)[0]) for level in range(1, 41) for probe in range(ngrams.PROBES)}
    assert len(found) == 40 * ngrams.PROBES
