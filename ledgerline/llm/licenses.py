"""Find license notices in texts, altered ones included, by patience alignment with known wordings.

Alignment anchors on the words that occur exactly once both in the wording and in
the passage, keeps the longest run of anchors that rise in both, and aligns
the gaps between them in the same way.  The share of the wording's words that
find a partner is its coverage.

Only promising passages are aligned.  A notice with enough coverage misses so few
words of the wording that it must hold one of its few longest words, or a license's
abbreviated name; each occurrence of such a word fixes where the notice would have to lie.  Whole license
texts are looked for only where enough of their words occur at all.

Licenses differ in a single word, such as Lesser or NC.  So the names in the wording
and in the passage must match too, and a short notice's version numbers.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from statistics import median_low

import pyarrow as pa
from pyspark.sql import DataFrame

MIN_COVERAGE = 0.8

#: Customary wordings of license notices, by SPDX name.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
NOTICES["BSD"].append("Released under the BSD License.")
for _name, _title, _version in [
    ("GPL-2.0", "General", "2"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    NOTICES[_name] = [n.replace("General", _title).replace("version 3", f"version {_version}") for n in NOTICES["GPL-3.0"]]
for _terms, _title in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _area in ("4.0", "International"), ("3.0", "Unported"):
        NOTICES[f"CC-{_terms}-{_version}"] = [
            f"Licensed under CC {_terms} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_area} License.",
        ]
        NOTICES[f"CC-{_terms}-{_version}"].append(f"creativecommons.org/licenses/{_terms.lower()}/{_version}")
NOTICES["CC0-1.0"].append("creativecommons.org/publicdomain/zero/1.0")
for _clauses in "23":
    NOTICES[f"BSD-{_clauses}-Clause"] = [f"Released under the BSD {_clauses}-Clause License.", f"Licensed under the BSD {_clauses}-Clause License."]
for _name, _title in {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}.items():
    for _version in "23":
        if f"{_name}-{_version}.0" in NOTICES and (_name, _version) != ("LGPL", "2"):
            NOTICES[f"{_name}-{_version}.0"] += [
                f"Licensed under {_name}v{_version}", f"Released under {_name}v{_version}", f"GNU {_title} Public License v{_version}"]
for _name in NOTICES:
    if _name != "BSD":
        NOTICES[_name].append(f"SPDX-License-Identifier: {_name}")

#: Licenses whose whole text is known, in the folder license_texts.
WHOLE_TEXTS = [
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1",
    "LGPL-3.0", "MIT", "MPL-2.0",
]
#: Words that tell licenses with like wordings apart.
NAMES = frozenset(
    "apache mit isc bsd mozilla eclipse affero lesser library cc cc0 nc sa nd noncommercial sharealike noderivatives endorse".split())
SHORT = 50
#: Words of a short notice (under 50 words) that must all be found: versions other than 0, and the abbreviated names of licenses.
_EXACT = re.compile(r"[1-9][0-9]*|[al]?gplv?[0-9]?|v[0-9]|[em]pl|unlicense")
_WORD = re.compile(r"[^\W_]+")


def aligned(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words in ``a`` and ``b``, rising in both."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, m, j, n = gaps.pop()
        while i < m and j < n and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            pairs.append((m, n))
        in_a, in_b = Counter(a[i:m]), Counter(b[j:n])
        place = {w: k for k, w in enumerate(b[j:n], j) if in_b[w] == 1}
        anchors = rising([(k, place[w]) for k, w in enumerate(a[i:m], i) if in_a[w] == 1 and w in place])
        pairs += anchors
        if anchors:
            edges = [(i - 1, j - 1), *anchors, (m, n)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r > p + 1 and s > q + 1]
    return sorted(pairs)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (in order of the first place) whose second places rise too."""
    tops, ends, before = [], [], []
    for k, (_, at) in enumerate(pairs):
        pile = bisect_left(tops, at)
        before.append(ends[pile - 1] if pile else None)
        tops[pile : pile + 1], ends[pile : pile + 1] = [at], [k]
    best, k = [], ends[-1] if ends else None
    while k is not None:
        best.append(pairs[k])
        k = before[k]
    return best[::-1]


class Scanner:
    """Known wordings with the words that give them away."""

    def __init__(self, notices: dict[str, list[str]], min_coverage: float, whole: dict[str, str] | None = None):
        self.min_coverage = min_coverage
        self.wordings = [(name, _WORD.findall(text.lower())) for name, texts in notices.items() for text in texts]
        self.signs: dict[str, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.wordings):
            may_miss = int(len(words) * (1 - min_coverage) + 1e-9)
            needed = [at for at, w in enumerate(words) if len(words) < SHORT and _EXACT.fullmatch(w) and not w.isdigit()]
            for at in needed[:1] or sorted(range(len(words)), key=lambda k: -len(words[k]))[: may_miss + 1]:
                self.signs.setdefault(words[at], []).append((number, at))
        self.whole = [(name, words, Counter(words)) for name, text in (whole or {}).items() for words in [_WORD.findall(text.lower())]]
        self.fewest = min((len(words) * min_coverage for _, words, _ in self.whole), default=float("inf"))

    def match(self, name: str, wording: list[str], words: list[str], first: int, end: int) -> tuple | None:
        """The notice in a part of the words, if it covers enough of the wording and is no other license's."""
        pairs = aligned(wording, words[first:end])
        if len(pairs) < self.min_coverage * len(wording):
            return None
        start, last = first + pairs[0][1], first + pairs[-1][1]
        both = Counter(wording[i] for i, _ in pairs)
        known, found = Counter(wording), Counter(words[start : last + 1])
        if any(2 * both[w] < max(known[w], found[w]) for w in NAMES if w in known or w in found):
            return None
        if len(wording) < SHORT and any(both[w] < known[w] for w in known if _EXACT.fullmatch(w)):
            return None
        return -len(pairs), start, last, name, len(pairs) / len(wording)

    def widened(self, wording: list[str], words: list[str], first: int, end: int) -> tuple[int, int]:
        """A part of the words, moved out where the wording goes on as long as that finds more of it."""
        pairs = aligned(wording, words[first:end])
        while pairs and len(pairs) < self.min_coverage * len(wording):
            start = max(0, first - len(wording)) if pairs[0][0] > 0 else first
            stop = end + len(wording) if pairs[-1][0] < len(wording) - 1 else end
            more = aligned(wording, words[start:stop])
            if len(more) <= len(pairs):
                break
            first, end, pairs = start, stop, more
        return first, end

    def whole_texts(self, words: list[str]) -> Iterator[tuple | None]:
        """Whole license texts among the words, each sought in overlapping parts of one and a half times its length."""
        if len(words) < self.fewest:
            return
        bag = Counter(words)
        for name, wording, known in self.whole:
            size, least = len(wording), self.min_coverage * len(wording)
            if len(words) < least or sum(min(n, bag[w]) for w, n in known.items()) < least:
                continue
            for first in range(0, len(words), size // 2):
                part = words[first : first + size + size // 2]
                if len(part) >= least and (known & Counter(part)).total() >= least and (pairs := aligned(wording, part)):
                    start = max(0, first + median_low(j - i for i, j in pairs))  # most words lie so far from the text's start
                    yield self.match(name, wording, words, first, first + len(part))
                    yield self.match(name, wording, words, start, start + size + size // 4)

    def scan(self, text: str) -> list[dict]:
        """The notices in a text, in order and without overlaps; of several, the one with most words stays."""
        lowered = text.lower() if len(text.lower()) == len(text) else "".join(c.lower()[0] for c in text)
        signs = any(sign in lowered for sign in self.signs)
        if not signs and len(lowered) < 2 * self.fewest:
            return []
        found = list(_WORD.finditer(lowered))
        words = [m[0] for m in found]
        matches = set(self.whole_texts(words))
        for place, word in enumerate(words if signs else ()):
            for number, at in self.signs.get(word, ()):
                name, wording = self.wordings[number]
                slack = len(wording) // 4 + 1
                part = self.widened(wording, words, max(0, place - at - slack), place - at + len(wording) + slack)
                matches.add(self.match(name, wording, words, *part))
        matches.discard(None)
        kept: list[tuple] = []
        taken: set[int] = set()
        for match in sorted(matches):
            own = range(match[1], match[2] + 1)
            if taken.isdisjoint(own):
                taken.update(own)
                kept.append(match)
        return [{"license": name, "start": found[a].start(), "end": found[b].end(), "coverage": coverage}
                for _, a, b, name, coverage in sorted(kept, key=lambda m: m[1])]


def scanned(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, notices) for every document of ``docs`` (doc_id, text).

    ``notices`` lists license, start and end (code points) and coverage of each
    notice found; a null or empty text has none.
    """
    whole = {name: pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode() for name in WHOLE_TEXTS}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, min_coverage, whole)
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))
        for batch in batches:
            yield pa.record_batch(
                [batch[0], pa.array([scanner.scan(t.as_py() or "") for t in batch[1]], kind)], names=["doc_id", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, notices array<struct<license: string, start: long, end: long, coverage: double>>")
