"""Document fingerprints whose likeness estimates how many word shingles two texts share.

One-permutation MinHash: every five-word shingle is hashed once.  The upper
bits of the hash name one of 256 bins, and each bin keeps its smallest hash.
A bin that stays empty copies another one, tried in an order that is fixed per
bin and the same for all documents (optimal densification), so short texts
are comparable too.  Only the four lowest bits of each bin are stored (after
hashing with the bin's number, so that copies of one minimum do not agree by
chance all at once), as 256 hex digits; two different minima agree in them by chance once in 16 times, and
``likeness`` takes that share out again.

Everything is a column expression on one row: nothing is shuffled, and the
work per document is proportional to its length.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.columns import let, words

SHINGLE_WORDS = 5
BINS = 256
STORED_BITS = 4
_BIN_SHIFT = 56  # the upper eight of 64 bits name the bin
_EMPTY = (1 << _BIN_SHIFT) - 1  # the largest value of a bin marks it as empty
_TRIES = 12


def fingerprint(text: Column) -> Column:
    """256 hex digits; equal texts have equal fingerprints.

    A text of one to four words is a single shingle.  A null, empty or blank
    text has the empty string as its fingerprint.
    """
    return let(_shingle_hashes(text), lambda h: F.when(F.size(h) == 0, "").otherwise(_packed(_minima(h))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprints; null if either is null.

    The agreement expected by chance is taken out.  Two empty fingerprints are
    alike (1), an empty and any other one are not (0).
    """
    same = F.aggregate(
        F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x
    )
    chance = 2.0**-STORED_BITS
    estimate = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)


def _shingle_hashes(text: Column) -> Column:
    def over(h: Column) -> Column:
        following = [F.get(h, F.lit(0) + k) for k in range(SHINGLE_WORDS)]
        short = F.when(F.size(h) == 0, F.slice(h, 1, 0)).otherwise(F.array(F.xxhash64(*following)))
        shingles = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - SHINGLE_WORDS + 1, F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE_WORDS)]),
        )
        return F.when(F.size(h) < SHINGLE_WORDS, short).otherwise(shingles)

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), over)


def _minima(hashes: Column) -> Column:
    """The smallest hash of each bin, in a fixed bin order; null for an empty bin."""
    markers = F.lit([((b - BINS // 2) << _BIN_SHIFT) | _EMPTY for b in range(BINS)])
    in_order = F.sort_array(F.concat(hashes, markers))
    firsts = let(in_order, lambda s: F.filter(s, lambda v, i: (i == 0) | (
        F.shiftright(v, _BIN_SHIFT) != F.shiftright(F.get(s, i - 1), _BIN_SHIFT))))
    return F.transform(firsts, lambda v: F.when(v.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, v))


def _packed(minima: Column) -> Column:
    """Fill the empty bins, keep the low bits of each and write them as hex digits."""
    order = random.Random(1)
    tries = [F.lit([order.randrange(BINS) for _ in range(BINS)]) for _ in range(_TRIES)]

    def filled(m: Column) -> Column:
        # A bin that finds nothing in its first tries takes the nearest of all full bins in its own hash order.
        full = F.filter(m, lambda v: v.isNotNull())
        return let(full, lambda f: F.transform(m, lambda v, i: F.coalesce(
            v,
            *[F.get(m, F.get(t, i)) for t in tries],
            F.array_min(F.transform(f, lambda w: F.struct(
                F.xxhash64(i, F.shiftright(w, _BIN_SHIFT)).alias("rank"), w.alias("w"))))["w"],
        )))

    digits = F.lit(list("0123456789abcdef"))
    low = F.lit((1 << STORED_BITS) - 1)
    return F.array_join(
        F.transform(let(minima, filled), lambda v, i: F.get(digits, F.xxhash64(v, i).bitwiseAND(low).cast("int"))), ""
    )
