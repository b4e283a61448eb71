"""Quality rules: drop lines that many documents of a host share, and reject what little is left over.

``text_counts`` states simple per-text measures.  ``without_shared_lines``
counts, per host, how many different documents hold each line, removes the
lines above a limit and says how much of each text remains.

The common lines of a large group of near copies look like a site's footer, and
so does a passage that many pages quote.  With ``keep_first`` the first document
that holds a shared line keeps its whole text, so no line vanishes from the corpus
and near-copy removal finds one whole member of each group.

Copies of one document count once: a document is known by the hash of its whole
text, so a text copied a thousand times does not make its own lines look like a
site's footer, while pages that differ in a number alone are counted.  Counting
happens per (host, line, document) and then per (host, line), with partial sums
before each shuffle, so neither a host with a third of all documents nor a line
that they all hold meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import free_name, let, words

MAX_DOCUMENTS = 20  # a line in more documents of a host than this is removed
SHORT_LINE_CHARS = 20  # shorter lines also repeat by chance, so more documents may hold them:
SHORT_LINE_FACTOR = 10  # so many times the limit of other lines
MIN_SHARE_LEFT = 0.3  # a text that keeps less than this is depleted
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LONG_TEXT_BITS = 16  # texts with positions longer than this, over 65,535 words, leave few bits for hashes


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text (null: all zero).

    n_dup_lines counts lines with a word that equal an earlier line.
    n_repeat_words counts the words that lie in a three-word window found twice
    or more in the text, the first finding included.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def _repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    Each window becomes one number: its hash, with the window's position in the
    lowest bits.  Sorting brings equal windows together.  As the position takes bits
    from the hash, in long texts different windows can share a number, so neighbours
    are compared word by word, in long texts the next but one too.  The positions of equal
    windows are sorted again, and each adds the words that the one before has not.
    """
    left = lambda v, n: F.call_function("shiftleft", v, n)
    right = lambda v, n: F.call_function("shiftright", v, n)

    def covered(p: Column) -> Column:
        added = F.transform(p, lambda v, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), v - F.get(p, i - 1))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda n, x: n + x)

    def repeats(h: Column, bits: Column) -> Column:
        windows = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: left(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)), bits).bitwiseOR(i),
        )
        place = lambda v: v.bitwiseAND(left(F.lit(1).cast("long"), bits) - 1).cast("int")
        same_words = lambda p, q: (F.get(h, p) == F.get(h, q)) & (F.get(h, p + 1) == F.get(h, q + 1)) & (F.get(h, p + 2) == F.get(h, q + 2))
        # Two numbers of one window differ in no bit above the position.
        equal = lambda v, other: F.when(right(v.bitwiseXOR(other), bits) == 0, same_words(place(v), place(other))).otherwise(False)
        beside = lambda s, v, i, n: equal(v, F.get(s, i + n)) | equal(v, F.get(s, i - n))
        twins = lambda s: F.filter(s, lambda v, i: beside(s, v, i, 1) | F.when(bits > LONG_TEXT_BITS, beside(s, v, i, 2)).otherwise(False))
        places = F.transform(let(F.sort_array(windows), twins), place)
        return let(F.sort_array(places), covered)

    hashes = F.transform(w, lambda x: F.xxhash64(x))
    return let(hashes, lambda h: let(F.length(F.bin(F.size(h))), lambda bits: repeats(h, bits)))


def base_failed(counts: Column) -> Column:
    """Whether a text with these ``text_counts`` is too short or mostly repeats itself."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def normal_line(line: Column) -> Column:
    """The letters of a line in lower case, anything between them as one space: dates and counters do not matter."""
    return F.trim(F.regexp_replace(F.lower(line), r"\P{L}+", " "))


def without_shared_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, keep_first: Column | None = None) -> DataFrame:
    """``docs`` (doc_id, source, text, ...) without shared lines, and with ``share_left`` and ``depleted`` added.

    A line goes if more than ``max_documents`` different documents of the same source
    hold it, or ten times as many for a line of under 20 letters.  ``keep_first`` is a
    condition on the columns of ``docs``: of the documents that meet it, the one with
    the smallest doc_id that holds a shared line keeps all its lines.  Use it where
    near copies are removed later, with the conditions that a document must meet to
    stay.  ``share_left`` is the part of the text's letters that remains (1 if nothing
    was removed), and a text is depleted when it is under 0.3.  Null texts stay null
    and are not depleted; documents without a source count as one host.  A row given
    twice is judged like a single one.  Other columns are passed on; columns named
    share_left or depleted are replaced.
    """
    document, first = F.xxhash64("text"), F.lit(False) if keep_first is None else F.coalesce(keep_first, F.lit(False))
    lines = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("host"), document.alias("document"),
        F.when(first, F.struct("doc_id", document.alias("document"))).alias("first"), _lines(F.col("text")).alias("lines"))
    shared = (
        lines.select("first", "host", "document", F.explode(F.array_distinct("lines")).alias("at"))
        .groupBy("host", "at.line", "at.chars", "document").agg(F.min("first").alias("first"))
        .groupBy("host", "line", "chars").agg(F.count("*").alias("documents"), F.min("first").alias("first"))
        .where(F.col("documents") > F.when(F.col("chars") < SHORT_LINE_CHARS, SHORT_LINE_FACTOR).otherwise(1) * max_documents)
        .select("host", "line", "first")
    )
    found = (
        lines.select("doc_id", "document", "host", F.posexplode("lines").alias("place", "at"))
        .select("doc_id", "document", "host", "at.line", F.struct("place", "at.line", "at.chars").alias("lost"))
        .join(shared, ["host", "line"])
    )
    removed = found.groupBy("doc_id", "document").agg(
        F.collect_set("lost").alias("lost"), F.max(F.col("first").eqNullSafe(F.struct("doc_id", "document"))).alias("whole")
    ).where(~F.col("whole"))
    gone, key = free_name(docs, "gone"), free_name(docs, "document")
    chars = F.aggregate("lost.chars", F.lit(0).cast("long"), lambda n, x: n + x)
    removed = removed.select("doc_id", F.col("document").alias(key), F.struct(
        F.array_distinct("lost.line").alias("lines"), chars.alias("chars")).alias(gone))
    whole = F.aggregate(_lines(F.col("text"))["chars"], F.lit(0).cast("long"), lambda n, x: n + x)
    measured = docs.drop("share_left", "depleted").withColumns({"share_left": whole.cast("double"), key: document})
    joined = measured.join(removed, ["doc_id", key], "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(F.col(gone)["lines"], F.xxhash64(normal_line(x))))
    left = F.when(F.col(gone).isNull(), 1.0).otherwise(1 - F.col(gone)["chars"] / F.col("share_left"))
    return (
        joined.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("share_left", left)
        .withColumn("depleted", F.col("share_left") < MIN_SHARE_LEFT)
        .select(*[c for c in docs.columns if c not in ("share_left", "depleted")], "share_left", "depleted")
    )


def _lines(text: Column) -> Column:
    """Hash and length of every line with a letter, repeats included."""
    normal = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), normal_line)
    return F.transform(
        F.filter(normal, lambda x: F.char_length(x) > 0),
        lambda x: F.struct(F.xxhash64(x).alias("line"), F.char_length(x).cast("long").alias("chars")),
    )
