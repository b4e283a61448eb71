"""Format conversations as training text, with the assistant's words marked for the loss.

A turn is a list of typed parts.  A visitor goes through them in order: text parts
stand as written, an image, audio or document part becomes a placeholder, and its
reference and token count are recorded.  Text parts that follow each other are one
text, so a control string can't be put together from several of them either.

The template's control strings all start with ``<|``.  Inside texts that pair
never appears: ``<|`` is written ``<\\|``, ``<\\|`` is written ``<\\\\|`` and so on,
so a text cannot open or close a turn, and ``turns_of`` gets it back exactly.

Turns are rendered row by row.  Only the finished pieces of one conversation are
brought together, since they form one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text without any ``<|``; null is an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """A text as the only part of a turn."""
    none = F.lit(None)
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("ref"), none.cast("long").alias("tokens")))


def _visited(parts: Column) -> Column:
    """All parts of a turn as text: ``open`` gathers text parts until a placeholder or the end closes them."""
    placeholder = lambda kind: F.when(kind == "image", "<|image|>").when(kind == "audio", "<|audio|>").otherwise("<|document|>")
    visit = lambda seen, part: F.when(part["kind"].eqNullSafe("text"), F.struct(
        seen["done"].alias("done"), F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
    ).otherwise(F.struct(
        F.concat(seen["done"], escaped(seen["open"]), placeholder(part["kind"])).alias("done"), F.lit("").alias("open")))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escaped(seen["open"])))


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    ``parts`` is an array of (kind, text, ref, tokens); a kind other than text,
    image or audio, or none, counts as a document, and a null array as no parts.  Turns are
    ordered by number, then role and content; repeated rows stay.

    Returns conv_id, n_turns, ``text``, ``loss_spans`` (start and length in UTF-8
    bytes of each assistant text), ``attachments`` (ref, kind and tokens in
    reading order) and ``attached_tokens``, what the placeholders expand to.
    """
    parts = F.coalesce("parts", F.slice("parts", 1, 0), F.array().cast(turns.schema["parts"].dataType))
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    rendered = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"),
        _visited(parts).alias("body"),
        F.transform(F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")), lambda p: F.struct(
            p["ref"].alias("ref"), F.coalesce(p["kind"], F.lit("document")).alias("kind"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))).alias("attached"),
    ).withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = rendered.withColumn("at", F.sum(F.octet_length("piece").cast("long")).over(
        order.rowsBetween(Window.unboundedPreceding, 0)) - F.octet_length("piece"))
    span = F.struct((F.col("at") + F.octet_length("head")).alias("start"), F.octet_length("body").alias("length"))
    turn = F.struct("at", "piece", F.when(F.col("role") == LEARNED_ROLE, span).alias("span"), "attached")
    joined = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten("turns.attached")
    return joined.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.piece", "").alias("text"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments["tokens"], F.lit(0).cast("long"), lambda n, t: n + t).alias("attached_tokens"),
    )


def turns_of(text: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation; placeholders stay in the text."""
    pieces = F.split(text, r"<\|im_end\|>\n")

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        plain = F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(LINE_BREAK), F.lit("\n"))
        return F.struct(unescaped(plain).alias("role"),
                        unescaped(F.substr(piece, F.char_length(role) + 2)).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def learned_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    data = text.cast("binary")
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.decode(F.substring(data, (s["start"] + 1).cast("int"), s["length"]), "UTF-8"))), "")
