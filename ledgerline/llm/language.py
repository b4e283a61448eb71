"""Name the language of texts, and of the passages of texts that mix languages.

Learning counts letter triples per language over all labelled texts, into a
table of fixed size.  A word's score for a language is the sum of the log
probabilities of its triples.  The script of a word (Latin, Greek, Han, ...)
first narrows the languages down to those written in it.  Viterbi then labels
all words at once: staying in a language is free, switching costs a penalty, so
that single ambiguous words follow their neighbours while a real change of
language is found.

The most likely of the known languages can still be wrong, as none of them may be
the text's.  ``fit`` says how well the text matches what it was labelled as: its
mean log probability per letter, less what is usual for the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 15  # letter triples are hashed into so many slots per language
SWITCH_PENALTY = 12.0
BLOCK_CHARS = 1_000_000
WORDS_AT_ONCE = 20_000  # the scores of all letters are held for so many words
UNKNOWN = "und"
MIN_FIT = -1.5  # texts below this are in none of the known languages

#: First and last code points of letters by script; letters elsewhere count as one further script.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0xAA), (0xBA, 0xBA), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x587)],
    "hebrew": [(0x5D0, 0x5F2)],
    "arabic": [(0x620, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7A3)],
}
_NO_LETTER, _OTHER = 0, len(SCRIPTS) + 1


def _script_table() -> np.ndarray:
    """The script number of every code point; 0 where it is no letter."""
    table = np.fromiter((_OTHER if chr(c).isalpha() else _NO_LETTER for c in range(0x110000)), np.int8, 0x110000)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            part = table[first : last + 1]
            part[part > 0] = number
    return table


class Words:
    """The words of several texts: runs of letters, with their place, script and letter triples."""

    scripts: np.ndarray | None = None

    def __init__(self, texts: list[str]):
        if Words.scripts is None:
            Words.scripts = _script_table()
        joined = "\n".join([*texts, ""]).lower()
        if len(joined) != sum(map(len, texts)) + len(texts):  # a few letters change their length in lower case
            joined = "".join(c if len(c.lower()) > 1 else c.lower() for c in "\n".join([*texts, ""]))
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        script = Words.scripts[code]
        letter = np.concatenate([[False], script > 0, [False]])
        edge = np.flatnonzero(letter[1:] != letter[:-1])
        self.start, self.end = edge[::2], edge[1::2]
        self.script = script[self.start]
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(starts, self.start, side="right") - 1
        self.offset = starts[self.text]
        # A triple is centred on each letter and takes in the sign before and after the word as a blank.
        code = np.where(script > 0, code, 32).astype(np.uint32)
        before, after = np.roll(code, 1), np.roll(code, -1)
        mixed = (before * np.uint32(0x9E3779B1) ^ code * np.uint32(0x85EBCA77)) * np.uint32(5) + after * np.uint32(0xC2B2AE3D)
        self.slot = (mixed ^ mixed >> np.uint32(15)) % np.uint32(SLOTS)
        self.inside = script > 0


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # slot by language
    written_in: np.ndarray  # script by language: whether the language uses it
    seen: np.ndarray  # by script: whether any language uses it
    usual: np.ndarray  # mean log probability of a letter in the language's own texts


def learn(labelled: DataFrame) -> LanguageModel:
    """Count letter triples over all rows of ``labelled`` (text, lang); rows without either are left out.

    The model has a fixed number of slots per language, whatever the amount of text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch[1].to_pylist(), object)
            for lang in set(langs.tolist()):
                for texts in _blocks(batch[0].filter(pa.array(langs == lang))):
                    words = Words(texts)
                    found = np.bincount(words.slot[words.inside], minlength=SLOTS + _OTHER + 1)
                    found[SLOTS:] = np.bincount(words.script, minlength=_OTHER + 1)
                    sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            at = np.flatnonzero(found)
            yield pa.record_batch([pa.array([lang] * len(at)), pa.array(at), pa.array(found[at])], names=["lang", "slot", "n"])

    rows = (
        labelled.where("text is not null and lang is not null").select("text", "lang")
        .mapInArrow(count, "lang string, slot long, n long")
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((SLOTS + _OTHER + 1, len(languages)))
    counts[rows["slot"], np.searchsorted(languages, rows["lang"]) if languages else []] = rows["n"]
    triples, scripts = counts[:SLOTS], counts[SLOTS:]
    smooth = triples + 0.1
    written = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    seen = written.any(1)
    written[~seen] = True  # an unseen script leaves all languages open
    log_probability = np.log(smooth / smooth.sum(0))
    usual = (triples * log_probability).sum(0) / np.maximum(triples.sum(0), 1)
    return LanguageModel(languages, log_probability.astype(np.float32), written, seen, usual)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars > BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def label_words(words: Words, n_texts: int, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> tuple[np.ndarray, np.ndarray]:
    """The language number of every word and its log probability less the usual one.

    The languages are the best path per text, all texts of a block stepping together.
    """
    lengths = words.end - words.start
    score = np.zeros((len(lengths), len(model.languages)), np.float32)
    slots, ends = words.slot[words.inside], np.cumsum(lengths)
    for at in range(0, len(lengths), WORDS_AT_ONCE):
        starts = (ends - lengths)[at : at + WORDS_AT_ONCE]
        letters = model.log_probability[slots[starts[0] : ends[at + len(starts) - 1]]]
        np.add.reduceat(letters, starts - starts[0], axis=0, out=score[at : at + len(starts)])
    score[~model.written_in[words.script]] -= 1000.0
    counts = np.bincount(words.text, minlength=n_texts)
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    running = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")  # texts with a word there
    best = score[first[: running[0]]] if len(running) else score
    came = np.zeros(score.shape, np.int8 if len(model.languages) < 128 else np.int32)
    stay = np.arange(len(model.languages))
    label = np.zeros(len(score), np.int64)
    for step, active in enumerate(running.tolist()):
        if step:
            ended = best[active:]
            label[first[active : len(best)] + step - 1] = ended.argmax(1)
            best = best[:active]
            top = best.argmax(1)
            switched = best[np.arange(active), top][:, None] - penalty
            at = first[:active] + step
            came[at] = np.where(best >= switched, stay, top[:, None])
            best = np.maximum(best, switched) + score[at]
    if len(running):
        label[first[: len(best)] + len(running) - 1] = best.argmax(1)
    for step in range(len(running) - 1, 0, -1):
        at = first[: running[step]] + step
        label[at - 1] = came[at, label[at]]
    found = score[np.arange(len(score)), label]
    never = model.log_probability.min(0)[label] * lengths  # letters of an unseen script count as never seen
    return label, np.where(model.seen[words.script], found, never) - model.usual[label] * lengths


def identified(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(doc_id, lang, score, fit, spans) for every document of ``docs`` (doc_id, text).

    ``spans`` are passages in one language (start and end in code points, lang).
    ``lang`` is the language of most letters and ``score`` their share.  ``fit`` is
    near 0 for texts in known languages and under ``MIN_FIT`` for others.  A null
    text, and one without letters, is ``und`` with score 0, no fit and no spans.
    """
    spark: SparkSession = docs.sparkSession
    known = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*known.value.languages, UNKNOWN], object)
        for batch in batches:
            done = 0
            for texts in _blocks(batch[1]):
                words = Words(texts)
                if known.value.languages:
                    label, match = label_words(words, len(texts), known.value, penalty)
                    letters = np.zeros((len(texts), len(names) - 1))
                    np.add.at(letters, (words.text, label), words.end - words.start)
                    total = letters.sum(1)
                    lang = np.where(total > 0, letters.argmax(1), len(names) - 1)
                    share = letters.max(1) / np.maximum(total, 1)
                    fit = np.bincount(words.text, match, len(texts)) / np.maximum(total, 1)
                else:
                    label, lang, share = np.zeros(len(words.text), int), np.zeros(len(texts), int), np.zeros(len(texts))
                    fit = total = np.zeros(len(texts))
                new = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
                last = np.append(new[1:], len(label)) - 1 if len(new) else new
                spans = pa.StructArray.from_arrays(
                    [pa.array((words.start - words.offset)[new]), pa.array((words.end - words.offset)[last]),
                     pa.array(names[label[new]], pa.string())], names=["start", "end", "lang"])
                ends = np.concatenate([[0], np.cumsum(np.bincount(words.text[new], minlength=len(texts)))])
                yield pa.record_batch(
                    [batch[0][done : done + len(texts)], pa.array(names[lang], pa.string()), pa.array(share), pa.array(fit, mask=total == 0),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)],
                    names=["doc_id", "lang", "score", "fit", "spans"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, lang string, score double, fit double, spans array<struct<start: long, end: long, lang: string>>")
