"""Collocations: phrases whose words stand together more often than their parts would suggest.

Only the longest windows are counted. Every word begins one window, which holds it and the
words that follow in columns of their own, padded where a piece of text ends. The number of
times a shorter phrase occurs is the sum over the windows that begin with it, so ROLLUP
over the columns gives the counts of all phrases from those of the windows alone.

Words that are rare everywhere cannot be part of a frequent phrase and end windows like
the end of a piece does; this changes no count that is kept. Tasks know the frequent words from
a table of bounded size; words that it has no room for are all kept.

Defined results: a NULL text counts as empty and a NULL language as `und`; repeated rows
count as often as they occur; an empty table has no phrases. Words are told apart by a
64-bit hash of word and language. Other columns are ignored.
"""

from __future__ import annotations

import string
from collections import Counter
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orepass.llm.graph import materialize

# The same result by plain counting of all phrases, for the default parameters.
PLAIN_SQL = Path(__file__).with_suffix(".sql")

_BREAK = b"."
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + _BREAKS, string.ascii_lowercase.encode() + _BREAK * len(_BREAKS))
_COUNTED_WORDS = 1 << 19  # distinct words that a task counts before it passes them on
_COUNTED_PLACES = 1 << 19  # words whose windows a task counts at once


def _words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased in A-Z, with a `.` between its pieces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).replace(_BREAK, b" . ").split()


def count_words(texts: DataFrame) -> DataFrame:
    """`lang, word, n` of `text, lang` rows."""

    def emit(counts: dict[str, Counter]):
        for lang, words in counts.items():
            del words[_BREAK]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.binary()).cast(pa.string()),
                                              pa.array(words.values(), pa.int64())], ["lang", "word", "n"])

    def run(batches):
        counts: dict[str, Counter] = {}
        for b in batches:
            for text, lang in zip(b.column(0), b.column(1)):
                counts.setdefault(lang.as_py(), Counter()).update(_words(text.as_py()))
            if sum(map(len, counts.values())) > _COUNTED_WORDS:
                yield from emit(counts)
                counts = {}
        yield from emit(counts)

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Codes of frequent words by language; 0 stands for words known to be rare and for the ends of pieces.

    Words in the table have small codes. If it has no room for some frequent words, all
    words outside it have their hash, below zero, for a code.
    """

    def __init__(self, table: pa.Table, complete: bool):
        """`table` has `lang, word, code` rows; `complete` says that all other words are rare."""
        self.complete, self.codes = complete, {}
        self.words = {lang: (b"\n".join(w.encode() for w in rows["word"].to_pylist()), rows["code"].to_numpy().astype(np.int32))
                      for lang in table["lang"].unique().to_pylist() for rows in [table.filter(pc.equal(table["lang"], lang))]}

    def __call__(self, words: list[bytes], lang: str) -> np.ndarray:
        if lang not in self.codes:
            text, codes = self.words.get(lang, (b"", np.zeros(0, np.int32)))
            self.codes[lang] = dict(zip(text.split(b"\n"), codes.tolist())) | {_BREAK: 0}
        known = self.codes[lang]
        if self.complete:
            return np.fromiter(map(known.get, words, repeat(0)), np.int64, len(words))
        return np.fromiter((known[w] if w in known else _hashed(lang, w) for w in words), np.int64, len(words))


def _hashed(lang: str, word: bytes) -> int:
    return (xxhash.xxh64_intdigest(lang.encode() + b"\n" + word, 42) | 1 << 63) - (1 << 64)


def _count_windows(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Columns of the distinct windows of `longest` words, in order, and how often each occurs."""
    codes = np.append(codes, np.zeros(longest - 1, np.int64))
    first = np.nonzero(codes[:len(codes) - longest + 1])[0]
    columns, goes_on = [codes[first]], np.ones(len(first), bool)
    for i in range(1, longest):
        goes_on &= codes[first + i] != 0
        columns.append(np.where(goes_on, codes[first + i], 0))
    # One number for each window: its words' places among the distinct ones as digits.
    place, zero, n = codes, 0, int(codes.max()) + 1
    if codes.min() < 0 or n > 1 << 21:
        distinct, place = np.unique(codes, return_inverse=True)
        zero, n = np.searchsorted(distinct, 0), len(distinct)
    key, size = place[first].astype(np.int64), n
    for i in range(1, longest):
        if size > (1 << 62) // n:
            seen, key = np.unique(key, return_inverse=True)
            size = len(seen)
        key, size = key * n + np.where(columns[i] != 0, place[first + i], zero), size * n
    _, at, counts = np.unique(key, return_index=True, return_counts=True)
    return [*(c[at] for c in columns), counts]


def count_phrases(texts: DataFrame, vocabulary: Vocabulary, longest: int, least: int) -> DataFrame:
    """`phrase, f`: the phrases of 1 to `longest` words, as arrays of codes, that occur `least` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    names = [f"w{i}" for i in range(1, longest + 1)]

    def run(batches):
        held, size = [], 0

        def flush():
            rows = _count_windows(np.concatenate(held), longest)
            for i in range(0, len(rows[0]), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c[i:i + (1 << 16)]) for c in rows], [*names, "n"])

        for b in batches:
            for text, lang in zip(b.column(0), b.column(1)):
                held.append(shared.value([*_words(text.as_py()), _BREAK], lang.as_py()))
                size += len(held[-1])
                if size >= _COUNTED_PLACES:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    windows = texts.mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "n"]))
    counts = texts.sparkSession.sql(
        f"select array_compact(array({', '.join(names)})) as phrase, sum(n) as f from {{windows}} "
        f"group by w1{', rollup(' + ', '.join(names[1:]) + ')' if longest > 1 else ''} having sum(n) >= {int(least)}", windows=windows)
    return counts.where(F.element_at("phrase", -1) != 0)


def find(docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2000,
         dictionary_words: int = 1 << 20) -> DataFrame:
    """`lang, rank, phrase, a, l, r, n, score`: the `top` phrases of 2 to `longest` words of each language of `docs` (`text, lang`).

    A phrase that occurs `a` times is cut where its parts, which occur `l` and `r` times, make it least
    surprising; its score is a million times a²/(l·r). Phrases under `least` occurrences are left out, and so are
    those that occur within one longer phrase `absorbed_percent` of the time. `n` counts the words of the language.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = materialize(count_words(texts))
    frequent = words.where(F.col("n") >= least).select("lang", "word", "n")
    known = frequent.orderBy(F.desc("n"), "lang", "word").limit(dictionary_words).select("lang", "word").toArrow()
    known = known.append_column("code", pa.array(np.arange(1, len(known) + 1)))
    vocabulary = Vocabulary(known, len(known) < dictionary_words)
    names = docs.sparkSession.createDataFrame(known) if len(known) else frequent.selectExpr("lang", "word", "0L as code")
    if not vocabulary.complete:
        hashed = F.xxhash64(F.concat("lang", F.lit("\n"), "word")).bitwiseOR(F.lit(-1 << 63))
        names = materialize(names.unionByName(frequent.select("lang", "word", hashed.alias("code"))))
    phrases = materialize(count_phrases(texts, vocabulary, longest, least))

    # Scores: every cut of a phrase, then the lowest.
    size = F.size("phrase")
    cuts = phrases.where(size > 1).select("phrase", F.col("f").cast("decimal(19,0)").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    part = lambda name, side: phrases.select(F.col("phrase").alias(side), F.col("f").cast("decimal(19,0)").alias(name))
    cuts = (cuts.withColumns({"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, F.lit(longest))})
            .join(part("l", "left"), "left").join(part("r", "right"), "right")
            .withColumn("score", F.expr("1000000 * (a * a) div (l * r)")))
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each phrase.
    within = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("phrase", i, m))))
    around = phrases.where(size > 2).select(F.explode(within).alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(around, "phrase", "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))

    named = (kept.select("phrase", "a", "cut", F.posexplode("phrase").alias("i", "code")).join(names, "code")
             .groupBy("phrase").agg(F.first("lang").alias("lang"), F.first("a").cast("long").alias("a"), F.first("cut").alias("cut"),
                                    F.array_join(F.array_sort(F.collect_list(F.struct("i", "word")))["word"], " ").alias("text")))
    best = (named.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "text")))
            .where(F.col("rank") <= top))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), F.col("text").alias("phrase"), "a", F.col("cut.l").cast("long").alias("l"),
                                           F.col("cut.r").cast("long").alias("r"), "n", "cut.score")
