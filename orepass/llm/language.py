"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training is scored by its log frequency in each language. Any
other word is scored by the mean log frequency of its longest known n-grams: those
of four characters if one of them is known, else those of three, two or one. The
language with the largest sum over the whole text wins.

The tables are fitted on at most about `sample_rows` labelled texts, drawn by a
hash of their ids, and keep all words and n-grams of these. Runs of more than 40 letters
count by their n-grams alone.

Defined results: the language is `und` (with score 0) if the text is NULL or has
no letter; a text without anything known, or with a tie, gets the language with more
training texts, then the first by name; with no labelled text at all every text is
`und`. Other columns are never used.
"""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
_LONGEST = 4
_REMEMBERED = 500_000
# Longer runs of letters, as in scripts without spaces, are no words to remember: only their n-grams are.
_WORD_CHARS = 40


def _ngrams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its borders marked; the mark tells them from words."""
    w = f"_{word}_"
    return [f"{n}{w[i:i + n]}" for i in range(len(w) - n + 1)] if n > 1 else [f"1{c}" for c in word]


class Model:
    """Log frequencies of words and n-grams by language."""

    def __init__(self, languages: list[str], texts: np.ndarray, entries: list[str], counts: np.ndarray):
        """`counts[i, j]`: occurrences of entry i in language j; `texts[j]`: its training texts."""
        self.languages = languages
        order = np.array([int(e[0]) if e[0].isdigit() else 0 for e in entries], dtype=int)
        self.logs = np.zeros((len(entries), len(languages)), np.float32)
        for n in range(_LONGEST + 1):
            c = counts[order == n]
            self.logs[order == n] = np.log((c + 0.5) / (c.sum(axis=0) + 0.5 * len(c) + 1))
        self.rows = {e: i for i, e in enumerate(entries)}
        self.first = int(np.lexsort((languages, -texts))[0]) if languages else 0
        self.known: dict[str, np.ndarray] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def _word(self, word: str) -> np.ndarray:
        if word in self.rows:
            return self.logs[self.rows[word]]
        for n in range(_LONGEST, 0, -1):
            at = [self.rows[g] for g in _ngrams(word, n) if g in self.rows]
            if at:
                return self.logs[at].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the probability, tempered for the length of the text."""
        words = Counter(_WORD.findall((text or "").lower()))
        # Words may also consist of number signs such as fractions.
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return "und", 0.0
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
        n = np.fromiter(words.values(), np.float64, len(words))
        rows = []
        for w in words:
            if w not in known and len(w) <= _WORD_CHARS:
                known[w] = self._word(w)
            rows.append(known[w] if w in known else self._word(w))
        total = n @ np.array(rows, dtype=np.float64)
        best = int(total.argmax())
        if total[self.first] >= total[best]:
            best = self.first
        p = np.exp((total - total[best]) / np.sqrt(n.sum()))
        return self.languages[best], float(1 / p.sum())


def fit(examples: DataFrame, sample_rows: int = 10_000) -> Model:
    """A model of the `doc_id, text, lang` rows that have a text and a language."""
    rows = examples.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))

    def count(batches):
        found: dict[str, tuple[Counter, Counter]] = {}
        for b in batches:
            for text, lang in zip(b.column(0), b.column(1)):
                words, runs = found.setdefault(lang.as_py(), (Counter(), Counter()))
                for w in _WORD.findall(text.as_py().lower()):
                    if len(w) <= _WORD_CHARS:
                        words[w] += 1
                    else:
                        runs.update(g for size in range(1, _LONGEST + 1) for g in _ngrams(w, size))
                words[""] += 1
        for lang, (words, entries) in found.items():
            entries.update(words)
            del words[""]
            for w, n in words.items():
                for size in range(1, _LONGEST + 1):
                    for g in _ngrams(w, size):
                        entries[g] += n
            keys = list(entries)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys), pa.array([entries[k] for k in keys], pa.int64())], ["lang", "entry", "n"])

    counts = (rows.where(drawn).select("text", "lang").mapInArrow(count, "lang string, entry string, n long")
              .groupBy("entry", "lang").agg(F.sum("n").alias("n")))
    entries = (counts.groupBy("entry").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
               .orderBy("entry").select("entry", "by").toArrow())
    if not len(entries):
        return Model([], np.zeros(0), [], np.zeros((0, 0)))
    texts = dict(entries["by"][0].as_py())
    languages = sorted(texts)
    column = {x: i for i, x in enumerate(languages)}
    table = np.zeros((len(entries) - 1, len(languages)))
    for i, by in enumerate(entries["by"][1:].to_pylist()):
        for lang, n in by:
            table[i, column[lang]] = n
    return Model(languages, np.array([texts[x] for x in languages]), entries["entry"][1:].to_pylist(), table)


def _identifier(docs: DataFrame, model: Model):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return of(F.col("text"))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with columns `lang_pred` and `score` (0 to 1); others of these names are replaced."""
    found = docs.withColumn("_language", _identifier(docs, model))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def drop_undetermined(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` that are in a language, that is all but those judged `und`.

    A model that knows no language drops only texts that are NULL or have no letter.
    """
    if not model.languages:
        @F.pandas_udf("boolean")
        def has_letter(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: any(map(str.isalpha, t or ""))).astype(bool)

        return docs.where(has_letter("text"))
    return docs.where(_identifier(docs, model)["lang_pred"] != "und")
