"""Collocations against plain counting in SQL, and windows of more than three words against Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from orepass.llm import collocations
from tests.conftest import data_root, diff, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_equal_plain_counting(spark, folder):
    path = f"{data_root()}/{folder}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    want = rows_of_duck(con, collocations.PLAIN_SQL.read_text())
    docs = spark.read.parquet(path).repartition(5)
    assert want
    for words in (1 << 20, 300, 0):  # a table without room for all frequent words changes nothing
        got = rows_of_spark(collocations.find(docs, dictionary_words=words))
        assert got == want, diff(got, want)


def plain_phrases(texts: list[str], longest: int, least: int) -> dict[str, int]:
    found = Counter()
    for t in texts:
        for piece in re.split(r"[.,;:!?\n-\r]", t):
            w = re.findall(r"[^ \t]+", piece)
            found.update(" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    return {p: n for p, n in found.items() if n >= least}


def test_longer_phrases_and_odd_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["a", "b", "c", "d.", "e\t", "f\n", "\x00", "ü", " "]) for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = [(t, "x", 0) for t in texts] + [(None, "x", 0), ("", None, 0), ("A a. A", None, 0), ("z " * 5000, None, 0)]
    docs = spark.createDataFrame(rows, "text string, lang string, rank int")
    found = plain_phrases(texts, 5, 4)
    got = collocations.find(docs, longest=5, least=4, absorbed_percent=101, top=10 ** 6)
    own = {r["phrase"]: r for r in got.where("lang = 'x'").collect()}
    absorbed = {p for p, n in found.items() if any(100 * m >= 101 * n and f" {p} " in f" {q} " and p != q for q, m in found.items())}
    assert set(own) == {p for p in found if " " in p} - absorbed
    for p, r in own.items():
        w = p.split(" ")
        cuts = [(10 ** 6 * found[p] ** 2 // (found[" ".join(w[:k])] * found[" ".join(w[k:])]), k) for k in range(1, len(w))]
        assert (r["a"], r["score"]) == (found[p], min(cuts)[0])
    others = {r["phrase"]: (r["a"], r["n"]) for r in got.where("lang = 'und'").collect()}
    assert others["z z"] == (4999, 5003)
    assert collocations.find(docs.where(F.lit(False))).count() == 0
