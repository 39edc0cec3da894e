"""Decontamination by brute force, packing and archives by round trip, the language model by its own laws."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orepass.llm import decontamination, language_model, packing, web_archive
from orepass.session import new_work_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(2)
    words = lambda n, k=60: [f"w{rng.randrange(k)}" for _ in range(n)]
    items = [words(25), words(12), words(10), words(4), words(1, 5000), [], ["a"] * 14, words(9)]
    items.append(list(items[0]))
    text = lambda w: "".join(x.upper() + rng.choice([" ", ", ", ".\n", "'"]) for x in w)
    docs = [None, "", "...", "a " * 9, "a-" * 33]
    for i in range(60):
        own = words(rng.randrange(1, 80))
        for item in rng.sample(items, rng.randrange(3)):
            a = rng.randrange(0, max(1, len(item) - 9))
            own[3:3] = item[a:a + rng.randrange(5, 26)]
        docs.append(text(own))
    docs.append(text(words(20000) + items[1]))
    d = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    b = spark.createDataFrame([(i, text(w), "x") for i, w in enumerate(items)] + [(99, None, "x")], "item_id long, text string, h string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.find_overlaps(d, b).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows: dict[tuple, set] = {}
    for i, w in enumerate(items):
        for s in range(max(1, len(w) - 9)) if w else []:
            windows.setdefault(tuple(w[s:s + 10]), set()).add(str(i))
    for i, t in enumerate(docs):
        w, hit, found = split(t), set(), set()
        for size in {len(x) for x in windows}:
            for s in range(len(w) - size + 1):
                if tuple(w[s:s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found |= windows[tuple(w[s:s + size])]
        assert got[i] == (len(w), len(hit), sorted(found)), i
    assert sum(x[1] > 0 for x in got.values()) > 20
    clean = decontamination.drop_contaminated(d, b)
    assert clean.columns == d.columns and clean.count() == sum(x[1] == 0 for x in got.values())
    assert decontamination.find_overlaps(d, b.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_overlaps(d.limit(0), b).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word_bpe_49k.json")
def test_packed_pieces_hold_each_token_once(spark):
    rng = random.Random(4)
    odd = ["don't we'll I'M", "a<|endoftext|>b 12 3.5", "Ünï cödé\u00a0x\ty", "e\u0301 ΑΣ", "日本語 x", "...", "ÀÉ!? (x)", None, "", "z" * 9000, "word " * 9000]
    texts = odd + [" ".join(rng.choice(["the", "Thing,", "été.", "q9"]) + str(rng.choice(["", "ly"])) for _ in range(rng.randrange(900))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = packing.pack(docs, TOKENIZER, length=512, end_id=1, windows=8).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = {i: [] for i in range(len(texts))}
    sequences: dict[int, list] = {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        want = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[i])
        assert [x for _, ids, _ in own for x in ids] == want
        assert [s for s, _, _ in own] == [0, *itertools.accumulate(len(x) for _, x, _ in own)][:-1]
        assert {n for _, _, n in own} == {len(want)}
    full = [sum(n for _, n in s) for s in sequences.values()]
    for s in sequences.values():
        s.sort()
        assert [o for o, _ in s] == [0, *itertools.accumulate(n for _, n in s)][:-1]
    assert max(full) == 512 and sum(n < 512 for n in full) <= 1
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_archived_pages_come_back(spark):
    big = "<p>é</p>" * 200
    rows = [(1, "http://a.b/x y", big), (2, None, big), (3, "http://a.b/\r\n", "small"), (4, "u", "small"), (5, "v", None), (6, "w", big + "!"),
            (7, "http://c/", "q" * 3_000_000), (8, "http://c/", big)]
    pages = spark.createDataFrame(rows, "id long, url string, payload string").repartition(3)
    packages = web_archive.write_packages(pages, new_work_dir(spark, "archive-test"), package_bytes=1500)
    assert packages.agg(F.sum("records")).first()[0] == 8
    got = {int(r["id"]): r for r in web_archive.read_packages(packages).collect()}
    for i, url, payload in rows:
        revisit = i in (1, 2)
        assert got[i]["record_type"] == ("revisit" if revisit else "response")
        assert got[i]["refers_to"] == ("8" if revisit else None)
        assert got[i]["payload"] == (None if revisit else (payload or "").encode())
        assert got[i]["payload_bytes"] == len((payload or "").encode())
    assert got[1]["payload_digest"] == got[8]["payload_digest"] and got[1]["url"] == "http://a.b/x%20y"
    empty = web_archive.write_packages(pages.limit(0), new_work_dir(spark, "archive-test"))
    assert web_archive.read_packages(empty).count() == 0


def test_directories_of_large_archives_are_read(tmp_path, monkeypatch):
    # Files over 4 GB use ZIP64 fields; lowering the limits makes a small file do so.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(tmp_path / "a.zip", "w", allowZip64=True) as z:
        z.writestr("one", b"1" * 50)
        z.writestr("packed", b"2" * 50, zipfile.ZIP_DEFLATED)
        z.writestr("two", b"3" * 70)
        z.comment = b"a comment"
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a.zip")) as f:
        found = web_archive.members(f)
        assert set(found) == {"one", "two"}
        for name, (start, length) in found.items():
            f.seek(start)
            assert f.read(length) == {"one": b"1" * 50, "two": b"3" * 70}[name]
    (tmp_path / "b.zip").write_bytes(b"no archive")
    with pytest.raises(ValueError), fs.LocalFileSystem().open_input_file(str(tmp_path / "b.zip")) as f:
        web_archive.members(f)


def plain_tree(data: list[bytes], depth: int):
    """Context tree weighting written from its definition: a function from context and byte to a probability."""
    def kt(a, b):
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    counts: dict = {}
    for t in data:
        t = b"\n" * depth + t
        for i in range(depth, len(t)):
            for k in range(8):
                for d in range(depth + 1):
                    counts.setdefault((t[i - d:i], k, t[i] >> (8 - k)), [0, 0])[t[i] >> (7 - k) & 1] += 1

    def weighted(node):
        s, k, p = node
        own = kt(*counts[node])
        if len(s) == depth:
            return own
        below = sum(weighted((bytes([c]) + s, k, p)) for c in range(256) if (bytes([c]) + s, k, p) in counts)
        return np.logaddexp(own, below) - math.log(2)

    def one(context, k, p, d=0):
        node = (context[len(context) - d:], k, p)
        a, b = counts[node]
        own = (b + .5) / (a + b + 1)
        if d == depth or (context[len(context) - d - 1:], k, p) not in counts:
            return own
        share = math.exp(kt(a, b) - weighted(node) - math.log(2))
        return share * own + (1 - share) * one(context, k, p, d + 1)

    def log10(context, byte):
        total = 0.0
        for k in range(8):
            p = one(context, k, byte >> (8 - k)) if (b"", k, byte >> (8 - k)) in counts else 0.5
            total += math.log10(p if byte >> (7 - k) & 1 else 1 - p)
        return total

    return log10


def test_scores_equal_the_definition(spark):
    texts = ["the cat  sat on The mat", "the cat ran", None, "", "a mat, a cat", "the dog sat on ü", "the cat sat"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") >= 5, depth=2, frequent_sequences=20, frequent_words=3).collect()}
    norm = [b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    log10 = plain_tree(norm[:5], 2)
    words = Counter(w for t in norm[:5] for w in [*t.split(), b"\n"])
    n, v = sum(words.values()), len(words)
    for i, t in enumerate(norm):
        padded, own = b"\n\n" + t, [*t.split(), b"\n"]
        assert got[i]["score"] == pytest.approx(sum(log10(padded[j - 2:j], padded[j]) for j in range(2, len(padded))), abs=1e-4)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in own))
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in words for w in own), n)
        assert got[i]["held_out"] == (i >= 5)
    assert sum(10 ** log10(b"e ", b) for b in range(256)) == pytest.approx(1)
    untrained = language_model.score_texts(docs, F.lit(True), depth=2).where("doc_id = 3").first()
    assert untrained["score"] == pytest.approx(8 * math.log10(0.5)) and untrained["train_tokens"] == 0
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_bytes_against_very_many_counts_have_a_finite_score():
    tree = language_model.ContextTree({0: (np.array([97], np.uint64), np.array([1e9]))}, 0)
    assert tree.log10(np.array([96], np.uint64))[0] == pytest.approx(math.log10(0.5 / (1e9 + 1)), abs=1e-4)


def test_scores_use_every_context_whatever_is_frequent(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, " ".join(rng.choice(["lorem", "ipsum", "dolor", f"x{rng.random()}"]) for _ in range(200))) for i in range(30)], "doc_id long, text string")
    held = F.col("doc_id") % 3 == 0
    scores = lambda **o: dict(language_model.score_texts(docs, held, **o).select("doc_id", "score").collect())
    whole = scores(depth=4)
    assert scores(depth=4, frequent_sequences=300) == pytest.approx(whole) == scores(depth=4, frequent_sequences=0)
    assert sum(whole[i] for i in range(0, 30, 3)) > sum(v for i, v in scores(depth=0).items() if i % 3 == 0)
