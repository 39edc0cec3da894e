"""SimHash groups, embedding links and components against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orepass.llm import embeddings, simhash
from orepass.llm.graph import connected_components


def groups(ids, links) -> dict:
    """Smallest id reachable from each id, by plain relabelling."""
    label = {i: i for i in ids}
    for a, b in links:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_components_of_stars_chains_and_rings(spark):
    rng = random.Random(5)
    edges = [(0, i) for i in range(1, 400)] + [(1000 + i, 1001 + i) for i in range(60)] + [(3000, 3001), (3001, 3002), (3002, 3000)]
    edges += [(rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(150)] + [(7, 7), (8000, None), (None, None)]
    rng.shuffle(edges)
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and b is not None and a != b]
    assert got == groups({x for e in real for x in e}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_document_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(4))
    base = [word() for _ in range(900)]
    texts = [None, "", " \t\n", "One", "one", "one TWO", "x\u00a0y z\x1cw", "long " * 30000]
    for _ in range(60):
        changed = list(base)
        changed[rng.randrange(900)] = word()
        texts += [" ".join(changed), " ".join(word() for _ in range(30))]
    texts += texts[20:30]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: f for i, (f, _) in got.items()} == prints
    want = groups(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {i: c for i, (_, c) in got.items()} == want
    assert len(set(want.values())) < len(want) - 20
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == set(want.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprint_links_in_crowded_and_sparse_regions(spark, distance):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    crowd = {centre ^ (1 << rng.randrange(20, 64)) ^ (1 << rng.randrange(20, 64)) ^ (1 << rng.randrange(64)) for _ in range(300)}
    prints = list(enumerate(sorted(crowd | {rng.getrandbits(64) for _ in range(200)})))
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in prints]
    links = simhash.near_pairs(spark.createDataFrame(signed, "id long, fp long"), distance)
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    want = groups(dict(prints), [(a, b) for a, x in prints for b, y in prints if a < b and (x ^ y).bit_count() <= distance])
    assert {i: found.get(i, i) for i, _ in prints} == want


@pytest.mark.parametrize("block", [4096, 40])
def test_embedding_links_equal_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    v = (centres[rng.integers(0, 12, 260)] + rng.normal(size=(260, 16)) * 0.33).astype(np.float32)
    v[200:215], v[215] = v[0], v[1] * 3
    rows = [(i, [float(x) for x in e], int(i % 2) if i < 240 else 0, "x") for i, e in enumerate(v)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, e, 0, "x") for i, e in enumerate(odd)] + [(2000, rows[0][1], None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links string")
    got = {r["vec_id"]: tuple(r)[1:] for r in embeddings.near_duplicates(table, 0.93, pivots=5, block_rows=block).collect()}
    u = v.astype(np.float64) / np.linalg.norm(v.astype(np.float64), axis=1, keepdims=True)
    near = u @ u.T >= 0.93
    links = [(a, b) for a in range(260) for b in range(a) if near[a, b] and rows[a][2] == rows[b][2]] + [(1006, 1007)]
    want = groups([r[0] for r in rows], links)
    count = {i: sum(i in x for x in links) for i in want}
    assert got == {i: (count[i], c, i == c) for i, c in want.items()}
    assert len(links) > 300
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_vectors_with_null_or_shared_ids_are_linked(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.1], 1), (4, [1.0, 0.2], 1), (None, [0.0, 1.0], 1), (9, [-1.0, 0.0], 1), (2, None, 1)]
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    want = [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, True), (9, 0, 9, True), (2, 0, 2, True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_clustered_vectors_are_compared_within_their_surroundings():
    rng = np.random.default_rng(2)
    v = rng.normal(size=(300, 64))[rng.integers(0, 300, 4096)] + rng.normal(size=(4096, 64)) * 0.1
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    few, share = embeddings.choose_pivots(v, 0.374, 1e4)
    many, smaller = embeddings.choose_pivots(v, 0.374, 1e7)
    assert len(few) < len(many) and smaller < 0.5 < share


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    one, two, three = ("alpha beta gamma delta", "one two three four five", "red green blue black")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (3, three), (1, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(one, 1), (two, None), (three, 1)]
