"""The manifest against a plain tree, token files by round trip."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orepass.llm import files, manifest, token_files
from orepass.session import new_work_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def H(s: str) -> str:
    return hashlib.sha256(s.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root and each leaf's siblings, from the definition."""
    proofs, at, level = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for i, p in enumerate(at):
            proofs[i] += "".join(h for j, h in enumerate(runs[p // 3]) if j != p % 3)
            at[i] = p // 3
        level = [H("".join(r)) for r in runs]
    return level[0], proofs


def field(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "é": 1, "b": 2, "": 9, "z": 10}, {None: 800, "b": 243, "a": 244, "c": 729}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = [(rng.randrange(10 ** 6) if i % 9 else None, s, rng.choice([None, "", "x\ny", "ünï"]), 1) for s, n in sizes.items() for i in range(n)]
    rows += rows[:1]  # a repeated row
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, source string, text string, root int").repartition(7)
    got = manifest.prove(docs, "source", "id", manifest.leaf(F.col("id"), F.col("text")), F.col("id"), F.col("source")).withColumns({
        "siblings": manifest.siblings(F.col("proof")), "folded": manifest.fold(F.col("leaf"), F.col("proof"))}).collect()
    first = lambda x: (x is not None, x if x is not None else 0)
    groups = {}
    for i, s, t, _ in sorted(rows, key=lambda r: (first(r[0]), H(field(r[0]) + field(r[2])))):
        groups.setdefault(s, []).append((i, H(field(i) + field(t))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([h for _, h in groups[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    want = sorted((str(i), str(s), h, trees[s][0], p + above[k]) for k, s in enumerate(order) for (i, h), p in zip(groups[s], trees[s][1]))
    assert sorted((str(r["id"]), str(r["source"]), r["leaf"], r["subroot"], r["siblings"]) for r in got) == want
    assert {r["root"] for r in got} == {root} == {r["folded"] for r in got}


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = spark.range(50).select("id", F.lit("s").alias("source"), F.concat(F.lit("line\n"), F.col("id")).alias("text"))
    received = F.when(F.col("id") % 5 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = manifest.prove(docs, "source", "id", manifest.leaf(F.col("id"), F.col("text")), F.col("id"), manifest.leaf(F.col("id"), received).alias("got"))
    bad = proven.where(manifest.fold(F.col("got"), F.col("proof")) != F.col("root"))
    assert sorted(r["id"] for r in bad.collect()) == list(range(0, 50, 5))
    assert manifest.prove(docs.limit(0), "source", "id", F.lit("x"), F.col("id")).count() == 0


ODD = ["", "<|endoftext|>", "a  <|endoftext|>  b<|endoftext|> ", "don't  we'll\n\n I'M ", " \t\r\n x", "a  b　c", "x \x1c y.\x1d", "é ΑΣ 日本語 ไทย",
       "12 3.5  ²½", "tab\tin", "   ", "\n", "end \n", "été. Où? (x)!!", "🙂 🙂‍", "\x00 a\x85b"]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no byte_bpe_50k.json")
def test_parts_have_the_tokens_of_the_whole_text():
    plain, own = Tokenizer.from_file(TOKENIZER), token_files.PartTokenizer(TOKENIZER)
    assert own.by_parts
    rng = random.Random(5)
    pieces = [*ODD, " ", "  ", "\n", "the", " Word", ",", ".", "'s", "7", " ", "\x1f", "ß"]
    for text in [*ODD, *("".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(4000))]:
        assert np.frombuffer(own(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_any_token_is_read_alone(tmp_path):
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 1 << bits, 5000) for bits in (3, 8, 16, 32)]).astype(np.uint32)
    rng.shuffle(ids)
    sizes = np.array([1, 9999, 4096, len(ids) - 14096])
    path = f"file://{tmp_path}/new/a.dac"
    token_files.write_file(path, pa.array([None, 4, 4, 9]), sizes, ids)
    with token_files.TokenFile(path) as f:
        docs, starts = f.documents()
        assert docs.to_pylist() == [None, 4, 4, 9] and starts.tolist() == [0, 1, 10000, 14096, len(ids)]
        for i in [0, 7, 8, 4095, 4096, 4097, len(ids) - 1, *rng.integers(0, len(ids), 200)]:
            assert f.ids(i, i + 1)[0] == ids[i]
        for a, b in [(0, len(ids)), (5, 5), (4000, 9000), (8192, 8200)]:
            assert (f.ids(a, b) == ids[a:b]).all()
    (tmp_path / "short").write_bytes(b"DAC")
    with pytest.raises(ValueError):
        token_files.TokenFile(str(tmp_path / "short"))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no byte_bpe_50k.json")
def test_token_files_hold_all_documents_in_order(spark):
    rng = random.Random(6)
    texts = [*ODD, None, "word " * 30_000, *(" ".join(rng.choice(["lorem", "Ipsum,", "x9"]) for _ in range(rng.randrange(300))) for _ in range(200))]
    keys = [rng.randrange(-50, 10 ** 9) for _ in texts]
    docs = spark.createDataFrame([(k, t, 0) for k, t in zip(keys, texts)], "doc_id long, text string, tokens int").repartition(5)
    written = token_files.write(docs, TOKENIZER, new_work_dir(spark, "token-test"), end_id=2, file_tokens=9000)
    assert written.count() > 4
    got = sorted(token_files.read(written).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for row, (k, t) in zip(got, sorted(zip(keys, texts), key=lambda x: x[0]), strict=True):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"], ids) == (k, start, tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
        start += len(ids)
    assert token_files.read(token_files.write(docs.limit(0), TOKENIZER, new_work_dir(spark, "token-test"), end_id=2)).count() == 0


def test_stores_out_of_reach_are_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.locate("wasbs://box@host/x")
