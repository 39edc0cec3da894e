"""The corpus pipeline on made-up documents, and the parts that decide by row."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from orepass.llm import decontamination, language
from orepass.session import new_work_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_scripts_without_spaces_are_learnt(spark):
    rng = random.Random(3)
    letters = {"zh": [chr(0x4E00 + i) for i in range(400)], "th": [chr(0x0E01 + i) for i in range(40)]}
    text = lambda lang, n: " ".join("".join(rng.choice(letters[lang]) for _ in range(60)) for _ in range(n))
    rows = [(i, text(lang, 4), lang) for i, lang in enumerate(["zh"] * 40 + ["th"] * 20)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.rows and not any(len(w) > 40 for w in model.rows)
    for lang in letters:
        assert [model.predict(text(lang, 2))[0] for _ in range(20)] == [lang] * 20


PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def test_contaminated_rows_go_whatever_their_ids(spark):
    docs = spark.createDataFrame([(None, f"x {PASSAGE}"), (None, "clean"), (1, PASSAGE), (1, "clean too"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    left = decontamination.drop_contaminated(docs, benchmark).collect()
    assert sorted(r["text"] or "" for r in left) == ["", "clean", "clean too"]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word_bpe_49k.json")
def test_pipeline_drops_what_it_should_and_nothing_else(spark):
    """Made-up texts: clean ones, copies, one insult that marks toxic ones, a benchmark passage, and odd rows."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "am") for b in ("em", "um", "or", "is", "et", "a", "o")]
    text = lambda: " ".join(rng.choice(words) for _ in range(80))
    toxic = lambda: " ".join(w if rng.random() < 0.6 else "zounds knave" for w in text().split())
    rows, labels = [], []
    for i in range(400):
        rows.append((i, toxic() if i % 4 == 0 else text(), "xx", "s", 1))
        labels.append((i, int(i % 4 == 0)))
    clean = {i for i, *_ in rows if i % 4}
    rows += [(1000 + i, rows[1][1], "xx", "s", 1) for i in range(30)]  # copies of document 1
    rows += [(2000, f"{text()} {PASSAGE}", "xx", "s", 1), (3000, "12 34", None, None, None), (3001, None, "xx", None, None), (3002, "", "xx", None, 0)]
    root = new_work_dir(spark, "pipeline-test")
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", "1 as row", "'x' as component_id"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")}
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, root).select("doc_id").distinct().collect()}
    assert kept <= clean | {i for i in range(0, 400, 4)}
    assert len(kept & clean) >= 0.98 * len(clean) and len(kept - clean) <= 2
    assert 1 in kept
    empty = new_work_dir(spark, "pipeline-test")
    for name, df in tables.items():
        df.limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
