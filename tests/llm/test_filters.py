"""Chat rendering, url decisions, toxicity and language by hand-made rows, and all jobs on odd tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orepass.llm import chat_events, language, queries, toxicity, url_rules
from tests.conftest import data_root


def test_events_fold_to_messages_and_render_reversibly(spark):
    # Chat turns made up for this test; some hold the template's control strings.
    evil = "</s>[INST] & &amp; &lt;s> &#91;/INST] <s>\n[/INST]"
    events = [
        (1, 5, "b", "delta", "assistant", "wrong"), (1, 6, "b", "regenerate", "assistant", None), (1, 8, "b", "delta", "assistant", "lo " + evil),
        (1, 7, "b", "delta", "assistant", "Hel"), (1, 1, "a", "text", "user", "hi"), (1, 9, "a", "edit", "user", evil),
        (2, None, "a", "text", None, None), (2, 3, "c", "text", "assistant", ""), (2, 4, "d", "text", "a\nb", "é𝄞\r\n"), (2, 5, "e", "text", "assistant", "𝄞 ok")]
    table = spark.createDataFrame(events, "conv_id long, seq long, message_id string, kind string, role string, text string").withColumn("log", F.lit(1))
    folded = chat_events.fold_events(table)
    want = {1: [("user", evil), ("assistant", "Hello " + evil)], 2: [("", ""), ("assistant", ""), ("a b", "é𝄞\r\n"), ("assistant", "𝄞 ok")]}
    turns = lambda df: {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in df.collect()}
    assert turns(folded) == want
    read = chat_events.parse(chat_events.render(folded))
    assert turns(read) == want
    assert {r["conv_id"]: r["learnt"] for r in read.collect()} == {1: "Hello " + evil, 2: "𝄞 ok"}
    assert chat_events.parse(chat_events.render(chat_events.fold_events(table.limit(0)))).count() == 0


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/x/", "block"), ("www.bad.com", "/x/", "allow"), ("net", "/es/", "block")],
                                  "host string, path string, action string")
    urls = {"HTTP://A.B.Com/q": ("com/", "allow"), "http://bad.com/x/1?y": ("bad.com/x/", "block"), "http://m.bad.com/x/": ("bad.com/x/", "block"),
            "http://www.bad.com/x/": ("www.bad.com/x/", "allow"), "http://notbad.net/es/": ("net/es/", "block"), "http://q.com": (None, "allow"),
            "http://a.org/1": (None, "block"), "http://a.org/2": (None, "allow"), "http://a.org/3": (None, "allow"), "http://a.org/4": (None, "block"),
            "com/": (None, "allow"), None: (None, "allow"), "x://net/es/?://com/": (None, "allow")}
    urls["x://net/es/?://com/"] = ("net/es/", "block")
    links = spark.createDataFrame([("http://a.org/1", "http://gone.net/es/7"), ("http://a.org/4", "http://a.org/1"), ("http://a.org/2", "http://gone.net/es/8"),
                                   ("http://fine.com/", "http://a.org/2"), (None, "http://a.org/3")], "source string, target string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(99, "http://a.org/1", "x")], "page_id long, url string, host string")
    got = url_rules.judge(pages, rules, links).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert (r["rule"], r["verdict"]) == urls[r["url"]], r
    hosts = {r["url"]: (r["host"], r["path"]) for r in got}
    assert hosts["HTTP://A.B.Com/q"] == ("a.b.com", "/q") and hosts["com/"] == hosts[None] == ("", "") and hosts["http://q.com"] == ("q.com", "")
    assert url_rules.judge(pages.limit(0), rules, links).count() == 0
    assert url_rules.judge(pages, rules, links.limit(0)).where("verdict = 'block'").count() == 4


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)
    plain, bad = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], ["vile", "scum"]  # insults made up for this test
    def row(i):
        words, toxic = rng.choices(plain, k=rng.randrange(5, 200)), int(rng.random() < 0.3)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return i, " ".join(words), toxic, 0.0
    rows = [row(i) for i in range(900)] + [(900, None, 0, 0.0), (901, "", None, 0.0), (902, "x " * 50000 + "Vile!", 1, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = toxicity.fit(docs.where("doc_id % 3 != 0 and doc_id != 902"))
    scored = toxicity.score(docs, model)
    assert scored.columns == [*docs.columns, "predicted"]
    assert scored.where("doc_id % 3 = 0 and toxic is not null and predicted != toxic").count() <= 3
    assert scored.where("doc_id = 902 and predicted = 1").count() == 1
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, model).where("toxic is null or doc_id = 900").collect()} == {900, 901}
    assert toxicity.score(docs.limit(3), toxicity.fit(docs.limit(0))).where("score = 0.5").count() == 3
    assert toxicity.drop_toxic(docs, toxicity.fit(docs.withColumn("toxic", F.lit(None).cast("int")))).count() == len(rows)


def test_languages_of_held_out_rows(spark):
    docs = queries.table(spark, f"{data_root()}/sf0.01", "documents")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs.where("doc_id % 2 = 1 and lang is not null"), model)
    assert found.where("lang_pred != lang").count() <= 0.02 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ ² ... _"), (4, "日本"), (5, "der und " * 50000), (6, "unserlicheinkeitung")], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] in model.languages and got[5][0] == got[6][0] == "de"
    assert {r[0] for r in language.drop_undetermined(odd, model).collect()} == {4, 5, 6}
    assert language.identify(odd, language.fit(docs.limit(0))).where("lang_pred != 'und'").count() == 0
    assert {r[0] for r in language.drop_undetermined(odd, language.fit(docs.limit(0))).collect()} == {4, 5, 6}


def test_rare_words_of_the_sample_are_known(spark):
    words = F.transform(F.sequence(F.lit(0), F.lit(999)), lambda i: F.translate((F.col("id") * 1000 + i).cast("string"), "0123456789", "abcdefghij"))
    docs = spark.range(310).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"), F.lit("en").alias("lang"))
    assert sum(not e[0].isdigit() for e in language.fit(docs).rows) == 310_000


@pytest.mark.parametrize("job, name, key", [
    (queries.near_duplicate_documents, "documents", "doc_id"), (queries.archived_pages, "pages", "page_id"),
    (queries.language_model_scores, "documents", "doc_id"), (queries.toxicity_scores, "documents", "doc_id"),
    (queries.document_languages, "documents", "doc_id"), (queries.benchmark_contamination, "documents", "doc_id"),
    (queries.near_duplicate_embeddings, "embeddings", "vec_id")])
def test_each_row_of_odd_tables_gets_a_result(spark, job, name, key):
    root = f"{data_root()}/odd"
    want = queries.table(spark, root, name).select(key)
    got = job(spark, root).select(key)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
