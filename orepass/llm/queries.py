"""The jobs of this package over a folder of tables: each takes (spark, root) and returns one table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orepass.llm import (chat_events, collocations, decontamination, embeddings, language, language_model, manifest,
                         packing, simhash, token_files, toxicity, url_rules, web_archive)
from orepass.session import new_work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table. Python workers on this file system also learn where this package lies."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(modulus: int, value: int) -> Column:
    """True for the documents of one of `modulus` parts, drawn by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == value


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log-probability under the byte model and under word frequencies."""
    return language_model.score_texts(table(spark, root, "documents"), fold(7, 2))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's number of near-duplicates with its label, and its group."""
    return embeddings.near_duplicates(table(spark, root, "embeddings"), cosine=0.93)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the web archive written from all pages says about each of them when it is read back."""
    pages = table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    packages = web_archive.write_packages(pages, new_work_dir(spark, "web-archive"), min_revisit_bytes=1000)
    return web_archive.read_packages(packages).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its rendered training text."""
    read = chat_events.parse(chat_events.render(chat_events.fold_events(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(turns).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), digest(F.col("learnt")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def judged_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Whether each page may be used, by the rules for its url and the decisions on its aliases."""
    return url_rules.judge(pages.select("page_id", "url"), rules, links).drop("url")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, from a model that never saw the held-out fifth of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text", fold(5, 0).alias("held_out"))
    labelled = docs.where("not held_out").join(table(spark, root, "labels").select("doc_id", "toxic"), "doc_id")
    return toxicity.score(docs, toxicity.fit(labelled)).drop("text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(table(spark, root, "documents"), tokenizer, length=2048, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, from a model that never saw the held-out third."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", fold(3, 1).alias("held_out"))
    return language.identify(docs.drop("lang"), language.fit(docs.where("not held_out"))).drop("text")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words that stand in a passage of the benchmark, and the items they come from."""
    found = decontamination.find_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find(table(spark, root, "documents"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's tokens as read back from the token files written from all documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write(table(spark, root, "documents"), tokenizer, new_work_dir(spark, "tokens"), end_id=2)
    return token_files.read(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Each document's place in the manifest of all documents, and whether its `received_text` still belongs there."""
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    proven = manifest.prove(docs, "source", "doc_id", manifest.leaf(*rest, F.col("text")),
                            F.col("doc_id"), manifest.leaf(*rest, F.col("received_text")).alias("received"))
    folded = proven.withColumn("folded_root", manifest.fold(F.col("received"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", manifest.digest(manifest.siblings(F.col("proof"))).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
