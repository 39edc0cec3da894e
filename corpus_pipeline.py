"""From raw documents to packed training sequences: filters, deduplication, decontamination, packing.

Each stage takes the documents that the one before kept and returns those it keeps, with all
their columns; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orepass.llm import decontamination, language, packing, simhash, toxicity
from orepass.llm.queries import table
from orepass.session import new_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not text in any language."""
    return language.drop_undetermined(docs, language.fit(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a model of the labelled ones."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return toxicity.drop_toxic(docs, toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=2048, end_id=1)


STAGES = [
    ("language identification", known_languages),
    ("toxicity", not_toxic),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; each stage's result is written and read again."""
    docs, folder = table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
