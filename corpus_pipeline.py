"""Prepares a document corpus for training a language model, in five stages.

Each stage takes the documents that the one before it kept, stored as Parquet, so a lost executor
costs a stage's tasks and never the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import bpe, decontaminate, language, neardup, private
from bidlens.session import new_work_dir
from bidlens.sources.tables import table_path


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told; ``lang`` stays as it was."""
    model = language.fit_languages(docs.select("doc_id", "text", "lang"))
    return language.identify_languages(docs, model).where(~F.col("lang_rejected")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Documents without an id form no group and stay; rows that share an id count as one document.
    """
    dropped = neardup.near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")) \
        .select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item, changed in a fifth of its words at most."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = decontaminate.find_items(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data, and terms that give it away, with placeholders."""
    text = private.masked(F.col("text"), F.col("spans"))
    return private.find_personal_data(docs).withColumn("text", text) \
        .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with whether they decode to its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_documents(docs, path)
    whole = F.col("decoded") == F.coalesce(F.col("text"), F.lit(""))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", whole.alias("round_trip"))


STAGES = [
    ("language", keep_identified_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each result written and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
