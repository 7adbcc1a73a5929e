"""The operators applied to a folder of tables (``documents``, ``labels``, ``benchmark``,
``embeddings``), one result row per document or per pair found."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import (bpe, decontaminate, language, linededup, manifest, modelling, neardup, neighbours,
                         private, sharding, toxicity, whitening)
from bidlens.llm.text import fold_of
from bidlens.sources.tables import table_path

SHARDS = 24


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = _documents(spark, tables_dir)
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return neardup.near_duplicates(_documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest and the list of spans."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    found = private.find_personal_data(docs)
    counts = [private.count_of(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in private.PATTERNS]
    return found.select("doc_id", *counts,
                        F.sha2(private.span_list(F.col("base_spans")), 256).alias("base_sha256"),
                        private.span_list(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard should one more be added."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), "grown_shard")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    return bpe.encode_documents(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh is held out from the counts."""
    held_out = fold_of(F.col("doc_id"), 7) == 2
    docs = _documents(spark, tables_dir).select("doc_id", held_out.alias("held_out"), "text")
    return modelling.score_texts(docs, ~F.col("held_out"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def document_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the stretch that holds it."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontaminate.find_items(_documents(spark, tables_dir), items)


def document_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped because other documents hold them, and a digest of the rest."""
    kept = linededup.drop_shared_lines(_documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents by language, checked against a copy in which every seventh or so
    claims one character more than it has.

    A row is verified when its claimed values lead to the manifest's root again.
    """
    def digest(n_chars):
        return manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang")), n_chars, F.col("text"))

    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaf = digest(F.col("n_chars"))
    leaves = _documents(spark, tables_dir).select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf.alias("digest"),
        F.when(tampered, digest(F.col("n_chars") + 1)).alias("claimed"))
    proved = manifest.prove_rows(manifest.build_manifest(leaves))
    group_root = manifest.folded(F.coalesce("claimed", "digest"), F.col("rank"), F.col("proof"))
    root = manifest.folded(group_root, F.col("group_rank"), F.col("group_proof"))
    return proved.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), "root",
        F.sha2(F.concat(F.array_join("proof", ""), F.array_join("group_proof", "")).cast("binary"), 256)
        .alias("proof_sha256"), root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_components(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Every embedding along the first principal components of all, each scaled to variance one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")) \
        .where(whitening.is_complete(F.col("embedding"))).select("vec_id", F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * 64).cast("bigint") + 1_000_000).alias("point"))
    model = whitening.fit_whitening(vectors, "point", components)
    rows = whitening.whiten(vectors, "point", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
                       "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))
