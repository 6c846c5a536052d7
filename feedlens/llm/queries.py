"""Runnable queries over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    byte_bpe,
    chat_format,
    embedding_dedup,
    html_text,
    lexical_search,
    mixing,
    quality_rules,
    secrets,
    simhash,
    substring_dedup,
)
from feedlens.sources.tables import read_table


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because 35 words in a row occur elsewhere."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its speakers."""
    return chat_format.rotate_perspectives(read_table(spark, folder, "conversations"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by kind and their places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.train(secrets.labelled_strings(docs)))
    base = F.col("base")
    return found.select(
        "row.doc_id",
        *(secrets.count_kind(base, kind).alias(f"n_{kind}") for kind in secrets.KINDS[:-1]),
        F.sha2(secrets.described(base), 256).alias("base_sha256"),
        secrets.described(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of the same label at a cosine of 0.98 or more."""
    return embedding_dedup.similar_vectors(read_table(spark, folder, "embeddings"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to draw each document so that good, poor and toxic text reach their target shares."""
    labels = mixing.domain_of_labels(read_table(spark, folder, "labels"))
    rates = mixing.mixing_rates(read_table(spark, folder, "documents"), labels)
    shares = (F.get("posterior", F.lit(k)).alias(f"p_{name}") for k, name in enumerate(mixing.DOMAINS))
    return rates.select("doc_id", F.col("tokens").alias("n_words"), *shares, "rate", "copies")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    found = html_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))
