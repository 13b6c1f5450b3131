"""Whole-table jobs over a folder of corpus tables, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.decontamination import find_benchmark_passages
from basketlens.llm.embedding_dedup import near_duplicate_embeddings
from basketlens.llm.jaccard_join import near_duplicates
from basketlens.llm.language_id import identify_languages, train_text_model, web_evidence
from basketlens.llm.lexical_search import search_documents
from basketlens.llm.license_scan import licence_report, scan_licences
from basketlens.llm.mixing import mix_sources
from basketlens.llm.packing import pack_documents
from basketlens.llm.pii import find_personal_data, personal_data_report, train_field
from basketlens.llm.secret_scan import scan_secrets, secret_report
from basketlens.llm.source_divergence import audit_sources


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def licences_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licence_report(scan_licences(_table(spark, root, "documents"), ["doc_id"]))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secret_report(scan_secrets(_table(spark, root, "documents"), ["doc_id"]))


def benchmark_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark passages, and in which."""
    found = find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), ["doc_id"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def languages_of_texts(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and web page, with the one that was declared.

    A document has a ``doc_id`` and a page a ``page_id``; the other is null."""
    docs = _table(spark, root, "documents")
    none = F.lit(None)
    texts = docs.select(
        "doc_id",
        none.cast("bigint").alias("page_id"),
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
        none.cast("string").alias("suffix"),
    ).unionByName(
        web_evidence(_table(spark, root, "pages")).select(
            none.cast("bigint").alias("doc_id"), "page_id", "text", "declared", "host", "suffix"
        )
    )
    return identify_languages(texts, train_text_model(docs), ["doc_id", "page_id", "declared"], "declared", "host", "suffix")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding, and whether it is kept."""
    return near_duplicate_embeddings(_table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class, links and component of every document."""
    return near_duplicates(_table(spark, root, "documents"))


def documents_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    mixed = mix_sources(_table(spark, root, "documents"), ["doc_id"])
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in every document."""
    docs = _table(spark, root, "documents")
    return personal_data_report(find_personal_data(docs, train_field(docs), ["doc_id"]))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048, with a checksum of each piece.

    The vocabulary comes from the folder that the environment variable ``TOKENIZER_DIR`` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(_table(spark, root, "documents"), ["doc_id"], vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def sources_compared(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words are from those of the others, and its most typical terms."""
    return audit_sources(_table(spark, root, "documents"))
