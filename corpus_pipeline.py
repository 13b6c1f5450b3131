"""From a crawled corpus to a training mix, in five stages.

Each stage takes the documents that the one before kept and is stored before the
next begins, so a failed run can be taken up at its last finished stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.decontamination import find_benchmark_passages
from basketlens.llm.jaccard_join import drop_near_duplicates
from basketlens.llm.language_id import UNKNOWN, identify_languages, train_text_model
from basketlens.llm.mixing import mix_sources
from basketlens.llm.secret_scan import mask_secrets, scan_secrets
from basketlens.sources.workspace import materialize


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: The columns of documents.  Stages carry any others along.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def carries_other_columns(stage: Stage) -> Stage:
    """Hides further columns behind neutral names while ``stage`` runs, so that none clashes with its own.

    One that is named like a column which the stage adds to its result gives way to it."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        others = {f"_other_{k}": c for k, c in enumerate(docs.columns) if c.lower() not in COLUMNS}
        hidden = docs.withColumnsRenamed({c: name for name, c in others.items()})
        kept = stage(spark, hidden, root)
        added = [c for c in kept.columns if c not in hidden.columns]
        taken = {c.lower() for c in added}
        carried = [F.col(c).alias(others.get(c, c)) for c in hidden.columns if others.get(c, c).lower() not in taken]
        return kept.select(*carried, *added)

    return run


@carries_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are in no language: without letters, or no likelier in one than at random.

    If no document declares a language, there is none to tell apart, and all with letters stay."""
    model = train_text_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, docs.columns, "lang", "source")
    return found.where(F.col("language") != UNKNOWN).select(*docs.columns)


@carries_other_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


@carries_other_columns
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents with at least one word in twenty from a benchmark passage."""
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    return find_benchmark_passages(docs, benchmark, docs.columns).where(~F.col("contaminated")).select(*docs.columns)


@carries_other_columns
def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces secrets within the texts; every document stays."""
    masked = mask_secrets(scan_secrets(docs.withColumn("_before", F.length("text")), [*docs.columns, "_before"]))
    shorter = F.coalesce(F.length("text") - F.col("_before"), F.lit(0))
    return masked.withColumn("n_chars", F.col("n_chars") + shorter).select(*docs.columns)


@carries_other_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the mix takes, with their number of ``copies``."""
    return mix_sources(docs, docs.columns).where("copies > 0")


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
