"""Language, mixing, tool calls, fixity and the whole pipeline."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm.fixity import audit_replicas
from basketlens.llm.language_id import identify_languages, train_text_model, web_evidence
from basketlens.llm.mixing import mix_sources
from basketlens.llm.tool_calls import link_tool_calls


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 4 == 0
    model = train_text_model(docs.where(~held_out))
    # The declared language isn't given, so only the text can tell.
    found = identify_languages(docs.where(held_out & (F.length("text") > 50)), model, ["lang"]).collect()
    assert sum(r.lang == r.language for r in found) >= 0.97 * len(found) > 0


def test_declared_language_and_host_decide_short_texts(spark):
    rows = [("the house and the hotel " * 9, "en", "a", "uk")] * 30 + [("das haus und das hotel " * 9, "de", "b", "de")] * 30
    rows += [("hotel", "de", "b", "de"), ("hotel", "en", "a", "uk"), ("", "en", "a", "uk"), (None, None, None, None), ("12 34", "en", "a", "uk")]
    texts = spark.createDataFrame(rows, "text string, declared string, host string, suffix string")
    texts = texts.withColumn("language", F.lit("clash"))
    found = identify_languages(texts, train_text_model(texts, language="declared"), ["text", "declared"], "declared", "host", "suffix")
    by_text = {(r.text, r.declared): r.language for r in found.collect()}
    assert by_text["hotel", "de"] == "de" and by_text["hotel", "en"] == "en"
    assert by_text["", "en"] == by_text[None, None] == by_text["12 34", "en"] == "und"
    nothing = identify_languages(texts, train_text_model(texts.limit(0), language="declared"), ["text"])
    assert {r.language for r in nothing.collect()} == {"und"}


def test_web_evidence(spark):
    page = '<html lang="fr-CA"><script>var x = "<p>";</script><p>Bonjour</p>'
    row = web_evidence(spark.createDataFrame([("http://www.Exemple.FR/a", page)], "url string, html string")).first()
    assert (row.declared, row.host, row.suffix, row.text.strip()) == ("fr", "www.exemple.fr", "fr", "Bonjour")


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 50), f"s{i % 3}" if i % 5 else None) for i in range(3000)] + [(None, None, "s0"), (1, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("size", F.lit("clash"))
    mixed = mix_sources(docs, docs.columns)
    assert mixed.count() == len(rows) and mixed.where("copies not between 0 and 2").count() == 0
    sources = mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken")
    ).collect()
    total = sum(r["size"] for r in sources)
    assert sum(r.target for r in sources) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= max(50, 0.01 * r.target) and r.target <= 2 * r["size"] for r in sources)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls and results.
    calls = [
        (1, 1, "a", None, "add", '{"y": 2, "x": 1}'), (1, 3, "b", "a", "add", '{"x": "1"}'), (1, 5, "c", "b", "add", "{"),
        (1, 6, "a", None, "add", '{"x": 1}'), (2, 1, "p", "q", "none", "{}"), (2, 2, "q", "p", "none", "{}"),
        (None, 1, None, None, None, None),
    ]
    results = [(1, 2, "a", "3"), (1, 4, "b", "4"), (1, 5, "b", "5"), (3, 1, "z", "?")]
    tools = [("add", "x", "integer", True), ("add", "y", "number", False)]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id bigint, turn bigint, call_id string, after_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id bigint, turn bigint, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean"),
    )
    rows = {(r.conv_id, r.turn): r for r in linked.collect()}
    assert len(rows) == 8
    assert rows[1, 1].message == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}' and rows[1, 1].problems == []
    assert [rows[1, t].level for t in (1, 3, 5)] == [0, 1, 2]
    assert rows[1, 3].problems == ["several results", "wrong type x"] and json.loads(rows[1, 3].message)["result"] == "4"
    assert rows[1, 5].problems == ["no result", "arguments are no object"]
    assert "identifier used before" in rows[1, 6].problems
    assert rows[2, 1].level is None and "circular order" in rows[2, 2].problems
    assert rows[3, 1].problems == ["result without call"] and "no identifier" in rows[None, 1].problems


def test_audit_finds_exactly_the_damage(spark):
    # Deliberately damaged copy.
    records = [(f"f{i % 2}", i * 100_000, f"record {i}") for i in range(200)] + [(None, None, None)]
    damaged = [r for r in records if r[1] != 500_000]
    damaged[20] = (*damaged[20][:2], "changed")
    damaged += [("f0", 7, "new"), damaged[30]]
    frame = lambda rows: spark.createDataFrame(rows, "archive string, offset bigint, content string")
    found = {(r.archive, r.offset): r.damage for r in audit_replicas(frame(records), frame(damaged)).collect()}
    assert found == {
        ("f1", 500_000): "missing", damaged[20][:2]: "changed", ("f0", 7): "added", damaged[30][:2]: "changed",
    }
    assert audit_replicas(frame(records), frame(records)).count() == 0
    assert audit_replicas(frame(records).limit(0), frame(records)).count() == len(records)


def test_documents_without_declared_languages_stay(spark):
    texts = ["A plain sentence about the weather.", "Überall liegt Schnee.", "これは文です", "123 -- 456", "", None]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 1, 2]


def test_stages_carry_columns_named_like_their_own(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).where("doc_id < 60")
    own = ["secrets", "language", "n_words", "size", "copies", "Text_", "items", "_row", "target"]
    wide = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in own])
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, wide, odd)
        plain = stage(spark, docs, odd)
        added = [c for c in plain.columns if c not in docs.columns]
        carried = [c for c in own if c not in added]
        assert sorted(kept.columns) == sorted([*docs.columns, *carried, *added]), name
        assert kept.where(" or ".join(f"`{c}` <> concat('{c}', doc_id)" for c in carried)).count() == 0, name
        assert kept.select(*plain.columns).exceptAll(plain).count() == 0 < kept.count(), name


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, odd)
        assert kept.columns[: len(docs.columns)] == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
