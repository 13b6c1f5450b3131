"""CSV files give back exactly what was written, and broken lines don't keep them in one task."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest

from basketlens.schema import PREPARED_SCHEMA, RAW_SCHEMA
from basketlens.sources.tables import SchemaMismatch, read_events_csv, read_prepared_csv, write_events_csv

_TEXTS = [None, "", " ", " a ", "a,b", 'say "x"', '"', '""', "a\nb", "a\r\nb", "\n", "\n\n,\n", "back\\slash", "\\", "\\\"", "#", "null", "tab\t", "é ü", "a\rb"]


def _prepared(k, text):
    when = datetime.datetime(2019, 10, 1, 2, 3, k)
    return (when, "view", k, None, text, text, 1.5, 7, text, 2, "Tuesday", when.date(), text)


def test_exported_events_come_back_unchanged(spark, scratch_dir):
    rows = [_prepared(k, text) for k, text in enumerate(_TEXTS)] + [(None,) * 13]
    write_events_csv(spark.createDataFrame(rows, PREPARED_SCHEMA).repartition(3), scratch_dir)
    back = read_prepared_csv(spark, scratch_dir)
    assert back.schema == PREPARED_SCHEMA
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_file_with_line_breaks_is_split(spark, scratch_dir, end):
    brands = ["plain", '"two\nlines"', '""', "", '"a ""b"",\n\n c"', '"' + "long\n" * 3000 + '"']
    read = ["plain", "two\nlines", "", None, 'a "b",\n\n c', "long\n" * 3000]
    want = Counter()
    path = os.path.join(scratch_dir, "log.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(",".join(RAW_SCHEMA.names) + end)
        for k in range(20_000):
            which = 5 if k == 9000 else k % 5 if k % 100 < 5 else 0
            want[read[which]] += 1
            file.write(f"2019-10-01 00:00:00 UTC,view,{k},,a.b,{brands[which]},1.5,7,s{end}")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        events = read_events_csv(spark, path)
        assert {r.brand: r["count"] for r in events.groupBy("brand").count().collect()} == want
        assert events.where("user_session = 's'").select("product_id").distinct().count() == 20_000
        assert spark.read.text(path).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_wrong_files_fail(spark, scratch_dir):
    def read(name, text):
        path = os.path.join(scratch_dir, name)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
        return read_events_csv(spark, path).collect()

    header = ",".join(RAW_SCHEMA.names) + "\n"
    assert read("empty.csv", "") == read("header.csv", header) == []
    with pytest.raises(SchemaMismatch):
        read("names.csv", header.replace("brand", "maker"))
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read("type.csv", header + "t,view,one,,,,,,\n")
    with pytest.raises(ValueError, match="never closed"):
        read("open.csv", header + 't,view,1,,,"x,,,\n')
