"""Readers and writers for the event log and its small companion tables.

Every reader takes the schema it expects and fails loudly on a missing input or
a column of another type, instead of letting a mistyped column flow into the
analysis.  Writers add a whole new version of a table, and readers take the newest.
"""

from __future__ import annotations

import csv
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.schema import (
    DASHBOARD_FILTERS_SCHEMA,
    PREPARED_SCHEMA,
    RAW_SCHEMA,
    SAMPLING_REQUESTS_SCHEMA,
)


class SchemaMismatch(ValueError):
    """The input lacks a required column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the columns of ``schema`` in its order, checking types.

    Extra input columns are dropped; a missing column or one of a different
    type raises ``SchemaMismatch``.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in have:
            raise SchemaMismatch(f"missing column {field.name!r}")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} is {have[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and check it against ``schema``.  A missing path is
    an error (Spark raises ``AnalysisException``)."""
    return conform(spark.read.parquet(path), schema)


def read_events_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The raw event log stored as Parquet: nine columns, event_time as text."""
    return read_parquet_checked(spark, path, RAW_SCHEMA)


#: How CSV text is read so that it comes back as it was written.
CSV_OPTIONS = {
    "mode": "FAILFAST",
    "escape": '"',
    # Text that no field holds stands for null, so that an empty string stays one.
    "nullValue": "\x00\x01",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, **formats: str) -> DataFrame:
    """A CSV export with a header line, as the declared columns.

    An empty field is null and a quoted empty one an empty string; all other text,
    line breaks and blanks included, comes back as it was written.  A header
    with other names raises ``SchemaMismatch``; a field of another type or a quote that is
    never closed fails, too.  Quotes stand around fields and are doubled inside them.

    Spark splits large files over many tasks, also where fields hold line
    breaks.  A line with an odd number of quotes opens or closes such a field, so
    the number of them before each split tells whether the split begins inside
    one, and only the lines of broken records are put together again.
    """
    # Most lines have no quotes, and these need not be measured.
    quotes = F.when(F.contains("value", F.lit('"')), F.length("value") - F.length(F.replace("value", F.lit('"')))).otherwise(0)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        (quotes % 2).alias("odd"),
    )
    top = lines.where("split = 0").select("value").first()
    if top is None:
        return spark.createDataFrame([], schema)
    end = "\r" if top[0].endswith("\r") else ""
    names = next(csv.reader([top[0].removesuffix(end)]))
    if names != schema.names:
        raise SchemaMismatch(f"the header names {names}, expected {schema.names}")
    broken, unclosed = lines.groupBy("file").agg(F.sum("odd").alias("n")).agg(F.max("n") > 0, F.max(F.col("n") % 2) > 0).first()
    if unclosed:
        raise ValueError(f"a quote is never closed in {path}")
    records = _whole_records(lines) if broken else lines.select("value")
    text = F.regexp_replace("value", "\r$", "") if end else F.col("value")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    # Spark may test a parsed field before it drops a line, so lines that are no records are never parsed.
    is_record = ~F.col("value").isin(top[0], end)
    parsed = F.from_csv(F.when(is_record, text), fields, CSV_OPTIONS | formats).alias("record")
    return records.where(is_record).select(parsed).select("record.*")


def _whole_records(lines: DataFrame) -> DataFrame:
    """The lines of CSV files, with those of each broken record joined."""
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each split of a file.
    splits = lines.groupBy("file", "split").agg(F.sum("odd").alias("n"))
    splits = splits.select("file", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("odd").over(Window.partitionBy("file", "split").orderBy("line"))
    counted = (
        lines.withColumn("line", F.monotonically_increasing_id())
        .withColumn("seen", so_far)
        .join(splits, ["file", "split"])
        .withColumn("seen", F.col("seen") + F.col("before"))
    )
    part = (F.col("odd") == 1) | (F.col("seen") % 2 == 1)
    pieces = F.sort_array(F.collect_list(F.struct("split", "line", "value")))
    joined = (
        counted.where(part)
        .groupBy("file", F.expr("(seen + 1) div 2"))
        .agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    )
    whole = counted.select(F.when(~part, F.col("value")).alias("value")).where("value is not null")
    return whole.unionByName(joined.select("value"))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw event log as a CSV export with a header line."""
    return read_csv_table(spark, path, RAW_SCHEMA)


def read_shop_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event log ``shop_events`` stored under ``root``."""
    return read_events_parquet(spark, table_path(root, "shop_events"))


def read_dashboard_filters(spark: SparkSession, root: str) -> DataFrame:
    """Saved dashboard filter sets stored under ``root``."""
    return read_parquet_checked(spark, table_path(root, "dashboard_filters"), DASHBOARD_FILTERS_SCHEMA)


def read_sampling_requests(spark: SparkSession, root: str) -> DataFrame:
    """Sampling requests stored under ``root``."""
    return read_parquet_checked(spark, table_path(root, "sampling_requests"), SAMPLING_REQUESTS_SCHEMA)


def latest_version(spark: SparkSession, folder: str) -> str:
    """The newest complete version of the table in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted((f.getPath().getName() for f in files.listStatus(root)), reverse=True) if files.exists(root) else []
    for name in versions:
        if files.exists(path(f"{folder}/{name}/_SUCCESS")):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"no complete table under {folder}")


def _new_version(folder: str) -> str:
    return os.path.join(folder, f"v{time.time_ns():020d}-{uuid.uuid4().hex}")


#: Up to as many parts, a task writes rows straight to their parts and holds none in memory
#: (Spark's default for ``spark.shuffle.sort.bypassMergeThreshold``).
_PARTS = 200


def rows_together(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with rows of equal ``columns`` brought together, for a table with a folder for each.

    Spark divides large parts and joins small ones, so their number limits no size."""
    return df.hint("rebalance", _PARTS, *columns)


def write_table(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> str:
    """Store ``df`` as a new version of the Parquet table in ``folder``.

    Readers take the newest complete version, so the table before stays whole
    until this one is, also if the write fails.  Earlier versions are kept.
    With ``partition_by`` a folder's rows are brought together first, so the
    number of files follows the amount of data.  Returns the version's path."""
    path = _new_version(folder)
    if partition_by:
        rows_together(df, *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return path


class Publisher:
    """Writes new versions of tables and removes its own old ones.

    The ``keep`` newest versions of each table stay, so whoever reads one has
    that many publications' time to finish, while the disk a long-running job uses stays level.
    Versions that another run wrote are never touched."""

    def __init__(self, spark: SparkSession, keep: int = 5):
        self._spark, self._keep = spark, keep
        self._written: dict[str, list[str]] = {}

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """``df`` read back from its new version in ``folder``."""
        own = self._written.setdefault(folder, [])
        own.append(write_table(df, folder))
        context = self._spark.sparkContext
        while len(own) > self._keep:
            old = context._jvm.org.apache.hadoop.fs.Path(own.pop(0))
            old.getFileSystem(context._jsc.hadoopConfiguration()).delete(old, True)
        return self._spark.read.parquet(own[-1])


def write_events_csv(df: DataFrame, folder: str) -> str:
    """Store events as a new version of the CSV table in ``folder``, with header lines.

    Times are written to the second without a zone, NULL as an empty field,
    and text is quoted where needed so commas and quotes survive.  The table
    before stays whole until this version is complete.  Returns its path.
    """
    path = _new_version(folder)
    (
        df.write.option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_prepared_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read back prepared events written by ``write_events_csv``."""
    path = latest_version(spark, folder)
    return read_csv_table(spark, path, PREPARED_SCHEMA, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
