"""Repeatable samples of the raw log: whole users, or single events.

A whole-user sample keeps every event of the chosen users, so sessions and
histories stay intact.  Choices are made by ranking a 64-bit hash of the salt
and the user id (or the row), which depends only on the data and the salt,
never on file order or partitioning.  Taking the n smallest hashes gives a
uniform choice without replacement; requests with the same salt and a larger
target choose a superset.

Selecting the n smallest of billions of hashes must not sort them in one task.
The hashes are uniform, so their top bits split them into equal buckets: per
bucket counts (a small table) locate the bucket holding the n-th hash, every
earlier bucket is taken whole, and only that one bucket is ranked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import attach_scalars
from basketlens.operators.prepare import split_repeated
from basketlens.schema import RAW_COLUMNS

# 2**16 hash buckets: the boundary bucket holds about 1/65536 of the rows.
_BUCKET_SHIFT = 48
# Identical rows are expanded to numbered copies in chunks of this size, so a
# row repeated a billion times is spread over many tasks.
_COPY_CHUNK = 100_000


def calibrate_sample(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Per whole-user request: events, users, events per user and the number
    of users that the target number of events calls for."""
    stats = raw.agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    epu = F.try_divide(F.col("events").cast("double"), F.col("users").cast("double"))
    wanted = F.rint(F.try_divide(F.col("target_events").cast("double"), F.col("events_per_user")))
    users_req = requests.where(F.col("method") == "users").select("request_id", "target_events", "salt")
    out = attach_scalars(users_req, stats).withColumn("events_per_user", epu)
    n_users = F.when(
        (F.col("users") == 0) | (F.col("target_events") <= 0), F.lit(0)
    ).otherwise(F.least(F.col("users"), F.coalesce(wanted, F.lit(0.0)).cast("long")))
    return out.select(
        "request_id",
        "events",
        "users",
        "events_per_user",
        n_users.cast("long").alias("n_users"),
        "salt",
    )


def smallest_hashes(candidates: DataFrame, wanted: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows of ``candidates`` (salt, _h, *order_cols, ...) with the ``n``
    smallest (_h, *order_cols) per request of ``wanted`` (request_id, salt, n)."""
    bucketed = candidates.withColumn("_bucket", F.shiftright("_h", _BUCKET_SHIFT))
    per_bucket = bucketed.groupBy("salt", "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    # At most 65536 buckets per salt: prefix sums over them are cheap.
    w = Window.partitionBy("request_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = (
        per_bucket.join(wanted.where(F.col("n") > 0), "salt")
        .withColumn("_upto", F.sum("_bn").over(w))
        .withColumn("_before", F.col("_upto") - F.col("_bn"))
        .where(F.col("_before") < F.col("n"))
        .select("request_id", "salt", "_bucket", "_before", "_upto", "n")
    )
    taken = bucketed.join(F.broadcast(cum), ["salt", "_bucket"])
    whole = taken.where(F.col("_upto") <= F.col("n"))
    # Only the bucket that holds the n-th hash needs ranking.
    within = Window.partitionBy("request_id", "_bucket").orderBy("_h", *order_cols)
    boundary = (
        taken.where(F.col("_upto") > F.col("n"))
        .withColumn("_r", F.row_number().over(within))
        .where(F.col("_before") + F.col("_r") <= F.col("n"))
        .drop("_r")
    )
    return whole.unionByName(boundary).drop("_bucket", "_before", "_upto", "n")


def per_salt(df: DataFrame, salts: DataFrame) -> DataFrame:
    """Each row of ``df`` once per distinct salt of the requests (a handful),
    by exploding the list of salts; no join is needed."""
    salt_list = salts.agg(F.sort_array(F.collect_set("salt")).alias("_salts")).scalar()
    return df.select("*", F.explode(salt_list).alias("salt"))


def _hashed(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows with a ``user_id``, once per salt, with the user's hash."""
    salts = requests.where(F.col("method") == "users").select("salt").distinct()
    return per_salt(users.where(F.col("user_id").isNotNull()), salts).withColumn("_h", F.xxhash64("salt", "user_id"))


def _chosen_users(raw: DataFrame, requests: DataFrame) -> DataFrame:
    wanted = calibrate_sample(raw, requests).select("request_id", "salt", F.col("n_users").alias("n"))
    return smallest_hashes(_hashed(raw.select("user_id").distinct(), requests), wanted, ["user_id"])


def sample_users(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Exactly the calibrated number of distinct users per whole-user request."""
    return _chosen_users(raw, requests).select("request_id", "user_id")


def user_sample(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Every raw event of each request's chosen users, all columns unchanged.

    A user is chosen if their hash is not above the last chosen one, so events
    need not meet the list of users."""
    place = F.struct("_h", "user_id")
    last = _chosen_users(raw, requests).groupBy("request_id", "salt").agg(F.max(place).alias("_last"))
    events = _hashed(raw.select(*RAW_COLUMNS), requests).join(F.broadcast(last), "salt")
    return events.where(place <= F.col("_last")).select("request_id", *RAW_COLUMNS)


def numbered_copies(rows: DataFrame) -> DataFrame:
    """The different rows with ``_copy`` = 1..k for the k times that each occurs,
    so that identical rows are told apart without using file order."""
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_k"))
    chunks = groups.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_k") - 1) / _COPY_CHUNK))).alias("_chunk")
    )
    first = F.col("_chunk") * _COPY_CHUNK + 1
    last = F.least(F.col("_k"), (F.col("_chunk") + 1) * _COPY_CHUNK)
    return chunks.select(*rows.columns, F.explode(F.sequence(first, last)).alias("_copy"))


def event_sample(
    raw: DataFrame, requests: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Per single-event request: min(target, rows) raw rows chosen uniformly
    without replacement; identical rows are separate candidates.

    Only rows that may be copies are shuffled, to number them; every other row is
    chosen where it is.  ``store`` may keep the hashes of copies, which are read several times."""
    total = raw.agg(F.count(F.lit(1)).alias("_rows"))
    wanted = (
        attach_scalars(requests.where(F.col("method") == "events"), total)
        .select(
            "request_id",
            "salt",
            F.greatest(F.least(F.col("target_events"), F.col("_rows")), F.lit(0)).alias("n"),
        )
    )
    once, repeated = split_repeated(raw.select(*RAW_COLUMNS), store)
    candidates = once.withColumn("_copy", F.lit(1).cast("long")).unionByName(numbered_copies(repeated))
    # Hashes pass over nulls, so which columns are null is hashed, too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in RAW_COLUMNS])
    row = {"_row": F.xxhash64(nulls, *RAW_COLUMNS), "_row2": F.xxhash64(F.lit(1), nulls, *RAW_COLUMNS)}
    hashed = per_salt(candidates.withColumns(row), wanted.select("salt").distinct()).withColumn(
        "_h", F.xxhash64("salt", *row, "_copy")
    )
    return smallest_hashes(hashed, wanted, [*row, "_copy"]).select("request_id", *RAW_COLUMNS)
