"""Raw rows that the analyses can't use, set apart with the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import parse_event_time
from basketlens.schema import CART, PURCHASE, REMOVE, VIEW
from basketlens.sources.tables import write_table


def with_faults(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``: the tests that a row fails, joined by commas;
    empty for a good row.

    ``time``: missing or unreadable.  ``type``: none of the four known types,
    exactly as written.  ``price``: missing, NaN, zero or negative.  ``session``:
    missing.  Rows are judged one by one, so each copy of a repeated row stays."""
    price = F.col("price")
    good = {
        "time": parse_event_time("event_time").isNotNull(),
        "type": F.col("event_type").isin(VIEW, CART, PURCHASE, REMOVE),
        "price": (price > 0) & ~F.isnan(price),
        "session": F.col("user_session").isNotNull(),
    }
    failed = [F.when(~F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in good.items()]
    return raw.withColumn("reasons", F.concat_ws(",", *failed))


def store_checked_log(raw: DataFrame, dest: str) -> DataFrame:
    """Store rows that the analyses can use as the table ``dest``/passing and
    the others, with reasons, as ``dest``/quarantined; a rerun replaces both.
    Returns the quarantined rows."""
    checked = with_faults(raw)
    write_table(checked.where("reasons = ''").drop("reasons"), f"{dest}/passing")
    # A few rows of every file: brought together, or each would get a file of its own.
    faulty = checked.where("reasons <> ''")
    path = write_table(faulty.hint("rebalance"), f"{dest}/quarantined")
    return raw.sparkSession.read.schema(faulty.schema).parquet(path)
