"""Column expressions shared by every operator.

They fix, in one place, the rules that a plain translation gets wrong: how raw
time text becomes a UTC instant, how percentages are guarded and rounded, how
money is summed without float drift, and how "the first non-null value" of a
group is chosen independently of file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Money is summed in this exact type and only then turned back into a double, so
# that sums do not depend on how rows are spread over partitions.
MONEY_TYPE = "decimal(20,6)"

# The three layouts of event_time text that denote an instant, in one pattern:
# "yyyy-MM-dd HH:mm:ss UTC", "yyyy-MM-ddTHH:mm:ssZ", "yyyy-MM-dd HH:mm:ss+hh:mm".
_EVENT_TIME_LAYOUTS = (
    r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?: UTC|[+-](?:0\d|1[0-4]):[0-5]\d)|T\d{2}:\d{2}:\d{2}Z)\z"
)
# Length of the layout that carries an offset.
_OFFSET_LAYOUT_LENGTH = 25


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Raw event_time text to a zone-less UTC timestamp.

    Accepts ``yyyy-MM-dd HH:mm:ss UTC``, ``yyyy-MM-ddTHH:mm:ssZ`` and
    ``yyyy-MM-dd HH:mm:ss+hh:mm`` (or ``-hh:mm``), the last shifted to UTC.
    Anything else, such as day 32, hour 25 or an offset beyond 14 hours, gives
    NULL.  The result does not depend on the session time zone.  One regular
    expression validates the layout; the first 19 characters are then cast to
    a zone-less timestamp, which rejects impossible dates and times.
    """
    s = col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    wall = F.substring(s, 1, 19).try_cast("timestamp_ntz")
    sign = F.when(F.substring(s, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    shifted = F.timestamp_add("MINUTE", -sign * (part(21, 2) * 60 + part(24, 2)), wall)
    return F.when(
        s.rlike(_EVENT_TIME_LAYOUTS),
        F.when(F.length(s) == _OFFSET_LAYOUT_LENGTH, shifted).otherwise(wall),
    )


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals the way numpy and pandas do: scale, round
    half to even on the double, unscale.  ``round`` rounds halves up and
    ``bround`` rounds the printed decimal, which differ on values like 1.015."""
    scale = float(10**digits)
    return F.rint(col(c) * scale) / scale


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(col(part).cast("double") * 100.0, col(whole).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def money_sum(c: str | Column) -> Column:
    """Exact sum of a price column, as a double.  0.0 over no rows."""
    return F.coalesce(F.sum(col(c).cast(MONEY_TYPE)), F.lit(0).cast(MONEY_TYPE)).cast(
        "double"
    )


def money_sum_or_null(c: str | Column) -> Column:
    """Exact sum of a price column, as a double; NULL over no rows."""
    return F.sum(col(c).cast(MONEY_TYPE)).cast("double")


def count_where(cond: Column, times: str | None = None) -> Column:
    """Number of rows where ``cond`` is true; 0 over no rows.  A row that stands
    for several equal ones counts as many ``times`` as that column says."""
    if times is None:
        return F.count(F.when(cond, F.lit(1)))
    return F.coalesce(F.sum(F.when(cond, F.col(times))), F.lit(0))


def is_type(event_type: str) -> Column:
    """event_type equals ``event_type`` exactly (case and spaces matter); never NULL."""
    return F.col("event_type").eqNullSafe(F.lit(event_type))


def first_non_null_by_time(c: str, time_col: str = "event_time") -> Column:
    """Aggregate: the non-null value of ``c`` on the group's earliest event that has
    one.  Events with a NULL time come after timed ones; ties go to the smallest
    value.  NULL when every value is NULL.  Independent of row order."""
    value = F.col(c)
    t = F.col(time_col)
    key = F.when(value.isNotNull(), F.struct(t.isNull().alias("late"), t.alias("t"), value.alias("v")))
    return F.min(key).getField("v")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``; negative when end comes first."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / 6.0e7


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / 8.64e10


def non_empty_or_all(values: Column, candidate: Column) -> Column:
    """Filter test: an empty list tests nothing, otherwise ``candidate`` must be
    one of ``values`` exactly (a NULL candidate never passes)."""
    return (F.size(values) == 0) | F.coalesce(F.array_contains(values, candidate), F.lit(False))


def join_on_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two per-group results on their ``by`` columns.  Without groups the
    right side holds at most one row (an aggregate); its columns are attached
    to every left row as scalar subqueries (NULL when it has no row)."""
    if by:
        return left.join(right, list(by), how)
    return attach_scalars(left, right)


def attach_scalars(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """``left`` with every column of the at-most-one-row ``one_row`` added as a
    scalar subquery; Spark computes the subquery once and merges siblings."""
    return left.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
