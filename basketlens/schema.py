"""Column names and types of the event log and of the tables derived from it."""

from pyspark.sql import types as T

# The nine columns of the raw event log, in file order.
RAW_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Columns that preparation adds to the raw ones.
DERIVED_COLUMNS = ("hour", "day_of_week", "date", "category_main")

PREPARED_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType(), True),
        *[f for f in RAW_SCHEMA.fields if f.name != "event_time"],
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("day_of_week", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("category_main", T.StringType(), True),
    ]
)

# A unit is one product looked at within one session: the grain of every funnel.
UNIT = ("user_session", "product_id")

# Event types that carry meaning for the funnel; other values are kept but never match.
VIEW, CART, PURCHASE, REMOVE = "view", "cart", "purchase", "remove_from_cart"

DASHBOARD_FILTERS_SCHEMA = T.StructType(
    [
        T.StructField("filter_id", T.LongType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("hour_from", T.IntegerType(), True),
        T.StructField("hour_to", T.IntegerType(), True),
        T.StructField("categories", T.ArrayType(T.StringType()), True),
        T.StructField("brands", T.ArrayType(T.StringType()), True),
        T.StructField("segment", T.StringType(), True),
    ]
)

SAMPLING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("target_events", T.LongType(), True),
        T.StructField("salt", T.LongType(), True),
        T.StructField("method", T.StringType(), True),
    ]
)
