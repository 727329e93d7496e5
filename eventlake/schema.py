"""Schemas and names of the event envelope and its two stored layouts."""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE_COLUMNS = ["event_name", "event_timestamp", "event_category",
                    "event_value", "entity_id"]

ENVELOPE = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("event_category", T.StringType()),
    T.StructField("event_value", T.StringType()),
    T.StructField("entity_id", T.StringType()),
])

DATE_PARTS = ["year", "month", "day"]
DATED_COLUMNS = ENVELOPE_COLUMNS + ["Date"] + DATE_PARTS

DATED = T.StructType(list(ENVELOPE.fields) + [
    T.StructField("Date", T.DateType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

CATEGORIES = ["product", "order", "account"]

# Order stages in lifecycle order.
ORDER_STAGES = ["order_placed", "order_confirmed", "order_shipped",
                "order_delivered"]

ACCOUNT_EVENTS = ["account_created", "account_updated", "password_changed",
                  "login_success", "login_failed", "logout"]

ITEM_TYPE = T.ArrayType(T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("item_total", T.DoubleType()),
]))
