"""Declared schemas of the input tables and of the shared intermediate tables.

Inputs are always read with these schemas, never inferred: a shard with extra
fields is read the same way, and the Parquet reader only materialises the
(nested) fields a query touches.
"""

from __future__ import annotations

from pyspark.sql import types as T

_PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", _PARAM_VALUE)])
)

ITEMS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("item_name", T.StringType()),
            T.StructField("item_category", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("quantity", T.LongType()),
        ]
    )
)

# The nested daily event log, one row per tracked event.
RAW_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("event_previous_timestamp", T.LongType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("event_server_timestamp_offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("mobile_brand_name", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [T.StructField("continent", T.StringType()), T.StructField("country", T.StringType())]
            ),
        ),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField("stream_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("transaction_id", T.StringType()),
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("refund_value", T.DoubleType()),
                    T.StructField("total_item_quantity", T.LongType()),
                    T.StructField("unique_items", T.LongType()),
                ]
            ),
        ),
        T.StructField("items", ITEMS),
    ]
)



def raw_events_schema(param_fields: tuple[str, ...] = ("string_value", "int_value", "float_value", "double_value")):
    """The event log schema with only the given typed value fields in ``event_params``.

    Parquet reads nested fields selectively, but array functions over
    ``event_params`` keep every field of its elements; declaring only the fields a
    job needs (the session id is an ``int_value``) keeps the others on disk.
    """
    value = T.StructType([f for f in _PARAM_VALUE.fields if f.name in param_fields])
    params = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", value)]))
    return T.StructType(
        [T.StructField("event_params", params) if f.name == "event_params" else f for f in RAW_EVENTS.fields]
    )


SESSION_READ_SCHEMA = raw_events_schema(("int_value",))

# Daily user snapshots.
RAW_USERS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField(
            "user_info",
            T.StructType(
                [
                    T.StructField("last_active_timestamp", T.LongType()),
                    T.StructField("user_first_touch_timestamp", T.LongType()),
                    T.StructField("first_purchase_date", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [T.StructField("category", T.StringType()), T.StructField("operating_system", T.StringType())]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [T.StructField("continent", T.StringType()), T.StructField("country", T.StringType())]
            ),
        ),
        T.StructField(
            "user_ltv",
            T.StructType([T.StructField("revenue", T.DoubleType()), T.StructField("currency", T.StringType())]),
        ),
        T.StructField("audiences", T.ArrayType(T.StringType())),
        T.StructField("occurrence_count", T.LongType()),
    ]
)

# Marketing channel lookup: (source, medium) -> channel group.
CHANNEL_GROUPS = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("channel_group", T.StringType()),
        T.StructField("is_paid", T.BooleanType()),
    ]
)

# Flat, session-keyed events.
FLAT_EVENTS = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("traffic_medium", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("unique_session_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# The session table: one row per session key, user, UTC date, source, medium and device.
SESSIONS = T.StructType(
    [
        T.StructField("unique_session_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("traffic_medium", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("view_item", T.LongType()),
        T.StructField("add_to_cart", T.LongType()),
        T.StructField("begin_checkout", T.LongType()),
        T.StructField("purchase", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("total_events_in_session", T.LongType()),
    ]
)

# Funnel stages in order; the flag columns of the session table carry these names.
STAGES = ("session_start", "view_item", "add_to_cart", "begin_checkout", "purchase")

# Dimensions of a session row besides its key, user and date.
DIMS = ("traffic_source", "traffic_medium", "device_category")

SESSION_KEYS = ("unique_session_id", "user_pseudo_id", "event_date") + DIMS
