"""Explicit schemas for every input.  Streams never infer their schema."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDER_ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]
)

# Order payload as produced on the order topic.
ORDER_PAYLOAD = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_ts", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("order_total", MONEY),
        T.StructField("items", T.ArrayType(ORDER_ITEM)),
    ]
)

# Payment payload as produced on the payment topic.
PAYMENT_PAYLOAD = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_ts", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("method", T.StringType()),
    ]
)

# Where a record sat in its topic and how it landed.
LANDING_LINEAGE = [
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
]

ORDER_LANDING = T.StructType(list(ORDER_PAYLOAD.fields) + LANDING_LINEAGE)
PAYMENT_LANDING = T.StructType(list(PAYMENT_PAYLOAD.fields) + LANDING_LINEAGE)

# A record as a Kafka source returns it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# JSON payload of the raw customer order topic; order_ts is epoch milliseconds.
CUSTOMER_ORDER_PAYLOAD = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("order_ts", T.LongType()),
    ]
)

OUTLETS = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

MENU = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
    ]
)

JOB_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scheduled_at", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "order_landing": ORDER_LANDING,
    "payment_landing": PAYMENT_LANDING,
    "customer_order_records": TOPIC_RECORD,
    "outlets": OUTLETS,
    "menu": MENU,
    "job_runs": JOB_RUNS,
}


def _columns(**kinds: str) -> T.StructType:
    out = T.StructType()
    for name, kind in kinds.items():
        out.add(name, kind)
    return out


# Orders as the revenue windows count them, with the cutoff in force when they were read.
COUNTED_ORDERS = _columns(
    order_id="string", store_id="string", event_time="timestamp", order_date="date", run_id="long", cutoff="timestamp", behind_s="double",
    revenue="decimal(38,2)", units="long", file_name="string", kafka_partition="integer", kafka_offset="long",
)

# Totals per outlet.
BOARD = _columns(store_id="string", orders="long", revenue="decimal(38,2)", last_order_time="timestamp")

# What a run took and wrote, per stream.
RUN_LEDGER = _columns(run_id="long", stream="string", rows_in="long", rows_written="long", event_limit="timestamp", late_rows="long")
