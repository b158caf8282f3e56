"""Column expressions: strict event-time parsing, business calendar, money and payload decoding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordertide.functions import customer_order, event_time_reason, line_amount, local_date, local_hour_start, parse_event_time, with_parsed


def test_event_time_text_is_parsed_strictly(spark):
    # made-up event-time texts, valid and broken
    cases = [
        ("2026-09-14T08:00:11.401+05:30", dt.datetime(2026, 9, 14, 2, 30, 11, 401000), None),
        ("2026-09-14T02:30:10.950Z", dt.datetime(2026, 9, 14, 2, 30, 10, 950000), None),
        ("2026-09-14T08:00:11+05:30", dt.datetime(2026, 9, 14, 2, 30, 11), None),
        ("2026-09-14 12:26:07", None, "invalid"),
        ("2026-09-14T24:61:23.659+05:30", None, "invalid"),
        ("2026-02-30T10:00:00+05:30", None, "invalid"),
        ("N/A", None, "invalid"),
        ("   ", None, "missing"),
        ("", None, "missing"),
        (None, None, "missing"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", parse_event_time("s").alias("t"), event_time_reason("s").alias("r")).collect()
    assert [(r.t, r.r) for r in got] == [(c[1], c[2]) for c in cases]


def test_business_calendar_is_fixed_at_plus_five_thirty(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 9, 14, 18, 45),), (dt.datetime(2026, 9, 14, 18, 15),)], "t timestamp")
    got = df.select(local_date("t").alias("d"), local_hour_start("t").alias("h")).collect()
    assert got[0].d == dt.date(2026, 9, 15) and got[0].h == dt.datetime(2026, 9, 14, 18, 30)
    assert got[1].d == dt.date(2026, 9, 14) and got[1].h == dt.datetime(2026, 9, 14, 17, 30)


def test_line_amount_is_decimal_and_null_safe(spark):
    df = spark.createDataFrame([(2, Decimal("180.00")), (-1, Decimal("5.50")), (3, None)], "q int, p decimal(18,2)")
    got = [r.a for r in df.select(line_amount("q", "p").alias("a")).collect()]
    assert got == [Decimal("360.00"), Decimal("-5.50"), None]


def test_topic_payload_decoding_nulls_bad_fields_and_broken_values(spark):
    # made-up topic payloads: whole, mistyped time, truncated, trailing text
    values = [
        b'{"order_id": "K1", "customer": "C-1", "amount": 12.5, "order_ts": 1789353001860}',
        b'{"order_id": "K2", "customer": "C-2", "amount": 3, "order_ts": "1789353001860"}',
        b'{"order_id": "K3", "customer": "C-3", "amount": 158.23',
        b'{"order_id": "K4"} trailing',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = with_parsed(df).select(*[c.alias(n) for n, c in customer_order().items()]).collect()
    assert tuple(got[0]) == ("K1", "C-1", 12.5, 1789353001860)
    assert tuple(got[1]) == ("K2", "C-2", 3.0, None)
    assert tuple(got[2]) == (None, None, None, None)
    assert tuple(got[3]) == (None, None, None, None)
