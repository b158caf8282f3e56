"""Small landing tables built by the tests, with copies, late rows and bad times.

All ids, stores and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ordertide.sources.schemas import JOB_RUNS, MENU, ORDER_LANDING, OUTLETS, PAYMENT_LANDING, TOPIC_RECORD

DAY = dt.datetime(2026, 9, 14)


def at(hh, mm, ss=0, ms=0):
    return DAY.replace(hour=hh, minute=mm, second=ss, microsecond=ms * 1000)


def iso(ts: dt.datetime) -> str:
    """The instant as local text at +05:30, the way the tills send it."""
    local = ts + dt.timedelta(hours=5, minutes=30)
    return local.strftime("%Y-%m-%dT%H:%M:%S.") + f"{local.microsecond // 1000:03d}+05:30"


def item(i, q, p):
    return {"item_id": i, "qty": q, "unit_price": None if p is None else Decimal(p)}


RUNS = [
    (1, at(10, 2), at(10, 2, 5), at(10, 2, 30), "SUCCEEDED"),
    (2, at(10, 4), at(10, 4, 5), at(10, 4, 40), "SUCCEEDED"),
    (3, at(10, 6), at(10, 6, 5), at(10, 6, 9), "FAILED"),
    (4, at(10, 8), at(10, 8, 5), at(10, 8, 50), "SUCCEEDED"),
    (5, at(10, 10), None, None, "SKIPPED"),
    (6, at(10, 30), at(10, 30, 5), at(10, 30, 45), "SUCCEEDED"),
]

ORDER_FILES = {
    "orders-f1.json": at(10, 1),
    "orders-f2.json": at(10, 3),
    "orders-f3.json": at(10, 5),
    "orders-f4.json": at(10, 29),
}

PAYMENT_FILES = {
    "payments-f1.json": at(10, 1, 30),
    "payments-f2.json": at(10, 3, 30),
    "payments-f3.json": at(10, 29, 30),
}


def _order(oid, store, ts_text, items, part, off, file, total=None, channel="DINE_IN"):
    return (
        oid, store, channel, "UPI", ts_text, "INR", None if total is None else Decimal(total), items,
        "pos.orders", part, off, ORDER_FILES[file] - dt.timedelta(seconds=5), file, ORDER_FILES[file],
    )


def order_rows():
    o1 = dict(oid="O1", store="S1", ts_text=iso(at(10, 0, 10)), items=[item("I1", 2, "10.00"), item("I2", 1, "5.50")], total="25.50")
    o5 = dict(oid="O5", store="S2", ts_text=iso(at(10, 2, 30)), items=[item("I1", 1, "10.00")], total="10.00")
    return [
        _order(**o1, part=0, off=0, file="orders-f1.json"),
        _order("O2", "S2", iso(at(10, 0, 40)), [item("I3", 3, "2.00"), item("I9", 1, None)], 0, 1, "orders-f1.json", total="6.00"),
        _order("O3", "S1", "2026-09-14T24:61:00.000+05:30", [item("I1", 1, "10.00")], 1, 0, "orders-f1.json"),
        _order("O4", "S1", iso(at(10, 1)), [], 1, 1, "orders-f1.json", total="0.00"),
        _order(**o5, part=0, off=2, file="orders-f2.json"),
        _order("O6", "S1", iso(at(9, 55)), [item("I2", 4, "5.50")], 1, 2, "orders-f2.json", total="22.00"),
        # the producer re-sent O1 at a new offset
        _order(**o1, part=1, off=3, file="orders-f2.json"),
        # the bridge re-landed O5 under a new file name
        _order(**o5, part=0, off=2, file="orders-f3.json"),
        _order("O7", " S1", iso(at(10, 4)), [item("I1", 2, "10.00")], 0, 4, "orders-f3.json", total="20.00", channel="DELIVERY"),
        _order("O8", "S2", iso(at(9, 59, 30)), [item("I3", 1, "2.00")], 1, 5, "orders-f3.json", total="2.00"),
        _order("O9", "S2", iso(at(10, 25)), [item("I3", 5, "2.00")], 0, 6, "orders-f4.json", total="10.00"),
        _order("O10", "S3", None, None, 1, 7, "orders-f4.json"),
    ]


def _payment(pid, oid, ts, status, amount, part, off, file, method="UPI"):
    return (
        pid, oid, ts, status, None if amount is None else Decimal(amount), method,
        "pos.payments", part, off, PAYMENT_FILES[file] - dt.timedelta(seconds=5), file, PAYMENT_FILES[file],
    )


def payment_rows():
    return [
        _payment("P1", "O1", iso(at(10, 0, 50)), "SUCCESS", "25.50", 0, 0, "payments-f1.json"),
        _payment("P2", "O2", iso(at(10, 1)), "FAILED", "6.00", 0, 1, "payments-f2.json"),
        _payment("P5", "O5", iso(at(10, 20)), "SUCCESS", "10.00", 1, 0, "payments-f2.json", method="CARD"),
        _payment("P7", "O7", iso(at(10, 10)), "SUCCESS", "20.00", 0, 2, "payments-f3.json"),
        _payment("P9", "O9", iso(at(10, 26)), "SUCCESS", "10.00", 1, 1, "payments-f3.json"),
        _payment("PX", "O-OLD", "bad text", "SUCCESS", None, 1, 2, "payments-f3.json"),
    ]


OUTLET_ROWS = [("S1", "Pune", "WEST", None), ("S2", None, "EAST", None), ("S4", "Goa", "WEST", at(10, 5))]
MENU_ROWS = [("I1", "Wrap", "MAINS", Decimal("10.00")), ("I2", "Fries", "SIDES", Decimal("5.50")), ("I3", "Tea", "BEVERAGES", Decimal("2.00"))]


def write_tables(spark, folder: str) -> str:
    """Write the test tables as Parquet under ``folder`` and return it."""
    tables = {
        "order_landing": (order_rows(), ORDER_LANDING),
        "payment_landing": (payment_rows(), PAYMENT_LANDING),
        "job_runs": (RUNS, JOB_RUNS),
        "outlets": (OUTLET_ROWS, OUTLETS),
        "menu": (MENU_ROWS, MENU),
        "customer_order_records": ([], TOPIC_RECORD),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def files_by_run():
    """Successful run id -> the landing files it reads (earliest successful start at or after upload)."""
    ok = sorted((r for r in RUNS if r[4] == "SUCCEEDED"), key=lambda r: r[2])
    out = {r[0]: [] for r in ok}
    for name, up in {**ORDER_FILES, **PAYMENT_FILES}.items():
        for r in ok:
            if r[2] >= up:
                out[r[0]].append(name)
                break
    return out
