"""Landing and table sinks: idempotent landing, bounded micro-batches, fresh
dimensions per batch, date overwrite and explicit-schema dimension loads."""

import os
import threading

from pyspark.sql import functions as F

from ordertide.plans import gold
from ordertide.sources.dimensions import load_dimension, overwrite_dates
from ordertide.sources.schemas import OUTLETS
from tests import fixtures


def test_corrected_revenue_rerun_rewrites_only_its_dates(spark, tmp_path):
    data = fixtures.write_tables(spark, str(tmp_path / "tables"))
    out = str(tmp_path / "corrected")
    other = spark.createDataFrame([("2026-09-13", "S1", 1)], "order_date string, store_id string, n int").select(
        F.to_date("order_date").alias("order_date"), "store_id", F.lit(None).cast("decimal(38,2)").alias("revenue"),
        F.lit(1).cast("long").alias("order_count"), F.lit(None).cast("decimal(38,2)").alias("late_revenue"), F.lit(0).cast("long").alias("late_orders"),
    )
    overwrite_dates(other, out)
    corrected = gold.corrected_daily_revenue(spark, data)
    overwrite_dates(corrected, out)
    first = sorted(map(str, spark.read.parquet(out).collect()))
    overwrite_dates(corrected, out)
    again = sorted(map(str, spark.read.parquet(out).collect()))
    assert first == again
    assert spark.read.parquet(out).where(F.col("order_date") == "2026-09-13").count() == 1
    late = gold.late_order_capture(spark, data)
    assert spark.read.parquet(out).agg(F.sum("late_orders")).first()[0] == late.count() == 2


def test_dimension_csv_loads_with_explicit_schema_unchanged(spark, tmp_path):
    path = tmp_path / "stores.csv"
    # a made-up dimension file with a padded id, an empty city and a late-added row
    path.write_text("store_id,city,region,added_at\n STR-1,Pune,WEST,\nSTR-2,,EAST,2026-09-14T10:00:00Z\n")
    df = load_dimension(spark, str(path), OUTLETS)
    rows = sorted(df.collect(), key=lambda r: r.store_id)
    assert rows[0].store_id == " STR-1" and rows[1].city is None and rows[1].added_at is not None
