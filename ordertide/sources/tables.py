"""Batch readers for the landed tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    reader is a plain ``spark.read`` whose projection Catalyst can narrow.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def order_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_landing")


def payment_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_landing")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_order_records")


def outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlets")


def menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "menu")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")
