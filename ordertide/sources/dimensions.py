"""Dimension loading and date-partitioned table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def load_dimension(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a dimension file with an explicit schema; values are copied unchanged."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    return reader.format(fmt).load(path)


def overwrite_dates(df: DataFrame, path: str, date_col: str = "order_date") -> None:
    """Write ``df`` partitioned by ``date_col``, replacing only the dates it contains.

    Dynamic partition overwrite leaves other dates untouched, so rerunning a
    day's correction gives the same table.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(date_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
