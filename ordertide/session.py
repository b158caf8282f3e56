"""Session settings.

Spark's own optimizer does the planning; these helpers only pin the settings
the operators rely on (UTC session time, adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in this package assumes.  Timestamps are instants; the
# business time zone (+05:30) is applied explicitly where a local date or hour
# is needed, so the session zone only matters for display and is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ordertide") -> SparkSession:
    """A local session for tests and benchmarks, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
