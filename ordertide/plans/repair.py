"""Mending written tables after late changes of a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.broadcast import small
from ordertide.plans.gold import gold_enriched_order_lines
from ordertide.sources import tables
from ordertide.sources.versions import VersionedTable
from ordertide.sources.workspace import new_folder

LINE_KEY = ["file_name", "kafka_partition", "kafka_offset", "line_pos"]


def write_enriched_lines(lines: DataFrame, path: str, files: int | None = None) -> VersionedTable:
    """Enriched lines as a table whose files hold few outlets each, so that a change of one outlet touches few files.

    Lines of a busy outlet are spread over several files.  Without ``files``, their
    number follows the size of the table.
    """
    table = VersionedTable(lines.sparkSession, path, lines.schema)
    order = ["store_id", "kafka_partition", "kafka_offset"]
    table.replace(lines.repartitionByRange(files, *order) if files else lines.repartitionByRange(*order))
    return table


def repair_enriched_lines(table: VersionedTable, outlets: DataFrame) -> DataFrame:
    """Fill in city and region of lines written before their outlet was known; return the repaired lines.

    Only files with such lines are written anew, and all of them are exchanged at once.
    Lines whose outlet is still unknown stay as they are, so a second repair finds nothing
    and leaves the table's version alone.
    """
    before = table.latest()
    known = small(outlets.where(F.col("region").isNotNull()).select(F.col("store_id").alias("_sid"), F.col("city").alias("_city"), F.col("region").alias("_region")))

    def matched(files: list[str]) -> DataFrame:
        return table.read_files(files, "_file").join(known, F.col("region").isNull() & (F.col("store_id") == F.col("_sid")), "left")

    found = matched(before.files).where(F.col("_sid").isNotNull())
    stale = [row["_file"] for row in found.select("_file").distinct().collect()]
    if stale:
        filled = {"city": F.when(F.col("_sid").isNotNull(), F.col("_city")).otherwise(F.col("city")), "region": F.coalesce("region", "_region")}
        table.change(matched(stale).withColumns(filled), without=stale)
    return matched(stale).where(F.col("_sid").isNotNull()).select(*LINE_KEY, "order_id", "store_id", F.col("_city").alias("city"), F.col("_region").alias("region"))


def repair_stale_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines enriched with the outlets known at the start, then repair them; one row per repaired line."""
    table = write_enriched_lines(gold_enriched_order_lines(spark, data_dir), new_folder(spark, "gold_enriched_order_lines"))
    return repair_enriched_lines(table, tables.outlets(spark, data_dir))
