"""Versioned tables, and repairing enriched lines in place."""

import os

import pytest
from pyspark.sql import functions as F

from ordertide.plans import gold, repair
from ordertide.sources.schemas import OUTLETS
from tests import fixtures


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_repair_rewrites_only_affected_files_and_a_second_one_nothing(spark, tmp_path):
    data = fixtures.write_tables(spark, str(tmp_path / "tables"))
    lines = gold.gold_enriched_order_lines(spark, data)
    table = repair.write_enriched_lines(lines, str(tmp_path / "enriched"), files=4)
    unknown = [r["store_id"] for r in lines.where("region IS NULL AND store_id IS NOT NULL").select("store_id").distinct().collect()]
    assert unknown
    # the outlet joins the dimension only now, with a city that isn't known yet
    added = spark.createDataFrame([(unknown[0], None, "WEST", None)], OUTLETS)
    before = table.latest()
    repaired = repair.repair_enriched_lines(table, added)
    after = table.latest()
    of_outlet = F.col("store_id") == unknown[0]
    assert repaired.count() == lines.where(of_outlet).count() > 0
    assert after.number == before.number + 1
    untouched = [f for f in before.files if table.read_files([f]).where(of_outlet).isEmpty()]
    assert untouched and set(untouched) <= set(after.files)
    expected = lines.withColumn("region", F.when(of_outlet, "WEST").otherwise(F.col("region")))
    assert sorted(map(str, table.read().collect())) == sorted(map(str, expected.collect()))

    assert repair.repair_enriched_lines(table, added).count() == 0
    assert table.latest() == after
