"""Reading document tables, and cutting long plans at written tables.

Intermediate results are written as Parquet below the folder that
``spark.checkpoint.dir`` names, so they survive the loss of an executor.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.workspace import new_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


_passing: list[list[str]] = []  # folders of tables that go at the end of the innermost step


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table."""
    path = new_folder(df.sparkSession, label)
    if _passing:
        _passing[-1].append(path)
    df.write.parquet(path)
    # Spark drops the shuffle files of a finished step once its plan is collected as garbage.
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like ``saved``, with the rows in buckets of ``key``, so that joins on it don't move them again."""
    spark, path, name = df.sparkSession, new_folder(df.sparkSession, label), f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
    if _passing:
        _passing[-1].append(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name, which just made the buckets known; the files stay
    spark.sparkContext._jvm.System.gc()
    return table


def saved_results(make: Callable[[], tuple[DataFrame, ...]], *labels: str) -> list[DataFrame]:
    """Write what ``make`` returns, then delete the tables that it saved on the way."""
    _passing.append([])
    try:
        made = make()
        own = _passing.pop()
    except BaseException:
        _passing.pop()
        raise
    results = [saved(df, label) for df, label in zip(made, labels, strict=True)]
    jvm, conf = made[0].sparkSession.sparkContext._jvm, made[0].sparkSession.sparkContext._jsc.hadoopConfiguration()
    for path in own:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
    return results


def saved_result(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """``saved_results`` for one table."""
    return saved_results(lambda: (make(),), label)[0]


def release_memory() -> None:
    """Give memory that is free, but still held by this worker, back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def sliced(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some megabytes, so that what a task makes of a batch stays small.

    Spark keeps its Python workers for later tasks, which often belong to other steps, so
    memory is released before and after.
    """
    release_memory()
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(batch.nbytes, 1))
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))
    release_memory()


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null gives no bytes."""
    return [v or b"" for v in batch.column(column).cast(pa.binary()).to_pylist()]


def with_columns(batch: pa.RecordBatch, columns: list[str], added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The named columns of a batch, followed by new ones."""
    arrays = [batch.column(c) for c in columns] + list(added.values())
    return pa.RecordBatch.from_arrays(arrays, names=[*columns, *added])
