"""Landing sinks: append a batch as new files, and land each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.sources.versions import VersionedTable


def write_batch(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to ``path`` as new NDJSON files; existing files are never touched."""
    rows.write.mode("append").json(path)


def new_records(batch: DataFrame, landed: DataFrame | None, keys=("topic", "kafka_partition", "kafka_offset")) -> DataFrame:
    """Rows of ``batch`` whose coordinates are not landed yet, one per coordinate.

    The earliest copy by upload time, then file name, is kept.  Used from a
    ``foreachBatch`` body, this makes landing idempotent: replaying an offset
    range adds no rows.
    """
    keys = list(keys)
    rest = [c for c in batch.columns if c not in keys]
    first = batch.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct("uploaded_at", "file_name")).alias("_r"), F.count(F.lit(1)).alias("copies")
    ).select(*keys, "_r.*", "copies")
    if landed is None:
        return first
    return first.join(landed.select(*keys).distinct(), keys, "left_anti")


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_id(batch: DataFrame) -> str:
    """The id that Spark keeps in the checkpoint of the stream that a ``foreachBatch`` body works for."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("only batches of a running stream have its id")
    return stream


def batch_folder(table_path: str, batch: DataFrame, batch_id: int) -> str:
    """Where a ``foreachBatch`` body writes its output.

    Batch numbers start anew with each checkpoint, so the folder also carries the
    id that Spark keeps in the checkpoint of the stream.  A retried batch finds its
    own folder again and no other stream's.
    """
    return f"{table_path}/stream={stream_id(batch)}/batch_id={batch_id}"


def land_once_batch(table_path: str, keys=("topic", "kafka_partition", "kafka_offset")):
    """A ``foreachBatch`` body that appends only records not landed before.

    Several streams may land in one table, one after the other: a batch is
    compared with everything landed but its own earlier attempt.  The last of
    ``keys`` is an offset; only landed records within the batch's range of
    offsets are read.
    """
    offset = list(keys)[-1]

    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = batch_folder(table_path, batch, batch_id)
        landed = None
        if _exists(spark, table_path):
            low, high = batch.agg(F.min(offset), F.max(offset)).first()
            landed = spark.read.schema(batch.select(*keys).schema).option("recursiveFileLookup", "true").parquet(table_path)
            own = F.contains(F.col("_metadata.file_path"), F.lit(folder.removeprefix(table_path) + "/"))
            landed = landed.where(F.col(offset).between(low, high) & ~own)
        new_records(batch, landed, keys).write.mode("overwrite").parquet(folder)

    return body


def offset_ranges(rows: DataFrame, keys: list[str]) -> dict[str, list[int]]:
    """The least and greatest offset for each topic partition; ``keys`` end with the offset."""
    *partition, offset = keys
    ends = rows.groupBy(*partition).agg(F.min(offset), F.max(offset)).collect()  # one row per topic partition
    return {"/".join(map(str, row[:-2])): list(row[-2:]) for row in ends if row[-1] is not None}


def overlap(one: dict[str, list[int]], other: dict[str, list[int]]) -> bool:
    return any(p in other and low <= other[p][1] and other[p][0] <= high for p, (low, high) in one.items())


def land_shared_batch(path: str, keys=("topic", "kafka_partition", "kafka_offset")):
    """A ``foreachBatch`` body for streams that land in one table at the same time.

    The versions of the table are its ledger: each lists the last batch of every
    stream and the offsets that each folder of files covers.  A batch is written
    aside, freed of records that overlapping folders have, and published only if no
    other stream has published meanwhile.  If one has, the batch is compared with
    what that stream added and tries again.  So a record lands once whichever stream
    brings it, a batch that stops lands nothing, and its retry lands it whole.

    Records without a partition or an offset can't be recognised and land each time.
    Read the table with ``VersionedTable``; files of no version don't belong to it.
    """
    keys = list(keys)

    def body(batch: DataFrame, batch_id: int) -> None:
        stream, first = stream_id(batch), new_records(batch, None, keys)
        table = VersionedTable(batch.sparkSession, path, first.schema)
        landed = lambda version: version.note.get("batches", {}).get(stream, -1) >= batch_id
        if landed(table.latest()):
            return
        files, seen = table.write(first), set()
        ranges = offset_ranges(table.read_files(files), keys)
        while True:
            now = table.latest()
            covered = now.note.get("offsets", {})
            other = [f for f in now.files if f not in seen and overlap(ranges, covered[f.split("/")[0]])]
            if other:
                draft = files
                files = table.write(table.read_files(draft).join(table.read_files(other).select(*keys), keys, "left_anti"))
                table.discard(draft)
                ranges = offset_ranges(table.read_files(files), keys)
            seen.update(now.files)
            note = {
                "batches": now.note.get("batches", {}) | {stream: batch_id},
                "offsets": covered | {f.split("/")[0]: ranges for f in files},
            }
            if table.publish(now.files + files, note, now):
                return

    return body
