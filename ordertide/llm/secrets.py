"""Finding secrets, and telling live-looking credentials from widely copied examples.

Keys in tutorials and sample files are copied from repository to repository; a
credential that somebody uses stays with its owner.  So every candidate value is
hashed, and the distinct repositories and owners that carry it are counted over
the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, saved, sliced

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "opaque"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}")

SPANS = "array<struct<start:bigint,rank:int,end:bigint,digest:bigint>>"


def entropy(value: str) -> float:
    """Bits per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def looks_random(value: str) -> bool:
    return bool(re.search(r"[0-9]", value) and re.search(r"[a-z]", value) and re.search(r"[A-Z]", value)) and entropy(value) >= 3.5


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Spans (start, kind's rank, end, value) in code points, by start and kind.

    ``opaque`` spans are long mixed strings outside all other kinds.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = [(a, b) for a, _, b, _ in found]
    found += [
        (m.start(), 3, m.end(), m[0])
        for m in OPAQUE.finditer(text)
        if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken)
    ]
    return sorted(found)


def scanned(docs: DataFrame, text: str, name: str) -> DataFrame:
    """All columns of ``docs``, and the candidate spans of the text as column ``name``."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("digest", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            spans = [
                [(a, k, b, xxhash.xxh64_intdigest(v) - (1 << 63)) for a, k, b, v in candidates(t or "")]
                for t in batch.column(text).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(None).cast(SPANS)).schema)


def ownership(spans: DataFrame) -> DataFrame:
    """How many distinct repositories and owners carry each digest; takes (digest, repository, owner)."""
    once = spans.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = once.groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("digest").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(docs: DataFrame, text: str, repository: Column, owner: Column, most_owners: int = 2) -> DataFrame:
    """All columns of ``docs`` and ``secrets``: an array of (start, kind, end, owners, repositories, live).

    A value is live-looking when at most ``most_owners`` owners carry it.
    ``opaque`` spans are only reported when live-looking; the other kinds always.
    Positions are in code points, ends exclusive.

    Null and empty texts have no spans.  A null repository or owner counts as one
    of its own.  Repeated rows are reported each, and don't raise the counts.  An
    empty table gives no rows.  A column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    kinds = F.array(*map(F.lit, KINDS))
    result = "array<struct<start:bigint,kind:string,end:bigint,owners:bigint,repositories:bigint,live:boolean>>"
    found = scanned(docs, text, "_spans")
    # Few texts have candidates: only those are written, shuffled and joined.
    hits = found.filter(F.size("_spans") > 0).select("*", repository.alias("_repository"), owner.alias("_owner"), F.monotonically_increasing_id().alias("_row"))
    hits = saved(hits, "secret-candidates")
    each = hits.select("_row", F.col("_owner").alias("owner"), F.col("_repository").alias("repository"), F.inline("_spans"))
    counts = ownership(each.select("digest", "owner", "repository"))
    live = F.col("owners") <= most_owners
    judged = (
        each.select("_row", "start", "rank", "end", "digest")
        .join(counts, "digest")
        .filter((F.col("rank") < KINDS.index("opaque")) | live)
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "owners", "repositories", live.alias("live")))).alias("_found"))
    )
    named = F.transform(
        F.coalesce("_found", F.array()),
        lambda s: F.struct(s["start"], F.get(kinds, s["rank"]).alias("kind"), s["end"], s["owners"], s["repositories"], s["live"]),
    )
    with_spans = hits.join(judged, "_row", "left").select(*docs.columns, named.cast(result).alias("secrets"))
    without = found.filter(F.size("_spans") == 0).select(*docs.columns, F.array().cast(result).alias("secrets"))
    return with_spans.unionByName(without)


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every live-looking span replaced by ``mask``; overlapping spans count as one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        new = F.when(span["start"] >= state["at"], F.concat(state["done"], before, F.lit(mask))).otherwise(state["done"])
        return F.struct(new.alias("done"), F.greatest(span["end"], state["at"]).alias("at"))

    rest = lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    return F.aggregate(F.filter(secrets, lambda s: s["live"]), start, step, rest)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document; a source is an owner, and its documents of one language a repository."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    found = find_secrets(docs, "text", F.struct("source", "lang"), F.col("source"))
    base = F.filter("secrets", lambda s: s["kind"] != "opaque")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
