"""Passages that repeat anywhere in a corpus, found by suffix sorting.

A repeated passage of ``length`` bytes has the same least-hashed gram wherever it
stands.  So every text is cut into short segments, one for each such anchor, and
only segments with the same anchor can share a passage.  Anchors that occur once
need no more work, and equal segments are counted, not compared.  The rest is
sorted in two stages: the suffixes smaller than their successors are sorted
directly, and the order of all others follows from them in one scan of the
buckets.  Neighbours with a long enough common prefix are repeats.

Texts can also be compared by words.  Each word then is a code of ``CODE`` bytes, and
passages start only where a code does: every ``step`` bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, saved, saved_result, sliced, text_bytes

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)  # a random number for each byte
PLACE_BITS = np.uint64(20)
CHUNK = 1 << 19  # bytes that are sorted at once
MOST_KINDS = 8000  # different segments with one anchor that are sorted together
CODE = 5  # bytes that stand for a word where texts are compared by words
MOST_WORDS = 200_000  # words whose codes a task remembers


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Hashes:
    """Hashes of any part of a text, from sums over its start."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def read(self, values: np.ndarray) -> None:
        """Take a text as one number for each of its bytes or words."""
        if len(values) >= len(self.up):
            self.up, self.down = powers(BASE, 2 * len(values) + 1), powers(pow(BASE, -1, 2**64), 2 * len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of every run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:])


def numbers(text: bytes, step: int) -> np.ndarray:
    """A number for every ``step`` bytes of a text."""
    data = np.frombuffer(text, np.uint8)
    if step == 1:
        return CODES[data]
    wide = np.zeros((len(data) // step, 8), np.uint8)
    wide[:, :step] = data.reshape(-1, step)
    return wide.view("<u8").ravel()


def segments(text: bytes, length: int, hashes: Hashes, step: int = 1) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start and number of passages of each segment of a text.

    A segment holds all passages of ``length`` bytes that have one anchor; they
    start ``step`` bytes apart.
    """
    if len(text) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    values, length = numbers(text, step), length // step
    gram = length // 2
    hashes.read(values)
    n = len(values) - gram + 1
    grams = hashes.of(slice(0, n), slice(gram, gram + n))
    # The place in the low bits tells equal grams apart.
    placed = (grams >> PLACE_BITS << PLACE_BITS) | (np.arange(n, dtype=np.uint64) & np.uint64((1 << 20) - 1))
    size = length - gram + 1
    least = least_in_windows(placed, size)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    counts = np.diff(np.append(starts, len(least)))
    offset = (least[starts].astype(np.int64) - starts) & ((1 << 20) - 1)
    return grams[starts + offset], hashes.of(starts, starts + counts + length - 1), starts * step, counts


def sorted_by_byte(text: np.ndarray, starts: np.ndarray, depth: int) -> list[list[int]]:
    """For each first byte, the starts of its suffixes in the order of their first ``depth`` bytes."""
    data = text.tobytes()
    starts = starts[np.argsort(text[starts], kind="stable")]
    ends = np.searchsorted(text[starts], np.arange(257))
    # One bucket at a time, so that only its suffixes are held as keys.
    return [sorted(starts[a:b].tolist(), key=lambda i: data[i : i + depth]) for a, b in zip(ends, ends[1:])]


def suffix_order(text: np.ndarray, depth: int, step: int = 1) -> np.ndarray:
    """The starts of the suffixes at every ``step`` bytes, in the order of their first ``depth`` bytes at least."""
    n = len(text)
    if step > 1:
        return np.concatenate([np.array(b, np.int64) for b in sorted_by_byte(text, np.arange(0, n, step), depth)])
    # A suffix is smaller than its successor if the next different byte is larger; the last one never is.
    steps = np.sign(np.diff(text.astype(np.int16), append=-1))
    change = np.where(steps != 0, np.arange(n), n)
    smaller = steps[np.minimum.accumulate(change[::-1])[::-1]] > 0
    direct = sorted_by_byte(text, np.flatnonzero(smaller), depth)
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        # Larger-than-successor suffixes stand first in a bucket; in runs of one byte they lead to more of the same bucket.
        turn = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(turn):
            bucket.append(turn)
            before = turn[turn > 0] - 1
            turn = before[~smaller[before] & (text[before] == byte)]
        bucket = np.concatenate([*bucket, np.array(direct[byte], np.int64)])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        first = text[before]
        by_byte = np.argsort(first, kind="stable")
        for group in np.split(before[by_byte], np.flatnonzero(np.diff(first[by_byte])) + 1):
            if len(group):
                waiting[text[group[0]]].append(group)
    return np.concatenate(order)


def common_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each ``left`` are those from ``right``."""
    equal = np.arange(len(left))
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place
    for offset in range(0, length, 8):
        different = eights[left[equal] + offset] ^ eights[right[equal] + offset]
        if length - offset < 8:
            different &= np.uint64((1 << 8 * (length - offset)) - 1)
        equal = equal[different == 0]
    out = np.zeros(len(left), bool)
    out[equal] = True
    return out


def repeated_starts(parts: list[bytes], length: int, step: int = 1) -> list[np.ndarray]:
    """For each part, where a string of ``length`` bytes starts that also starts elsewhere in the parts."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    is_start = np.ones(len(data), bool)
    for end in ends.tolist():
        is_start[max(0, end - length + 1) : end] = False
    order = suffix_order(data, length, step)
    order = order[is_start[order]]
    same = common_prefix(data, order[:-1], order[1:], length)
    found = np.sort(order[np.append(same, False) | np.insert(same, 0, False)])
    bounds = np.searchsorted(found, np.concatenate(([0], ends)))
    return [found[a:b] - (end - len(p)) for a, b, end, p in zip(bounds, bounds[1:], ends.tolist(), parts)]


def joined(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The spans that strings of ``length`` bytes from sorted ``starts`` cover."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.insert(cuts + 1, 0, 0)].tolist(), (starts[np.append(cuts, -1)] + length).tolist()))


KEY = ["_key", "_key2"]


def _segment_rows(docs: DataFrame, length: int, step: int) -> DataFrame:
    """All segments of all texts: the text's keys, start, passages, anchor and content."""
    names = ["start", "passages", "anchor", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in sliced(batches):
            found = [segments(t, length, hashes, step) for t in text_bytes(batch, "_text")]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            anchor, content, start, count = (np.concatenate(c) for c in zip(*found)) if found else segments(b"", length, hashes)
            columns = [batch.column(k).take(rows) for k in KEY] + [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, pa.int64()) for c in (start, count, anchor, content)]
            yield pa.RecordBatch.from_arrays(columns, names=[*KEY, *names])

    return docs.mapInArrow(run, ", ".join(f"{c} long" for c in [*KEY, *names]))


def _sorted_spans(rows: DataFrame, length: int, step: int) -> DataFrame:
    """Spans of segments that repeat in part; takes them with their bytes, all of one anchor together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(group: list[dict]) -> pa.RecordBatch:
            found = repeated_starts([r["bytes"] for r in group], length, step)
            out = [(r["_key"], r["_key2"], r["start"] + a, r["start"] + b) for r, f in zip(group, found) if r["copies"] == 1 for a, b in joined(f, length)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 4, names=[*KEY, "from", "to"])

        group, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size >= CHUNK and row["anchor"] != last:
                    yield spans(group)
                    group, size = [], 0
                group.append(row)
                size, last = size + len(row["bytes"]), row["anchor"]
        if group:
            yield spans(group)

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "_key long, _key2 long, `from` long, `to` long")


def _counted_spans(rows: DataFrame, length: int, step: int) -> DataFrame:
    """The same for anchors with very many different segments: each passage is counted by its hash.

    Such a group is never gathered, however many texts share the anchor.
    """
    passage = lambda i: F.substring("bytes", i * step + 1, F.lit(length))
    hashes = F.transform(F.sequence(F.lit(0), (F.col("passages") - 1).cast("int")), lambda i: F.struct(F.xxhash64(passage(i)).alias("a"), F.hash(passage(i)).alias("b")))
    each = rows.select(*KEY, "start", "copies", F.posexplode(hashes).alias("at", "h")).select(*KEY, (F.col("start") + F.col("at") * step).alias("from"), "copies", "h.a", "h.b")
    often = each.groupBy("a", "b").agg(F.sum("copies").alias("n")).filter("n > 1").select("a", "b")
    return each.filter("copies = 1").join(often, ["a", "b"]).select(*KEY, "from", (F.col("from") + length).alias("to"))


def repeated_spans(docs: DataFrame, length: int, step: int = 1) -> DataFrame:
    """Spans of bytes of all texts that lie in repeated passages; takes (_key, _key2, _text)."""
    size = (F.col("passages") - 1) * step + length  # of a segment
    found = saved(_segment_rows(docs, length, step), "segments")
    often = found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    found = saved(found.join(often, "anchor"), "segments-repeated")
    one = [F.first(c).alias(c) for c in (*KEY, "start")]  # any place where the segment stands
    kinds = found.groupBy("anchor", "content", "passages").agg(F.count("*").alias("copies"), *one)
    kinds = saved(kinds, "segment-kinds")
    whole = found.join(kinds.filter("copies > 1").select("anchor", "content", "passages"), ["anchor", "content", "passages"])
    whole = whole.select(*KEY, F.col("start").alias("from"), (F.col("start") + size).alias("to"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).filter("kinds > 1 AND least = 1").select("anchor", "kinds")
    part = F.substring(F.col("_text").cast("binary"), (F.col("start") + 1).cast("int"), size.cast("int"))
    compared = saved(docs.join(kinds.join(mixed, "anchor"), KEY).select(*KEY, "start", "passages", "copies", "anchor", "kinds", part.alias("bytes")), "segments-compared")
    partly = _sorted_spans(compared.filter(F.col("kinds") <= MOST_KINDS), length, step)
    crowded = _counted_spans(compared.filter(F.col("kinds") > MOST_KINDS), length, step)
    return whole.unionByName(partly).unionByName(crowded)


class WordCodes(dict):
    """A hash of ``CODE`` bytes for each word."""

    def __missing__(self, word: bytes) -> bytes:
        self[word] = value = xxhash.xxh64_digest(word)[:CODE]
        return value


def coded_words(docs: DataFrame) -> DataFrame:
    """(_key, _key2, _text) with the codes of its words in place of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in sliced(batches):
            if len(codes) > MOST_WORDS:
                codes.clear()
            texts = [b"".join(map(codes.__getitem__, t.split())) for t in text_bytes(batch, "_text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in KEY), pa.array(texts, pa.binary())], names=[*KEY, "_text"])

    return docs.mapInArrow(run, "_key long, _key2 long, _text binary")


def spans_of_words(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where the words lie whose codes are in a span as a whole, each with the white space after it."""
    if not spans:
        return []
    places = [*(m.start() for m in re.finditer(rb"\S+", text)), len(text)]
    whole = [(-(-start // CODE), end // CODE) for start, end in spans]
    return [(places[first], places[last]) for first, last in whole if first < last]


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the spans, and the spans joined where they touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    edges = [0, *(x for span in merged for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), merged


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400, words: bool = False) -> DataFrame:
    """All columns of ``docs`` but the text, with ``spans`` and ``kept``.

    Texts are taken as UTF-8 bytes.  A byte goes if a string of ``length`` bytes
    covers it that also starts elsewhere, in the same text or another; ``kept`` has
    the other bytes, ``spans`` the removed runs as (start, end), end exclusive.
    With ``words``, ``length`` counts words between white space instead, and a word
    goes, with the white space after it, if so many words in a row that stand
    elsewhere too cover it, however they are spaced.

    Null and empty texts keep nothing and lose nothing.  Repeated rows are repeats
    of each other.  An empty table gives no rows.  Columns named ``spans`` or
    ``kept`` are replaced.
    """
    others = [c for c in docs.columns if c not in (text, "spans", "kept")]
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(*others, content.alias("_text"), F.xxhash64(*others, content).alias("_key"), F.xxhash64(content).alias("_key2"))
    compared = keyed.select(*KEY, "_text")
    searched = (coded_words(compared), length * CODE, CODE) if words else (compared, length)
    spans = saved_result(lambda: repeated_spans(*searched), "repeated-spans")
    by_text = spans.distinct().groupBy(*KEY).agg(F.collect_list(F.struct("from", "to")).alias("_spans"))
    both = keyed.join(by_text, KEY, "left").select(*others, "_text", "_spans")
    schema = both.select(*others, F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("spans"), F.lit(None).cast("binary").alias("kept")).schema
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = []
            for t, own in zip(text_bytes(batch, "_text"), batch.column("_spans").to_pylist()):
                own = [(s["from"], s["to"]) for s in own or ()]
                found.append(cut(t, spans_of_words(t, own) if words else own))
            new = [pa.array([f[1] for f in found], kind), pa.array([f[0] for f in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *new], names=[*others, "spans", "kept"])

    return both.mapInArrow(run, schema)


def covered(spans: str) -> Column:
    """How many bytes lie in a list of spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def document_repeats(spark: SparkSession, folder: str, passage_words: int = 51) -> DataFrame:
    """How much of each document repeats elsewhere: in strings of 400 bytes or more, and in passages of over fifty words."""
    content = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.xxhash64(content).alias("_a"), F.crc32(content.cast("binary")).alias("_b"))

    def in_passages() -> DataFrame:
        found = remove_repeats(docs.drop("doc_id"), length=passage_words, words=True)
        return found.where(F.size("spans") > 0).select("_a", "_b", covered("spans").alias("n_in_passages")).dropDuplicates(["_a", "_b"])

    passages = saved_result(in_passages, "repeated-passages")
    removed = covered("spans")
    return remove_repeats(docs).join(passages, ["_a", "_b"], "left").select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.coalesce("n_in_passages", F.lit(0)).cast("long").alias("n_in_passages"),
    )
