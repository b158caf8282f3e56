"""Byte-level BPE encoding with a rank queue on a hierarchical bitmap, and decoding.

The pairs of a pre-token wait in one bucket per merge rank.  A bitmap says which
buckets are in use, and a second one which parts of the first aren't zero, so the
lowest rank is found by two find-first-set steps.  A merge takes its neighbours'
old pairs out of date; they are skipped when their turn comes.  So a pre-token of
n bytes takes about n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, sliced

# How texts fall into pre-tokens: contractions, words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for texts of ASCII characters alone, where Python's own engine can do it.
ASCII_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""

PART_BITS = 8
PART = (1 << PART_BITS) - 1
MOST_CACHED = 1_000_000  # pre-tokens whose ids a worker remembers, some 170 MB
LONGEST_CACHED = 64
_encoders: dict[tuple[int, str], "Encoder"] = {}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class Encoder(dict):
    """Token ids of pre-tokens as 32-bit bytes; short ones are remembered."""

    def __init__(self, ranks: dict[bytes, int], split: str) -> None:
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(split).findall
        self.split_ascii = re.compile(ASCII_SPLIT, re.A).findall if split == SPLIT else self.split
        self.parts = [0] * ((max(ranks.values()) >> PART_BITS) + 1)

    def merge(self, token: bytes) -> list[int]:
        """The ids of one pre-token.

        ``buckets`` holds the positions of the pairs of each rank, leftmost first.
        Bit r of ``parts`` is set while bucket r is in use, and bit p of ``top``
        while part p of them isn't zero; all are zero again at the end.
        """
        rank_of = self.ranks.get
        if (whole := rank_of(token)) is not None:
            return [whole]
        n, parts, top, buckets = len(token), self.parts, 0, {}
        after = [*range(1, n + 2)]  # start of the next piece; n: none
        before = [*range(-1, n + 1)]
        current = [rank_of(token[i : i + 2], -1) for i in range(n - 1)] + [-1]  # rank of the pair that starts here, -1: none
        for i, rank in enumerate(current):
            if rank in buckets:
                buckets[rank].append(i)
            elif rank >= 0:
                buckets[rank] = [i]
                part = rank >> PART_BITS
                parts[part] |= 1 << (rank & PART)
                top |= 1 << part
        while top:
            part = (top & -top).bit_length() - 1
            bits = parts[part]
            rank = (part << PART_BITS) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                parts[part] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            if current[i] != rank:
                continue  # a merge beside it has changed this pair
            gone = after[i]
            end = after[i] = after[gone]
            current[gone] = -1
            before[end] = i
            left = before[i]
            for at, to in ((i, after[end] if end < n else 0), (left, end if i else 0)):
                if not to:
                    continue
                current[at] = rank = rank_of(token[at:to], -1)
                if rank < 0:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], at)
                else:
                    buckets[rank] = [at]
                    part = rank >> PART_BITS
                    parts[part] |= 1 << (rank & PART)
                    top |= 1 << part
            if end == n:
                current[i] = -1
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[token[i : after[i]]])
            i = after[i]
        return ids

    def __missing__(self, token: str) -> bytes:
        ids = array("i", self.merge(token.encode())).tobytes()
        if len(token) <= LONGEST_CACHED:
            self[token] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MOST_CACHED:
            self.clear()
        split = self.split_ascii if text.isascii() else self.split
        return b"".join(map(self.__getitem__, split(text)))


def encoder(content: bytes, split: str) -> Encoder:
    """The encoder of a rank file, kept for later tasks of the same worker."""
    key = (hash(content), split)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(read_ranks(content), split)
    return _encoders[key]


def _lists(parts: list[bytes], size: int, kind: pa.DataType) -> pa.Array:
    """An array of lists from the little-endian bytes of each."""
    ends = np.cumsum([0, *(len(p) // size for p in parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4"), kind))


def encode(df: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids", split: str = SPLIT) -> DataFrame:
    """Replace the column ``text`` by ``ids``, the token ids of the text without special tokens.

    A null or empty text has no ids.  Every other column stays; repeated rows are
    encoded each; an empty table gives no rows.
    """
    with open(ranks_file, "rb") as f:
        content = df.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in df.columns if c not in (text, ids)]
    df = df.select(*others, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(content.value, split)
        for batch in sliced(batches):
            found = [own.encode(t) if t else b"" for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), _lists(found, 4, pa.int32())], names=[*others, ids])

    return df.mapInArrow(run, df.select(*others).withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(df: DataFrame, ranks_file: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the token ids stand for.  Null ids give null; an unknown id is an error."""
    with open(ranks_file, "rb") as f:
        content = df.sparkSession.sparkContext.broadcast(f.read())
    df = df.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(content.value)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.large_binary())
        for batch in sliced(batches):
            lists = batch.column(ids)
            # The bytes of all tokens in turn are those of the texts in turn.
            joined = tokens.take(lists.flatten())
            ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))))
            starts = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][ends] if len(joined) else ends
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(starts), joined.buffers()[2]])
            decoded = pc.if_else(lists.is_valid(), texts, None).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, out])

    return df.mapInArrow(run, df.withColumn(out, F.lit(None).cast("binary")).schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens, and checksums of its ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
