"""Phrases whose words belong together, found by counting word sequences in weighted automata.

1. Every word sequence of up to four words adds to a cell of a table, chosen by its hash.
   A sequence whose cell stays below the least count can't reach it either, so almost all
   rare sequences are known to be rare before any of them is stored.
2. Each task counts the remaining sequences of its texts, sorts them and builds automata
   from them word by word, in which equal endings share their states.  Such an automaton
   holds the sequences whose first word falls into one range of hashes.
3. Per range, the automata of all tasks are united and their counts added up.  The path of a
   sequence passes all its beginnings, so their counts are read on the way.  Automata of the
   frequent sequences read backwards give the counts of all endings.
"""

from __future__ import annotations

import heapq
import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, saved, text_bytes

LONGEST = 4
CHUNK_BYTES = 6 << 20
MOST_COUNTED = 250_000  # a task writes its counts once it holds so many sequences
PART_BITS = 18  # the table is added up in parts of 2 ** 18 cells
FULL = 255

# Lower case for A-Z, a line break for marks that end a piece, a space for a tab.
PLAIN = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))

Gram = tuple[bytes, ...]


class CountAutomaton:
    """Word sequences with counts as an acyclic automaton whose equal states are shared.

    ``states`` holds, per state, whether a sequence ends there and its arcs (word, state);
    the last state is the start.  ``counts`` are in the order of the sequences.
    """

    def __init__(self, grams: Iterable[tuple[Gram, int]]) -> None:
        """Build from sequences in ascending order, each once."""
        self.states: list[tuple] = []
        self.counts: list[int] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, []]]  # states of the latest sequence, which may still get arcs
        latest: Gram = ()

        def close(depth: int) -> None:
            while len(path) > depth:
                ends, arcs = path.pop()
                state = (ends, tuple(arcs))
                number = known.setdefault(state, len(self.states))
                if number == len(self.states):
                    self.states.append(state)
                if path:
                    path[-1][1].append((latest[len(path) - 1], number))

        for gram, count in grams:
            shared = 0
            while shared < len(latest) and shared < len(gram) and latest[shared] == gram[shared]:
                shared += 1
            close(shared + 1)
            path.extend([False, []] for _ in gram[shared:])
            path[-1][0] = True
            latest = gram
            self.counts.append(count)
        close(0)

    def grams(self) -> Iterator[tuple[Gram, tuple[int, ...]]]:
        """All sequences in order, with the counts of those that end along their path, their own last."""
        states, counts = self.states, iter(self.counts)

        def walk(state: int, gram: Gram, passed: tuple[int, ...]) -> Iterator[tuple[Gram, tuple[int, ...]]]:
            ends, arcs = states[state]
            if ends:
                passed = (*passed, next(counts))
                yield gram, passed
            for word, target in arcs:
                yield from walk(target, (*gram, word), passed)

        return walk(len(states) - 1, (), ())


def united(automata: list[CountAutomaton], least: int = 1) -> CountAutomaton:
    """One automaton with the summed counts of several, without sums below ``least``."""
    merged = heapq.merge(*(((gram, passed[-1]) for gram, passed in a.grams()) for a in automata))
    sums = ((gram, sum(count for _, count in same)) for gram, same in groupby(merged, key=lambda item: item[0]))
    return CountAutomaton((gram, count) for gram, count in sums if count >= least)


class Words:
    """The words of many texts of one language, numbered, with hashes of the sequences they start."""

    def __init__(self, texts: list[bytes], language: str) -> None:
        data = b"\n".join(texts).translate(PLAIN)
        while b"  " in data:
            data = data.replace(b"  ", b" ")
        self.data = data = b"\n" + data.replace(b" \n", b"\n").replace(b"\n ", b"\n") + b"\n"
        letters = np.frombuffer(data, np.uint8)
        gaps = np.flatnonzero((letters == 32) | (letters == 10))
        full = np.diff(gaps) > 1
        self.starts, self.ends = gaps[:-1][full] + 1, gaps[1:][full]
        self.joined = letters[self.starts - 1] == 32  # the word continues the piece of the one before
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.translate(None, b" \n"))]
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), buffers).dictionary_encode()
        self.numbers = found.indices.to_numpy().astype(np.int64)
        self.distinct = len(found.dictionary)
        hashes = pd.util.hash_array(np.array(found.dictionary.to_pylist(), dtype=object)) if self.distinct else np.zeros(0, np.uint64)
        self.hashes = hashes[self.numbers]
        self.seed = np.uint64(zlib.crc32(language.encode()))

    def places(self) -> Iterator[tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]]:
        """For one to four words: where sequences start, and a function from starts to their hashes."""
        sums = self.hashes + self.seed
        fits = np.ones(len(sums), bool)
        for size in range(1, LONGEST + 1):
            if size > 1:
                fits = fits[:-1] & self.joined[size - 1 :]
                sums = (sums[:-1] ^ (sums[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + self.hashes[size - 1 :]
            mixed = sums
            yield np.flatnonzero(fits), lambda at, mixed=mixed: (mixed[at] ^ (mixed[at] >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Languages and words of a task's texts, some megabytes of one language at a time."""
    waiting, sizes = defaultdict(list), Counter()
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), text_bytes(batch, "text")):
            waiting[language].append(text)
            sizes[language] += len(text) + 1
            if sizes[language] >= CHUNK_BYTES:
                del sizes[language]
                yield language, Words(waiting.pop(language), language)
    for language, texts in waiting.items():
        yield language, Words(texts, language)


def frequent_cells(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """Which of ``2**bits`` cells reach ``least`` (at most 255) when every sequence counts in the cell of its hash.

    One bit per cell, packed.  Tasks only send the cells that they use.
    """
    parts = 1 << (bits - PART_BITS)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _by_language(batches):
            cells = np.concatenate([(hashed(at) >> np.uint64(64 - bits)).astype(np.uint32) for at, hashed in words.places()])
            cells, counts = np.unique(cells, return_counts=True)
            counts = np.minimum(counts, FULL).astype(np.uint8)
            cuts = np.searchsorted(cells, np.arange(parts + 1, dtype=np.int64) << PART_BITS)
            spans = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
            columns = [pa.array(range(parts), pa.int32()), pa.array([cells[s].tobytes() for s in spans]), pa.array([counts[s].tobytes() for s in spans])]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "cells", "counts"])

    def reached(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << PART_BITS, np.uint8)
        for batch in batches:
            for cells, counts in zip(batch.column("cells").to_pylist(), batch.column("counts").to_pylist()):
                cells = np.frombuffer(cells, np.uint32) & np.uint32((1 << PART_BITS) - 1)
                table[cells] = np.minimum(table[cells] + np.frombuffer(counts, np.uint8).astype(np.int64), FULL)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(table >= least).tobytes()])], names=["part", "bits"])

    table = texts.mapInArrow(used, "part int, cells binary, counts binary").groupBy("part").applyInArrow(reached, "part int, bits binary")
    out = np.zeros((parts, (1 << PART_BITS) // 8), np.uint8)
    for row in table.collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _counted(words: Words, cells: np.ndarray, bits: int) -> Iterator[tuple[bytes, int]]:
    """The sequences of some texts that may be frequent, their words joined by spaces, with their counts."""
    kept, known = None, None
    for size, (at, hashed) in enumerate(words.places(), start=1):
        if size > 1:  # both the first and the last words of a sequence must have passed
            at = at[kept[at] & kept[at + 1]]
        cell = (hashed(at) >> np.uint64(64 - bits)).astype(np.int64)
        at = at[(cells[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1]
        key = words.numbers[at] if size == 1 else known[at] * words.distinct + words.numbers[at + size - 1]
        _, first, number, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        kept = np.zeros(len(words.numbers) + 1, bool)
        kept[at] = True
        known = np.zeros(len(words.numbers), np.int64)
        known[at] = number
        for start, end, count in zip(words.starts[at[first]].tolist(), words.ends[at[first] + size - 1].tolist(), counts.tolist()):
            yield words.data[start:end], count


_SHARDS = "lang string, part int, words long, automaton binary"


def count_shards(texts: DataFrame, cells: np.ndarray, bits: int, parts: int) -> DataFrame:
    """Per task: automata of its sequences by language and part, and its number of words by language."""
    table = texts.sparkSession.sparkContext.broadcast(cells)

    def rows(language: str, counts: Counter) -> Iterator[tuple]:
        dealt: dict[int, list] = defaultdict(list)
        one: dict[bytes, bytes] = {}  # each word as one object, so an automaton writes it once
        for phrase, count in counts.items():
            gram = tuple([one.setdefault(word, word) for word in phrase.split(b" ")])
            dealt[zlib.crc32(gram[0]) * parts >> 32].append((gram, count))
        for part, grams in dealt.items():
            grams.sort()
            yield language, part, None, pickle.dumps(CountAutomaton(grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = defaultdict(Counter), Counter()

        def batch_of(found: Iterable[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 4
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "part", "words", "automaton"])

        for language, words in _by_language(batches):
            totals[language] += len(words.numbers)
            own = counts[language]
            for phrase, count in _counted(words, table.value, bits):
                own[phrase] += count
            if sum(map(len, counts.values())) >= MOST_COUNTED:
                yield from (batch_of(rows(*item)) for item in counts.items())
                counts.clear()
        yield from (batch_of(rows(*item)) for item in counts.items())
        yield batch_of((language, None, n, None) for language, n in totals.items())

    return texts.mapInArrow(run, _SHARDS)


def _with_passed(key: tuple, automaton: CountAutomaton, step: int) -> pa.RecordBatch:
    """An automaton's sequences, read forwards or backwards, with the counts passed on the way."""
    phrases, passed = [], []
    for gram, counts in automaton.grams():
        phrases.append(b" ".join(gram[::step]))
        passed.append(counts)
    columns = [pa.array([key[0].as_py()] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(passed, pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "passed"])


def frequent_sequences(shards: DataFrame, least: int) -> DataFrame:
    """Sequences with at least ``least`` occurrences, and in ``passed`` the counts of their first one, two, ... words, up to their own."""

    def unite(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _with_passed(key, united([pickle.loads(a) for batch in batches for a in batch.column("automaton").to_pylist()], least), 1)

    grouped = shards.where(F.col("automaton").isNotNull()).groupBy("lang", "part")
    return grouped.applyInArrow(unite, "lang string, phrase string, passed array<long>")


def counted_endings(found: DataFrame, parts: int) -> DataFrame:
    """The same sequences, with the counts of their last one, two, ... words."""

    def turned(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (pair for batch in batches for pair in zip(batch.column("phrase").to_pylist(), batch.column("count").to_pylist()))
        yield _with_passed(key, CountAutomaton(sorted((tuple(phrase.encode().split(b" ")[::-1]), count) for phrase, count in rows)), -1)

    last = F.pmod(F.crc32(F.substring_index("phrase", " ", -1).cast("binary")), F.lit(parts))
    rows = found.select("lang", "phrase", F.element_at("passed", -1).alias("count"), last.alias("part"))
    return rows.groupBy("lang", "part").applyInArrow(turned, "lang string, phrase string, passed array<long>")


def phrase_collocations(df: DataFrame, text: str = "text", language: str = "lang", least: int = 30, most: int = 2000, inside: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to four words per language.

    Letters A-Z count as small ones; phrases don't run across the marks ``.,;:!?`` or line
    breaks.  A phrase needs ``least`` occurrences (at most 255), ``a``.  Cut in two, with ``l`` and ``r``
    occurrences of its parts, it scores ``floor(2000000 * a / (l + r))``; its worst cut counts.
    Phrases of which ``inside`` percent or more lie within one longer phrase are left out.
    ``n`` is the number of words of the language.

    A null language is ``und``.  Null and empty texts have no words; repeated rows count each;
    an empty table gives no rows; other columns are ignored.
    """
    texts = df.select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About ten sequences fall into a cell; the table takes at most 32 MB.
    bits = min(max((size // 32).bit_length(), PART_BITS), 28)
    cells = frequent_cells(texts, least, bits)
    parts = max(64, size >> 24)
    shards = saved(count_shards(texts, cells, bits, parts), "phrase-counts")
    found = saved(frequent_sequences(shards, least), "frequent-sequences")

    sizes = F.size("passed")
    ahead = found.where(sizes > 1).select("lang", "phrase", sizes.alias("size"), F.element_at("passed", -1).alias("a"), F.col("passed").alias("_first"))
    back = counted_endings(found, parts).where(sizes > 1).select("lang", "phrase", F.col("passed").alias("_last"))
    wide = "decimal(38,0)"
    cut = F.expr(
        f"""array_min(transform(sequence(1, size - 1), k -> named_struct(
            'score', cast(2000000 as {wide}) * a div (_first[k - 1] + _last[size - k - 1]),
            'k', k, 'l', _first[k - 1], 'r', _last[size - k - 1])))"""
    )
    scored = ahead.join(back, ["lang", "phrase"]).withColumn("_cut", cut).select("lang", "phrase", "size", "a", "_cut.l", "_cut.r", "_cut.score")

    shorter = F.expr(
        """flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),
            i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"""
    )
    within = scored.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    own = scored.join(within, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("_longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside, F.lit(True))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = shards.where(F.col("words").isNotNull()).groupBy("lang").agg(F.sum("words").alias("n"))
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return phrase_collocations(read_table(spark, folder, "documents"))
