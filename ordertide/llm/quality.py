"""Quality rules with thresholds that adapt to each language and source.

Every text is measured once (words, symbols, repeated lines and phrases).  The
measures of each language and source are summarised in KLL quantile sketches,
which merge: partial sketches meet after the shuffle, and the sketches of all
sources of a language merge into one for the language.  A measure is out of
bounds when it lies far above the upper quartile of its own source, so a source
of tables or code isn't judged by the habits of prose.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, saved, sliced, text_bytes, with_columns

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
LATER_BYTES = bytes(range(0x80, 0xC0))  # every byte of a character but its first
PHRASE = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled", "n_marks", "n_capitals"]

# What the thresholds are set on: the share, and the least distance between the
# upper quartile and the bound, so that a source of uniform texts keeps some room.
SHARES: dict[str, tuple[str, str, float]] = {
    "symbols_per_word": ("n_symbols", "n_words", 0.25),
    "marks_per_word": ("n_marks", "n_words", 0.5),
    "capitals_per_char": ("n_capitals", "word_chars", 0.2),
    "chars_per_word": ("word_chars", "n_words", 3.0),
    "doubled_per_word": ("n_doubled", "n_words", 0.1),
}


def repeated_words(words: list[bytes], size: int = PHRASE) -> int:
    """How many words stand in a run of ``size`` words that occurs twice or more in the text."""
    runs = list(zip(*(words[i:] for i in range(size))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    total, covered = 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            total += i + size - max(i, covered)
            covered = i + size
    return total


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text, as UTF-8 bytes."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ascii_marks = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    return (
        len(words),
        len(text.translate(None, SPACE + LATER_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.__eq__, words, words[1:])),
        len(text) - len(text.translate(None, ascii_marks)),
        len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def measured(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The columns ``keys`` of every row, and the measures of its text (null text: as empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = [measure(t) for t in text_bytes(batch, text)]
            columns = list(zip(*rows)) or [()] * len(MEASURES)
            yield with_columns(batch, keys, {m: pa.array(c, pa.int64()) for m, c in zip(MEASURES, columns)})

    source = docs.select(*keys, text)
    schema = source.select(*keys).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return source.mapInArrow(run, schema)


def _share(name: str) -> Column:
    top, bottom, _ = SHARES[name]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def thresholds(rows: DataFrame, lang: str, source: str, reach: float, least_rows: int) -> DataFrame:
    """An upper bound of every share for each language and source.

    A source with fewer than ``least_rows`` texts takes the bound of its language.
    """
    sketched = rows.groupBy(lang, source).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(_share(s), F.lit(400)).alias(s) for s in SHARES)
    )
    sketched = saved(sketched, "quality-sketches")
    by_lang = sketched.groupBy(F.col(lang).alias("_lang")).agg(
        *(F.kll_merge_agg_double(s, F.lit(400)).alias(f"_{s}") for s in SHARES)
    )

    def bound(name: str) -> Column:
        sketch = F.when(F.col("n") >= least_rows, F.col(name)).otherwise(F.col(f"_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(reach * (high - low), F.lit(SHARES[name][2]))

    joined = sketched.join(by_lang, F.col(lang).eqNullSafe(F.col("_lang")))
    return joined.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"), *(bound(s).alias(f"max_{s}") for s in SHARES))


def quality_rules(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    reach: float = 3.0,
    least_rows: int = 100,
) -> DataFrame:
    """One row per input row: its measures, ``base_failed`` and ``kept``.

    A text fails the base rule with fewer than 10 words, or when over a fifth of
    its words stand in repeated phrases.  Of the others, a text is kept when no
    share exceeds the bound of its language and source.

    Null and empty texts have no words, so they fail.  A null language or source
    is a group of its own.  Repeated rows are measured each; an empty table gives
    no rows; other columns are ignored.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source")
    )
    rows = saved(measured(rows, ["doc_id", "lang", "source"]), "quality-measures").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    bounds = saved(thresholds(rows.filter("NOT base_failed"), "lang", "source", reach, least_rows), "quality-bounds")
    within = F.lit(True)
    for name in SHARES:
        within &= _share(name) <= F.col(f"max_{name}")
    joined = rows.join(bounds, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select("doc_id", "lang", "source", *MEASURES, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind each verdict."""
    return quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_doubled", "n_marks", "n_capitals"
    )
