"""Document fingerprints from closed syncmers.

A run of ``RUN`` words is an anchor when the least hash among its inner pairs of
words is that of its first or its last pair.  Whether a run is chosen depends on
its own words alone, so an edit elsewhere in the text never moves an anchor, and
texts can be compared anchor by anchor and place by place.  The fingerprint is
the ``SKETCH`` anchors with the least hashes, with their places; it tells how like
two texts are.  What they share place by place is found with all anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table

RUN = 5
SKETCH = 64
BLOCK_BITS = 8  # ids that differ in no higher bit are ordered together


def with_fingerprint(docs: DataFrame, text: str, name: str, places: str | None = None) -> DataFrame:
    """Add ``name``: an array of (hash, at) anchors by hash; ``at`` counts words from 0.

    ``places``, if named, is added with all anchors of the text, each as one long:
    the hash in its upper half, the place in its lower.

    A text too short to have an anchor is one anchor itself; a text without words
    has none.  A null text counts as empty.
    """
    word_list = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    pairs = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    last = RUN - 2  # the pairs of a run start at its words 0 to RUN - 2

    def anchor(pair: Column, at: Column) -> Column:
        inner = [F.get("_pairs", at + i) for i in range(1, last + 1)]
        least = F.least(pair, *inner)
        chosen = (at < F.size("_pairs") - (RUN - 1)) & ((pair == least) | (inner[-1] == least))
        return F.when(chosen, F.struct(F.shiftrightunsigned(F.xxhash64(pair, *inner[1:]), 32).alias("hash"), at.alias("at")))

    anchors = F.sort_array(F.array_compact(F.transform("_pairs", anchor)))
    once = F.filter("_anchors", lambda a, i: (i == 0) | (a["hash"] != F.get("_anchors", i - 1)["hash"]))
    whole = F.struct(F.shiftrightunsigned(F.xxhash64("_words"), 32).alias("hash"), F.lit(0).alias("at"))
    short = F.when(F.size("_words") > 0, F.array(whole)).otherwise(F.slice(F.array(whole), 1, 0))
    docs = (
        docs.withColumn("_words", word_list)
        .withColumn("_pairs", pairs)
        .withColumn("_anchors", anchors)
        .withColumn(name, F.when(F.size("_anchors") > 0, F.slice(once, 1, SKETCH)).otherwise(short))
    )
    if places:
        every = F.when(F.size("_anchors") > 0, F.col("_anchors")).otherwise(F.col(name))
        docs = docs.withColumn(places, F.transform(every, lambda a: F.shiftleft(a["hash"], 32).bitwiseOR(a["at"].cast("long"))))
    return docs.drop("_words", "_pairs", "_anchors")


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of common anchors among all of two fingerprints, from 0 to 1; 1 for two empty ones."""
    a, b = one["hash"], other["hash"]
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.when(F.size(least) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(least, a), b)) / F.size(least))


def same_until(one: Column, other: Column) -> Column:
    """The last word at which two texts have the same anchor at the same place, from all their anchors; null if nowhere."""
    return F.array_max(F.transform(F.array_intersect(one, other), lambda a: a.bitwiseAND(F.lit((1 << 32) - 1)))).cast("int")


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text: hexadecimal hashes with their places."""
    return F.array_join(F.transform(fingerprint, lambda a: F.concat(F.lower(F.hex(a["hash"])), F.lit("@"), a["at"])), " ")


def following(values: DataFrame, name: str) -> DataFrame:
    """For each distinct integer in column ``name`` the next larger one as ``next``; for the largest, the smallest."""
    parts = values.select(name).distinct().withColumn("_part", F.shiftright(name, 12))
    firsts = parts.groupBy("_part").agg(F.min(name).alias("_first"))
    order = Window.orderBy("_part")  # one row for each 4096 integers
    firsts = firsts.select("_part", F.coalesce(F.lead("_first").over(order), F.first("_first").over(order)).alias("_later"))
    inside = F.lead(name).over(Window.partitionBy("_part").orderBy(name))
    return parts.withColumn("_inside", inside).join(firsts, "_part").select(name, F.coalesce("_inside", "_later").alias("next"))


def with_next_text(docs: DataFrame, doc_id: str, text: str, name: str) -> DataFrame:
    """Add ``name``: the text of the document with the next id; after the last comes the first.

    Texts are moved once, in blocks of neighbouring ids.  The last document of a
    block takes the first text of the block that follows.  Null ids come first,
    equal ids in the order of their texts.
    """
    block = F.coalesce(F.shiftright(F.col(doc_id).cast("long"), BLOCK_BITS), F.lit(-(1 << 56))).alias("_block")
    order = Window.partitionBy("_block").orderBy(F.col(doc_id).asc_nulls_first(), text)
    rows = docs.select("*", block).withColumns({"_after": F.lead(text).over(order), "_place": F.row_number().over(order)})
    heads = rows.filter("_place = 1").select(F.col("_block").alias("next"), F.col(text).alias("_head"))
    heads = following(docs.select(block), "_block").join(heads, "next").select("_block", "_head")
    return rows.join(heads, "_block").withColumn(name, F.coalesce("_after", "_head")).drop("_block", "_after", "_place", "_head")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to an edited copy and to the next document.

    In the edited copy the last quarter is replaced by the opening of the next document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    changed = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - changed), F.substring("_next", F.lit(1), changed))
    both = with_next_text(docs, "doc_id", "text", "_next").withColumn("_edited", edited)
    for text, name, places in (("text", "_own", "_own_places"), ("_edited", "_changed", "_changed_places"), ("_next", "_following", None)):
        both = with_fingerprint(both, text, name, places)
    return both.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("_edited", 256).alias("edited_sha256"),
        printed(F.col("_own")).alias("fingerprint"),
        printed(F.col("_changed")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_changed")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_following")).alias("near_next"),
        same_until(F.col("_own_places"), F.col("_changed_places")).alias("same_until_word"),
    )
