"""License notices found by diagonal voting.

Every run of ``GRAM`` words of every text is hashed and joined to the places where
the notices of known licenses have the same run.  The difference of the two
places is a diagonal: runs of one copied notice all vote for the same one.  Added
or missing words move the rest of the notice to a neighbouring diagonal, so
neighbours are merged before the span is verified against the notice's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table

GRAM = 3
MOST_SHIFT = 3  # diagonals this close belong to one notice
LEAST_SHARE = 0.6  # of a notice's runs that a span must have

# Phrases that name a license by themselves, word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening sentences of common licenses and notices; a text may have them with small changes.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache-2",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution-NonCommercial license": "cc-by-nc",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
}


def words(text: Column) -> Column:
    """Words of letters, digits and all characters beyond ASCII; only A to Z are lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def grams(words: Column) -> Column:
    """A hash of every run of ``GRAM`` words; the last places, where no whole run starts, are null."""

    def gram(word: Column, at: Column) -> Column:
        rest = [F.get(words, at + i) for i in range(1, GRAM)]
        return F.when(rest[-1].isNotNull(), F.xxhash64(word, *rest))

    return F.transform(words, gram)


def notice_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every run of every phrase and notice: (gram, notice, place, runs, label, exact)."""
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    table = spark.createDataFrame(rows, "notice int, text string, label string, exact boolean").withColumn("words", words(F.col("text")))
    return table.select(
        "notice", (F.size("words") - (GRAM - 1)).alias("runs"), "label", "exact", F.posexplode(grams(F.col("words"))).alias("place", "gram")
    ).filter("gram IS NOT NULL")


def find_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """All columns of ``docs`` but the text, and what was found in it.

    ``n_words``; ``n_base``, the places of whole phrases, with the smallest and
    largest start as ``first_word`` and ``last_word``; ``base_labels`` of these;
    ``labels``, with those of verified notices too; ``score``, the largest share
    of a phrase or notice that the text has, from 0 to 1.

    Phrases and notices need three words at least.  Null and empty texts have no
    words, labels or places, and score 0.  Repeated rows are scanned each; an
    empty table gives no rows.  Columns named like the new ones are dropped.
    """
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    others = [c for c in docs.columns if c not in (text, *new)]
    row = F.struct(*others).alias("_row") if others else F.lit(None).cast("string").alias("_row")
    split = docs.select(row, F.monotonically_increasing_id().alias("_id"), words(F.col(text)).alias("_words"))

    # A run that no text has stands first in each array, and once in the table of
    # notices: so every text keeps one row through the join, with its number of words.
    mark = F.lit(0).cast("long")
    placed = split.select("_row", "_id", F.size("_words").alias("_n"), F.posexplode(F.concat(F.array(mark), grams(F.col("_words")))).alias("at", "gram"))
    known = notice_places(docs.sparkSession, phrases, notices)
    known = known.unionByName(docs.sparkSession.range(1).select(
        F.lit(-1).alias("notice"), F.lit(1).alias("runs"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"), F.lit(0).alias("place"), mark.alias("gram")
    ))
    # The notices are a fixed list of a few hundred runs.
    hits = placed.join(F.broadcast(known), "gram")

    # Votes for each diagonal; a text's own row is carried by its marked run alone.
    votes = hits.groupBy("_id", "notice", "runs", "label", "exact", (F.col("at") - 1 - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.max(F.when(F.col("notice") < 0, F.struct("_n", "_row"))).alias("own"),
    )
    beside = Window.partitionBy("_id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(beside) > MOST_SHIFT, F.lit(True)) | F.col("exact")
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(beside.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_id", "notice", "runs", "label", "exact", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("diagonal").alias("start"), F.max("own").alias("own"))
    )
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    found = F.col("notice") >= 0
    whole = found & F.col("exact") & (F.col("votes") == F.col("runs"))
    # A notice's runs must stand close together, not be spread over a long text.
    verified = found & ~F.col("exact") & (share >= LEAST_SHARE) & (F.col("last") - F.col("first") < 2 * F.col("runs"))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("_id").agg(
        F.max("own").alias("own"),
        F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        labels(whole).alias("base_labels"),
        labels(whole | verified).alias("labels"),
        F.coalesce(F.max(F.when(whole | verified, share)), F.lit(0.0)).alias("score"),
    ).select(*(F.col(f"own._row.{c}").alias(c) for c in others), F.col("own._n").cast("long").alias("n_words"), *new[1:])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes, and where."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
