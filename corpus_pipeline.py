"""From raw documents to packed training sequences.

Toxic documents go, one of each group of near copies stays, passages that other
documents repeat are cut out, live-looking secrets are masked, and what is left is
tokenised and packed.  ``STAGES`` lists the steps; each takes the documents that the
one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import ngram_join, packing, repeats, secrets, toxicity
from ordertide.llm.tables import read_table, saved

PASSAGE_WORDS = 51
REMEMBERED_WORDS = 120_000  # by a task that packs; executors still hold memory from the earlier steps


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The named columns with a new text, and its length where the table has one."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.trained_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, score="_toxicity").filter("_toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the least id, a null id being the last choice.

    Ids may be repeated or missing, so every row gets a key of its own.
    """
    keyed = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = ngram_join.similar_documents(keyed, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("_first"))
    return keyed.join(first.select("_first._row"), "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of over fifty words that stand elsewhere too."""
    kept = repeats.remove_repeats(docs, length=PASSAGE_WORDS, words=True)
    return with_text(kept, F.col("kept").cast("string"), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking secrets masked."""
    found = secrets.find_secrets(docs, "text", F.struct("source", "lang"), F.col("source"))
    return with_text(found, secrets.masked(F.col("text"), F.col("secrets")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids and places in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remembered=REMEMBERED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
