"""The stages of the corpus pipeline on small made-up documents."""

import random
from collections import Counter

import corpus_pipeline


def made_up_words(seed, n, letters="abcdefghij", size=6):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=size)) for _ in range(n)]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    first, second, third = (" ".join(made_up_words(i, 80)) for i in range(3))
    rows = [(1, first), (1, first), (None, first), (2, first + " end"), (2, second), (None, third), (None, third), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (2, second), (None, third), (7, None)], key=str)


def test_repeated_passages_are_counted_in_words(spark):
    short = made_up_words(3, 54, "abcd", 3)  # 54 words in 215 bytes
    long = made_up_words(4, 50, size=12)  # 50 words in 649 bytes
    texts = []
    for i in range(3):
        own = [made_up_words(10 * i + k, 20) for k in (5, 6, 7)]
        texts.append([*own[0], *short, *own[1], *long, *own[2], *["é"] * 60 * (i == 2)])
    docs = spark.createDataFrame([(i, ("\n" if i else " ").join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"].split() for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}

    size, seen = corpus_pipeline.PASSAGE_WORDS, Counter()
    for t in texts:
        seen.update(tuple(t[i : i + size]) for i in range(len(t) - size + 1))
    for k, t in enumerate(texts):
        gone = {j for i in range(len(t) - size + 1) if seen[tuple(t[i : i + size])] > 1 for j in range(i, i + size)}
        assert len(gone) >= len(short) and kept[k] == [w for j, w in enumerate(t) if j not in gone]
