"""Phrases against a plain count of all word sequences."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from ordertide.llm.phrases import CountAutomaton, document_phrases, phrase_collocations, united


def counted(rows):
    counts, words = defaultdict(Counter), Counter()
    for text, language in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            found = tuple(re.findall(r"[^ \t]+", piece))
            words[language or "und"] += len(found)
            counts[language or "und"].update(found[i : i + k] for k in range(1, 5) for i in range(len(found) - k + 1))
    return counts, words


def expected(rows, least, most):
    out = []
    counts, words = counted(rows)
    for language, count in counts.items():
        frequent = {g: a for g, a in count.items() if len(g) > 1 and a >= least}
        covered = {g[i : i + k] for g, a in frequent.items() for k in range(2, len(g)) for i in range(len(g) - k + 1) if 100 * a >= 80 * count[g[i : i + k]]}
        scored = []
        for g, a in frequent.items():
            if g not in covered:
                score, k = min((2000000 * a // (count[g[:k]] + count[g[k:]]), k) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), count[g[:k]], count[g[k:]]))
        out += [(language, i, p.decode(), -a, l, r, words[language], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_automata_keep_counts_and_share_endings():
    first = {(b"a",): 3, (b"a", b"x", b"y"): 1, (b"b", b"x", b"y"): 1, (b"c",): 9}
    second = {(b"a", b"x"): 5, (b"c",): 1}
    automaton = CountAutomaton(sorted(first.items()))
    assert {gram: passed[-1] for gram, passed in automaton.grams()} == first
    assert len(automaton.states) == 5  # the start, after a, after b, after x, the end
    both = united([automaton, CountAutomaton(sorted(second.items())), CountAutomaton([])], least=2)
    assert list(both.grams()) == [((b"a",), (3,)), ((b"a", b"x"), (3, 5)), ((b"c",), (10,))]
    assert list(CountAutomaton([]).grams()) == []


def test_matches_plain_counts_with_odd_texts(spark):
    random.seed(8)
    words = ["New", "york", "é", "漢字", "a\x01b", "the", "of", "x", "y."]
    rows = [(" ".join(random.choices(words, weights=[9, 9, 3, 3, 2, 9, 9, 1, 2], k=random.randint(0, 60))), random.choice(["en", "fr", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), (" \t ,.\n", "en"), ("new york\tcity  hall " * 300, "en"), ("One, two; one two", "de"), (None, "it")]
    df = spark.createDataFrame([(t, l, 1) for t, l in rows + rows[:20]], "text string, lang string, n int")
    got = sorted(map(tuple, phrase_collocations(df, least=5, most=40).collect()))
    assert got == expected(rows + rows[:20], 5, 40)
    assert phrase_collocations(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_phrases_of_documents(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_phrases(spark, folder).collect())) == expected(rows, 30, 2000)
