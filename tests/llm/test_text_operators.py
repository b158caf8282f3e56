"""Each text operator against a plain computation over small made-up texts, odd ones included."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import bpe, licenses, ngram_join, packing, quality, repeats, secrets, syncmers, toxicity

PROSE = " ".join(f"word{i * i % 97}" for i in range(120))
TEXTS = [PROSE, PROSE, PROSE + " tail", None, "", " \n ", "one", "é ñ 漢字 🙂 a", "x" * 5000, "ab " * 700, "line\nline\nline # $ %"]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures_and_verdict(table):
    found = by_id(quality.quality_rules(table(TEXTS)))
    assert len(found) == len(TEXTS)
    assert [found[i]["n_words"] for i in (0, 3, 5, 6, 10)] == [120, 0, 0, 1, 6]
    assert (found[10]["n_dup_lines"], found[10]["n_symbols"]) == (1, 3)
    assert found[9]["n_repeat_words"] == 700 and found[9]["base_failed"] and not found[9]["kept"]


def test_packing_places_every_id_once(table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(table(TEXTS), path, capacity=256).collect()
    from tokenizers import Tokenizer

    tokenizer, sequences = Tokenizer.from_file(path), {}
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256


def test_keys_of_sets_are_dealt_to_parts_once_and_in_order():
    keys, early = [np.array(k, np.uint64) for k in ([8, 1, 5, 4, 3], [], [7, 2**64 - 1])], [3, 0, 1]
    parts = ngram_join.dealt(keys, early)
    assert len(parts) == 2 * ngram_join.KEY_PARTS > 2
    for i, (own, n) in enumerate(zip(keys, early)):
        found = [(count[i].as_py(), [k % 2**64 for k in part[i].as_py()]) for count, part in zip(parts[::2], parts[1::2])]
        assert sorted(k for _, part in found for k in part) == sorted(own.tolist())
        assert {k for count, part in found for k in part[:count]} == set(own[:n].tolist())
        assert all(part == [k for k in own.tolist() if k in part] for _, part in found)


def test_near_copies_match_all_pairs(table):
    random.seed(2)
    base = [[random.choice("abcdefghij") * 3 + str(random.randint(0, 40)) for _ in range(60)] for _ in range(6)]
    texts = list(TEXTS)
    for words in base * 12:
        words = list(words)
        for _ in range(random.randint(0, 4)):
            words[random.randrange(60)] = "edit" + str(random.randint(0, 999))
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = by_id(ngram_join.similar_documents(table(texts)))
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(texts))] == [(len(s), k) for s, k in zip(sets, label)]


def test_whole_sets_are_kept_only_of_likely_copies(table, monkeypatch):
    monkeypatch.setattr(ngram_join, "COUNTED", 1)  # as in a large table, where a quotation is too rare to be counted
    random.seed(3)
    quotation = " ".join(f"quoted{i}" for i in range(12))
    texts = [" ".join(f"own{random.randrange(10**9)}" for _ in range(80)) for _ in range(30)]
    texts = [f"{t} {quotation}" for t in texts] + [f"{texts[0]} {quotation} end"]
    kept, whole_sets = [], ngram_join.whole_sets
    monkeypatch.setattr(ngram_join, "whole_sets", lambda docs, chosen: kept.append(chosen.count()) or whole_sets(docs, chosen))
    found = by_id(ngram_join.similar_documents(table(texts)))
    assert [found[i]["component_id"] for i in range(31)] == [*range(30), 0]
    assert sum(kept) <= 2


@pytest.mark.parametrize("most_kinds", [8000, 1])
def test_repeats_match_a_count_of_all_strings(table, monkeypatch, most_kinds):
    monkeypatch.setattr(repeats, "MOST_KINDS", most_kinds)
    size, texts = 40, [*TEXTS, "new start " + PROSE[100:300], PROSE[150:260] + " other end"]
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    found = by_id(repeats.remove_repeats(table(texts), length=size))
    for k, text in enumerate(data):
        gone = {j for i in range(len(text) - size + 1) if count[text[i : i + size]] > 1 for j in range(i, i + size)}
        assert bytes(found[k]["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_passages_of_words_start_only_where_a_word_does():
    parts = [b"abcde12345fghij", b"Xbcde1234Yfghij"]
    assert [s.tolist() for s in repeats.repeated_starts(parts, 5, step=5)] == [[10], [10]]
    assert [s.tolist() for s in repeats.repeated_starts(parts, 5)] == [[1, 2, 3, 4, 10], [1, 2, 3, 4, 10]]


def test_the_tokenizer_remembers_frequent_words_when_it_forgets_others(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 0)
    texts = [" ".join(["often", *(f"seldom{i}x{j}" for j in range(20))]).encode() for i in range(30)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole = list(packing.word_ids(definition).encode(texts))
    encoder, sizes = packing.word_ids(definition, 50), []
    for ids, expected in zip(encoder.encode(texts), whole, strict=True):
        assert ids == expected and b"often" in encoder
        sizes.append(len(encoder))
    assert max(sizes) <= 50


def test_the_tokenizer_gets_each_piece_of_words_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.word_ids(f.read())
    tokenizer, given = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    try:
        # Made-up words: pieces with other signs and capitals, then some that can't be cut like that.
        for text in ("Umbrella, (stone) 17", "umbrella! STONE. stone-umbrella71", "it's ?'s É1é e\u0301x \u212a² ½a 漢字1 _a_ µm ẞß <|endoftext|> a<|EndOfText|>b \x00a\x1c \ufffd"):
            assert list(encoder.encode([text.encode()])) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert sum(t.split().count("umbrella") + t.split().count("stone") for t in map(str.lower, given)) == 2
    finally:
        encoder.tokenizer = tokenizer


def test_secrets_are_told_apart_by_their_owners(spark):
    # All credentials here are made up for the test.
    shared, own = "AKIA" + "EXAMPLE7" * 2, "password: abcdef123456"
    rows = [(i, f"é {shared} end", f"owner{i}") for i in range(4)] + [(9, own, "owner9"), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_secrets(docs, "text", F.col("source"), F.col("source"))
    masked = by_id(found.withColumn("text", secrets.masked(F.col("text"), F.col("secrets"))))
    assert masked[0]["text"] == f"é {shared} end" and masked[9]["text"] == "[secret]" and masked[10]["secrets"] == []
    assert [(s["kind"], s["start"], s["end"], s["live"]) for s in masked[1]["secrets"]] == [("access", 2, 22, False)]


def test_licenses_by_phrase_and_by_notice(table):
    changed = "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated files"
    found = by_id(licenses.find_licenses(table([*TEXTS, "CC-BY-NC cc by nc", changed, "under the MIT license"])))
    n = len(TEXTS)
    assert (found[n]["n_base"], found[n]["first_word"], found[n]["last_word"], found[n]["base_labels"]) == (2, 0, 3, "cc-by-nc")
    assert (found[n + 1]["base_labels"], found[n + 1]["labels"]) == ("", "mit")
    assert found[n + 2]["base_labels"] == "mit" and found[3]["n_words"] == 0 and len(found) == n + 3


def test_fingerprints_follow_the_text(table):
    docs = syncmers.with_next_text(table(TEXTS), "doc_id", "text", "next")
    docs = syncmers.with_fingerprint(syncmers.with_fingerprint(docs, "text", "a"), "next", "b")
    found = by_id(docs.withColumn("near", syncmers.likeness(F.col("a"), F.col("b"))))
    assert all(found[i]["next"] == TEXTS[(i + 1) % len(TEXTS)] for i in range(len(TEXTS)) if i != 2 or TEXTS[3])
    assert found[0]["a"] == found[1]["a"] and found[0]["near"] == 1 and found[1]["near"] > 0.8 and found[5]["near"] == 0


def test_long_texts_are_matched_up_to_the_first_change(table):
    words = [f"w{i * i % 7919}" for i in range(6000)]
    texts = [" ".join(words), "", "one two", None]
    changed = F.when(F.length("text") > 9, F.concat(F.substring_index("text", " ", 4000), F.lit(" other end"))).otherwise(F.col("text"))
    docs = syncmers.with_fingerprint(table(texts).withColumn("changed", changed), "text", "a", "a_places")
    docs = syncmers.with_fingerprint(docs, "changed", "b", "b_places")
    until = [r.until for r in docs.orderBy("doc_id").select(syncmers.same_until(F.col("a_places"), F.col("b_places")).alias("until")).collect()]
    assert 3980 < until[0] < 4000 and until[1:] == [None, 0, None]


def test_bpe_equals_the_reference_encoder_and_decodes(table):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(f.read()), special_tokens={})
    found = by_id(bpe.decode(bpe.encode(table(TEXTS), path), path))
    for i, text in enumerate(TEXTS):
        assert found[i]["ids"] == plain.encode_ordinary(text or "") and bytes(found[i]["decoded"]) == (text or "").encode()


def test_bpe_remembers_the_words_of_a_large_vocabulary():
    own = bpe.Encoder({bytes([i]): i for i in range(256)}, bpe.SPLIT)
    letters = "abcdefghijklmnopqrstuvwxyz"
    own.encode(" ".join(a + b + c + d for a in letters for b in letters for c in letters for d in letters[:23]))
    own.encode("end")
    assert " zzzw" in own and len(own) > 400_000


def test_toxicity_knows_misspelt_words():
    random.seed(4)
    plain = ["".join(random.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]
    texts = [" ".join(random.choices(plain, k=40)).encode() for _ in range(200)]
    texts = [t + b" dreadfulness" * (i % 2) for i, t in enumerate(texts)]
    words = toxicity.WordScores(toxicity.train(texts, [i % 2 for i in range(200)]))
    assert words.score(texts[0] + b" dreadfullness") > 0.5 > words.score(texts[2]) and words.score(b"") == 0
