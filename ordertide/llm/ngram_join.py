"""Documents linked by the Jaccard similarity of their word shingles.

Two sets of similarity ``SHARE`` or more must have a token in common among the
first of each in any fixed order.  Here the order puts tokens that many texts
have last, and a text is indexed by single tokens as long as they are rare.  Where
its prefix reaches frequent tokens it is extended, and neighbouring tokens are
indexed together: such a combination is far more telling than either of them.
Candidates are then verified on their whole sets.

Equal sets count as one.  In each group of texts with a common key, every text is
compared with one leader, the one with the fewest tokens of its own: the original
rather than an edited copy.  Texts that resemble the leader are linked through it.
The others are compared with each other while they are few.  In larger groups only
their differences from the leader matter: two similar texts of a group either both
resemble the leader or differ from it in a common token, early in any fixed order.
So a group of a million near copies takes about a million comparisons, and no link
is missed.

Most texts with a common key have little else in common.  Their sizes and profiles
show it, so whole sets are kept only of texts that these leave in question.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, saved, saved_by, saved_result, saved_results, sliced, text_bytes

WORDS = 5
SHARE = 80  # per cent
OFTEN = 5  # tokens of 2**OFTEN texts or more are frequent
CELLS = 1 << 22  # how frequent tokens are is kept by hash in a table of this size
STEP = 1.3  # sizes of similar sets differ by a factor of 100 / SHARE at most, which is less
KEY_PARTS = 4  # keys are joined in so many parts, one after the other, to save disk
PARTS = 8  # differences within groups are joined in so many parts, one after the other, to save disk
COUNTED = 2_000_000  # tokens that are counted before their counts are passed on
MOST_WORDS = 200_000  # words whose hashes a task remembers, some 30 MB
FACTORS = np.random.default_rng(11).integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted hashes of a text's distinct shingles; a shorter text is one shingle; only A to Z are lower-cased."""
        if len(self) > MOST_WORDS:
            self.clear()
        words = text.lower().split()
        h = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(WORDS, len(h))
        if not size:
            return h
        total = np.full(len(h) - size + 1, size, np.uint64)
        for i in range(size):
            total += h[i : len(h) - size + 1 + i] * FACTORS[i]
        return np.unique(mixed(total))


def set_id(tokens: np.ndarray) -> int:
    """One number for a set of tokens; equal sets have equal numbers."""
    return xxhash.xxh64_intdigest(tokens.tobytes()) - (1 << 63)


def long_array(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def long_lists(values: list[np.ndarray]) -> pa.Array:
    """An array of lists of longs."""
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), long_array(np.concatenate([*values, np.zeros(0, np.uint64)])))


def dealt(keys: list[np.ndarray], early: list[int]) -> list[pa.Array]:
    """For each part of all keys: how many of them are early ones of each set, and which it has, in their order."""
    sizes = np.array([len(k) for k in keys], np.int64)
    owner = np.repeat(np.arange(len(keys)), sizes)
    is_early = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.array(early, np.int64)[owner]
    whole = np.concatenate([*keys, np.zeros(0, np.uint64)])
    out: list[pa.Array] = []
    for part in range(KEY_PARTS):
        own = whole % np.uint64(KEY_PARTS) == part
        ends = np.cumsum(np.concatenate(([0], np.bincount(owner[own], minlength=len(keys)))))
        out.append(pa.array(np.bincount(owner[own & is_early], minlength=len(keys)), pa.int64()))
        out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), long_array(whole[own])))
    return out


def text_id(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def rare_first(tokens: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted tokens in the order of their levels, and these levels."""
    level = levels[tokens & np.uint64(CELLS - 1)]
    order = np.argsort(level, kind="stable")
    return tokens[order], level[order]


def index_keys(tokens: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int, float]:
    """The keys of a set, how many of them, at the start, are early ones, and about how many tokens no other text has.

    Any two different sets that are similar enough have a key in common that is early
    in one of them.  Of n tokens a partner may lack n - SHARE% of n, and ``apart``
    tokens at most are in one set only.

    If a rare token is common, the first such one has only tokens of one set before
    it, ``apart`` in both sets together.  If none is, all rare tokens are in one set
    only.  Each other such token can part one pair of neighbouring common tokens, so
    the first whole pair has at most two tokens before it for each one that is in its
    own set only, and one for each of the other set.
    """
    n = len(tokens)
    lacking, apart = n - -(-SHARE * n // 100), n * 100 // SHARE - n
    tokens, level = rare_first(tokens, levels)
    r = int(np.searchsorted(level, OFTEN))
    own = float(np.exp2(-level.astype(np.float64)).sum())
    single = tokens[: min(r, lacking + 1)]
    early = apart // 2 + 1
    if r > lacking:
        return single, min(len(single), early), own
    often = tokens[r:]
    pairs = mixed(often[:-1] * FACTORS[0] + often[1:] * FACTORS[1])[: max(0, min(lacking + apart - 2 * r, 3 * apart - 3 * r) + 1)]
    early_pairs = max(0, 3 * apart // 2 - 3 * r + 1)
    return np.concatenate((single[:early], pairs[:early_pairs], single[early:], pairs[early_pairs:])), min(len(single), early) + min(len(pairs), early_pairs), own


def token_levels(docs: DataFrame) -> np.ndarray:
    """For each cell, the binary logarithm of the number of texts that have its most frequent token.

    Tokens are counted over all texts; counts of one within a batch of texts are
    left out of the sums, as in lossy counting.  The levels only decide the order in
    which tokens are indexed, never whether two texts are compared rightly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sets, size = WordHashes(), {}, 0

        def counts() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([long_array(tokens[n > 1]), pa.array(n[n > 1], pa.int64())], names=["token", "n"])

        for batch in sliced(batches):
            for text in text_bytes(batch, "_text"):
                tokens = hashes.shingles(text)
                sets[set_id(tokens)] = tokens
                size += len(tokens)
                if size > COUNTED:
                    yield counts()
                    sets, size = {}, 0
        yield counts()

    often = docs.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    cells = often.groupBy(F.col("token").bitwiseAND(CELLS - 1).cast("int").alias("cell")).agg(F.floor(F.log2(F.max("n"))).cast("byte").alias("level")).toArrow()  # CELLS rows at most
    levels = np.zeros(CELLS, np.uint8)
    levels[cells["cell"].to_numpy()] = cells["level"].to_numpy()
    return levels


def components(edges: DataFrame) -> DataFrame:
    """(id, label) for every end of the edges (a, b); the label is the least id that can be reached."""
    both = saved(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near"))
        least = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("label").alias("old"), F.least("label", "near").alias("least"))
        onward = labels.select(F.col("id").alias("least"), F.col("label").alias("onward"))
        new = saved(least.join(onward, "least", "left").select("id", "old", F.least("least", "onward").alias("label")), "labels")
        labels = new.select("id", "label")
        if new.filter("old != label").isEmpty():
            return labels


def profile(tokens: np.ndarray) -> np.ndarray:
    """How many tokens begin with each of 256 bytes; this bounds what two sets can have in common."""
    return np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256).astype(np.int32)


def similar(common: Column, n: Column) -> Column:
    """Whether two sets of ``n`` tokens in all are similar enough when they have so many in common."""
    return 100 * common >= SHARE * (n - common)


def likely(pairs: DataFrame, briefs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets may be similar enough by the sizes and profiles in ``briefs``."""
    brief = lambda x: briefs.select(F.col("set").alias(x), F.col("n").alias(f"_n{x}"), F.col("profile").alias(f"_p{x}"))
    most = F.aggregate(F.zip_with("_pa", "_pb", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    n = F.col("_na") + F.col("_nb")
    sized = pairs.join(briefs.select(F.col("set").alias("b"), F.col("n").alias("_nb")), "b").join(brief("a"), "a").filter(similar(F.least("_na", "_nb"), n)).drop("_nb")
    return saved(sized.join(brief("b"), "b").filter(similar(most, n)).select("a", "b"), "likely-pairs")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    side = lambda x: sets.select(F.col("set").alias(x), F.col("tokens").alias(f"_{x}"))
    common = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(similar(common, F.size("_a") + F.size("_b"))).select("a", "b")


def indexed(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """For each row of (_id, _text): its id, number of shingles, set, text's hash, own tokens and profile, and what ``dealt`` makes of its keys."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    schema = "doc_id long, n_shingles long, set long, text long, own double, profile array<int>"
    schema += "".join(f", early_{part} long, keys_{part} array<long>" for part in range(KEY_PARTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches):
            texts = text_bytes(batch, "_text")
            found = [hashes.shingles(t) for t in texts]
            keys = [index_keys(s, shared.value) if len(s) else (s, 0, 0.0) for s in found]
            columns = [[len(s) for s in found], [set_id(s) for s in found], [text_id(t) for t in texts]]
            profiles = pa.array([profile(s) for s in found], pa.list_(pa.int32()))
            arrays = [batch.column("_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns), pa.array([own for *_, own in keys], pa.float64()), profiles]
            arrays += dealt([k for k, *_ in keys], [early for _, early, _ in keys])
            yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in schema.split(", ")])

    return docs.mapInArrow(run, schema)


def whole_sets(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(set, tokens) of one text for each set in (set, text), in buckets of ``set``.

    A bitmap of fixed size passes over most other texts before anything is moved.
    """
    cells = texts.select(F.col("text").bitwiseAND(CELLS - 1).alias("cell")).distinct().toArrow()  # CELLS rows at most
    marks = np.zeros(CELLS, bool)
    marks[cells["cell"].to_numpy()] = True
    marked = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches):
            chosen = [t for t in text_bytes(batch, "_text") if marked.value[text_id(t) & (CELLS - 1)]]
            found = {set_id(s): s for s in map(hashes.shingles, chosen)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), long_lists(list(found.values()))], names=["set", "tokens"])

    found = docs.mapInArrow(run, "set long, tokens array<long>")
    return saved_by(found.join(texts.select("set"), "set", "left_semi").dropDuplicates(["set"]), "set", "candidate-sets")


def differences(members: DataFrame, levels: np.ndarray) -> DataFrame:
    """The first tokens in which members of a group differ from its leader.

    ``members`` has leader, set, label, least (the smallest size in the group) and
    the tokens of both sets.  Tokens that the leader lacks come first, each with the
    number of differences before it (``at``) and in all (``m``).
    """
    shared = members.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            for i in range(len(batch)):
                leader, own = (batch.column(c)[i].values.to_numpy().view(np.uint64) for c in ("_b", "_a"))
                added, _ = rare_first(np.setdiff1d(own, leader, assume_unique=True), shared.value)
                lacks = np.setdiff1d(leader, own, assume_unique=True)
                n, m = len(own), len(added) + len(lacks)
                near = (100 + SHARE) * m <= (100 - SHARE) * (n + len(leader))
                # A text that is far from the leader shares a lacking token first only with one of few differences.
                other = max(batch.column("least")[i].as_py(), -(-SHARE * n // 100))
                if not near and (100 + SHARE) * (m - len(leader) + other) > (100 - SHARE) * (n + other):
                    lacks = lacks[:0]
                tokens = np.concatenate((added, lacks))[: n * 100 // SHARE - n + 1]
                same = [batch.column(c)[i].as_py() for c in ("leader", "set", "label")]
                columns = [*(pa.array(np.full(len(tokens), v), pa.int64()) for v in (*same, n, m)), pa.array(np.full(len(tokens), near)), long_array(tokens), pa.array(np.arange(len(tokens)), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["leader", "set", "label", "n", "m", "near", "token", "at"])

    return members.mapInArrow(run, "leader long, set long, label long, n long, m long, near boolean, token long, at long")


def with_partners(members: DataFrame) -> DataFrame:
    """The members (leader, set, label, n) of a group for which it has a set of another label and of like size."""
    level = F.floor(F.log(F.col("n")) / F.log(F.lit(STEP))).cast("int")
    members = members.withColumn("_level", level)
    ends = members.groupBy("leader", "_level").agg(F.min("label").alias("_low"), F.max("label").alias("_high"))
    near = ends.withColumn("_level", F.explode(F.array(*(F.col("_level") + i for i in (-1, 0, 1)))))
    mixed_sizes = near.groupBy("leader", "_level").agg(F.min("_low").alias("_low"), F.max("_high").alias("_high")).filter("_low < _high")
    return members.join(mixed_sizes, ["leader", "_level"], "left_semi").drop("_level")


def shared_places(rows: DataFrame, part: int) -> DataFrame:
    """(key, set, leader, size) for every key of a part that a set shares with its leader; ``rows``: those of ``indexed``."""
    different = rows.dropDuplicates(["set"]).select("set", "own", f"early_{part}", F.posexplode(f"keys_{part}").alias("_at", "key"))
    keys = different.select("key", "set", F.when(F.col("_at") < F.col(f"early_{part}"), F.struct("own", "set")).alias("_early"))
    shared = keys.groupBy("key").agg(F.min("_early").alias("_least"), F.count("*").alias("size"))
    shared = shared.filter("size > 1 AND _least IS NOT NULL").select("key", F.col("_least.set").alias("leader"), "size")
    return keys.select("key", "set").join(shared, "key").filter("set != leader")


def linked_sets(docs: DataFrame, rows: DataFrame, places: DataFrame, levels: np.ndarray) -> DataFrame:
    """(id, label) of all sets of shingles that are linked with a different one.

    ``rows`` has the set, its size and profile and the text's hash of every
    document, ``places`` is what ``shared_places`` finds.
    """
    one = lambda rows, *columns: reduce(DataFrame.union, (rows.select(F.col(c).alias("set")) for c in columns)).distinct()
    known = rows.select("set", "text", F.col("n_shingles").alias("n"), "profile").join(one(places, "set", "leader"), "set", "left_semi")
    briefs = saved_by(known.dropDuplicates(["set"]), "set", "candidate-profiles")
    texts = lambda wanted: saved(briefs.select("set", "text").join(wanted, "set", "left_semi"), "candidate-texts")

    near = likely(places.select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct(), briefs)
    first = saved(components(verified(near, whole_sets(docs, texts(one(near, "a", "b"))))), "first-labels")

    # What is left: groups that the leaders haven't brought together.
    label = F.coalesce("label", "set").alias("label")
    labelled = places.filter("size > 2").join(first, F.col("set") == F.col("id"), "left").select("key", "leader", "set", label)
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).filter("_low < _high").select("key")
    members = labelled.join(open_keys, "key").select("leader", "set", "label").distinct()
    members = with_partners(members.join(briefs.select("set", "n"), "set"))

    # Members are compared with each other where that takes no more rows than their differences.
    groups = members.groupBy("leader").agg(F.min("n").alias("least"), (2 * F.count("*") * (F.count("*") - 1) <= F.sum("n")).alias("few"))
    members = saved(members.join(groups, "leader"), "open-groups")
    x, y = (members.filter("few").select("leader", F.col("set").alias(s), F.col("label").alias(f"_l{s}"), F.col("n").alias(f"_n{s}")) for s in "ab")
    apart = (F.col("a") < F.col("b")) & (F.col("_la") != F.col("_lb")) & similar(F.least("_na", "_nb"), F.col("_na") + F.col("_nb"))
    near = likely(x.join(y, "leader").filter(apart).select("a", "b").distinct(), briefs)
    many = members.filter("NOT few")
    sets = whole_sets(docs, texts(one(near, "a", "b").union(one(many, "set", "leader"))))

    compared = many.join(sets.select("set", F.col("tokens").alias("_a")), "set")
    compared = compared.join(sets.select(F.col("set").alias("leader"), F.col("tokens").alias("_b")), "leader")
    apart = saved(differences(compared.select("leader", "set", "label", "least", "_a", "_b"), levels), "differences")
    side = lambda rows, x: rows.select("leader", "token", *(F.col(c).alias(f"{c}_{x}") for c in ("set", "label", "n", "m", "at")))
    most = (100 - SHARE) * (F.col("n_a") + F.col("n_b")) / (100 + SHARE)  # tokens that only one of two similar sets has
    early = (2 * F.col("at_a") <= F.col("m_a") - F.col("m_b") + most) & (2 * F.col("at_b") <= F.col("m_b") - F.col("m_a") + most)
    pairs = []
    for part in range(PARTS):
        some = apart.filter(F.pmod("token", F.lit(PARTS)) == part)
        met = side(some.filter("NOT near"), "a").join(side(some, "b"), ["leader", "token"]).filter((F.col("label_a") != F.col("label_b")) & early)
        pairs.append(saved(met.select(F.least("set_a", "set_b").alias("a"), F.greatest("set_a", "set_b").alias("b")).distinct(), "open-pairs"))
    more = verified(near.union(likely(reduce(DataFrame.unionByName, pairs).distinct(), briefs)), sets)
    of = lambda x: first.select(F.col("id").alias(x), F.col("label").alias(f"_{x}"))
    bridges = more.join(of("a"), "a", "left").join(of("b"), "b", "left").select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b"))
    second = components(bridges).toDF("label", "_onward")
    merged = first.join(second, "label", "left").select("id", F.coalesce("_onward", "label").alias("label"))
    alone = second.join(first.select("id"), F.col("label") == F.col("id"), "left_anti").toDF("id", "label")
    return merged.unionByName(alone)


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when their sets of ``WORDS``-word shingles have a Jaccard
    similarity of ``SHARE`` per cent or more.  A component is what links reach, and
    its id the least document id in it.

    Null texts and texts without words have no shingles and are linked with
    nothing.  Repeated rows are linked.  A null id is never a component's id, unless
    all its documents have none.  An empty table gives no rows; other columns are
    ignored.
    """
    source = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))

    levels = token_levels(source)

    def keyed() -> tuple[DataFrame, DataFrame]:
        rows = saved(indexed(source, levels), "document-keys")
        places = [saved(shared_places(rows, part), "places-of-part") for part in range(KEY_PARTS)]
        return rows.select("doc_id", "n_shingles", "set", "text", "profile"), reduce(DataFrame.unionByName, places)

    rows, places = saved_results(keyed, "document-sets", "shared-keys")
    labels = saved_result(lambda: linked_sets(source, rows, places, levels), "linked-sets")
    rows = saved(rows.join(labels, F.col("set") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("label", "set").alias("label")), "document-labels")
    least = rows.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    own: Column = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(least, "label").select("doc_id", "n_shingles", own.alias("component_id"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))
