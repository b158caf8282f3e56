"""Packing documents into training sequences by harmonic classes.

A piece of length between ``capacity / (j + 1)`` and ``capacity / j`` belongs to
class ``j``, and a sequence of that class takes exactly ``j`` pieces.  So a
worker needs no search and no view of other workers: it keeps one open sequence
per class.  A long document first fills whole sequences; a tail that would leave
room in its class is cut down to the size that fills the next class exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, sliced, text_bytes

ID_BYTES = 4
MOST_WORDS = 400_000  # words, and pieces of words, whose ids a task remembers, some 80 MB each
BLOCK = 10  # bytes of text, for each remembered word, whose new words are looked up together
ENCODED = 10_000  # words that are looked up together
SIMPLE = re.compile(r"[!-&(-~ß-öø-ÿ]+")  # signs, digits and letters that don't depend on their neighbours; an apostrophe does
PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|\n|[^a-zß-öø-ÿ0-9\n]+")
BORDER = b"\xff" * ID_BYTES  # between the ids of words; no id is that large
_tokenizers: dict[int, "WordIds"] = {}


class WordIds(dict):
    """Token ids of words between white space, as little-endian 32-bit bytes.

    The tokenizer never joins text across white space, so the ids of a text are
    those of its words in turn, and a word needs encoding only once.  Most new words
    consist of known pieces with other signs or capitals.  So where the tokenizer
    ignores case and cuts words at digits and signs, it encodes each piece once.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.most = MOST_WORDS
        self.pieces: dict[str, bytes] = {}
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]  # these are never cut
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a piece
        self.last[[i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self.cuts = b"".join(self._each(["abé", "1", "2", "?!", "b"])) == self._each(["AbÉ12?!B"])[0]

    def forget(self) -> None:
        self.clear()
        self.pieces.clear()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text; the new words of many texts are encoded in one call."""
        block, size = [], 0
        for text in texts:
            block.append(text.split())
            size += len(text)
            if size >= BLOCK * self.most:
                yield from self._encoded(block)
                block, size = [], 0
        yield from self._encoded(block)

    def _encoded(self, block: list[list[bytes]]) -> Iterator[bytes]:
        used = set().union(*block)
        new = list(used.difference(self))
        if len(self) + len(new) > self.most:
            # Frequent words are in this block too, so they stay; most others were seldom used.
            kept = [(w, self[w]) for w in used.intersection(self)]
            self.clear()
            self.update(kept)
        for part in (new[i : i + ENCODED] for i in range(0, len(new), ENCODED)):
            self._learn(part)
        for words in block:
            yield b"".join(map(self.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        text = b"\n".join(words).decode("utf-8", "replace").lower()
        cuts = self.cuts and not any(t in text for t in self.added)
        cut = {w: t for w, t in zip(words, text.split("\n")) if SIMPLE.fullmatch(t)} if cuts else {}
        whole = [w for w in words if w not in cut]
        self.update(zip(whole, self._each([w.decode("utf-8", "replace") for w in whole])))
        found = PIECES.findall("\n".join(cut.values()))
        used = set(found)
        if len(self.pieces) + len(used) > self.most:
            self.pieces.clear()
        new = list(used.difference(self.pieces, "\n"))
        self.pieces.update(zip(new, self._joined(new)))
        self.pieces["\n"] = BORDER
        self.update(zip(cut, b"".join(map(self.pieces.__getitem__, found)).split(BORDER)))

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, from one text of them all if the ids show where pieces end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = (ID_BYTES * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        if len(ends) != len(pieces):
            return self._each(pieces)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


def word_ids(definition: str, most: int = MOST_WORDS) -> WordIds:
    """The encoder of a tokenizer definition, kept for later tasks of the same worker, without the words of earlier ones."""
    key = hash(definition)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers.clear()
        _tokenizers[key] = WordIds(definition)
    _tokenizers[key].forget()
    _tokenizers[key].most = most
    return _tokenizers[key]


def cut_tail(length: int, capacity: int, smallest: int, slack: float) -> list[int]:
    """Cut a tail shorter than ``capacity`` into pieces that waste at most ``slack`` of a sequence.

    Pieces shorter than ``smallest`` are never cut further.
    """
    pieces = []
    while length >= smallest:
        fits = capacity // length
        if capacity - fits * length <= slack * capacity:
            break
        pieces.append(capacity // (fits + 1))
        length -= pieces[-1]
    return pieces + [length] * (length > 0)


class Packer:
    """The open sequences of one worker."""

    def __init__(self, capacity: int, first_id: int, smallest: int = 64, slack: float = 0.01) -> None:
        self.capacity, self.smallest, self.slack = capacity, smallest, slack
        self.next_id = first_id
        self.open: dict[int, list[tuple]] = {}
        self.filled: dict[int, int] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Rows (document, start, length, sequence, offset) of one sequence."""
        offset = 0
        for doc, start, length in pieces:
            yield doc, start, length, self.next_id, offset
            offset += length
        self.next_id += 1

    def add(self, doc: int, length: int) -> Iterator[tuple]:
        """Place a document; yields the pieces of all sequences that this fills."""
        whole = length - length % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self.close([(doc, start, self.capacity)])
        start = whole
        for piece in cut_tail(length - whole, self.capacity, self.smallest, self.slack):
            # Class 0 takes the short pieces, for as long as they fit.
            kind = self.capacity // piece if piece >= self.smallest else 0
            if kind == 0 and self.filled.get(0, 0) + piece > self.capacity:
                yield from self.close_class(0)
            self.open.setdefault(kind, []).append((doc, start, piece))
            self.filled[kind] = self.filled.get(kind, 0) + piece
            if kind and len(self.open[kind]) == kind:
                yield from self.close_class(kind)
            start += piece

    def close_class(self, kind: int) -> Iterator[tuple]:
        self.filled[kind] = 0
        yield from self.close(self.open.pop(kind))

    def finish(self) -> Iterator[tuple]:
        """Join what is left in the open sequences end to end; only the last one stays short."""
        pieces, room = [], self.capacity
        for doc, start, length in (p for kind in sorted(self.open) for p in self.open[kind]):
            while length:
                part = min(length, room)
                pieces.append((doc, start, part))
                start, length, room = start + part, length - part, room - part
                if not room:
                    yield from self.close(pieces)
                    pieces, room = [], self.capacity
        if pieces:
            yield from self.close(pieces)
        self.open.clear()


def pack(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1, remembered: int = MOST_WORDS) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` token ids.

    Columns: ``doc_id``; ``start`` and ``length`` of the piece within its
    document; ``doc_tokens``, the document's ids with the closing ``end_id``;
    ``sequence_id`` and the ``offset`` in that sequence; ``ids``, the piece's ids
    as little-endian 32-bit bytes.  Each task packs its own documents, so nothing
    is shuffled, and a task that runs again gives the same sequences.  It remembers the
    ids of ``remembered`` words and as many pieces; fewer take less memory, but more time.

    A null or empty text is a document of ``end_id`` alone.  Repeated rows are
    packed each; an empty table gives no rows; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = source.select("doc_id").schema
    for name in ("start", "length", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")
    schema = schema.add("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(definition.value, remembered)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4").tobytes()
        waiting: dict[int, tuple] = {}  # documents with pieces in open sequences
        count, kind = 0, None

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            docs_of = [waiting[p[0]] for p in placed]
            columns = [
                pa.array([d[0] for d in docs_of], kind),
                *(pa.array(c, pa.int64()) for c in ([p[1] for p in placed], [p[2] for p in placed], [len(d[1]) // ID_BYTES for d in docs_of], [p[3] for p in placed], [p[4] for p in placed])),
                pa.array([d[1][ID_BYTES * p[1] : ID_BYTES * (p[1] + p[2])] for d, p in zip(docs_of, placed)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in sliced(batches):
            kind = batch.schema.field("doc_id").type
            names = batch.column("doc_id").to_pylist()
            placed = []
            for name, ids in zip(names, encoder.encode(text_bytes(batch, "text"))):
                waiting[count] = (name, ids + end)
                placed.extend(packer.add(count, len(ids) // ID_BYTES + 1))
                count += 1
            yield rows(placed)
            used = {p[0] for pieces in packer.open.values() for p in pieces}
            waiting = {k: v for k, v in waiting.items() if k in used}
        encoder.forget()
        if count:
            yield rows(list(packer.finish()))

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
