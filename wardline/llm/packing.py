"""Pack documents into token sequences of one length by concatenation and cutting."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored

#: An encoder forgets its words beyond so many, which bounds its memory to about 75 MB.
MAX_KNOWN = 500_000
#: These separate words for str.split, but not for the tokenizers served here.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit values, encoding each distinct word once.

    Each task has an encoder of its own, so no words outlive it in a Python worker.

    Only for tokenizers that fold case, drop white space and never merge across
    it: the ids of a text are then those of its words, one after the other, and
    a full stop or comma after a letter stands for itself.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words, known = text.split(), self.known
        new = set(words).difference(known)
        if new:
            if len(known) > MAX_KNOWN:
                known.clear()
                new = set(words)
            parts = {w: self.parts(w) for w in new}
            self.learn({p for x in parts.values() for p in x}.difference(known))
            for word, x in parts.items():
                known[word] = b"".join(map(known.__getitem__, x))
        return b"".join(map(known.__getitem__, words))

    @staticmethod
    def parts(word: str) -> list[str]:
        """The word in lower case, with a last comma or full stop by itself."""
        word = word.lower() if word.isascii() else word
        return [word[:-1], word[-1]] if word[-1] in ",." and len(word) > 1 and word[-2].isalpha() else [word]

    def learn(self, words: set[str]) -> None:
        order = []
        for word in words:
            if word.isascii() and word.isalpha():  # one run of letters, which the merges take as it is
                self.known[word] = np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()
            else:
                order.append(word)
        if order:
            coded = self.tokenizer.encode(order, is_pretokenized=True, add_special_tokens=False)
            ids, owner = np.array(coded.ids, "<u4"), np.array([-1 if w is None else w for w in coded.word_ids], np.int64)
            ends = np.searchsorted(owner, np.arange(len(order) + 1))
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(order, ends, ends[1:]))


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id`` after them, and where it starts within its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = WordEncoder(tokenizer_json), TaskContext.get().partitionId(), 0
        last = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [encoder.encode(t or "") + last for t in rows.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "part_start", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, part int, part_start long, doc_tokens long, ids binary")


def cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut every document where a window of ``length`` tokens ends."""
    for batch in batches:
        rows = []
        for doc, begin, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "global_start", "doc_tokens", "ids"))):
            at = 0
            while at < n:
                sequence, offset = divmod(begin + at, length)
                size = min(n - at, length - offset)
                rows.append((doc, at, size, n, sequence, offset, ids[4 * at : 4 * (at + size)]))
                at += size
        columns = list(zip(*rows)) or [[]] * 7
        kinds = [pa.int64()] * 6 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document within a sequence of ``length`` tokens.

    All documents form one long stream of tokens that is cut every ``length``
    tokens, so only the last sequence is short. The first pass writes the ids
    and each document's start within its partition. The partition totals, one
    row each, give every partition's start in the stream. The second pass cuts.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is a document of the end id alone. Repeated rows are packed as they
    are, and an empty table gives no rows. ``ids`` holds little-endian unsigned
    32-bit values.
    """
    coded = stored(tokenized(docs, tokenizer_json, end_id), "tokens")
    totals = coded.groupBy("part").agg(F.sum("doc_tokens").alias("total")).orderBy("part").collect()
    starts, at = [], 0
    for row in totals:
        starts.append((row["part"], at))
        at += row["total"]
    offsets = docs.sparkSession.createDataFrame(starts, "part int, begins long")
    placed = coded.join(F.broadcast(offsets), "part").select("doc_id", (F.col("begins") + F.col("part_start")).alias("global_start"), "doc_tokens", "ids")
    return placed.mapInArrow(lambda b: cut(b, length), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
