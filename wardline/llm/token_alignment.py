"""Align the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text_arrays import in_blocks

#: How a byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a byte-level vocabulary writes as the character of the same number; the others follow from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPACE_MARK = "▁"

TEXT_COLUMNS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, counts array<long>"


class ByteTokenizer:
    """A byte-level BPE from its JSON definition; special tokens within texts are plain text."""

    def __init__(self, definition: str):
        import tiktoken

        spec = json.loads(definition)
        special = {t["content"] for t in spec["added_tokens"]}
        characters = {chr(b): b for b in PRINTED}
        characters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(PRINTED))}
        ranks = {bytes(characters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text after a space."""
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A piece vocabulary with byte fallback from its model file's content. It puts a space before each text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.tokens = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token of A, then of B: the index of its group's last B token among them all.

    ``ends_a`` and ``ends_b`` are the ascending ends of two cuts of the same
    bytes. Each token points to the token that overlaps it and reaches
    farthest right; of two that end together, B's is the last and points to
    itself. Each pass replaces a pointer by its target's pointer and so doubles
    the distance, until all point to the last token of their group.
    """
    n = len(ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    itself = n + np.arange(len(ends_b))
    successor = np.concatenate([n + np.searchsorted(ends_b, ends_a), np.where(ends_a[over_b] > ends_b, over_b, itself)])
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            return successor
        successor = further


class Aligner:
    """Aligns blocks of texts with one pair of tokenizers."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.a, self.b = ByteTokenizer(byte_definition), PieceTokenizer(piece_model)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x.tokens], np.int64) for x in (self.a, self.b))
        self.most = max(len(self.sizes_a), len(self.sizes_b))
        self.written = [b"%d%c" % (i, sign) for sign in b",|;" for i in range(self.most)]

    def usable(self, text: str, a: list[int], b: list[int]) -> bool:
        whole = (" " + text).encode("utf-8", "surrogatepass")
        return bool(text) and all(b"".join(map(x.tokens.__getitem__, ids)) == whole for x, ids in ((self.a, a), (self.b, b)))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text (n_a, n_b, n_groups, n_links, digest of the groups, id pairs linked, how often)."""
        coded = list(zip(self.a.encode(texts), self.b.encode(texts)))
        coded = [(a, b) if self.usable(t, a, b) else ([], []) for t, (a, b) in zip(texts, coded)]
        bounds_a, bounds_b = (np.cumsum([0] + [len(x[k]) for x in coded]) for k in (0, 1))
        ids_a, ids_b = (np.fromiter((i for x in coded for i in x[k]), np.int64, count=n[-1]) for k, n in ((0, bounds_a), (1, bounds_b)))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])

        # A group is known by its last tokens: last_a and last_b end at the same byte.
        last = last_of_group(ends_a, ends_b)
        n = len(ids_a)
        last_b = np.flatnonzero(last[n:] == n + np.arange(len(ids_b)))
        last_a = np.searchsorted(ends_a, ends_b[last_b])
        group = np.searchsorted(last_b, last - n)

        # The groups' ids in order, each with the sign that follows it: A's tokens, then B's, group by group.
        first_b = np.concatenate([[0], last_b + 1])
        sign_a, sign_b = np.zeros(n, np.int64), np.zeros(len(ids_b), np.int64)
        sign_a[last_a], sign_b[last_b] = self.most, 2 * self.most
        listed = np.empty(n + len(ids_b), np.int64)
        listed[np.arange(n) + first_b[group[:n]]] = ids_a + sign_a
        listed[np.arange(len(ids_b)) + last_a[group[n:]] + 1] = ids_b + sign_b

        bounds_group = np.searchsorted(last_b, bounds_b)
        linked = (ids_a[last_a] << 32) | ids_b[last_b]
        for i in range(len(texts)):
            from_a, to_a, from_b, to_b = bounds_a[i], bounds_a[i + 1], bounds_b[i], bounds_b[i + 1]
            text = b"".join(map(self.written.__getitem__, listed[from_a + from_b : to_a + to_b].tolist()))[:-1]
            pairs, counts = np.unique(linked[bounds_group[i] : bounds_group[i + 1]], return_counts=True)
            links = int(counts.sum())
            yield int(to_a - from_a), int(to_b - from_b), int(bounds_group[i + 1] - bounds_group[i]), links, hashlib.sha256(text).hexdigest() if text else "", pairs, counts


@lru_cache(maxsize=1)
def aligner(byte_definition: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_definition, piece_model)


def as_lists(parts: list[np.ndarray]) -> pa.Array:
    """One list of 64-bit integers for each array."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(p) for p in parts]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)))


def aligned(docs: DataFrame, byte_definition: str, piece_model: bytes) -> DataFrame:
    """One row per document with its groups and the id pairs that end together, as in TEXT_COLUMNS."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = aligner(byte_definition, piece_model), TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in in_blocks(batch.column("text").to_pylist()):
                *numbers, groups, pairs, counts = zip(*known.align(texts))
                ids = batch.column("doc_id").slice(first, len(texts))
                columns = [pa.array(np.arange(row, row + len(texts))), ids, *(pa.array(x, pa.int64()) for x in numbers), pa.array(groups, pa.string()), as_lists(pairs), as_lists(counts)]
                row += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, TEXT_COLUMNS)


def pair_counts(texts: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair, and whether no other pair of its B id has more."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = (batch.column(c).flatten().to_numpy() for c in ("pairs", "counts"))
            each, place = np.unique(pairs, return_inverse=True)
            sums = np.zeros(len(each), np.int64)
            np.add.at(sums, place, counts)
            yield pa.RecordBatch.from_arrays([pa.array(each), pa.array(sums)], ["pair", "n"])

    totals = stored(texts.select("pairs", "counts").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    b = F.col("pair").bitwiseAND((1 << 32) - 1)
    highest = totals.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))
    return totals.join(highest, b == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def alignment(docs: DataFrame, byte_definition: str, piece_model: bytes, frequent_pairs: int = 1 << 19) -> DataFrame:
    """How the tokens of a byte-level tokenizer A and a piece tokenizer B line up in each document.

    The byte offsets where tokens of both end cut a text into groups. An A and a
    B token that end together are a link. Returns per document ``doc_id``,
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose
    id pair is the commonest of its B id in the corpus, ties included),
    ``count_sum`` (over its links, how many links of the corpus hold that id
    pair) and ``groups_sha256``, the digest of all groups' ids in order.

    The commonest pairs, at most ``frequent_pairs``, are looked up in a table
    that every task holds. The rest are joined, so any number of pairs works.

    Needs ``doc_id`` and ``text``; other columns are ignored. A text that is
    null or empty, or that a tokenizer doesn't give back byte for byte, has no
    tokens: its numbers are 0 and its digest is ''. Repeated rows are counted
    and returned as they are, with a null id too. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = stored(aligned(docs, byte_definition, piece_model), "aligned")
    totals = stored(pair_counts(texts), "pairs")

    # The least power of two that few enough pairs reach; one row for each power comes to the driver.
    powers = totals.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*").alias("n")).collect()
    least, kept = 64, 0
    for power, n in sorted(powers, reverse=True):
        if kept + n > frequent_pairs:
            break
        least, kept = power, kept + n
    frequent = F.floor(F.log2("n")) >= least
    found = totals.where(frequent).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.int64), found["best"].to_numpy(bool)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, best = shared.value
        for batch in batches:
            pairs, counts = (batch.column(c).flatten().to_numpy() for c in ("pairs", "counts"))
            sizes = np.diff(batch.column("pairs").offsets.to_numpy())
            owner = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.searchsorted(known, pairs)
            hit = np.append(known, -1)[at] == pairs
            at = at[hit]
            sums, bests = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, owner[hit], counts[hit] * total[at])
            np.add.at(bests, owner[hit], counts[hit] * best[at])
            ends = np.cumsum(np.bincount(owner[~hit], minlength=batch.num_rows))[:-1]
            rest = (np.split(x[~hit], ends) for x in (pairs, counts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in plain), pa.array(bests), pa.array(sums), *map(as_lists, rest)], [*plain, "n_best", "count_sum", "pairs", "counts"])

    plain = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    kinds = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long, pairs array<long>, counts array<long>"
    weighed = stored(texts.mapInArrow(weigh, kinds), "weighed")

    rare = weighed.select("row", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("times"))
    rare = rare.join(totals.where(~frequent), "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")
    )
    return weighed.join(rare, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )
