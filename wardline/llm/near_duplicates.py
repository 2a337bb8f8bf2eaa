"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import components
from wardline.llm.storage import stored
from wardline.llm.text_arrays import Words, in_blocks, mix, shingles

#: Document frequencies are counted in so many slots of the shingle hash.
SLOT_BITS = 18
#: The bits that name a sample.
NAME = np.uint32(0xFFF)


def counted_shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, 32-bit shingle hash, count), sorted by both, each pair once."""
    owner, values = shingles(Words(texts), size)
    pairs, counts = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (values >> np.uint64(32)), return_counts=True)
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), counts


def slot(values: np.ndarray) -> np.ndarray:
    return values >> np.uint32(32 - SLOT_BITS)


def inverse_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """The IDF of each slot, from the number of documents with a shingle in it.

    The result has one value for each slot whatever the corpus size. Chance
    meetings in a slot are as large a share of the documents at every size, so
    they lower all weights alike; only shingles that far more documents hold
    stand out. The logarithm is damped, else the few changed shingles of a copy
    would outweigh what a large group of copies has in common.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(1 << SLOT_BITS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, texts in in_blocks(batch.column("text").to_pylist()):
                owner, values, _ = counted_shingles(texts, size)
                once = np.unique((owner << SLOT_BITS) | slot(values))
                held += np.bincount(once & ((1 << SLOT_BITS) - 1), minlength=len(held))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(held[used], n))], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros((1 << SLOT_BITS) + 1)
    held[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy()
    return (1 + np.log(max(held[-1], 1) / np.maximum(held[:-1], 1)) / 10).astype(np.float32)


class WeightedSampler:
    """Consistent weighted sampling: equal samples are at least as likely as two weighted sets are similar.

    For each hash function every element draws a number from the exponential
    distribution by its own hash and divides it by its weight; the element with
    the least result is the sample (Moulton and Jiang, 2018). Where two sets
    weigh their common elements alike, equal samples are as likely as their
    weighted Jaccard similarity says, and more likely elsewhere. The lower bits
    of a result hold bits of the element's hash, which name the sample.
    """

    def __init__(self, samples: int, seed: int = 7):
        self.multipliers = np.random.default_rng(seed).integers(1 << 62, 1 << 63, samples, np.uint64) | np.uint64(1)

    def samples(self, values: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A row for each set that begins at ``starts``, a column for each hash function."""
        spread, scale = mix(values.astype(np.uint64) + np.uint64(1)), -1 / weights.astype(np.float32)
        names = spread.astype(np.uint32) & NAME
        out = np.empty((len(starts), len(self.multipliers)), np.uint32)
        for k, m in enumerate(self.multipliers):
            # The upper 24 bits, which a float holds exactly, as a number between 0 and 1.
            uniform = (((spread * m) >> np.uint64(40)).astype(np.int32) | 1).astype(np.float32) * np.float32(2**-24)
            # Positive floats are in the same order as their bits.
            drawn = (np.log(uniform) * scale).view(np.uint32)
            out[:, k] = np.minimum.reduceat((drawn & ~NAME) | names, starts) & NAME
        return out


def signatures(docs: DataFrame, idf: np.ndarray, size: int, bands: int, rows: int) -> DataFrame:
    """Per document: a digest of its text and one key for each band of samples (null without words)."""
    sampler, salt = WeightedSampler(bands * rows), np.arange(1, bands + 1, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, texts in in_blocks(batch.column("text").to_pylist(), 1 << 19):
                owner, values, counts = counted_shingles(texts, size)
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                keys = np.zeros((len(starts), bands), np.uint64) + salt
                if len(starts):
                    samples = sampler.samples(values, counts * idf[slot(values)], starts).astype(np.uint64)
                    for k in range(rows):
                        keys = mix(keys ^ samples[:, k::rows]) + salt
                signed = [None] * len(texts)
                for i, row in zip(owner[starts], keys.view(np.int64)):
                    signed[i] = row
                digests = [blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first : first + len(texts)]), pa.array(digests, pa.binary()), pa.array(signed, pa.list_(pa.int64()))],
                    ["doc_id", "digest", "keys"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest binary, keys array<long>")


def weighted_sets(docs: DataFrame, idf: np.ndarray, size: int) -> DataFrame:
    """Per document its shingle hashes in ascending order and their weights, packed."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, texts in in_blocks(batch.column("text").to_pylist()):
                owner, values, counts = counted_shingles(texts, size)
                weights = (counts * idf[slot(values)]).astype(np.float32)
                ends = np.searchsorted(owner, np.arange(len(texts) + 1))
                spans = list(zip(ends, ends[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first : first + len(texts)]), pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([weights[a:b].tobytes() for a, b in spans], pa.binary())],
                    ["id", "shingles", "weights"],
                )

    return docs.select("doc_id", "text").mapInArrow(weigh, "id long, shingles binary, weights binary")


def similarity(a: bytes, a_weights: bytes, b: bytes, b_weights: bytes) -> float:
    """Weighted Jaccard similarity: the sum of least weights over the sum of largest."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    v, w = np.frombuffer(a_weights, np.float32), np.frombuffer(b_weights, np.float32)
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    same = y[at] == x
    common = np.minimum(v[same], w[at[same]]).sum(dtype=np.float64)
    return float(common / (v.sum(dtype=np.float64) + w.sum(dtype=np.float64) - common))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact weighted similarity to each pair (a, b)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("s", "v", "t", "w")]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array([similarity(*x) for x in zip(*columns)], pa.float64())], ["a", "b", "similarity"])

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("s"), F.col("weights").alias("v"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("t"), F.col("weights").alias("w"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "s", "v", "t", "w").mapInArrow(compare, "a long, b long, similarity double")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, size: int = 5, bands: int = 28, rows: int = 8) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest id among its exact and near copies.

    Two texts are linked if their runs of ``size`` words, weighted by TF-IDF,
    have a weighted Jaccard similarity of ``threshold`` or more. At the
    defaults texts of similarity 0.8 share a band with probability 0.994, those of
    0.85 with 0.9998, and those of 0.6, which are only compared in vain, with 0.38.

    Exact copies are one text from the start. Within a band's bucket each text
    is compared with the smallest id. Those that turn out unlike it are then
    compared with the rest of the bucket, except where the triangle inequality
    of the Jaccard distance rules a link out. So a bucket of many copies costs
    one comparison for each, and no link within a bucket is lost.

    Needs ``doc_id`` and ``text``; other columns are ignored. Texts
    without words have exact copies only, a null text counting as empty; texts
    of under ``size`` words are compared whole. Repeated rows give equal rows; a null id gives a null class.
    """
    known = docs.where("doc_id is not null")
    idf = inverse_frequencies(docs, size)
    signed = stored(signatures(known, idf, size, bands, rows), "signatures")
    texts = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")), "distinct-texts")

    keyed = texts.select("id", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(keyed.join(buckets, "key").where("id <> leader"), "buckets")
    pairs = members.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    candidates = members.select("id").union(members.select("leader")).distinct()
    sets = stored(weighted_sets(known.join(candidates, known["doc_id"] == candidates["id"], "left_semi").dropDuplicates(["doc_id"]), idf, size), "weighted-sets")
    first = stored(compared(pairs, sets), "compared")

    near = members.join(first, (members["leader"] == first["a"]) & (members["id"] == first["b"])).select("key", "id", "similarity")
    unlike = near.where(F.col("similarity") < threshold).select("key", F.col("id").alias("a"), F.col("similarity").alias("a_similarity"))
    others = near.select("key", F.col("id").alias("b"), F.col("similarity").alias("b_similarity"))
    possible = (F.abs(F.col("a_similarity") - F.col("b_similarity")) <= 1 - threshold + 1e-6) & ((F.col("b_similarity") >= threshold) | (F.col("a") < F.col("b")))
    rest = unlike.join(others, "key").where(possible & (F.col("a") != F.col("b"))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    second = compared(rest.join(first, ["a", "b"], "left_anti"), sets)

    classes = components(first.union(second).where(F.col("similarity") >= threshold).select("a", "b"))
    named = texts.join(classes, "id", "left").select("digest", F.coalesce("class_id", "id").alias("class_id"))
    found = signed.join(named, "digest").select(F.col("doc_id").alias("id"), "class_id").distinct()
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
