"""A document classifier on learned vectors of hashed words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import labelled_sample
from wardline.llm.text_arrays import SPACE, Words, in_blocks, mix

BUCKET_BITS = 18
GRAMS = (3, 5)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every word and every n-gram of bytes in a word with its borders.

    Case and symbols are kept, since shouting and stray marks tell much about quality.
    """
    words = Words(texts, ~SPACE, fold_case=False)
    shift = np.uint64(64 - BUCKET_BITS)
    owners, buckets = [words.text_of_word()], [words.hashes() >> shift]
    space = SPACE[words.data]
    data = np.where(space, np.uint8(32), words.data).astype(np.uint64)
    inner = np.concatenate([[0], np.cumsum(space)])
    text_of_byte = np.repeat(np.arange(len(texts)), np.diff(words.begins))
    for n in GRAMS:
        size = len(data) - n + 1
        if size <= 0:
            continue
        code = np.zeros(size, np.uint64)
        for k in range(n):
            code |= data[k : k + size] << np.uint64(8 * k)
        whole = np.flatnonzero(inner[n - 1 : n - 1 + size] == inner[1 : 1 + size])
        owners.append(text_of_byte[whole + 1])
        buckets.append(mix(code[whole] + np.uint64(n)) >> shift)
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 16, epochs: int = 12, rate: float = 0.5, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent on bucket vectors and a softmax over two classes.

    An example is its distinct buckets and their shares of the document.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    output = np.zeros((dimensions + 1, 2), np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            buckets, shares = examples[i]
            document = np.append(shares @ vectors[buckets], np.float32(1))
            scores = document @ output
            chances = np.exp(scores - scores.max())
            chances /= chances.sum()
            chances[labels[i]] -= 1
            step = rate * (1 - done / steps)
            pull = output[:-1] @ chances
            output -= step * np.outer(document, chances)
            vectors[buckets] -= step * len(buckets) ** 0.5 * np.outer(shares, pull)
            done += 1
    return vectors, output


def example_features(sample: DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Features of a bounded sample of labelled documents, made on executors and gathered on the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for text in batch.column("text").to_pylist():
                buckets, counts = np.unique(features([text or ""])[1], return_counts=True)
                packed.append((buckets.astype(np.int32).tobytes(), (counts / max(1, counts.sum())).astype(np.float32).tobytes()))
            columns = list(zip(*packed)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), batch.column("label")], ["buckets", "shares", "label"])

    rows = sample.select("text", "label").mapInArrow(extract, "buckets binary, shares binary, label int").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["buckets"])))
    return [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows], np.array([r["label"] for r in rows], np.int64)


def scored(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2000) -> DataFrame:
    """Score every document between 0 and 1: how likely its ``label`` is 1. Returns doc_id and score.

    Learns from at most ``per_class`` documents of each label value in
    ``labels`` (doc_id and ``label``); the shares of the values in all of
    ``labels`` then correct the scores. The mean of the vectors and the softmax
    are both linear up to the last step, so each bucket's vector and the output
    weights are multiplied once and scoring adds one number for each feature.

    Needs ``doc_id`` and ``text``; others are ignored. A null text counts as
    empty, and an empty text is scored by the constant alone. If a label value
    has no examples, every score is the share of label 1, or 0.5 without labels.
    """
    counts = {r[label]: r["count"] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    weights, constant = np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    if len(counts) == 2:
        examples, truth = example_features(labelled_sample(docs, labels, label, per_class))
        if len(set(truth.tolist())) == 2:
            vectors, output = train(examples, truth)
            change = output[:, 1] - output[:, 0]
            weights, constant = vectors @ change[:-1], float(change[-1])
            constant += np.log(counts[1] / counts[0]) - np.log(truth.sum() / (len(truth) - truth.sum()))
    elif counts:
        constant = 20.0 if 1 in counts else -20.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, texts in in_blocks(batch.column("text").to_pylist(), 1 << 19):
                owner, buckets = features(texts)
                number = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
                out[first : first + len(texts)] = np.bincount(owner, weights[buckets], len(texts)) / number
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-(out + constant))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
