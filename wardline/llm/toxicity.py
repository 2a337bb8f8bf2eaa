"""Toxicity scores from weak supervision: many voters, a generative model of their errors, a linear classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import labelled_sample
from wardline.llm.text_arrays import Words, in_blocks, mix

#: Insults that vote from the start. The labelled texts add more words and word beginnings, in any language.
LEXICON = (
    "idiot moron imbecile stupid dumb loser clown scum trash garbage worthless pathetic disgusting filthy vermin ugly coward liar fool jerk "
    "bastard bitch asshole crap shit fuck fucking"
).split()
#: Word beginnings of so many bytes are patterns that can vote; None stands for the whole word.
BEGINNINGS = (None, 4, 5, 6, 7)
MAX_VOTERS = 400
#: How often a voter is taken to be right before its votes are seen; counts like two votes.
TRUST = 0.9
#: More independent votes than this say no more than this many.
MOST_COUNTED = 6


def marks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, mark): hashes of all words and word beginnings."""
    words = Words(texts)
    owner = words.text_of_word()
    long = [np.arange(len(owner)) if n is None else np.flatnonzero(words.end - words.start > n) for n in BEGINNINGS]
    found = [mix(words.hashes(n)[at] + np.uint64(n or 0)) for n, at in zip(BEGINNINGS, long)]
    return np.concatenate([owner[at] for at in long]), np.concatenate(found)


def sample_marks(sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct marks of each document of a bounded labelled sample, and its labels."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.unique(marks([t or ""])[1]).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("label")], ["marks", "label"])

    rows = sample.select("text", "label").mapInArrow(extract, "marks binary, label int").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["marks"])))
    return [np.frombuffer(r["marks"], np.uint64) for r in rows], np.array([r["label"] for r in rows], np.int64)


def choose_voters(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The lexicon, and the marks that tell toxic documents best.

    A mark must occur in three toxic documents and be over ten times as frequent
    there. Candidates come by their log odds times the root of their number, so
    a short beginning that covers many words goes before each of them.
    """
    every, at = np.unique(np.concatenate([*documents, np.zeros(0, np.uint64)]), return_inverse=True)
    toxic = np.repeat(labels, [len(d) for d in documents]).astype(bool)
    bad, good = np.bincount(at[toxic], minlength=len(every)), np.bincount(at[~toxic], minlength=len(every))
    odds = np.log((bad + 0.5) / (labels.sum() + 1)) - np.log((good + 0.5) / ((1 - labels).sum() + 1))
    worth = np.where((bad >= 3) & (odds > np.log(5)) & (bad > 10 * good), odds * np.sqrt(bad), 0)
    best = np.argsort(-worth, kind="stable")[:MAX_VOTERS]
    given = mix(Words([" ".join(LEXICON)]).hashes())
    return np.unique(np.concatenate([given, every[best[worth[best] > 0]]]))


def votes(documents: list[np.ndarray], voters: np.ndarray) -> np.ndarray:
    """A row for each document, true where it has the voter's mark."""
    return np.array([np.isin(voters, d) for d in documents]).reshape(len(documents), len(voters))


def label_model(cast: np.ndarray, truth: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Posterior chance that each document is toxic, and how often each voter is right.

    Expectation maximisation estimates from the votes how often a document that
    a voter marks is toxic, and how far voters agree beyond what that explains.
    Votes of one document that so correlate share one vote. The odds of a
    document follow from its number of independent votes and from how much
    better or worse than an average vote its voters are. A silent voter says
    nothing by itself, as it may speak another language.

    ``truth`` holds known labels. They only tell how many independent votes
    toxic and other documents get, without which a lone vote could mean either.
    """
    seen = cast.astype(np.float64)
    posterior = np.where(cast.any(1), TRUST, 0.0)
    accuracy = np.full(cast.shape[1], TRUST)
    chance = 0.5 ** np.arange(MOST_COUNTED + 1)  # each further mistake in one document is rarer
    for _ in range(rounds):
        hit, slip = posterior @ seen / max(posterior.sum(), 1e-9), (1 - posterior) @ seen / max((1 - posterior).sum(), 1e-9)
        rest = seen - np.outer(posterior, hit) - np.outer(1 - posterior, slip)
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        shared = (rest.T @ rest) / np.outer(spread, spread)
        shared = np.where(shared > 0.3, np.minimum(shared, 1), 0)  # less is chance
        np.fill_diagonal(shared, 1)
        share = seen / np.maximum(seen @ shared, 1)
        number = np.minimum(np.ceil(share.sum(1) - 1e-9), MOST_COUNTED).astype(np.int64)
        toxic = np.bincount(number, truth, MOST_COUNTED + 1) + 0.5
        other = np.bincount(number, 1 - truth, MOST_COUNTED + 1) + chance
        accuracy = (posterior @ seen + 2 * TRUST) / (seen.sum(0) + 2)
        average = (posterior @ share.sum(1) + 2 * TRUST) / (share.sum() + 2)
        worth = np.log(accuracy / (1 - accuracy)) - np.log(average / (1 - average))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(toxic / other)[number] + share @ worth, -30, 30)))
    return posterior, accuracy


def linear_classifier(cast: np.ndarray, targets: np.ndarray, penalty: float = 1e-6, steps: int = 3000, rate: float = 1.0) -> np.ndarray:
    """Logistic regression on the marks of a document against posterior labels; the last weight is the constant."""
    x = np.column_stack([cast, np.ones(len(cast))]).astype(np.float64)
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - targets
        speed = 0.9 * speed - rate * (x.T @ error / len(x) + penalty * weights)
        weights += speed
    return weights


def scored(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2500) -> DataFrame:
    """Score every document between 0 and 1: how likely its ``label`` is 1. Returns doc_id and score.

    At most ``per_class`` documents of each label value serve to choose the
    voters. What the classifier learns from are the posterior labels that the
    generative model gives to those documents. The shares of the label values
    in all of ``labels`` then correct the scores, so they don't depend on how
    many documents the sample takes of each.

    Needs ``doc_id`` and ``text``; others are ignored. A null text counts as
    empty and gets no votes. Without labels the lexicon votes alone.
    """
    documents, truth = sample_marks(labelled_sample(docs, labels, label, per_class))
    voters = choose_voters(documents, truth)
    cast = votes(documents, voters)
    used = cast.any(0) if len(cast) else np.zeros(len(voters), bool)
    weights = np.append(np.full(len(voters), 5.0), -3.0)
    if used.any() and len(set(truth.tolist())) == 2:
        learned = linear_classifier(cast[:, used], label_model(cast[:, used], truth)[0])
        counts = {r[label]: r["count"] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
        weights[np.flatnonzero(used)], weights[-1] = learned[:-1], learned[-1]
        weights[-1] += np.log(counts[1] / counts[0]) - np.log(truth.sum() / (len(truth) - truth.sum()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.full(batch.num_rows, weights[-1])
            for first, texts in in_blocks(batch.column("text").to_pylist()):
                owner, found = marks(texts)
                at = np.minimum(np.searchsorted(voters, found), len(voters) - 1)
                hit = voters[at] == found
                pairs = np.unique(owner[hit] * len(voters) + at[hit])
                out[first : first + len(texts)] += np.bincount(pairs // len(voters), weights[pairs % len(voters)], len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(out, -50, 50))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
