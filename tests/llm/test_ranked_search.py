"""Ranked search against a plain loop over all documents and queries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wardline.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, rank int, score string, n long"
QUERIES = "item_id long, text string, doc_id long"


def expected(docs, queries, best):
    held = [Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(t or "")) for _, t in docs]
    documents, length = sum(map(bool, held)), sum(c.total() for c in held)
    frequency = Counter(t for c in held for t in c)
    out = []
    for item, text in queries:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]
        scores = []
        for (doc_id, _), c in zip(docs, held):
            score = 0
            for w in words:
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[w] + 1)))
                m = 75 + 25 * c.total() * documents // length
                score += weight * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort()
        out += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(scores[:best], 1)]
    return out


@pytest.fixture(scope="module")
def words():
    rng = random.Random(8)
    return ["".join(rng.choices("abcdeÉé7", k=rng.randint(1, 6))) for _ in range(150)] + ["The", "the", "of", "İx", "ß"]


@pytest.mark.parametrize(("best", "block_terms"), [(20, 20_000), (3, 150)])
def test_ranks_equal_a_plain_search(spark, words, best, block_terms):
    rng = random.Random(best)
    text = lambda n: " ".join(rng.choices(words, k=n)).replace(" a", ".\n A")
    docs = [(i, text(rng.randint(1, 60))) for i in range(700)]
    docs += [(900 + i, docs[0][1]) for i in range(60)] + [(5, docs[5][1]), (None, docs[7][1]), (None, None), (1000, ""), (1001, "- !"), (1002, text(30_000))]
    queries = [(i, text(rng.randint(1, 12))) for i in range(40)]
    queries += [(50, "the the the of"), (51, docs[0][1]), (51, docs[0][1]), (52, None), (53, "unheard"), (None, docs[7][1]), (54, queries[0][1] + " the"), (55, queries[0][1] + " the of the")]
    got = ranked_documents(
        spark.createDataFrame([(d, t, 1, "x", 2) for d, t in docs], DOCS).repartition(5), spark.createDataFrame([(i, t, 3) for i, t in queries], QUERIES), best, block_terms
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(docs, queries, best), key=str)


def test_empty_tables_give_no_ranks(spark):
    docs, queries = spark.createDataFrame([(1, "a b", 1, "x", 2)], DOCS), spark.createDataFrame([(1, "a", 3)], QUERIES)
    assert ranked_documents(docs.limit(0), queries).count() == 0
    assert ranked_documents(docs, queries.limit(0)).count() == 0
    assert ranked_documents(docs, queries).count() == 1
