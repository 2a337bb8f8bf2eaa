"""Rank all documents for many queries at once, sharing what the queries have in common."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text_arrays import Words, in_blocks

#: Accumulators that a task holds at once: the documents scored together times the parts of all queries.
MOST_ACCUMULATORS = 1 << 22
#: Parts of a score are whole numbers; a document of average length has a length factor of 100.
SHARE, FLAT, SLOPE = 1_000_000_000, 75, 25


def terms(texts: list[str]) -> Words:
    """The terms of each text: longest runs of ASCII letters, digits and all characters beyond ASCII. Only A-Z lose their case."""
    folded = [t.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for t in texts]
    return Words(folded, fold_case=False)


@dataclass
class Plan:
    """How to get every query's score from partial scores that are each computed once.

    A part is a set of terms that exactly the same queries hold. Queries list
    their parts, the most shared first, and equal beginnings of these lists form
    one node each. So a node's accumulator is its parent's plus one part, and
    all queries that begin alike use it.
    """

    items: list[int | None]
    #: Hashes of all terms, ascending.
    terms: np.ndarray
    #: Which term belongs to which part, and how often the part counts it.
    members: np.ndarray
    n_parts: int
    #: For each depth, the nodes' parents one depth higher and their parts.
    levels: list[np.ndarray]
    #: For each depth, which queries end there and at which nodes.
    ends: list[np.ndarray]


def plan_queries(items: list[int | None], held: list[Counter]) -> Plan:
    """Plan the queries ``items`` with the terms that each holds."""
    holders = defaultdict(list)
    for query, counts in enumerate(held):
        for term, n in counts.items():
            holders[term].append((query, n))

    # Terms that the same queries hold equally often, up to a common factor of 1, form a part.
    parts: dict[tuple, list[int]] = defaultdict(list)
    for term, by in holders.items():
        least = min(n for _, n in by)
        parts[tuple(q for q, _ in by), least].append(term)
        for query, n in by:
            if n > least:
                parts[(query,), n - least].append(term)
    order = sorted(parts, key=lambda p: (-len(p[0]), p))
    lists = defaultdict(list)
    for number, (queries, _) in enumerate(order):
        for query in queries:
            lists[query].append(number)

    nodes: list[dict[tuple[int, int], int]] = []
    ends: list[list[tuple[int, int]]] = []
    for query in range(len(items)):
        at = 0
        for depth, number in enumerate(lists[query]):
            if depth == len(nodes):
                nodes.append({})
                ends.append([])
            at = nodes[depth].setdefault((at, number), len(nodes[depth]))
        if lists[query]:
            ends[len(lists[query]) - 1].append((query, at))

    known = sorted(holders)
    place = {term: i for i, term in enumerate(known)}
    members = sorted((place[term], number, order[number][1]) for number, part in enumerate(order) for term in parts[part])
    table = lambda rows, width: np.array(rows, np.int64).reshape(-1, width).T
    return Plan(items, np.array(known, np.uint64), table(members, 3), len(order), [table(list(n), 2) for n in nodes], [table(e, 2) for e in ends])


def query_blocks(queries: DataFrame, block_terms: int) -> Iterator[Plan]:
    """Plans for the queries, some at a time: a block ends once its queries hold ``block_terms`` terms."""
    items, held, size = [], [], 0
    for item, text in queries.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        items.append(item)
        held.append(Counter(terms([text or ""]).hashes().tolist()))
        size += len(held[-1])
        if size >= block_terms:
            yield plan_queries(items, held)
            items, held, size = [], [], 0
    if items:
        yield plan_queries(items, held)


def postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which of the ``known`` ones it holds how often."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_blocks(batch.column("text").to_pylist()):
                words = terms(texts)
                values = words.hashes()
                at = np.searchsorted(known, values)
                hit = np.append(known, np.uint64(0))[at] == values
                hit &= at < len(known)
                pairs, counts = np.unique(words.text_of_word()[hit] * len(known) + at[hit], return_counts=True)
                owner, term = np.divmod(pairs, max(len(known), 1))
                bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
                lists = (pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, counts))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(np.diff(words.bounds)), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, "doc_id long, n long, terms array<int>, counts array<int>")


def term_weights(found: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of each term, the number of documents with terms, and the number of all terms in them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "n"])

    documents, length = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = found.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(n_terms, np.int64)
    frequency[held["term"].to_numpy(np.int64)] = held["n"].to_numpy()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()]
    return np.array(weights, np.int64), documents, length


class Scorer:
    """Scores documents for all queries of a plan and keeps each query's best ones."""

    def __init__(self, plan: Plan, weights: np.ndarray, documents: int, length: int, best: int):
        self.plan, self.weights, self.documents, self.length, self.most = plan, weights, documents, length, best
        self.first_member = np.searchsorted(plan.members[0], np.arange(len(plan.terms) + 1))
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(len(plan.items), np.int64)

    def scores(self, n: np.ndarray, owner: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The score of every query (rows) for every document (columns)."""
        plan = self.plan
        factor = FLAT + SLOPE * n * self.documents // self.length
        share = self.weights[term] * (SHARE * times // (1000 * times + 12 * factor[owner]))
        parts = np.zeros((plan.n_parts, len(n)), np.int64)
        members = self.first_member[term + 1] - self.first_member[term]
        each = np.repeat(np.arange(len(term)), members)
        member = np.arange(len(each)) - np.repeat(np.cumsum(members) - members, members) + self.first_member[term][each]
        np.add.at(parts.reshape(-1), plan.members[1][member] * len(n) + owner[each], plan.members[2][member] * share[each])

        out, above = np.zeros((len(plan.items), len(n)), np.int64), np.zeros((1, len(n)), np.int64)
        for (parent, part), (query, node) in zip(plan.levels, plan.ends):
            above = above[parent] + parts[part]
            out[query] = above[node]
        return out

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the documents ``ids`` into the best ones: by score, then by id."""
        least = self.least
        if len(ids) > self.most:
            least = np.maximum(least, np.partition(scores, len(ids) - self.most, axis=1)[:, len(ids) - self.most])
        query, column = np.nonzero(scores >= least[:, None])
        if not len(query):
            return
        query, doc, score = np.append(self.query, query), np.append(self.doc, ids[column]), np.append(self.score, scores[query, column])
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.most
        self.query, self.doc, self.score = query[keep], doc[keep], score[keep]
        full = rank == self.most - 1
        self.least[query[full]] = score[full]


def best_documents(found: DataFrame, plan: Plan, best: int) -> DataFrame:
    """Every query's ``best`` documents among those of ``found``."""
    weights, documents, length = term_weights(found, len(plan.terms))
    shared = found.sparkSession.sparkContext.broadcast((plan, weights))
    last = np.iinfo(np.int64).max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        scorer = Scorer(plan, weights, documents, max(length, 1), best)
        group = max(1, min(512, MOST_ACCUMULATORS // max(plan.n_parts, len(plan.items), 1)))
        for batch in batches:
            for at in range(0, batch.num_rows, group):
                rows = batch.slice(at, group)
                held = rows.column("terms")
                owner = np.repeat(np.arange(rows.num_rows), np.diff(held.offsets.to_numpy()))
                term, times = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                ids = rows.column("doc_id").fill_null(last).to_numpy()
                scorer.add(ids, scorer.scores(rows.column("n").to_numpy(), owner, term, times))
        items = pa.array([plan.items[q] for q in scorer.query], pa.int64())
        docs = pa.array(scorer.doc, mask=scorer.doc == last)
        yield pa.RecordBatch.from_arrays([pa.array(scorer.query), items, docs, pa.array(scorer.score)], ["query", "item_id", "doc_id", "score"])

    candidates = found.mapInArrow(search, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, best: int = 20, block_terms: int = 20_000) -> DataFrame:
    """The ``best`` documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document scores for each term of the query, repeats included, by the
    term's rarity and by how often it holds the term, damped by its length. All
    documents are scored for all queries: each task computes the term sets that
    queries share once, adds them up along a tree that joins queries with equal
    beginnings, and returns its best documents. Equal scores rank by ascending
    ``doc_id``, and only scores above 0 count.

    ``queries`` needs ``item_id`` and ``text`` and is planned in blocks of about
    ``block_terms`` terms, so any number of queries works; each block reads the
    documents once. ``docs`` needs ``doc_id`` and ``text``. Other columns are
    ignored. A null or empty text has no terms, is in no result and, as a query,
    finds nothing. Repeated rows are documents or queries of their own; a null
    ``doc_id`` ranks last among equal scores. Empty tables give no rows.
    """
    spark, found = docs.sparkSession, None
    for plan in query_blocks(queries, block_terms):
        held = stored(postings(docs, plan.terms), "postings")
        block = stored(best_documents(held, plan, best), "ranked")
        found = block if found is None else found.union(block)
    return found if found is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
