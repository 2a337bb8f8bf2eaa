"""Remove byte strings that occur earlier in the corpus, by column-wise construction of a multi-string suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.storage import small_or_not, stored
from wardline.llm.text_arrays import mix

LENGTH = 100
#: Bytes of an anchor. Of all anchors within any LENGTH bytes, the one with the least hash is chosen.
ANCHOR = 24
#: How many bytes a string of LENGTH bytes may have before its anchor.
BEFORE = LENGTH - ANCHOR
CONTEXT = BEFORE + LENGTH
#: Stands for what lies beyond a text; UTF-8 has no such byte.
OUTSIDE = b"\xff"
FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)


def sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours, in log(size) steps."""
    width = 1
    while width * 2 <= size:
        values, width = pick(values[:-width], values[width:]), width * 2
    return values if width == size else pick(values[: len(values) - (size - width)], values[size - width :])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors in one text of ``LENGTH`` or more bytes.

    Every string of ``LENGTH`` bytes holds one, and equal strings hold it at the same place.
    """
    code, width = data.astype(np.uint64) + np.uint64(1), 1
    while width * 2 <= ANCHOR:
        code, width = mix(code[:-width] * FACTOR + code[width:]), width * 2
    code = mix(code[: len(code) - (ANCHOR - width)] * FACTOR + code[ANCHOR - width :])
    least = sliding(code, BEFORE + 1, np.minimum)
    edge = np.zeros(BEFORE, np.uint64)
    places = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum) == code)
    return places, code[places]


def anchor_table(docs: DataFrame) -> DataFrame:
    """(doc_id, place, anchor) for all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                if len(data) >= LENGTH:
                    places, codes = anchors(data)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), doc)), pa.array(places.astype(np.int32)), pa.array(codes.view(np.int64))], ["doc_id", "place", "anchor"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, place int, anchor long")


def contexts(docs: DataFrame) -> DataFrame:
    """The bytes around each shared anchor, from ``BEFORE`` before it to ``LENGTH`` from its start."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, shared in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "shared"))):
                data = OUTSIDE * BEFORE + text.encode("utf-8", "surrogatepass") + OUTSIDE * LENGTH
                places = [s["place"] for s in shared]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), doc)), pa.array(places, pa.int32()), pa.array([s["anchor"] for s in shared], pa.int64()), pa.array([data[p : p + CONTEXT] for p in places], pa.binary())],
                    ["doc_id", "place", "anchor", "context"],
                )

    return docs.select("doc_id", "text", "shared").mapInArrow(cut, "doc_id long, place int, anchor long, context binary")


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for many ranges, from minima over powers of two."""
    level = np.frexp(last - first + 1)[1] - 1
    out, table, width = np.empty(len(first), values.dtype), values, 1
    for k in range(int(level.max(initial=0)) + 1):
        at = level == k
        out[at] = np.minimum(table[first[at]], table[last[at] - width + 1])
        table, width = np.minimum(table[:-width], table[width:]), width * 2
    return out


def earlier_starts(anchor: np.ndarray, symbols: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each context and each start before its anchor: whether the string there occurs in a context of lower rank.

    Each round inserts one symbol for every context, from the last column to the
    first. Sorting the symbols, taken in the present order of suffixes (the
    round's part of the Burrows-Wheeler transform), gives the next order. The
    common prefix of two neighbours is one longer than the least on the way
    between them before. Suffixes with ``LENGTH`` symbols in common begin with
    one string; all but the one of lowest rank occur earlier. Equal strings
    have their anchor at the same place, so only equal columns can match.
    """
    order = np.argsort(anchor, kind="stable")
    common = np.where(np.diff(anchor[order], prepend=anchor[order[0]] - 1) == 0, 0, -1).astype(np.int32)
    group = np.cumsum(common < 0)
    found = np.zeros((len(anchor), BEFORE + 1), bool)
    for column in range(CONTEXT - 1, -1, -1):
        transform = symbols[order, column]
        moved = np.argsort(group * 256 + transform, kind="stable")
        new, was = transform[moved], moved
        same = np.zeros(len(order), bool)
        same[1:] = (new[1:] == new[:-1]) & (group[moved[1:]] == group[moved[:-1]]) & (new[1:] != OUTSIDE[0])
        longer = np.zeros(len(order), np.int32)
        at = np.flatnonzero(same)
        if len(at):
            longer[at] = 1 + least_between(common, was[at - 1] + 1, was[at])
        order, common = order[moved], longer
        if column <= BEFORE:
            begins = np.flatnonzero(common < LENGTH)
            lowest = np.minimum.reduceat(rank[order], begins)
            found[order, column] = rank[order] != np.repeat(lowest, np.diff(np.append(begins, len(order))))
    return found


def repeated_runs(places: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, from, to) that strings with an earlier occurrence cover."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "place"], ignore_index=True)
        symbols = np.frombuffer(b"".join(rows["context"]), np.uint8).reshape(-1, CONTEXT)
        found = earlier_starts(rows["anchor"].to_numpy(), symbols, np.arange(len(rows)))
        steps = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), last = np.nonzero(steps == 1), np.nonzero(steps == -1)[1]
        begin = rows["place"].to_numpy()[row] - BEFORE
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row], "first": begin + first, "last": begin + last - 1 + LENGTH})

    return places.groupBy("part").applyInPandas(search, "doc_id long, first int, last int")


def spread(places: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Contexts of which no anchor has more than ``most``, and the ranges (doc_id, first, last) already found for the rest.

    An anchor in very many documents would bring all its contexts to one task.
    Of its equal contexts only the first has to be compared, as every string in
    the others occurs earlier. If too many differ, each string of ``LENGTH``
    bytes is looked up by hash instead. First occurrences are matched by their
    place, so no join has a frequent key. A range may end beyond its text.
    """

    def frequent(rows: DataFrame, name: str) -> DataFrame:
        return stored(rows.groupBy("anchor").count().where(F.col("count") > most).select("anchor"), name)

    many = frequent(places, "frequent-anchors")
    if many.isEmpty():
        return places, None
    crowded = places.join(F.broadcast(many), "anchor")
    firsts = crowded.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "place")).alias("at"))
    firsts = stored(firsts.select("at.doc_id", "at.place", "anchor", "context"), "first-contexts")
    later = crowded.select("doc_id", "place").join(firsts.select("doc_id", "place"), ["doc_id", "place"], "left_anti")
    ranges = later.select("doc_id", F.greatest(F.col("place") - BEFORE, F.lit(0)).alias("first"), (F.col("place") + LENGTH).alias("last"))

    still = frequent(firsts, "still-frequent-anchors")
    starts = firsts.join(F.broadcast(still), "anchor").select("doc_id", "place", "context", F.explode(F.sequence(F.lit(0), F.lit(BEFORE))).alias("k"))
    inside = [F.substring("context", F.col("k") + at, F.lit(1)) != F.lit(OUTSIDE) for at in (1, LENGTH)]
    string = F.substring("context", F.col("k") + 1, F.lit(LENGTH))
    strings = starts.where(inside[0] & inside[1]).select("doc_id", (F.col("place") - BEFORE + F.col("k")).alias("first"), F.xxhash64(string).alias("h"), F.xxhash64(F.lit(1), string).alias("g"))
    strings = stored(strings, "strings")
    earliest = strings.groupBy("h", "g").agg(F.min(F.struct("doc_id", "first")).alias("at")).select("at.*")
    repeated = strings.select("doc_id", "first").join(earliest, ["doc_id", "first"], "left_anti").withColumn("last", F.col("first") + LENGTH)

    few = places.join(F.broadcast(many), "anchor", "left_anti").unionByName(firsts.join(F.broadcast(still), "anchor", "left_anti"))
    return few, ranges.unionByName(repeated)


def removed_repeats(docs: DataFrame, most_contexts: int = 50_000) -> DataFrame:
    """Per document what remains when repeated strings of ``LENGTH`` bytes are removed.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts
    earlier: in a document with a smaller id, or before it in the same one.
    Returns doc_id, n_bytes, spans (the removed ranges, maximal) and kept (the
    remaining bytes).

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as empty. Of documents with the same text only the first is searched; the
    others go whole if they are long enough. Ids must be unique and not null.
    One task compares about ``most_contexts`` places (see :func:`spread`).
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    digests = texts.where(F.octet_length("text") >= LENGTH).select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = small_or_not(stored(digests.join(first, "digest").where("doc_id > first").select("doc_id"), "copies"))
    single = texts.join(copies, "doc_id", "left_anti")

    met = anchor_table(single).withColumn("met", F.count("*").over(Window.partitionBy("anchor"))).where("met > 1")
    shared = met.groupBy("doc_id").agg(F.collect_list(F.struct("place", "anchor")).alias("shared"))
    places = stored(contexts(single.join(shared, "doc_id")), "contexts")
    parts = max(1, places.count() // most_contexts)
    few, found = spread(places, most_contexts)
    runs = repeated_runs(few.withColumn("part", F.pmod("anchor", F.lit(parts))))
    runs = stored(runs if found is None else runs.unionByName(found), "runs")
    ranges = runs.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    whole = copies.select("doc_id", F.lit(True).alias("copy"))
    return removal(texts.join(ranges, "doc_id", "left").join(whole, "doc_id", "left"))


def removal(marked: DataFrame) -> DataFrame:
    """Merge each document's ranges and cut them out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for doc, text, ranges, copy in zip(*(batch.slice(at, 500).column(c).to_pylist() for c in ("doc_id", "text", "ranges", "copy"))):
                    data, spans = text.encode("utf-8", "surrogatepass"), []
                    for r in [{"first": 0, "last": len(data)}] if copy else sorted(ranges or [], key=lambda r: r["first"]):
                        if spans and r["first"] <= spans[-1]["last"]:
                            spans[-1]["last"] = max(spans[-1]["last"], r["last"])
                        else:
                            spans.append(dict(r))
                    if spans:
                        spans[-1]["last"] = min(spans[-1]["last"], len(data))
                    cuts = [0, *(x for s in spans for x in (s["first"], s["last"])), len(data)]
                    out.append((doc, len(data), spans, b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))))
                columns = list(zip(*out)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), kind, pa.binary()))], ["doc_id", "n_bytes", "spans", "kept"])

    return marked.select("doc_id", "text", "ranges", "copy").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<first:int,last:int>>, kept binary")
