"""Remove lines that repeat an earlier line but for one word, by a join of deletion neighbourhoods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text_arrays import BASE, SPACE, Words, in_blocks, mix

#: Kinds of keys: a line with a gap in place of one word, a whole line, a line without one word.
GAP, WHOLE, WITHOUT = 0, 1, 2
#: Lines of fewer words go only if they repeat an earlier one exactly: one word would be too large a part of them.
LEAST_WORDS = 8


def _factors(n: int) -> np.ndarray:
    out = np.full(n + 1, BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def line_hash(words: np.ndarray) -> np.uint64:
    """Hash of a sequence of word hashes, in which each word has a share of its own."""
    return (words * _factors(len(words) - 1)).sum(dtype=np.uint64) if len(words) else np.uint64(0)


def halves(words: np.ndarray) -> list[int]:
    """Keys of the line's first and last words, one of which any line within one word shares.

    One changed, added or missing word leaves the first or the last half of the
    shorter line as they were. A line's neighbours may be one word shorter, so
    it gives the keys of both lengths.
    """
    n = len(words)
    parts = [(m, i, part) for m in {n // 2, (n - 1) // 2} for i, part in enumerate((words[:m], words[n - m :]))]
    return mix(np.array([line_hash(part) for _, _, part in parts], np.uint64) + np.array([2 * m + i for m, i, _ in parts], np.uint64)).view(np.int64).tolist()


def neighbourhood(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all variants of a line within one edit of a word, and their kinds.

    One line becomes another by changing a word exactly if both have the same
    gap key, and by leaving a word out exactly if its key without that word is
    the whole key of the other.
    """
    n, factor = len(words), _factors(len(words))
    shares = words * factor[:n]
    before, total = np.cumsum(shares, dtype=np.uint64) - shares, shares.sum(dtype=np.uint64)
    gaps = mix((total - shares) * np.uint64(2) + factor[1:] * np.uint64(0xD6E8FEB86659FD93))
    without = before + (total - before - shares) * np.uint64(pow(BASE, -1, 1 << 64))
    keys = np.concatenate([gaps, mix(np.append(without, total))]).view(np.int64)
    return keys, np.repeat([GAP, WITHOUT, WHOLE], [n, n, 1])


def hashed_lines(docs: DataFrame) -> DataFrame:
    """Every line that has words: document, line number, hash of its words, keys of its halves if it has ``LEAST_WORDS`` or more."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, texts in in_blocks(batch.column("text").to_pylist()):
                lines = [t.split("\n") for t in texts]
                words = Words([line for t in lines for line in t], ~SPACE)
                values, bounds = words.hashes(), words.bounds
                owner = np.repeat(np.arange(len(texts)), [len(t) for t in lines])
                number = np.concatenate([np.arange(len(t)) for t in lines])
                filled = np.flatnonzero(np.diff(bounds))
                packed = [values[bounds[i] : bounds[i + 1]] for i in filled]
                whole = mix(np.array([line_hash(w) for w in packed], np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + owner[filled]], pa.int64()), pa.array(number[filled], pa.int32()), pa.array(whole.view(np.int64)), pa.array([halves(w) if len(w) >= LEAST_WORDS else [] for w in packed], pa.list_(pa.int64()))],
                    ["doc_id", "line", "hash", "halves"],
                )

    return docs.select("doc_id", "text").mapInArrow(split, "doc_id long, line int, hash long, halves array<long>")


def variants(lines: DataFrame) -> DataFrame:
    """One row for each key in the neighbourhood of each distinct line."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                words = Words(rows.column("content").to_pylist(), ~SPACE)
                values = words.hashes()
                keys, kinds = zip(*(neighbourhood(values[a:b]) for a, b in zip(words.bounds, words.bounds[1:])))
                of = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
                yield pa.RecordBatch.from_arrays([rows.column("hash").take(of), rows.column("doc_id").take(of), rows.column("line").take(of), pa.array(np.concatenate(keys)), pa.array(np.concatenate(kinds), pa.int32())], ["hash", "doc_id", "line", "key", "kind"])

    return lines.select("hash", "doc_id", "line", "content").mapInArrow(expand, "hash long, doc_id long, line int, key long, kind int")


def within_one_word(a: str, b: str) -> bool:
    """Whether the words of two lines, case aside, are at most one edit apart."""
    x, y = sorted((a.lower().split(), b.lower().split()), key=len)
    same = next((i for i, (v, w) in enumerate(zip(x, y)) if v != w), len(x))
    return len(y) - len(x) <= 1 and y[same + 1 :] == (x[same + 1 :] if len(x) == len(y) else x[same:])


def verified(pairs: DataFrame) -> DataFrame:
    """The pairs whose contents ``a`` and ``b`` are at most one word apart."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [within_one_word(a, b) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("hash").filter(pa.array(keep, pa.bool_()))], ["hash"])

    return pairs.select("hash", "a", "b").mapInArrow(check, "hash long")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each line removed that equals an earlier one of the corpus but for one word at most.

    "Earlier" means a smaller document id, or a smaller line number in the same
    document. Lines are judged on the input, case and white space aside; lines
    of under ``LEAST_WORDS`` words go only if all their words are equal, and
    lines without words stay. Two columns are added: ``n_lines`` and
    ``n_removed_lines``.

    Equal lines count as one from the start. Only a line that shares its first
    or last half with another can have a neighbour, so just these emit all
    their variants. Each variant knows its earliest line, and a line is
    compared with that one alone, so a variant that very many lines share makes
    no more pairs than it has lines.

    Needs ``doc_id`` and ``text``; other columns are kept as they are. Null and
    empty texts and rows without an id stay as they are. Rows with one id are
    taken for the same document.
    """
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    lines = stored(hashed_lines(known), "lines")
    distinct = stored(lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("halves").alias("halves")), "distinct-lines")

    half = distinct.select("hash", "first", F.explode("halves").alias("half"))
    shared = half.groupBy("half").count().where("count > 1").select("half")
    possible = half.join(shared, "half").select("hash", "first.*").distinct()
    wanted = possible.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "line")).alias("wanted"))
    contents = known.join(wanted, "doc_id").select("doc_id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w")).select("doc_id", "w.*", F.get("lines", F.col("w.line")).alias("content"))
    contents = stored(contents.dropDuplicates(["hash"]), "contents")

    near = variants(contents).withColumn("place", F.struct("doc_id", "line", "hash"))
    firsts = [F.min(F.when(F.col("kind") == kind, F.col("place"))).alias(name) for kind, name in ((GAP, "gap"), (WHOLE, "whole"), (WITHOUT, "without"))]
    earliest = near.groupBy("key").agg(*firsts, F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.when(F.col("kind") == GAP, F.col("gap")).when(F.col("kind") == WHOLE, F.col("without")).otherwise(F.col("whole"))
    pairs = near.join(earliest, "key").withColumn("earliest", other).where("earliest < place").select("hash", F.col("earliest.hash").alias("other")).distinct()
    sides = [contents.select(F.col("hash").alias(h), F.col("content").alias(c)) for h, c in (("hash", "a"), ("other", "b"))]
    repeated = verified(pairs.join(sides[0], "hash").join(sides[1], "other")).distinct().withColumn("repeated", F.lit(True))

    judged = distinct.select("hash", "first").join(repeated, "hash", "left")
    removed = lines.select("hash", "doc_id", "line").join(judged, "hash").where(F.col("repeated").isNotNull() | (F.struct("doc_id", "line") > F.col("first")))
    removed = removed.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_removed"))

    found = docs.join(removed, F.col("doc_id") == F.col("_id"), "left")
    parts = F.split("text", "\n")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_removed")), lambda i: F.get(F.col("_parts"), i))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    counts = {"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("_parts")), "n_removed_lines": F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed"))}
    return found.withColumn("_parts", parts).select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns], *[v.alias(k) for k, v in counts.items()])
