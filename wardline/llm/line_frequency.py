"""Text-quality rules with a cross-document count of repeated lines, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def bound(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once for each row however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The longest runs of characters other than ASCII white space."""
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def window_hashes(words: Column, size: int) -> Column:
    """The hash of every run of ``size`` words, in order."""

    def windows(hashed: Column) -> Column:
        whole = F.slice(hashed, 1, F.greatest(F.size(hashed) - (size - 1), F.lit(0)))
        return F.transform(whole, lambda h, i: F.xxhash64(h, *[F.get(hashed, i + k) for k in range(1, size)]))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), windows)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of ``WINDOW`` words found twice or more in the text.

    Most texts repeat no window, which a count of distinct window hashes shows.
    For the rest, sorting (hash, place) puts equal windows side by side.
    """

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i + 1)["h"] == x["h"]) | ((i > 0) & (F.get(ordered, i - 1)["h"] == x["h"]))
        return bound(F.array_sort(F.transform(F.filter(ordered, same), lambda x: x["i"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(bound(F.sort_array(placed), repeats))

    return bound(window_hashes(words, WINDOW), count)


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures of each whole text and its lines that hold a word.

    A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^ \t-\r]")))
    return docs.withColumns({"_words": words_of(text), "_lines": lines}).select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def normalised(line: Column) -> Column:
    """A line in lower case, with one space for white space and one zero for digits."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"\s+", " "))


def frequent_words(docs: DataFrame, failed: DataFrame, host: str, share: float, least: int) -> DataFrame:
    """Per document, how many of its words lie in lines that are frequent on its host and that an earlier document holds.

    A line is frequent when more than ``least`` distinct texts of the host, and
    more than ``share`` of them, hold it. Exact copies of a text count once, so
    a document isn't taken for boilerplate because it was copied. The document
    with the smallest id that holds a frequent line, those in ``failed`` aside,
    keeps it, so the first of many near copies isn't lost with the others.
    Lines travel as hashes; counting them starts before the shuffle.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Rows are numbered before they are split: in one select, each line would get a number of its own.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64(text, F.length(text)).alias("copy"), text.alias("text"))
    lines = rows.select("doc_id", "row", "host", "copy", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.withColumn("line", normalised(F.col("line"))).where("line <> ''")
    lines = stored(lines.select("doc_id", "row", "host", "copy", F.xxhash64("line").alias("line"), F.size(F.split("line", " ")).alias("words")), "lines")
    held = lines.groupBy("host", "line").agg(F.countDistinct("copy").alias("texts")).where(F.col("texts") > least)
    sizes = lines.groupBy("host").agg(F.countDistinct("copy").alias("all_texts"))
    frequent = held.join(sizes, "host").where(F.col("texts") > share * F.col("all_texts")).select("host", "line")
    found = stored(lines.join(frequent, ["host", "line"]).select("doc_id", "row", "host", "line", "words"), "frequent-lines")
    able = found.join(failed.select(F.col("doc_id").alias("_failed")), F.col("doc_id").eqNullSafe(F.col("_failed")), "left_anti")
    first = able.groupBy("host", "line").agg(F.min("doc_id").alias("first"), F.lit(True).alias("held"))
    lost = found.join(first, ["host", "line"], "left").where(F.col("held").isNull() | ~F.col("doc_id").eqNullSafe(F.col("first")))
    return lost.groupBy("doc_id", "row").agg(F.sum("words").alias("frequent_words")).groupBy("doc_id").agg(F.max("frequent_words").alias("frequent_words"))


def judged(docs: DataFrame, host: str = "source", share: float = 0.1, least: int = 20, least_left: float = 0.3) -> DataFrame:
    """One row per document: measures of its text and whether the rules keep it.

    ``base_failed``: fewer than 20 words, or more than 30 % of them in runs of
    eight words that the text repeats. Of the rest, a document goes when less
    than ``least_left`` of its words remains without the lines that are
    frequent on its host and that an earlier document holds (see
    :func:`frequent_words`).

    Needs ``doc_id``, ``text`` and the ``host`` column; others are ignored. A
    null or empty text has no words and fails. A null host is a host of its
    own. Repeated rows are judged alike. An empty table gives no rows.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = stored(measured(docs.select("doc_id", "text")).drop("text").withColumn("base_failed", failed), "measures")
    lost = frequent_words(docs, measures.where("base_failed"), host, share, least).withColumnRenamed("doc_id", "_id")
    found = measures.join(lost, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    left = F.col("n_words") - F.coalesce("frequent_words", F.lit(0))
    return found.select(*[c for c in found.columns if c != "base_failed"], "base_failed", (~F.col("base_failed") & (left >= least_left * F.col("n_words"))).alias("kept"))
