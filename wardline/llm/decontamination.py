"""Find benchmark questions in documents, also with other numbers, names and units, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.line_frequency import window_hashes
from wardline.llm.storage import small_or_not, stored

#: Units of measure that a question may swap for another, when they follow a number.
UNITS = (
    "mm cm dm km m meters? metres? kilomet(?:er|re)s? inch(?:es)? foot feet yards? miles? mg g kg grams? kilograms? tons? pounds? ounces? "
    "ml cl l lit(?:er|re)s? gallons? seconds? minutes? hours? days? weeks? months? years? cents? dollars? euros? percent degrees? kmh mph"
).split()
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
WINDOW = 8
#: A document holds a question if so many windows match in a row of words, or all windows of a shorter one.
LEAST_WINDOWS = 6
#: Alignments of one copy differ by at most so many words, as when "5" becomes "1,500" halfway.
MOST_SHIFT = 3


def plain_words(text: Column) -> Column:
    """Runs of letters and digits."""
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def template_words(text: Column) -> Column:
    """The same words in lower case, with placeholders for names, numbers and units.

    A name is a capitalised word inside a sentence. Each word stays one word, so
    the placeholders' values are the plain words at the same places.
    """
    text = F.regexp_replace(text, "[\x01-\x03]", " ")
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N}],? )\p{Lu}\p{Ll}+", NAME)
    text = F.regexp_replace(F.lower(text), r"\p{N}+", NUMBER)
    text = F.regexp_replace(text, rf"(?<={NUMBER} ?)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", UNIT)
    return F.filter(F.split(text, r"[^\p{L}\x01-\x03]+"), lambda w: w != "")


def template_windows(rows: DataFrame, key: str, place: str) -> DataFrame:
    """(key, place, window) for every run of ``WINDOW`` template words."""
    return rows.select(key, F.posexplode(window_hashes(template_words(F.coalesce("text", F.lit(""))), WINDOW)).alias(place, "window"))


def slots(rows: DataFrame, key: str) -> DataFrame:
    """Per row the plain words, and whether the template has a placeholder at each."""
    text = F.coalesce("text", F.lit(""))
    return rows.select(key, plain_words(text).alias(f"{key}_words"), F.transform(template_words(text), lambda w: F.regexp_like(w, F.lit("[\x01-\x03]"))).alias(f"{key}_slots"))


def copies(matches: DataFrame) -> DataFrame:
    """Each match once for every copy of the item that it may belong to, named by ``copy``.

    ``start`` is where the item would begin in the document. Matches of one copy
    have one start, or near ones if it has more or fewer words in places, or any
    if it is torn apart. All three are tried, as an item that repeats itself also
    matches at wrong starts, and copies may follow each other closely.
    """
    order = Window.partitionBy("doc_id", "item_id").orderBy("start")
    apart = F.coalesce((F.col("start") - F.lag("start").over(order) > MOST_SHIFT).cast("int"), F.lit(0))
    near = matches.withColumn("apart", apart).withColumn("near", F.sum("apart").over(order))
    copy = F.array(*(F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in enumerate((F.col("start"), F.col("near"), F.lit(0)))))
    return near.withColumn("copy", F.explode(copy)).drop("apart", "near", "start")


def leaked_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that the document holds.

    Both texts become templates, in which numbers, names and units are
    placeholders, and equal windows of ``WINDOW`` template words are joined by
    hash. A question with other values is the same question only if the values
    change consistently: each value of the item must stand for one value in the
    copy. A document may hold several copies with different values, so this is
    judged for each of its :func:`copies`, and one consistent copy is enough.
    Returns doc_id, item_id, windows (matched), item_windows and changed_values
    (0 for a literal copy), both of the copy with the most windows.

    Needs doc_id and text, item_id and text; other columns are ignored. Null
    and empty texts match nothing, nor do items of under ``WINDOW`` words.
    Repeated rows change nothing. Items with one text are all reported.
    """
    known = benchmark.select("item_id", "text").where("item_id is not null").dropDuplicates()
    items = stored(template_windows(known, "item_id", "item_place"), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.countDistinct("window").alias("item_windows"))
    distinct = items.groupBy("window").agg(F.collect_set(F.struct("item_id", "item_place")).alias("found_in"))
    matches = template_windows(docs.where("doc_id is not null"), "doc_id", "place").join(small_or_not(stored(distinct, "distinct-windows")), "window")
    matches = stored(matches.select("doc_id", "place", "window", F.explode("found_in").alias("item")).select("doc_id", "place", "window", "item.*"), "matches")

    held = matches.groupBy("doc_id", "item_id").agg(F.countDistinct("window").alias("windows")).join(sizes, "item_id")
    held = stored(held.where(F.col("windows") >= F.least(F.lit(LEAST_WINDOWS), F.col("item_windows"))), "held")

    texts = docs.select("doc_id", "text").join(held.select("doc_id").distinct(), "doc_id", "left_semi")
    values = matches.join(held, ["doc_id", "item_id"], "left_semi").join(slots(texts, "doc_id"), "doc_id").join(slots(known, "item_id"), "item_id")
    filled = F.filter(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.get("item_id_slots", F.col("item_place") + k))
    pair = F.transform(filled, lambda k: F.struct(F.lower(F.get("item_id_words", F.col("item_place") + k)).alias("asked"), F.lower(F.get("doc_id_words", F.col("place") + k)).alias("given")))
    found = copies(values.select("doc_id", "item_id", "window", (F.col("place") - F.col("item_place")).alias("start"), pair.alias("pair")))
    found = found.groupBy("doc_id", "item_id", "copy").agg(F.size(F.collect_set("window")).cast("long").alias("windows"), F.array_distinct(F.flatten(F.collect_set("pair"))).alias("pairs")).join(sizes, "item_id")
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"]))) == F.size("pairs")
    changed = F.size(F.filter("pairs", lambda p: p["asked"] != p["given"])).cast("long")
    found = found.where(consistent & (F.col("windows") >= F.least(F.lit(LEAST_WINDOWS), F.col("item_windows"))))
    best = found.groupBy("doc_id", "item_id").agg(F.min(F.struct((-F.col("windows")).alias("less"), changed.alias("changed_values"), "windows", "item_windows")).alias("best"))
    return best.select("doc_id", "item_id", "best.windows", "best.item_windows", "best.changed_values")
