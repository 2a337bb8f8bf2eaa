"""Accept or reject URLs by host rules, and by character language models where no rule applies."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
#: Host, path and verdict. A rule holds for the host with its subdomains, and for paths that start with the rule's.
RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]
#: Stands before a URL, so that its first characters have a context too.
START = "\x02"
#: Log-likelihoods are summed as whole millionths, so that the order of rows changes no sum.
UNIT = 1_000_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and its verdict; else null."""
    found = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_contexts(urls: DataFrame, order: int) -> DataFrame:
    """One row for each character of each URL: the character after the ``order`` ones before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = [START * order + (u or "") for u in batch.column("url").to_pylist()]
            grams = [[u[i : i + order + 1] for i in range(len(u) - order)] for u in padded]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("learn"), pa.array(grams, pa.list_(pa.string()))], ["row", "learn", "grams"])

    return urls.select("row", "url", "learn").mapInArrow(cut, "row long, learn string, grams array<string>").select("row", "learn", F.explode("grams").alias("gram"))


def log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """For each run of characters, how much likelier its last one is after the others in rejected URLs than in accepted ones.

    Both models mix all orders: a context that a model has seen counts by its
    occurrences, the next shorter one by the number of different characters
    that followed (Witten-Bell). A context that a model never saw leaves the
    shorter one as it is. Every table here has a row for each distinct run, and
    a context's window holds one row for each character.
    """
    below = None
    for k in range(order + 1):
        level = counts.groupBy(F.expr(f"right(gram, {k + 1})").alias("gram")).agg(*(F.sum(c).alias(c) for c in (ALLOW, BLOCK)))
        context = Window.partitionBy(F.expr(f"left(gram, {k})"))
        if below is None:
            level = level.withColumns({f"{c}_before": 1 / F.count("*").over(context) for c in (ALLOW, BLOCK)})
        else:
            level = level.join(below, F.expr(f"right(gram, {k})") == F.col("shorter")).drop("shorter")
        share = {}
        for c in (ALLOW, BLOCK):
            total, followers, before = F.sum(c).over(context), F.count_if(F.col(c) > 0).over(context), F.col(f"{c}_before")
            share[c] = F.when(total > 0, (F.col(c) + followers * before) / (total + followers)).otherwise(before)
        below = level.select(F.col("gram").alias("shorter"), *(share[c].alias(f"{c}_before") for c in (ALLOW, BLOCK)))
    ratio = F.log(f"{BLOCK}_before") - F.log(f"{ALLOW}_before")
    return below.select(F.col("shorter").alias("gram"), F.round(ratio * UNIT).cast("long").alias("ratio"))


def limit(judged: DataFrame) -> float:
    """The score above which most rejected and fewest accepted URLs lie, each kind counting half.

    It lies midway between the last score below it and the first one above.
    Scores are counted in steps of a hundredth, so the driver gets some
    thousand rows whatever the number of URLs.
    """
    steps = judged.groupBy(F.round(F.col("score") * 100).cast("int").alias("step")).agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in (ALLOW, BLOCK))).orderBy("step").collect()
    allowed, blocked = (sum(r[v] for r in steps) for v in (ALLOW, BLOCK))
    if not allowed or not blocked:
        return 0.0
    best, at, right = -1.0, 0.0, 1.0
    for row, following in zip(steps, [*steps[1:], steps[-1]]):
        right += row[ALLOW] / allowed - row[BLOCK] / blocked
        if right > best + 1e-12:
            best, at = right, (row["step"] + following["step"]) / 200
    return at


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, order: int = 5, frequent_grams: int = 1 << 16) -> DataFrame:
    """Per page ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides. Its URLs also teach two models which
    characters follow the last ``order`` ones, one for accepted URLs and one
    for rejected ones. A URL without a rule is rejected if the rejected model
    finds it likelier by more than a limit, per character (``score``). Every
    tenth URL with a rule teaches nothing and sets that limit.

    The counts grow with the input and are joined. Only runs of characters that
    hold more than one in ``frequent_grams`` of all places go to every task.

    Needs ``page_id`` and ``url``; other columns are ignored. A null URL, or one
    without ``://``, has an empty host and path. A URL without characters, or
    any without a rule where the rules accept all or reject all, is allowed.
    Repeated rows are returned as they are, and an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    held_out = F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    urls = urls.select("page_id", "url", "host", "path", "found.*", F.when(~held_out, F.col("found.verdict")).alias("learn"), F.monotonically_increasing_id().alias("row"))
    urls = stored(urls, "urls")

    places = with_contexts(urls, order)
    counts = stored(places.groupBy("gram").agg(F.count("*").alias("n"), *(F.count_if(F.col("learn") == v).alias(v) for v in (ALLOW, BLOCK))), "characters")
    total, allowed, blocked = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", ALLOW, BLOCK))).first()
    ratios = stored(counts.select("gram", "n").join(log_ratios(counts, order), "gram"), "ratios")

    frequent = F.col("n") * frequent_grams > total
    tried = places.select("row", "gram").join(F.broadcast(ratios.where(frequent).select("gram", "ratio")), "gram", "left")
    rare = tried.where("ratio is null").select("row", "gram").join(ratios.where(~frequent).select("gram", "ratio"), "gram")
    sums = tried.where("ratio is not null").select("row", "ratio").union(rare.select("row", "ratio")).groupBy("row").agg((F.sum("ratio") / F.count("*") / UNIT).alias("score"))
    scored = stored(urls.join(sums, "row", "left"), "scored-urls")

    above = limit(scored.where("verdict is not null and learn is null")) if allowed and blocked else float("inf")
    by_model = F.when(F.col("score") > above, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
