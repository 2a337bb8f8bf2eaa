"""Connected components of links between documents, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b), the smallest id that it is linked to over any path: (id, class_id).

    Alternates two steps: every id's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. Paths shrink to stars in
    about log(n) rounds. An id with very many links is summed before the
    shuffle, and each round is written, so a lost executor repeats one round.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = stored(small.where("u <> v").distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id")).union(edges.select("v", "v").distinct())
        before = state
