"""Write web pages as WARC archives and read archives back in parallel."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.storage import small_or_not, stored

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads shorter than this are always written whole.
LEAST_REVISITED = 100


def revisits(pages: DataFrame, least: int = LEAST_REVISITED) -> DataFrame:
    """Add ``digest``, ``size`` and ``refers_to``: the first page with the same payload, null for that page itself.

    Only digests that occur twice take part in the join, so pages with a
    payload of their own pass through; a payload that many pages share is one
    row of the other side, and adaptive execution can split its pages.
    """
    page = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("payload"))
    page = page.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256)).withColumn("size", F.octet_length("payload").cast("long"))
    first = page.where(F.col("size") >= least).groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = page.join(first, (F.col("digest") == F.col("same")) & (F.col("page_id") > F.col("first_id")), "left")
    return joined.select("page_id", "url", "payload", "digest", "size", F.col("first_id").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, records_per_file: int = 20_000) -> None:
    """Write one WARC record for each row of ``pages`` (page_id, url, html).

    A response holds HTTP headers and the html in UTF-8 (null: empty). A page
    whose payload of at least ``LEAST_REVISITED`` bytes equals that of a page
    with a smaller id becomes a revisit of the first such page and holds the
    headers alone. Other columns are ignored, a null url is written empty, and
    line breaks within a url become spaces. Of repeated rows with one page_id,
    each is written. The text writer ends each row with the separator that
    ends a WARC record, so archives are written by Spark to any file system.
    Each file is compressed as a whole and has at most ``records_per_file``.
    """
    page = revisits(pages)
    headers = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(BREAK)
    )
    again = F.col("refers_to").isNotNull()
    block = F.concat(headers, F.when(again, "").otherwise(F.col("payload")))
    lines = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *lines), F.lit(BREAK), block)
    page.select(record.alias("value")).write.option("lineSep", BREAK).option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder)


def follow(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain of records reaches from the first one, by pointer jumping.

    ``starts`` ascend. After round k every candidate points 2^k records ahead,
    and the reached ones number up to 2^k.
    """
    n = len(starts)
    at = np.searchsorted(starts, successors)
    jump = np.append(np.where((at < n) & (starts[np.minimum(at, n - 1)] == successors), at, n), n)
    reached = np.zeros(n + 1, bool)
    reached[0] = True
    for _ in range(math.ceil(math.log2(n + 1)) + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def _chains(archive: pd.DataFrame) -> pd.DataFrame:
    """Of one archive's text between magics, name the record that each later piece of a payload belongs to."""
    archive = archive.sort_values(["block", "row"], ignore_index=True)
    ends = archive["length"].to_numpy().cumsum()
    starts = ends - archive["length"].to_numpy()
    kept = np.zeros(len(archive), bool)
    kept[1:] = follow(starts[1:], starts[1:] + archive["record_length"].to_numpy()[1:]) if len(archive) > 1 else kept[1:]
    owner = np.maximum.accumulate(np.where(kept, np.arange(len(archive)), 0))
    many = np.flatnonzero(np.isin(owner, owner[~kept]) & (owner > 0))
    return pd.DataFrame({"file": archive["file"].iloc[many], "row": archive["row"].iloc[many], "owner": archive["row"].iloc[owner[many]].to_numpy()})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: page_id, record_type, refers_to, digest, http_length, payload.

    Tasks split archives of any size at the magic that begins a record. Since a
    payload may hold the magic too, each such place is only a candidate. Its
    header says where the next record would begin. Following these links from
    the start of the file reaches the true records alone, and what lies between
    two of them belongs to the payload. The links of one archive, 40 bytes a
    record, are followed in one task. Payloads stay where they are, but for the
    few that hold the magic and are joined again.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value"
    )
    header = F.substring_index("value", BREAK, 1)
    declared = F.coalesce(F.regexp_extract(header, r"\nContent-Length: (\d{1,15})(?:\r|$)", 1).try_cast("long"), F.lit(-1))
    links = pieces.select(
        "file", "block", "row",
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("length"),
        (F.octet_length(header) + declared + len(MAGIC) + 2 * len(BREAK)).cast("long").alias("record_length"),
    )
    joints = stored(links.groupBy("file").applyInPandas(_chains, "file string, row long, owner long"), "joints")
    marked = pieces.join(small_or_not(joints), ["file", "row"], "left")
    whole = marked.where(F.col("owner").isNull()).select("value")
    parts = marked.where(F.col("owner").isNotNull()).groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("row", "value"))).alias("parts"))
    records = whole.union(parts.select(F.array_join("parts.value", MAGIC)))
    return _parsed(records.where("value <> ''"))


def _parsed(records: DataFrame) -> DataFrame:
    field = lambda name, pattern: F.regexp_extract("header", rf"\n{name}: {pattern}", 1)
    split = records.select(F.substring_index("value", BREAK, 1).alias("header"), "value")
    block = split.select("header", F.expr(f"substring(value, length(header) + {1 + len(BREAK)}, length(value) - length(header) - {2 * len(BREAK)})").alias("block"))
    http = F.substring_index("block", BREAK, 1)
    return block.select(
        field("WARC-Record-ID", "<urn:page:(-?\\d+)>").cast("long").alias("page_id"),
        F.regexp_extract("header", r"WARC-Type: (\w+)", 1).alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?\\d+)>").try_cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:(\\w+)").alias("digest"),
        F.regexp_extract(http, r"\nContent-Length: (\d+)", 1).cast("long").alias("http_length"),
        F.expr(f"substring(block, length(substring_index(block, '\\r\\n\\r\\n', 1)) + {1 + len(BREAK)})").alias("payload"),
    )
