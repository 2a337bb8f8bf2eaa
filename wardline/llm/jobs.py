"""One job per corpus operator: each takes (spark, input_dir) and reads whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import decontamination, line_frequency, near_duplicates, near_lines, page_text, quality_model, ranked_search, repeated_bytes, token_alignment, toxicity, url_filter
from wardline.llm.packing import pack
from wardline.llm.storage import table
from wardline.llm.web_archive import read_archives, write_archives
from wardline.sources.workspace import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's definition, read on the driver so that executors need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(folder: str | None = None) -> str:
    """The definition of the tokenizer that documents are packed with."""
    return tokenizer_file(TOKENIZER_FILE, folder).decode()


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack(table(spark, input_dir, "documents"), tokenizer_json())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write every page to WARC archives and report each record as it is read back."""
    folder = run_folder(spark, "archives")
    write_archives(table(spark, input_dir, "pages"), folder)
    records = read_archives(spark, folder)
    response = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("http_length")).alias("payload_bytes"),
        F.when(response, F.sha2(F.col("payload").cast("binary"), 256)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    return line_frequency.judged(table(spark, input_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The class of exact and near copies that every document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, input_dir, "documents"))


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return near_lines.without_repeated_lines(table(spark, input_dir, "documents"))


def leaked_benchmark_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """The documents that hold a benchmark question, word for word or with other values."""
    return decontamination.leaked_questions(table(spark, input_dir, "documents"), table(spark, input_dir, "benchmark"))


def with_holdout(spark: SparkSession, input_dir: str, parts: int, held: int, score) -> DataFrame:
    """Score all documents with a model that never sees the labels of one part of the ids."""
    docs, labels = table(spark, input_dir, "documents"), table(spark, input_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held
    scores = score(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """How likely every document is of good quality; a quarter of the labels is held out for testing."""
    return with_holdout(spark, input_dir, 4, 2, quality_model.scored)


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """How likely every document is toxic; a third of the labels is held out for testing."""
    return with_holdout(spark, input_dir, 3, 1, toxicity.scored)


def repeated_byte_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of every document repeats earlier strings of 100 bytes, and a checksum of the rest."""
    found = repeated_bytes.removed_repeats(table(spark, input_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def extracted_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(table(spark, input_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return token_alignment.alignment(table(spark, input_dir, "documents"), tokenizer_file(BYTE_TOKENIZER_FILE).decode(), tokenizer_file(PIECE_TOKENIZER_FILE))


def judged_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether the URL of every page is accepted, by host rules or else by two language models."""
    return url_filter.judged_urls(table(spark, input_dir, "pages"))


def ranked_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item's words best."""
    return ranked_search.ranked_documents(table(spark, input_dir, "documents"), table(spark, input_dir, "benchmark"))
