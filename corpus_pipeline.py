"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes (spark, docs, input_dir) and returns a DataFrame. All but the
last return documents with the columns they got. ``run`` writes each stage's
result and reads it back for the next one, so a failed run repeats one stage.

Documents may lack an id, a text or a source, repeat others, and have any further
columns. An empty table passes every stage and gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import decontamination, line_frequency, near_duplicates, near_lines, packing
from wardline.llm.jobs import tokenizer_json
from wardline.llm.storage import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that the text-quality rules reject, those without words among them."""
    rejected = line_frequency.judged(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti")


def line_deduplication(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line; ``n_chars`` follows the text.

    Other columns travel as one, so their names can't clash with working columns.
    """
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    left = near_lines.without_repeated_lines(docs.select("doc_id", "text", F.struct(F.lit(0).alias("packed"), *others).alias("other_columns")))
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("other_columns")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return left.select(*[value.alias(c) for c, value in columns.items()])


def near_deduplication(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep the first document of each class of exact and near copies.

    Of rows that repeat both id and text, one stays. Rows without an id all stay.
    """
    classes = stored(near_duplicates.near_duplicate_classes(docs).where("doc_id is not null"), "classes")
    copies = classes.where("doc_id <> class_id").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(classes.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = decontamination.leaked_questions(docs, table(spark, input_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def token_packing(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_deduplication", near_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("token_packing", token_packing),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the documents of ``input_dir``."""
    docs = table(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, input_dir), name)
    return docs
