"""Readers and writers for raw extracts and produced tables."""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardline.sources.schemas import RAW_SCHEMAS


class MissingInputError(FileNotFoundError):
    """The input table or one of its needed columns is absent."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write job has committed."""
    fs, p = _hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [str(found.getPath().getParent()) for found in fs.globStatus(p) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically: a temporary file renamed into place."""
    fs, p = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # An overwriting rename: readers see the old marker or the new one, never none.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), options)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when absent."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_declared(
    spark: SparkSession, path: str, schema: StructType, required: list[str] | None = None
) -> DataFrame:
    """Read Parquet with a declared schema after checking that the needed columns exist.

    Raises ``MissingInputError`` naming the path when it is absent, or listing
    every missing column.
    """
    if not path_exists(spark, path):
        raise MissingInputError(f"input table not found: {path}")
    stored = set(spark.read.parquet(path).columns)
    needed = required if required is not None else [f.name for f in schema.fields]
    missing = [c for c in needed if c not in stored]
    if missing:
        raise MissingInputError(f"{path} lacks required columns: {', '.join(missing)}")
    present = StructType([f for f in schema.fields if f.name in stored])
    return spark.read.schema(present).parquet(path)


def read_raw(spark: SparkSession, input_dir: str, name: str, required: list[str] | None = None) -> DataFrame:
    """Read one of the raw extracts (``admissions``, ``er_visits``, ``wait_times``, ``risk_requests``)."""
    return read_declared(spark, table_path(input_dir, name), RAW_SCHEMAS[name], required)


def read_stored(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table as stored, with its own schema (for profiling raw data as it is)."""
    path = table_path(input_dir, name)
    if not path_exists(spark, path):
        raise MissingInputError(f"input table not found: {path}")
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet, replacing earlier output by default."""
    df.write.mode(mode).parquet(path)


# Values keep their padding: some columns are carried raw, spaces included.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column) and confirm that it exists."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    spark = df.sparkSession
    if not path_exists(spark, path + "/_SUCCESS"):
        raise OSError(f"CSV export did not complete: {path}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder back with its declared schema."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short tag that changes when any input path's files change (size or modification time)."""
    import hashlib

    parts = []
    for path in paths:
        fs, p = _hadoop_path(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:12]


# Text read as missing when loading a CSV export, besides an empty field.
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def column_name(header: str) -> str:
    """A header's text as a column name: trimmed, lower case, spaces as ``_``, without characters outside ``[a-z0-9_]``."""
    return re.sub(r"[^a-z0-9_]", "", header.strip().lower().replace(" ", "_"))


def _csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The data files of a CSV file or folder by the column names in their headers."""
    fs, root = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = [], fs.listFiles(root, True)
    while found.hasNext():
        status = found.next()
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            files.append(status.getPath())

    def names(file) -> tuple[str, ...]:
        stream, codec = fs.open(file), codecs.getCodec(file)
        try:
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            line = jvm.java.io.BufferedReader(text).readLine() or ""
            line = line.removeprefix("\ufeff")
        finally:
            stream.close()
        return tuple(map(column_name, next(csv.reader([line]), [])))

    grouped: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, header in zip(files, pool.map(names, files)):
            grouped.setdefault(header, []).append(file.toString())
    return grouped


def read_csv_export(spark: SparkSession, path: str, schema: StructType, null_tokens: list[str] | None = None) -> DataFrame:
    """Read a headed CSV export with a declared schema, treating empty fields and ``null_tokens`` as missing.

    ``path`` is a file or a folder of files. Each file names its columns in its
    own header, as the source system writes them (``Billing Amount``) or as
    declared, in any order; other columns are ignored. Fails clearly, naming the
    file, when the path is absent, a declared column is missing or two headers
    give the same one.

    Every column is first read as text so that a token such as ``n/a`` in a
    numeric column becomes null instead of failing the row; the text is then
    cast to the declared type with ``try_cast``.
    """
    if not path_exists(spark, path):
        raise MissingInputError(f"input file not found: {path}")
    grouped = _csv_headers(spark, path)
    if not grouped:
        raise MissingInputError(f"no CSV file with a header in {path}")
    for header, files in grouped.items():
        missing = [c for c in schema.names if c not in header]
        if missing:
            raise MissingInputError(f"{files[0]} lacks required columns: {', '.join(missing)}")
        repeated = [c for c in schema.names if header.count(c) > 1]
        if repeated:
            raise ValueError(f"{files[0]} has several columns named {', '.join(repeated)}")

    tokens, found = ["", *(NULL_TOKENS if null_tokens is None else null_tokens)], None
    for header, files in grouped.items():
        places = StructType([StructField(f"_{i}", StringType()) for i in range(len(header))])
        text = spark.read.schema(places).options(**_CSV_OPTIONS).option("nullValue", "\u0000").csv(files)
        columns = []
        for f in schema.fields:
            raw = F.col(f"_{header.index(f.name)}")
            value = F.when(~raw.isin(*tokens), raw)
            columns.append((value if f.dataType == StringType() else value.try_cast(f.dataType)).alias(f.name))
        part = text.select(*columns)
        found = part if found is None else found.unionByName(part)
    return found
