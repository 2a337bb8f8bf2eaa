"""Bulk reading of spreadsheet workbooks (.xlsx) as rows of text cells.

Spark has no spreadsheet source, so the bytes of each workbook are parsed
inside ``mapInArrow``: a task opens its workbooks with the standard
``zipfile`` and XML modules, finds the named sheet, takes the header from the
given sheet row, and emits one row per later sheet row with every cell as
text. Workbooks are spread over tasks; one workbook is one unit.

Header names are normalised (trimmed, lower-cased, spaces to underscores,
other characters outside ``[a-z0-9_]`` removed); an empty header cell at
0-based column ``i`` is named ``unnamed_i``.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.keys import number_by_order

# The parsing functions run on executors; they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


class SheetError(ValueError):
    """A workbook lacks the sheet or the columns a job needs; ``missing`` lists those columns."""

    def __init__(self, message: str, missing: tuple[str, ...] = ()):
        super().__init__(message)
        self.missing = list(missing)


def normalise_header(name: str | None, position: int) -> str:
    """Trim, lower-case, spaces to underscores, drop characters outside ``[a-z0-9_]``."""
    text = (name or "").strip().lower().replace(" ", "_")
    text = re.sub(r"[^a-z0-9_]", "", text)
    return text or f"unnamed_{position}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """The text of a string item, without the reading aids that some scripts carry."""
    runs = [node, *node.findall(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def number_text(value: str) -> str:
    """A number cell written out in plain digits: ``2019.0`` is ``2019`` and ``1.2E3`` is ``1200``."""
    try:
        number = Decimal(value)
    except InvalidOperation:
        return value
    if not number.is_finite():
        return value
    text = format(number, "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for every row of ``sheet`` in a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        found = [n.get(f"{_REL}id") for n in workbook.iter(f"{_MAIN}sheet") if n.get("name") == sheet]
        if not found:
            raise SheetError(f"sheet {sheet!r} not found")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        target = targets[found[0]].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.iter(f"{_MAIN}si")]
        data = ElementTree.fromstring(book.read(path))
    rows: list[tuple[int, dict[int, str]]] = []
    number = 0
    for row in data.iter(f"{_MAIN}row"):
        # Row numbers and cell references may be left out; both then count on.
        number = int(row.get("r") or number + 1)
        cells: dict[int, str] = {}
        column = -1
        for cell in row.iter(f"{_MAIN}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            kind, value = cell.get("t"), cell.find(f"{_MAIN}v")
            inline = cell.find(f"{_MAIN}is")
            if kind == "inlineStr" and inline is not None:
                cells[column] = _text(inline)
            elif value is None:
                continue
            elif kind == "s":
                cells[column] = shared[int(value.text)]
            elif kind in (None, "n"):
                cells[column] = number_text(value.text or "")
            else:
                cells[column] = value.text or ""
        rows.append((number, cells))
    return rows


def sheet_table(content: bytes, sheet: str, header_row: int, columns: list[str], required: list[str]) -> dict[str, list]:
    """The rows below ``header_row``: their sheet row numbers and text columns named by the normalised header."""
    rows = sheet_rows(content, sheet)
    header = next((cells for n, cells in rows if n == header_row), {})
    width = max([max(c) + 1 for _, c in rows if c] or [0])
    at: dict[str, int] = {}
    for i in range(width):
        at.setdefault(normalise_header(header.get(i), i), i)
    missing = tuple(c for c in required if c not in at)
    if missing:
        raise SheetError(f"sheet {sheet!r} lacks required columns: {', '.join(missing)}", missing)
    body = [(n, cells) for n, cells in rows if n > header_row]
    return {"sheet_row": [n for n, _ in body]} | {c: [cells.get(at.get(c)) for _, cells in body] for c in columns}


def parse_workbooks(
    books: DataFrame,
    key: str,
    columns: list[str],
    required: list[str] | None = None,
    sheet: str = "Table 1",
    header_row: int = 2,
) -> DataFrame:
    """Rows of ``sheet`` in every workbook of ``books`` (``key`` and the bytes ``content``).

    Returns ``key``, ``sheet_row``, the text ``columns``, ``rejected`` and
    ``missing_columns``. A workbook that is null or unreadable, or that lacks the
    sheet or a required column, gives a single row: no sheet row, the reason in
    ``rejected`` and the columns that it lacks.
    """
    names, need = list(columns), list(required or [])
    key_type = books.schema[key].dataType.simpleString()
    fields = [("sheet_row", pa.int32()), *[(c, pa.string()) for c in names], ("rejected", pa.string()), ("missing_columns", pa.list_(pa.string()))]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column("content")):
                try:
                    if not content.is_valid:
                        raise SheetError("no content")
                    table = sheet_table(content.as_py(), sheet, header_row, names, need)
                    n = len(table["sheet_row"])
                    table |= {"rejected": [None] * n, "missing_columns": [None] * n}
                except SheetError as error:
                    table = {c: [None] for c, _ in fields} | {"rejected": [str(error)], "missing_columns": [error.missing]}
                except Exception as error:  # a damaged file can fail anywhere in the archive or its XML
                    table = {c: [None] for c, _ in fields} | {"rejected": [f"unreadable: {error!r}"], "missing_columns": [[]]}
                owner = pa.array([batch.column(key)[i].as_py()] * len(table["sheet_row"]), batch.schema.field(key).type)
                yield pa.RecordBatch.from_arrays([owner, *[pa.array(table[c], t) for c, t in fields]], [key, *[c for c, _ in fields]])

    texts = ", ".join(f"`{c}` string" for c in names)
    schema = f"`{key}` {key_type}, sheet_row int, {texts}, rejected string, missing_columns array<string>"
    return books.select(key, "content").mapInArrow(parse, schema)


def read_workbooks(
    spark: SparkSession,
    folder: str,
    columns: list[str],
    required: list[str] | None = None,
    sheet: str = "Table 1",
    header_row: int = 2,
) -> DataFrame:
    """Rows of ``sheet`` from every ``.xlsx`` under ``folder``: ``source_file``, ``source_row`` and text ``columns``.

    ``source_row`` numbers the rows of all files in the order of their paths. A
    workbook that can't be read, or lacks the sheet or a required column, fails
    the job with a message naming the file and what is missing.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .withColumnRenamed("path", "source_file")
    )
    rows = parse_workbooks(files, "source_file", columns, required, sheet, header_row)
    failed = F.raise_error(F.concat_ws(": ", "source_file", "rejected")).cast("int")
    rows = rows.withColumn("sheet_row", F.when(F.col("rejected").isNotNull(), failed).otherwise(F.col("sheet_row")))
    return number_by_order(rows, ["source_file", "sheet_row"], "source_row").select("source_file", "source_row", *columns)
