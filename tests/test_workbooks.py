"""Workbook reading: sheet lookup, header row, shared and inline strings, missing columns."""

from __future__ import annotations

import os
import zipfile

import pytest

from wardline.plans import cleaning
from wardline.sources.workbooks import normalise_header, number_text, parse_workbooks, read_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref: str, value, shared: list[str]) -> str:
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if value.startswith("inline:"):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value[7:]}</t></is></c>'
    shared.append(value)
    return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'


def write_workbook(path: str, rows: list[list], sheet: str = "Table 1") -> None:
    """A minimal .xlsx with one sheet; row 1 is a title, row 2 the header."""
    shared: list[str] = []
    body = []
    for r, values in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + c)}{r}", v, shared) for c, v in enumerate(values))
        body.append(f'<row r="{r}">{cells}</row>')
    sheet_xml = f'<worksheet {_NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {_NS} {_R}><sheets><sheet name="Notes" sheetId="1" r:id="rId2"/>'
                                      f'<sheet name="{sheet}" sheetId="2" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {_NS}><sheetData/></worksheet>')
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{strings}</sst>")


HEADER = ["Reporting level", "Province", "Region", "Indicator", "Metric", "Data year", "Unit of measurement",
          "Indicator result", None]


def test_normalise_header():
    assert normalise_header(" Data Year ", 0) == "data_year"
    assert normalise_header("% Meeting (Days)", 3) == "_meeting_days"
    assert normalise_header(None, 8) == "unnamed_8"


def test_read_and_clean_workbooks(spark, tmp_path):
    folder = tmp_path / "books"
    os.makedirs(folder)
    # Made-up provincial rows in two workbooks.
    write_workbook(str(folder / "a.xlsx"), [
        ["Wait times (title row)"], HEADER,
        ["provincial", "north shire", None, "cabg", "50th percentile", "2019", "days", 81.5, "*"],
        ["inline:Regional", "North Shire", "zone a", "Hip Replacement", "Volume", "2019FY", "Number of cases", "n/a"],
    ])
    write_workbook(str(folder / "b.xlsx"), [
        ["title"], HEADER,
        ["National", "Canada", None, "mri scan", "90TH PERCENTILE", " 2020 ", "%", "12.5"],
    ])
    columns = ["reporting_level", "province", "region", "indicator", "metric", "data_year", "unit_of_measurement",
               "indicator_result", "unnamed_8"]
    rows = read_workbooks(spark, str(folder), columns).orderBy("source_row").collect()
    assert [r.indicator for r in rows] == ["cabg", "Hip Replacement", "mri scan"]
    assert rows[0].indicator_result == "81.5" and rows[0].unnamed_8 == "*" and rows[1].reporting_level == "Regional"
    assert len({r.source_row for r in rows}) == 3
    out = cleaning.ingest_wait_time_workbooks(spark, str(folder), str(tmp_path / "clean"))
    clean = sorted((r.indicator, r.metric, r.data_year, r.unit_of_measurement, r.indicator_result, r.region)
                   for r in out.table.collect())
    assert clean == [("CABG", "50th Percentile", 2019, "Days", 81.5, "Provincial"),
                     ("MRI Scan", "90th Percentile", 2020, "Percent", 12.5, "Provincial")]


def test_missing_column_fails_clearly(spark, tmp_path):
    folder = tmp_path / "bad"
    os.makedirs(folder)
    write_workbook(str(folder / "c.xlsx"), [["title"], ["Province", "Metric"], ["A", "Volume"]])
    with pytest.raises(Exception, match="lacks required columns: reporting_level"):
        read_workbooks(spark, str(folder), ["province"], required=["reporting_level", "province"]).collect()


def test_numbers_are_written_out():
    assert [number_text(x) for x in ("2019", "2019.0", "81.50", "1.2E3", "-0.5", "1E-3", "x")] == ["2019", "2019", "81.5", "1200", "-0.5", "0.001", "x"]


def test_unusable_workbooks_are_set_aside(spark, tmp_path):
    # Made-up workbooks: a good one, one cut off, one without the sheet, one without a column, one empty.
    write_workbook(str(tmp_path / "good"), [["title"], ["Metric", "Province"], ["Volume", "A"], [None, "B"]])
    write_workbook(str(tmp_path / "other"), [["title"], ["Metric", "Province"]], sheet="Table 2")
    write_workbook(str(tmp_path / "short"), [["title"], ["Province"], ["A"]])
    good = (tmp_path / "good").read_bytes()
    books = [(1, good), (2, good[:200]), (3, (tmp_path / "other").read_bytes()), (4, (tmp_path / "short").read_bytes()), (5, None), (6, good)]
    df = spark.createDataFrame([(i, None if b is None else bytearray(b)) for i, b in books], "id long, content binary")
    rows = parse_workbooks(df, "id", ["province", "metric"], required=["province", "metric"]).collect()
    kept = sorted((r.id, r.sheet_row, r.province, r.metric) for r in rows if r.rejected is None)
    assert [k[:3] for k in kept] == [(1, 3, "A"), (1, 4, "B"), (6, 3, "A"), (6, 4, "B")] and kept[1][3] is None
    why = {r.id: (r.rejected, r.missing_columns) for r in rows if r.rejected is not None}
    assert set(why) == {2, 3, 4, 5}
    assert why[2][0].startswith("unreadable") and "not found" in why[3][0] and why[4][1] == ["metric"] and why[5][0] == "no content"


def test_delivery_is_cleaned_like_sheet_rows(spark, tiny_dir, tmp_path):
    out = cleaning.ingest_delivered_workbooks(spark, tiny_dir, str(tmp_path / "clean"))
    report = out.report.first()
    assert out.table.count() == report.rows_out > 0
    assert out.table.where("indicator_result is null").count() == report.suppressed_result
    assert out.table.select("workbook_id", "sheet_row").distinct().count() == report.rows_out
    rejected = spark.read.parquet(str(tmp_path / "clean_rejected"))
    given = spark.read.parquet(f"{tiny_dir}/wait_workbooks.parquet")
    assert 0 < rejected.count() < given.count()
    assert rejected.join(out.table, "workbook_id").count() == 0
