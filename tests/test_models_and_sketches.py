"""Checks for results without one exact expected table: forests, approximate statistics, workbooks."""

from __future__ import annotations

import io
import math
import zipfile

import pytest
from pyspark.sql import functions as F
from ledgerlake.plans import maintenance
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workbooks import read_workbooks

TREES = 20


@pytest.fixture(scope="module")
def hours(spark, sf_medium):
    return read_table(spark, sf_medium, "rental_hours")


def test_approx_distinct_within_five_percent(spark, sf_medium):
    lines = read_table(spark, sf_medium, "erp_lines")
    approx = {r.column: (r.approx_distinct, r.rows) for r in maintenance.distinct_counts_approx(lines).collect()}
    total = lines.count()
    for c in lines.columns:
        exact = lines.select(c).filter(F.col(c).isNotNull()).distinct().count()
        got, rows = approx[c]
        assert rows == total
        assert abs(got - exact) <= 0.05 * exact


def _xlsx(rows, shared=True):
    """A minimal workbook with the given rows on its first sheet (made up for the test)."""
    strings = []
    out = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str) and shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            elif isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="b" sheetId="2" r:id="rId7"/>'
                                      f'<sheet name="a" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId7" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData>{"".join(out)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c>'
                                               '</row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(
            f'<si><t xml:space="preserve">{s}</t></si>' for s in strings) + "</sst>")
    return buf.getvalue()


def test_workbooks_first_sheet_by_header(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    # invented registry rows: blanks, Chinese text, a missing cell and a numeric tax ID
    (folder / "a.xlsx").write_bytes(_xlsx([["name", "tax", "note"], [" 工廠 ", 1234567.0, None],
                                           ["x", None, "extra"]]))
    (folder / "b.xlsx").write_bytes(_xlsx([["tax", "name"], [87654321, "乙"], [None, None]], shared=False))
    (folder / "ignored.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(folder), "name string, tax double")
    assert sorted(df.collect(), key=str) == sorted(
        [(" 工廠 ", 1234567.0), ("x", None), ("乙", 87654321.0)], key=str)


def test_workbook_dates_and_timestamps(spark, tmp_path):
    import datetime as dt
    folder = tmp_path / "dated"
    folder.mkdir()
    # serial day 43831 is 2020-01-01; a time of day as a fraction; ISO text for both kinds
    (folder / "d.xlsx").write_bytes(_xlsx([["d", "t"], [43831, 43831.5], ["2020-02-03", "2020-02-03 04:05:06.000007"]]))
    rows = read_workbooks(spark, str(folder), "d date, t timestamp_ntz").collect()
    assert [(r.d, r.t) for r in rows] == [
        (dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 12, 0)),
        (dt.date(2020, 2, 3), dt.datetime(2020, 2, 3, 4, 5, 6, 7))]
