"""Folders of spreadsheet workbooks (``.xlsx``) as DataFrames with a declared schema.

Spark has no built-in workbook source, so the files are listed and loaded with
the ``binaryFile`` source (one row per file, spread over tasks) and each file is
parsed on the executors by ``mapInArrow`` with the standard library's zip and
XML modules.  The first sheet is read, its first row naming the columns; cells
are matched to the declared schema by header name.  Rows stream out in Arrow
batches, so a task holds one file's bytes plus one batch of rows.

Supported cells: shared strings, inline strings, formula strings, numbers and
booleans.  A blank or absent cell is NULL; text is kept exactly as stored.
Date and timestamp columns accept numeric cells (spreadsheet serial days since
1899-12-30, the fraction being the time of day) and ISO text.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType, StructType, TimestampNTZType, TimestampType)

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
BATCH_ROWS = 8192
# Day zero of spreadsheet serial dates (it absorbs the historical 1900 leap-year quirk).
SERIAL_EPOCH = dt.datetime(1899, 12, 30)

_CELL_REF = re.compile(r"([A-Z]+)")


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of all ``<t>`` elements below a string item (rich text runs included)."""
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
    rel_id = sheet.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN_NS}is")
        return ("s", _text_of(node)) if node is not None else None
    v = cell.find(f"{MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return ("s", shared[int(v.text)])
    if kind in ("str", "e", "d"):
        return ("s", v.text)
    if kind == "b":
        return ("b", v.text == "1")
    return ("n", v.text)


def sheet_rows(content: bytes) -> Iterator[list]:
    """Rows of the first sheet as lists of (kind, value) cells, or None for blanks."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(archive)
    with archive.open(_first_sheet_path(archive)) as stream:
        sheet_data = None
        for event, elem in ElementTree.iterparse(stream, events=("start", "end")):
            if event == "start":
                if elem.tag == f"{MAIN_NS}sheetData":
                    sheet_data = elem
                continue
            if elem.tag != f"{MAIN_NS}row":
                continue
            values: list = []
            for pos, cell in enumerate(elem.iter(f"{MAIN_NS}c")):
                ref = cell.get("r")
                idx = column_index(ref) if ref else pos
                while len(values) <= idx:
                    values.append(None)
                values[idx] = _cell_value(cell, shared)
            # drop the finished row from the tree so memory stays flat however long the sheet is
            if sheet_data is not None:
                sheet_data.clear()
            else:
                elem.clear()
            yield values


def _convert(cell, data_type):
    if cell is None:
        return None
    kind, value = cell
    if isinstance(data_type, StringType):
        if kind == "b":
            return "TRUE" if value else "FALSE"
        return value
    if isinstance(data_type, (DoubleType, FloatType)):
        return float(value) if kind == "n" else _to_float(value)
    if isinstance(data_type, (LongType, IntegerType, ShortType)):
        number = float(value) if kind == "n" else _to_float(value)
        return int(number) if number is not None and number == int(number) else None
    if isinstance(data_type, BooleanType):
        return bool(value) if kind == "b" else None
    if isinstance(data_type, DateType):
        if kind == "n":
            return (SERIAL_EPOCH + dt.timedelta(days=int(float(value)))).date()
        return dt.date.fromisoformat(value.strip()[:10])
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        if kind == "n":
            micros = round(float(value) * 86_400_000_000)
            return SERIAL_EPOCH + dt.timedelta(microseconds=micros)
        return dt.datetime.fromisoformat(value.strip())
    raise TypeError(f"workbook cells cannot be read as {data_type.simpleString()}")


def _to_float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _parse_files(schema: StructType, header_row: bool = True):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    names = schema.fieldNames()

    def flush(buffer):
        columns = [pa.array([row[i] for row in buffer], type=arrow_schema.field(i).type)
                   for i in range(len(names))]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = sheet_rows(content.as_py())
                positions = list(range(len(names)))
                if header_row:
                    header = next(rows, None) or []
                    titles = [c[1] if c is not None else None for c in header]
                    positions = [titles.index(n) if n in titles else None for n in names]
                buffer = []
                for values in rows:
                    if all(v is None for v in values):
                        continue
                    buffer.append([
                        _convert(values[p], f.dataType) if p is not None and p < len(values) else None
                        for p, f in zip(positions, schema.fields)])
                    if len(buffer) >= BATCH_ROWS:
                        yield flush(buffer)
                        buffer = []
                if buffer:
                    yield flush(buffer)

    return parse


def read_workbooks(spark: SparkSession, path: str, schema: StructType | str,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Union of the first sheets of all workbooks under ``path``, typed by ``schema``.

    Columns are found by header name; a declared column missing from a file is
    NULL, and undeclared columns are ignored.  Fully blank rows are skipped.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true")
             .load(path)
             .select("content"))
    return files.mapInArrow(_parse_files(schema), schema)
