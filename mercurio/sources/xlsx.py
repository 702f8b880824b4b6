"""Decode a directory of XLSX workbooks into the long cell table, in parallel across files.

Workbooks are read with Spark's ``binaryFile`` source; each task decodes whole files
with a small reader over the zip container and its XML parts (shared strings, inline
strings, numbers, booleans, errors and cached formula results, kept as stored text). Numbers
in a date format are rendered as ISO text, as the loaders of invoice sheets expect.
A workbook cannot be split, so the parallelism is one task per group of files. Sheets
and files that cannot be read are skipped when asked, otherwise they fail the job.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "file string, sheet string, sheet_no int, row_no long, col_no int, value string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates or times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# What a format shows literally: quoted text, escaped characters, colours and locales.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^]]*]')
_UNREADABLE = (KeyError, ValueError, IndexError, ET.ParseError, zlib.error, zipfile.BadZipFile, EOFError, OverflowError)
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number: A is 1, Z is 26, AA is 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node: ET.Element | None) -> str:
    """All text of ``t`` elements under ``node`` (rich-text runs joined)."""
    if node is None:
        return ""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(name, part path) of every sheet, in workbook order."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((sheet.get("name"), path))
    return out


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show dates."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ET.fromstring(book.read("xl/styles.xml"))
    dates = {str(n) for n in _DATE_FORMATS}
    for fmt in root.iter(f"{_MAIN}numFmt"):
        if re.search("[dmyhs]", _LITERAL.sub("", fmt.get("formatCode", "")), re.IGNORECASE):
            dates.add(fmt.get("numFmtId"))
    styles = root.find(f"{_MAIN}cellXfs")
    return {str(n) for n, xf in enumerate(styles if styles is not None else ()) if xf.get("numFmtId") in dates}


def _first_day(book: zipfile.ZipFile) -> dt.datetime:
    """Day 0 of the workbook's date numbers; some count from 1904."""
    properties = ET.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    since_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)


def date_text(number: str, first_day: dt.datetime) -> str:
    """A stored date number as ``yyyy-MM-dd``, with the time to the second if it has one."""
    moment = first_day + dt.timedelta(seconds=round(float(number) * 86_400))
    return moment.isoformat(" ") if moment.time() != dt.time() else moment.date().isoformat()


def number_text(stored: str) -> str:
    """A stored number in plain digits: ``324452.34999999998`` is 324452.35, and ``1.5E-3`` is 0.0015.

    Files hold up to 17 digits of a binary number; the fewest digits that name it are what was typed.
    """
    if len(stored) <= 15 and "e" not in stored.lower():
        return stored
    return format(Decimal(repr(float(stored))), "f").removesuffix(".0")


def _cells(data: bytes, shared: list[str], date_styles: set[str], first_day: dt.datetime) -> Iterator[tuple[int, int, str]]:
    """(row, column, text) of every non-empty cell of one sheet part."""
    for c in ET.fromstring(data).iter(f"{_MAIN}c"):
        m = _REF.match(c.get("r", ""))
        if not m:
            raise ValueError(f"cell without a reference: {c.attrib}")
        kind = c.get("t", "n")
        v = c.find(f"{_MAIN}v")
        if kind == "s":
            value = shared[int(v.text)] if v is not None and v.text is not None else ""
        elif kind == "inlineStr":
            value = _text(c.find(f"{_MAIN}is"))
        elif kind == "b":
            value = "TRUE" if v is not None and v.text == "1" else "FALSE"
        else:
            value = v.text if v is not None and v.text is not None else ""
            if kind == "n" and value:
                value = date_text(value, first_day) if c.get("s", "0") in date_styles else number_text(value)
        if value != "":
            yield int(m.group(2)), column_number(m.group(1)), value


def decode_workbook(name: str, content: bytes, skip_unreadable: bool = False) -> list[tuple]:
    """Rows ``(file, sheet, sheet_no, row_no, col_no, value)`` of one workbook's bytes."""
    rows = []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            shared, date_styles, first_day = _shared_strings(book), _date_styles(book), _first_day(book)
            for sheet_no, (sheet, part) in enumerate(_sheets(book), start=1):
                try:
                    cells = list(_cells(book.read(part), shared, date_styles, first_day))
                except _UNREADABLE:
                    if skip_unreadable:
                        continue
                    raise
                rows.extend((name, sheet, sheet_no, r, c, v) for r, c, v in cells)
    except _UNREADABLE:
        if not skip_unreadable:
            raise
    return rows


def decode_files(files: DataFrame, skip_unreadable: bool = False) -> DataFrame:
    """The non-empty cells of workbooks given as ``file`` (name) and ``content`` (bytes)."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file"], batch["content"]):
                rows = decode_workbook(name, bytes(content), skip_unreadable)
                yield pd.DataFrame(rows, columns=["file", "sheet", "sheet_no", "row_no", "col_no", "value"])

    return files.select("file", "content").mapInPandas(decode, CELL_SCHEMA)


def workbook_decode(spark: SparkSession, directory: str, skip_unreadable: bool = False) -> DataFrame:
    """The non-empty cells of every ``.xlsx`` under ``directory``; ``file`` is the path below it."""
    root = directory.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(root))
    below = F.substring_index("path", f"{root}/", -1)  # the whole path where it does not hold the folder's name
    return decode_files(files.select(below.alias("file"), "content"), skip_unreadable)
