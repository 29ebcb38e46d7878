"""Spreadsheet (.xlsx) ingest: every sheet row of many workbooks as a DataFrame.

Spark has no Excel source, so each file is read whole with the ``binaryFile`` source
and decoded on the executors (one task per batch of files) with ``zipfile`` and
``xml.etree``: shared strings, inline strings, numbers and sparse cells are handled.
The output has the shape ``(source_file, sheet, row_idx, cells)`` with ``cells`` the
row's values left to right as text (null when empty), which is what the census and
ballot cleaners consume.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_SCHEMA = "source_file string, sheet string, row_idx int, cells array<string>"
ROWS_AT_ONCE = 10_000
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(item: ET.Element) -> str:
    """A string item's text: plain or in formatted runs, without phonetic hints. Characters
    that XML can't hold are written as ``_xHHHH_``."""
    parts = item.findall("m:t", _NS) + item.findall("m:r/m:t", _NS)
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in parts))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _rows(sheet: IO[bytes]) -> Iterator[ET.Element]:
    """A sheet's row elements, each dropped once it has been used."""
    data = None
    for event, element in ET.iterparse(sheet, events=("start", "end")):
        if event == "start" and element.tag == f"{{{_NS['m']}}}sheetData":
            data = element
        elif event == "end" and element.tag == f"{{{_NS['m']}}}row":
            yield element
            data.clear()


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.find("m:sheets", _NS):
        t = target[s.get(_REL)].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else "xl/" + t))
    return out


def decode_xlsx(name: str, content: bytes, sheet: str | None = None) -> Iterator[tuple]:
    """Yield ``(source_file, sheet, row_idx, cells)`` for every row of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        for sheet_name, path in _sheet_paths(z):
            if sheet is not None and sheet_name != sheet:
                continue
            expected = 0
            for row in _rows(z.open(path)):
                idx = int(row.get("r")) - 1 if row.get("r") else expected
                while expected < idx:  # rows absent from the XML are empty rows
                    yield name, sheet_name, expected, []
                    expected += 1
                cells: dict[int, str] = {}
                for pos, c in enumerate(row.findall("m:c", _NS)):
                    col = _column_index(c.get("r")) if c.get("r") else pos
                    kind = c.get("t")
                    if kind == "inlineStr":
                        val = _text(c.find("m:is", _NS))
                    else:
                        v = c.find("m:v", _NS)
                        if v is None or v.text is None:
                            continue
                        val = strings[int(v.text)] if kind == "s" else v.text
                    cells[col] = val
                width = max(cells) + 1 if cells else 0
                yield name, sheet_name, idx, [cells.get(i) for i in range(width)]
                expected = idx + 1


def read_workbooks(spark: SparkSession, path_glob: str | list[str], sheet: str | None = None) -> DataFrame:
    """All rows of all sheets (or of ``sheet``) of the ``.xlsx`` files matching the glob,
    or listed.

    The sheet name is applied while decoding, since Catalyst cannot push a filter into
    the Python decoder.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                rows = decode_xlsx(p.rsplit("/", 1)[-1], bytes(content), sheet)
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame(part, columns=["source_file", "sheet", "row_idx", "cells"])

    return files.mapInPandas(decode, ROWS_SCHEMA).withColumn("row_idx", F.col("row_idx").cast("int"))
