"""Catalogue workbooks (.xlsx): the first sheet of every workbook in a folder.

Workbooks are read as binary files and decoded inside Spark tasks with the
standard library (an .xlsx file is a zip of XML parts), so no workbook passes
through the driver. Sheets are read as streams and returned in batches of rows, so
a task needs little more memory than the packed file, however many rows it has.
Cells come out as text and are cast to the catalogue's types by Spark.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniwh.schemas import RAW

# The decoder runs in Python workers; shipping this module's functions by
# value means the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
CATALOG_COLUMNS = RAW["catalog_master"].fieldNames()


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a cell; characters that XML cannot hold are written as _x000D_ and the like."""
    text = "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)


def _date_styles(styles: bytes) -> set[int]:
    """Cell styles whose number format shows a date or time."""
    root = ElementTree.fromstring(styles)
    custom = {f.get("numFmtId"): re.sub(r'"[^"]*"|\[[^]]*\]|\\.', "", f.get("formatCode", ""))
              for f in root.findall("m:numFmts/m:numFmt", _NS)}
    # the formats 14 to 22 and 45 to 47 are the built-in ones for dates and times
    shows = lambda n: int(n) in {*range(14, 23), 45, 46, 47} or re.search("[ymdhs]", custom.get(n, "").lower())
    return {k for k, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if shows(xf.get("numFmtId", "0"))}


def _date(serial: str) -> str:
    """A day count from a spreadsheet as a timestamp; day 1 is 1900-01-01, with its false leap day."""
    moment = dt.datetime(1899, 12, 30) + dt.timedelta(milliseconds=round(float(serial) * 86_400_000))
    return moment.isoformat(sep=" ")


def _cell(c, shared: list[str], dates: set[int]) -> str | None:
    kind, v = c.get("t"), c.find("m:v", _NS)
    if kind == "inlineStr":
        return _text(c.find("m:is", _NS))
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "true" if v.text == "1" else "false"
    if kind in (None, "n") and int(c.get("s", 0)) in dates:
        return _date(v.text)
    return v.text


def _elements(part, tag: str) -> Iterator[ElementTree.Element]:
    """The top-level ``tag`` elements of an XML part, read one at a time and then forgotten."""
    name, parents = f"{{{_NS['m']}}}{tag}", []
    for event, element in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == name:
            yield element
            parents[-1].remove(element)


def first_sheet_rows(data: bytes) -> Iterator[list[str | None]]:
    """Cell text of the first worksheet, row by row.

    The sheet is read as a stream. Only the workbook's shared texts stay in memory.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS)
                      if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in z.namelist() else set()
        with z.open(path) as part:
            for row in _elements(part, "row"):
                cells = {_column_index(c.get("r", "A")): _cell(c, shared, dates) for c in row.findall("m:c", _NS)}
                yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def _decode(required: Sequence[str], rows_per_batch: int = 10_000):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = first_sheet_rows(bytes(content))
                header = [str(h).strip() if h is not None else "" for h in next(rows, [])]
                missing = [c for c in required if c not in header]
                if missing:
                    raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
                while True:
                    records = []
                    for r in islice(rows, rows_per_batch):
                        rec = dict(zip(header, r))
                        records.append([path] + [rec.get(c) for c in CATALOG_COLUMNS])
                    yield pd.DataFrame(records, columns=["source_file"] + CATALOG_COLUMNS)
                    if len(records) < rows_per_batch:
                        break
    return run


def read_catalog_workbooks(spark: SparkSession, folder: str, required: Sequence[str] = ()) -> DataFrame:
    """Catalogue rows from the first sheet of an .xlsx file, or of all such files in a folder.

    Columns are found by their header. A sheet without a ``required`` one fails the
    read, and so does a value that is not of its column's type.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    text_schema = "source_file string, " + ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
    raw = files.mapInPandas(_decode(required), schema=text_schema)
    typed = [F.col("source_file")]
    for field in RAW["catalog_master"].fields:
        col = F.col(field.name)
        if field.dataType.simpleString() == "string":
            typed.append(col.alias(field.name))
        else:
            typed.append(F.nullif(F.trim(col), F.lit("")).cast(field.dataType).alias(field.name))
    return raw.select(*typed)
