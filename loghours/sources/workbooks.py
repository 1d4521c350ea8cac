"""Reading uploaded .xlsx workbooks on the executors.

Spark has no Excel source, so workbooks come as rows with their bytes (a table, or the
`binaryFile` source) and are decoded with `mapInArrow`. A workbook cannot be split, so
parallelism comes from the number of files. Each is opened once for all wanted sheets.

Cells come out as text: strings, numbers (whole ones without a decimal point), booleans,
stored values of formulas, the text of error cells, and date-formatted numbers as
'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' (1900 and 1904 date systems). Empty cells are null.
A sheet counts only as a whole: one that breaks off gives a problem and no rows.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghours.sources.tables import LOGS, LogSpec

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_R_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

# Every cell that either log has.
CELLS = tuple(dict.fromkeys(c for spec in LOGS.values() for c in spec.cells))


def _unescape(s: str) -> str:
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), s)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _text(node) -> str:
    """Text of a string item: its own, or that of its formatted runs; phonetic hints are left out."""
    own = node.findall("m:t", _NS) + node.findall("m:r/m:t", _NS)
    return "".join(t.text or "" for t in own)


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in code for ch in "dmyhs") and "general" not in code


def _directory(book: zipfile.ZipFile) -> tuple[ET.Element, dict[str, str]]:
    """The workbook part and, by sheet name, where each sheet lies. Reads no sheet."""
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    sheets = {}
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[s.get(_R_ID)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        sheets[s.get("name")] = path
    return wb, sheets


class _Workbook:
    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        wb, self.sheets = _directory(self.zip)
        pr = wb.find("m:workbookPr", _NS)
        self.epoch = dt.datetime(1904, 1, 1) if pr is not None and pr.get("date1904") in ("1", "true") \
            else dt.datetime(1899, 12, 30)
        self.strings = []
        if "xl/sharedStrings.xml" in self.zip.namelist():
            sst = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
            self.strings = [_unescape(_text(si)) for si in sst.findall("m:si", _NS)]
        self.date_styles = set()
        if "xl/styles.xml" in self.zip.namelist():
            st = ET.fromstring(self.zip.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                      for f in st.iter(f"{{{_NS['m']}}}numFmt")}
            xfs = st.find("m:cellXfs", _NS)
            for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                    self.date_styles.add(i)

    def _number(self, raw: str, style: int) -> str:
        x = float(raw)
        # The 1900 system counts a 29 February 1900; days before it are one number lower.
        days = x + 1 if x < 60 and self.epoch.year == 1899 else x
        if style in self.date_styles and 0 <= days < 2_900_000:
            stamp = self.epoch + dt.timedelta(seconds=round(days * 86400))
            return stamp.strftime("%Y-%m-%d") if stamp.time() == dt.time() else stamp.strftime("%Y-%m-%d %H:%M:%S")
        if x.is_integer() and abs(x) < 1e15:
            return str(int(x))
        return repr(x)

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """(sheet row number, {column number: text}) for every row with a value."""
        row_tag, n = f"{{{_NS['m']}}}row", 0
        for _, row in ET.iterparse(self.zip.open(self.sheets[sheet])):
            if row.tag != row_tag:
                continue
            n = int(row.get("r", n + 1))
            cells = {}
            for col, c in enumerate(row.findall("m:c", _NS), start=1):
                ref = c.get("r")
                idx = _col_index(_CELL_REF.match(ref).group(1)) if ref else col
                kind = c.get("t", "n")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    node = c.find("m:is", _NS)
                    value = _unescape(_text(node)) if node is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = self.strings[int(v.text)]
                elif kind in ("str",):
                    value = _unescape(v.text)
                elif kind == "b":
                    value = "TRUE" if v.text == "1" else "FALSE"
                elif kind == "e":
                    value = v.text
                else:
                    value = self._number(v.text, int(c.get("s", "0")))
                if value is not None:
                    cells[idx] = value
            row.clear()
            if cells:
                yield n, cells


def _sheet(wb: _Workbook, sheet: str, header_row: int) -> tuple[dict[str, int], list[tuple[int, dict[int, str]]]]:
    """(header name -> column number, rows below the header) of a whole sheet."""
    header, rows = {}, []
    for r, cells in wb.rows(sheet):
        if r == header_row:
            for idx in sorted(cells, reverse=True):
                header[cells[idx]] = idx  # of two columns with one name, the first counts
        elif r > header_row:
            rows.append((r, cells))
    return header, rows


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_id", "log", "row_seq", *CELLS, "problem"]
    schema = pa.schema([(n, pa.int64() if n in ("file_id", "row_seq") else pa.string()) for n in names])

    def problem(file_id: int, log: str | None, text: str) -> dict:
        return {"file_id": file_id, "log": log, "problem": text}

    def of_sheet(file_id: int, wb: _Workbook, spec: LogSpec) -> Iterator[dict]:
        if spec.sheet not in wb.sheets:
            yield problem(file_id, spec.name, "missing sheet")
            return
        try:
            header, rows = _sheet(wb, spec.sheet, spec.header_row)
        except Exception as e:  # whatever a damaged sheet makes of the decoder, others go on
            yield problem(file_id, spec.name, f"broken sheet: {type(e).__name__}")
            return
        columns = dict(zip(spec.cells, spec.columns, strict=True))
        for name in columns.values():
            if name not in header:
                yield problem(file_id, spec.name, f"missing column: {name}")
        places = {cell: header[name] for cell, name in columns.items() if name in header}
        for r, cells in rows:
            yield {"file_id": file_id, "log": spec.name, "row_seq": r,
                   **{cell: cells.get(idx) for cell, idx in places.items()}}

    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"].to_pylist(), strict=True):
            try:
                wb = _Workbook(content)
            except Exception as e:  # not a workbook, or cut off
                yield pa.RecordBatch.from_pylist([problem(file_id, None, f"unreadable: {type(e).__name__}")], schema)
                continue
            for spec in LOGS.values():
                yield pa.RecordBatch.from_pylist(list(of_sheet(file_id, wb, spec)), schema)


def list_workbooks(spark: SparkSession, folder: str | list[str], pattern: str = "*.[xX][lL][sS][xX]") -> DataFrame:
    """One row per workbook file under `folder` (recursively; or several folders and files): file_id, path, modified_at, content.

    The id is a hash of path and landing time, so that a file keeps it from run to run."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.xxhash64("path", "modificationTime").alias("file_id"), "path",
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """The rows of both logs in workbooks (file_id, content), and what is wrong with them.

    Columns: file_id, log ('tester' or 'engineer'), row_seq (sheet row), the cells of both
    logs (null where a log or sheet lacks one) and problem. A row with a problem holds no
    cells; its log is null when the whole file cannot be read.
    """
    cells = ", ".join(f"{c} string" for c in CELLS)
    return files.select("file_id", "content").mapInArrow(
        _decode, f"file_id bigint, log string, row_seq bigint, {cells}, problem string")


def sheet_names(files: DataFrame) -> DataFrame:
    """file_id and sheet, one row per sheet that a workbook names; none for unreadable files."""
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"], strict=True):
                try:
                    _, sheets = _directory(zipfile.ZipFile(pa.BufferReader(content.as_buffer())))
                except Exception:  # not a workbook, or cut off
                    continue
                found += [{"file_id": file_id, "sheet": name} for name in sheets]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("file_id", pa.int64()), ("sheet", pa.string())]))

    return files.select("file_id", "content").mapInArrow(names, "file_id bigint, sheet string")


def log_rows(decoded: DataFrame, spec: LogSpec) -> DataFrame:
    """The raw rows of one log among decoded workbooks."""
    rows = decoded.where((F.col("log") == spec.name) & F.col("problem").isNull())
    return rows.select("file_id", "row_seq", *spec.cells)


def sheet_table(workbook: DataFrame, sheet: str, banner_rows: int = 0) -> DataFrame:
    """A named sheet of one workbook (a row with `content`) as a table of text cells.

    The row below the banner rows names the columns; row_seq is the sheet row. Of columns with
    equal names the first counts. A workbook that lacks the sheet or cannot be read raises.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"].to_pylist():
                header, rows = _sheet(_Workbook(content), sheet, banner_rows + 1)
                every = [(banner_rows + 1, {i: name for name, i in header.items()}), *rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r for r, _ in every], pa.int64()),
                    pa.array([list(cells.items()) for _, cells in every], pa.map_(pa.int32(), pa.string()))],
                    names=["row_seq", "cells"])

    rows = workbook.select("content").mapInArrow(decode, "row_seq bigint, cells map<int,string>")
    header = rows.where(F.col("row_seq") == banner_rows + 1).first()["cells"]
    return rows.where(F.col("row_seq") > banner_rows + 1).select(
        "row_seq", *[F.try_element_at("cells", F.lit(i)).alias(name) for i, name in sorted(header.items())])
