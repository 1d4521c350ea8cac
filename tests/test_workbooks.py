"""Workbooks to reports. The workbooks are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from loghours.sources.workbooks import decode_workbooks, sheet_table

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
TESTER_HEAD = ("Date", "Tester #", "Tester hours", "TEMP", "Customer Requestor", "Lot #wafer / Purpose /Description")


def cell(ref: str, value) -> str:
    if isinstance(value, dt.date):
        return f'<c r="{ref}" s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><f>A1</f><v>{value}</v></c>'
    if value.startswith("#"):
        return f'<c r="{ref}" t="e"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><r><t>{value[:2]}</t></r><r><t>{value[2:]}</t></r></is></c>'


def sheet(rows: dict[int, tuple], tail: str = "</sheetData></worksheet>") -> str:
    body = "".join(f'<row r="{r}">' + "".join(cell(f"{'ABCDEFG'[i]}{r}", v) for i, v in enumerate(values) if v is not None)
                   + "</row>" for r, values in rows.items())
    return f"<worksheet {MAIN}><sheetData>{body}{tail}"


def workbook(sheets: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{links}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, xml in enumerate(sheets.values()):
            z.writestr(f"xl/s{i}.xml", xml)
    return out.getvalue()


@pytest.fixture(scope="module")
def uploads(spark):
    day = dt.date(2024, 1, 5)
    good = sheet({1: ("Banner",), 4: TESTER_HEAD, 5: (day, "T1/T2", 12, 25, "Ana", "Lot A"), 7: (day, "T1", "#N/A", 85, "Bo", None)})
    engineers = sheet({1: ("Date", "Name", "ENG hours2", "Tester #", "Customer Requestor"), 2: ("2024-01-06", "Eve", 1.5, "T1", "Ana")})
    files = [workbook({"Tester Hours": good, "Engineering Hours": engineers}), b"cut off",
             workbook({"Tester Hours": sheet({4: TESTER_HEAD, 5: (day, "T9", 99, 25, "Ana", "Lost")}, "<row r=")})]
    landed = dt.datetime(2024, 2, 1)
    return spark.createDataFrame([(i, f"/up/{i}.xlsx", landed, f) for i, f in enumerate(files)],
                                 "file_id bigint, path string, modified_at timestamp_ntz, content binary")


def test_damaged_workbooks_are_reported_and_stop_nothing(uploads):
    found = {(r.file_id, r.log, r.problem) for r in decode_workbooks(uploads).where(F.col("problem").isNotNull()).collect()}
    assert found == {(0, "engineer", "missing column: Lot #wafer / Purpose /Description"), (1, None, "unreadable: BadZipFile"),
                     (2, "tester", "broken sheet: ParseError"), (2, "engineer", "missing sheet")}


def test_one_sheet_as_a_table(uploads):
    table = sheet_table(uploads.where("file_id = 0"), "Tester Hours", banner_rows=3)
    assert table.columns == ["row_seq", *TESTER_HEAD]
    assert [tuple(r) for r in table.collect()] == [
        (5, "2024-01-05", "T1/T2", "12", "25", "Ana", "Lot A"), (7, "2024-01-05", "T1", "#N/A", "85", "Bo", None)]
