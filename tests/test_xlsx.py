"""The XLSX cell reader on a hand-built workbook using every stored value kind."""

import zipfile

import pytest

from mercurio.sources.xlsx import column_number, workbook_decode

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _write_book(path):
    # A made-up workbook: one budget sheet holding shared, inline, numeric, boolean,
    # error and formula cells.
    sheet = (f'<worksheet {NS}><sheetData><row r="1">'
             '<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
             '<c r="C1"><v>1234.5</v></c><c r="D1" t="b"><v>1</v></c></row>'
             '<row r="7"><c r="AA7" t="str"><f>X</f><v>formula text</v></c>'
             '<c r="AB7" t="e"><v>#REF!</v></c><c r="AC7" t="inlineStr"><is><t>en línea</t></is></c>'
             '<c r="AD7" t="s"><v>2</v></c></row></sheetData></worksheet>')
    shared = (f'<sst {NS}><si><t>CÓDIGO</t></si><si><r><t>PRE</t></r><r><t>CIO</t></r></si>'
              '<si><t></t></si></sst>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL_NS}><sheets>'
                                      '<sheet name="Ppto año" sheetId="5" r:id="rId9"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId9" Type="worksheet" Target="worksheets/hoja.xml"/></Relationships>')
        z.writestr("xl/worksheets/hoja.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)


def test_column_numbers():
    assert [column_number(c) for c in ("A", "Z", "AA", "AZ", "BA", "XFD")] == [1, 26, 27, 52, 53, 16384]


def test_decodes_every_value_kind(spark, tmp_path):
    (tmp_path / "libros").mkdir()
    _write_book(tmp_path / "libros" / "LIBRO-1.xlsx")
    rows = sorted(tuple(r) for r in workbook_decode(spark, str(tmp_path)).collect())
    base = ("libros/LIBRO-1.xlsx", "Ppto año", 1)
    assert rows == sorted([base + (1, 1, "CÓDIGO"), base + (1, 2, "PRECIO"), base + (1, 3, "1234.5"),
                           base + (1, 4, "TRUE"), base + (7, 27, "formula text"), base + (7, 28, "#REF!"),
                           base + (7, 29, "en línea")])


def _write_dated_book(path):
    # A made-up workbook whose columns have a built-in date format, one of its own, and none.
    styles = (f'<styleSheet {NS}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy hh:mm"/>'
              '<numFmt numFmtId="171" formatCode="#,##0&quot; und&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
              '<xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
    sheet = (f'<worksheet {NS}><sheetData><row r="1"><c r="A1" s="1"><v>45292</v></c>'
             '<c r="B1" s="2"><v>45292.5</v></c><c r="C1" s="3"><v>45292</v></c></row></sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL_NS}><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Type="worksheet" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", sheet)
        z.writestr("xl/styles.xml", styles)


def test_dates_become_iso_text_and_damaged_files_can_be_skipped(spark, tmp_path):
    _write_dated_book(tmp_path / "a.xlsx")
    (tmp_path / "b.xlsx").write_bytes(b"not a workbook")
    rows = sorted((r.col_no, r.value) for r in workbook_decode(spark, str(tmp_path), skip_unreadable=True).collect())
    assert rows == [(1, "2024-01-01"), (2, "2024-01-01 12:00:00"), (3, "45292")]
    with pytest.raises(Exception, match="zip"):
        workbook_decode(spark, str(tmp_path)).collect()
