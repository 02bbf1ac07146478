"""Build a synthetic XLSX workbook with the same structure that spreadsheet applications produce."""

import io
import zipfile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)

_PARTS = {
    "xl/_rels/workbook.xml.rels": """<Relationships>
        <Relationship Id="rId2" Target="worksheets/sheet1.xml"/><Relationship Id="rId1" Target="/xl/other.xml"/>
        </Relationships>""",
    "xl/sharedStrings.xml": f"""<sst {_MAIN_XMLNS}><si><t>Numpolice</t></si><si><t>Date_Cloture</t></si>
        <si><t>Mnt Réserve</t></si><si><t>Motif</t></si>
        <si><r><t xml:space="preserve">Réglé </t></r><r><t>&amp;_x000D_clos</t></r><rPh><t>no</t></rPh></si></sst>""",
    "xl/styles.xml": f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
        <numFmt numFmtId="165" formatCode="0.00&quot; days&quot;;[Red]0"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
        </styleSheet>""",
    "xl/worksheets/sheet1.xml": f"""<worksheet {_MAIN_XMLNS}><sheetData>
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c>
            <c r="D2" t="s"><v>3</v></c></row>
        <row r="3"><c r="A3" t="inlineStr"><is><t>007</t></is></c><c r="B3" s="1"><v>45296</v></c>
            <c r="C3" s="3"><v>12.300000000000001</v></c><c r="D3" t="s"><v>4</v></c></row>
        <row r="5"><c r="B5" s="2"><v>45296.5</v></c><c r="C5"><f>SUM(C3)</f><v>1E3</v></c>
            <c r="D5" t="e"><v>#N/A</v></c></row>
        </sheetData></worksheet>""",
    "xl/other.xml": f'<worksheet {_MAIN_XMLNS}><sheetData><row><c t="b"><v>1</v></c><c/></row></sheetData></worksheet>',
}


def workbook(days_from_1904: bool = False) -> bytes:
    workbook_xml = f"""<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><workbookPr date1904="{int(days_from_1904)}"/><sheets>
        <sheet name="Clôtures" r:id="rId2"/><sheet name="Autre" r:id="rId1"/></sheets></workbook>"""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, part_xml in {"xl/workbook.xml": workbook_xml, **_PARTS}.items():
            archive.writestr(part_name, part_xml)
    return buffer.getvalue()
