"""Test that bulk decoding of large sheets matches the XML parser's output."""

from datetime import date

import pyarrow as pa
import pytest

from depotbook.sources import xlsx
from tests.building import RawCell, workbook

NUMBERS = ["12", "-3.5", "1.0", "0", "-0.0", "1.0E7", "0.1234567", "123456789.123456"]
ROWS = [
    ["code", "code", None, "day"],
    ["plain", " é📦 ", "a & <b>", date(2026, 3, 9), True, "_x0041_", "two\r\nlines"],
    ["NA", ""],
    [None, None, RawCell('t="s"><v>0</v>'), RawCell('t="e"><v>#N/A</v>'), "N/A"],
    [RawCell(f's="0"><v>{number}</v>') for number in NUMBERS],
]


def decoded(monkeypatch, rows, in_bulk):
    monkeypatch.setattr(xlsx, "_BULK_FILE_BYTES", 0 if in_bulk else 2**30)
    monkeypatch.setattr(xlsx, "_BULK_XML_BYTES", 600)
    content = workbook(*rows, shared=("<si><t>shared</t></si>",))
    files = pa.record_batch(
        {"path": ["a", "b"], "content": [content] * 2, "header_row": [1, 9]}
    )
    return pa.Table.from_batches(xlsx.decode_batches([files])).to_pylist()


def test_regular_sheet_is_not_parsed_cell_by_cell(monkeypatch):
    expected = decoded(monkeypatch, ROWS * 3, in_bulk=False)
    monkeypatch.delattr(xlsx, "_records")
    assert decoded(monkeypatch, ROWS * 3, in_bulk=True) == expected


# Synthetic irregular and malformed cells.
@pytest.mark.parametrize(
    "cell",
    [
        "><v>1</v></c><c><v>2</v>",
        '><v>1</v></c><c r="A1"><v>2</v>',
        '><v>1</v><!-- </c><c r="C1" s="0"><v>2</v></c><c r="D1"> -->',
        '><v>1</v></c><?skip <c r="C1" s="0"><v>2</v></c><c r="D1"?><c>',
        "><v>1</w>",
        "><v>one</v>",
    ],
)
def test_bulk_decoding_matches_xml_parser_on_irregular_sheets(monkeypatch, cell):
    rows = [*ROWS, ["first", RawCell(cell)]]
    assert decoded(monkeypatch, rows, in_bulk=True) == decoded(
        monkeypatch, rows, in_bulk=False
    )
