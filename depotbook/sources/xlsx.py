"""Decode .xlsx files inside Spark tasks.

This module only converts bytes to rows of strings; interpreting them is left to DataFrame
expressions. It has no other library imports because it is pickled by value for the executors.
"""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, islice
from string import ascii_uppercase, digits
from xml.etree import ElementTree
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cell strings that are treated as null.
NULL_VALUES = ("", "NA", "N/A")

# Built-in date format IDs and the maximum number of columns per sheet (ECMA-376).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, *range(27, 32), 36, 50, 51, 54, 57, 58}
_MAX_COLUMNS = 16_384

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_ROWS_PER_BATCH = 10_000

# Minimum file size at which bulk decoding pays off, and the XML chunk size it reads.
_BULK_FILE_BYTES = 16 << 10
_BULK_XML_BYTES = 8 << 20
_ROW_OPENING = r'^<row r="[0-9]{1,9}"( spans="[0-9: ]*")?>$'
# Match the XML after the cell reference when the text or shortest-form number can be used as is.
_PLAIN_TEXT = (
    r'^"( s="[0-9]+")? t="inlineStr"><is><t( xml:space="preserve")?>'
    r"[^<>&\x00-\x1f\x{fffe}\x{ffff}]*</t></is></c>$"
)
_PLAIN_NUMBER = r'^" s="[0-9]+"><v>-?[1-9][0-9]{0,8}(\.[0-9]{0,5}[1-9])?</v></c>$'

DECODED_SCHEMA = pa.schema(
    {
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "cell_types": pa.list_(pa.string()),
        "headers": pa.list_(pa.string()),
        "error": pa.string(),
    }
)

Cells = list[str | None]
HeaderRule = Callable[[Cells], Cells]


class _FirstWorksheet:
    """Reader for a workbook's first worksheet that resolves shared strings and date styles."""

    def __init__(self, archive: ZipFile, no_value: tuple[str, ...]):
        self._archive = archive
        self._no_value = no_value
        workbook_path = self._links("")["officeDocument"]
        workbook = self._part(workbook_path)
        rels = self._links(workbook_path)
        sheet = workbook.find("{*}sheets/{*}sheet")
        self._path = rels[
            next(value for key, value in sheet.items() if key.endswith("}id"))
        ]
        self._namespace = workbook.tag.removesuffix("workbook")
        properties = workbook.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        shared_strings = (
            self._part(rels["sharedStrings"]) if "sharedStrings" in rels else []
        )
        self._strings = [self._rich_text(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._part(rels["styles"])) if "styles" in rels else ()
        )

    def rows(self) -> Iterator[tuple[int, tuple[Cells, Cells]]]:
        """Yield ``(row_no, (values, types))`` for each non-empty row, with cells in column order."""
        row_no, row_tag = 0, self._namespace + "row"
        for _, row in ElementTree.iterparse(self._archive.open(self._path)):
            if row.tag != row_tag:
                continue
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            values = {}
            types = {}
            for cell in row.findall(self._namespace + "c"):
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if parsed := self._cell(cell):
                    types[column_no], values[column_no] = parsed
            row.clear()
            if values:
                if not (0 < row_no < 2**31 and max(values) <= _MAX_COLUMNS):
                    raise ValueError(f"row {row_no} lies outside the sheet")
                columns = range(1, max(values) + 1)
                yield row_no, (
                    list(map(values.get, columns)),
                    list(map(types.get, columns)),
                )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``row_no``, ``cells`` and ``cell_types``, much faster than ``rows``.

        Supports only typical machine-generated XML, where cells have explicit references, are in
        order and have nothing between them. Other input raises an error, possibly only after the
        last batch has been yielded.
        """
        with self._archive.open(self._path) as sheet:
            head, start_tag, buffer = sheet.read(_BULK_XML_BYTES).partition(
                b"<sheetData>"
            )
            _require_bulk_decodable(
                start_tag
                and not re.search(rb"<!|encoding\s*=\s*+.(?!(?i:utf-8))", head)
            )
            while True:
                rows_xml, end_tag, buffer = buffer.rpartition(b"</row>")
                if end_tag:
                    yield self._batch(rows_xml.decode())
                if not (chunk := sheet.read(_BULK_XML_BYTES)):
                    break
                _require_bulk_decodable(len(buffer) <= _BULK_XML_BYTES)
                buffer += chunk
        root = ElementTree.fromstring(head + start_tag + b'<row r="all"/>' + buffer)
        _require_bulk_decodable(
            [row.get("r") for row in root.iter(self._namespace + "row")] == ["all"]
        )

    def _batch(self, xml: str) -> pa.RecordBatch:
        rows = pc.split_pattern(pa.array(xml.split("</row>")), '<c r="')
        row_tags = pc.list_element(rows, 0)
        cells = pc.list_slice(rows, 1)
        _require_bulk_decodable(
            pc.all(pc.match_substring_regex(row_tags, _ROW_OPENING)).as_py()
        )
        row_nos = pc.list_element(pc.split_pattern(row_tags, '"'), 1).cast(pa.int64())
        row_indices = pc.list_parent_indices(cells).to_numpy()
        cells = cells.flatten()
        letters = pc.ascii_rtrim(pc.utf8_slice_codeunits(cells, 0, 4), f'{digits}" >')
        letters = letters.dictionary_encode()
        columns = np.array(
            list(map(_parse_column_letters, letters.dictionary.to_pylist())), np.int64
        )
        columns = columns[letters.indices.to_numpy()]
        _require_bulk_decodable(
            np.all((np.diff(columns) > 0) | (np.diff(row_indices) > 0))
        )
        bodies = pc.ascii_ltrim(
            pc.ascii_ltrim(cells, ascii_uppercase), digits
        ).dictionary_encode()
        types, values = self._distinct_cells(bodies.dictionary)
        codes = bodies.indices.to_numpy()
        non_null = values.is_valid().to_numpy(zero_copy_only=False)[codes]
        row_indices = row_indices[non_null]
        columns = columns[non_null]
        widths = np.zeros(len(rows), np.int64)
        np.maximum.at(widths, row_indices, columns)
        row_ends, indices = np.cumsum(widths), np.full(widths.sum(), -1, np.int32)
        indices[(row_ends - widths)[row_indices] + columns - 1] = codes[non_null]
        indices, offsets = pa.array(indices, mask=indices < 0), np.append(
            0, row_ends[widths > 0]
        )
        dict_arrays = (
            pa.DictionaryArray.from_arrays(indices, array) for array in (values, types)
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, array) for array in dict_arrays
        )
        return pa.record_batch(
            [row_nos.filter(widths > 0), *list_arrays], DECODED_SCHEMA.names[:3]
        )

    def _distinct_cells(self, bodies: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Parse cell types and values from the XML that follows each cell reference."""
        is_text = pc.match_substring_regex(bodies, _PLAIN_TEXT)
        date_patterns = (rf'^" s="{style}"><v>' for style in self._date_styles)
        is_plain = pc.and_not(
            pc.or_(is_text, pc.match_substring_regex(bodies, _PLAIN_NUMBER)),
            pc.match_substring_regex(bodies, "|".join(["_x", *date_patterns])),
        )
        prefixes = pc.list_element(
            pc.split_pattern(pc.if_else(is_plain, bodies, ">"), "</"), 0
        )
        values = pc.list_element(
            pc.split_pattern(prefixes, ">", max_splits=1, reverse=True), 1
        )
        needs_parsing = pc.or_(
            pc.invert(is_plain), pc.is_in(values, pa.array(self._no_value, pa.string()))
        )
        unparsed = bodies.filter(needs_parsing).to_pylist()
        xml = "".join(f'<c r="{index}{body}' for index, body in enumerate(unparsed))
        row = ElementTree.fromstring(
            f'<row xmlns="{self._namespace.strip("{}")}">{xml}</row>'
        )
        cells = row.findall(self._namespace + "c")
        _require_bulk_decodable(
            [cell.get("r") for cell in cells] == list(map(str, range(len(unparsed))))
        )
        _require_bulk_decodable(row.find(f".//{self._namespace}row") is None)
        parsed = [self._cell(cell) or (None, None) for cell in cells]
        return tuple(
            pc.replace_with_mask(
                array,
                needs_parsing,
                pa.array([pair[i] for pair in parsed], pa.string()),
            )
            for i, array in enumerate([pc.if_else(is_text, "text", "number"), values])
        )

    def _cell(self, cell: ElementTree.Element) -> tuple[str, str] | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self._namespace + "v")
        if cell_type == "inlineStr":
            text = "".join(map(self._rich_text, cell.findall(self._namespace + "is")))
        elif not raw_value or cell_type == "e":
            return None
        elif cell_type == "n":
            return self._number(
                float(raw_value), cell.get("s", "0") in self._date_styles
            )
        elif cell_type == "b":
            return "boolean", "TRUE" if raw_value in ("1", "true") else "FALSE"
        elif cell_type == "d":
            return "date", raw_value.partition("T")[0]
        else:
            text = (
                self._strings[int(raw_value)]
                if cell_type == "s"
                else _unescape(raw_value)
            )
        return None if text in self._no_value else ("text", text)

    def _number(self, number: float, is_date: bool) -> tuple[str, str]:
        if is_date:
            # Excel's 1900 date system counts the nonexistent 29 February 1900 as serial day 60.
            epoch = date(1899, 12, 31 if number < 60 else 30)
            epoch = date(1904, 1, 1) if self._from_1904 else epoch
            if 0 <= number < (date.max - epoch).days + 1:
                return "date", (epoch + timedelta(days=int(number))).isoformat()
        return "number", format(Decimal(repr(number + 0.0)).normalize(), "f")

    def _rich_text(self, item: ElementTree.Element) -> str:
        runs = [item, *item.findall(self._namespace + "r")]
        return _unescape(
            "".join(run.findtext(self._namespace + "t", "") for run in runs)
        )

    def _part(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _links(self, path: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(path)
        rels = {}
        for rel in self._part(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target
        return rels


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of cell styles that use a date format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        letters = set(_FORMAT_LITERALS.sub("", num_fmt.get("formatCode", "").lower()))
        # In a format with hours or seconds, "m" means minutes.
        has_month = "m" in letters and letters.isdisjoint("hs")
        is_date_format[int(num_fmt.get("numFmtId"))] = (
            has_month or not letters.isdisjoint("dy")
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number


def _parse_column_letters(letters: str) -> int:
    number = _column_number(letters) if re.fullmatch("[A-Z]+", letters) else 0
    _require_bulk_decodable(0 < number <= _MAX_COLUMNS)
    return number


def _require_bulk_decodable(condition: object) -> None:
    if not condition:
        raise ValueError("the sheet cannot be decoded in bulk")


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def numbered_repeats(headers: Cells) -> Cells:
    """Append the smallest unused suffix (``.1``, ``.2``, ...) to each repeat of a header.

    A missing header stays None, but its placeholder name ``Unnamed: <i>`` is reserved, with a
    suffix if it would need one.
    """
    base_names = [header or f"Unnamed: {index}" for index, header in enumerate(headers)]
    first_index = {
        header: index for index, header in reversed(list(enumerate(headers)))
    }
    reserved = set(base_names)
    names = []
    suffixes = {}
    for index, base in enumerate(base_names):
        name = base
        while first_index.get(base, index) != index and name in reserved:
            suffixes[base] = suffixes.get(base, 0) + 1
            name = f"{base}.{suffixes[base]}"
        reserved.add(name)
        names.append(headers[index] and name)
    return names


def deduplicate_headers(headers: Cells) -> Cells:
    """Keep the first occurrence of each header and replace later duplicates with None."""
    first_index = {
        header: index for index, header in reversed(list(enumerate(headers)))
    }
    return [
        header if first_index[header] == index else None
        for index, header in enumerate(headers)
    ]


def _records(
    content: bytes, header_row: int, no_value: tuple[str, ...], tell_apart: HeaderRule
) -> Iterator[tuple]:
    """Yield a file-level record with ``row_no`` 0, then one record per non-empty sheet row."""
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            rows = dict(_FirstWorksheet(archive, no_value).rows())
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, deflate or XML layers.
        yield 0, [], [], [], ascii(error)
        return
    headers = tell_apart(rows[header_row][0]) if header_row in rows else []
    yield 0, [], [], headers, None
    for row_no, (values, types) in rows.items():
        yield row_no, values, types, headers, None


def _decode_in_bulk(
    content: bytes, header_row: int, no_value: tuple[str, ...], tell_apart: HeaderRule
) -> Iterator[list]:
    """Decode a large file into columnar batches holding the same data as ``_records``."""
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            batches = list(_FirstWorksheet(archive, no_value).batches())
        table = pa.Table.from_batches(batches)
        _require_bulk_decodable(
            np.all(np.diff(table["row_no"].to_numpy(), prepend=0) > 0)
        )
    except MemoryError:
        raise
    except Exception:
        # Fall back to the XML parser, which can distinguish unusual files from corrupt ones.
        yield from _to_column_batches(
            _records(content, header_row, no_value, tell_apart)
        )
        return
    header_index = pc.index(table["row_no"], header_row).as_py()
    headers = (
        tell_apart(table["cells"][header_index].as_py()) if header_index >= 0 else []
    )
    yield [[0], [[]], [[]], [headers], [None]]
    for batch in batches:
        headers_column = pa.repeat(
            pa.scalar(headers, DECODED_SCHEMA.field("headers").type), len(batch)
        )
        columns = (
            column.cast(field.type)
            for column, field in zip(batch.columns, DECODED_SCHEMA)
        )
        yield [*columns, headers_column, pa.nulls(len(batch), pa.string())]


def _to_column_batches(records: Iterator[tuple]) -> Iterator[list]:
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield list(zip(*chunk))


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    no_value: tuple[str, ...] = NULL_VALUES,
    tell_apart: HeaderRule = numbered_repeats,
) -> Iterator[pa.RecordBatch]:
    """Replace each file's ``content`` and ``header_row`` with its ``DECODED_SCHEMA`` records."""

    def decode_files(files: pa.RecordBatch) -> Iterator[list]:
        """Yield columnar batches whose first column is the index of each row's source file."""
        contents = files["content"]
        header_rows = files["header_row"].to_pylist()
        is_large = (
            pc.binary_length(contents).fill_null(0).to_numpy() >= _BULK_FILE_BYTES
        )

        def read_file(decoder: Callable[..., Iterator], index: int) -> Iterator:
            return decoder(
                contents[index].as_py(), header_rows[index], no_value, tell_apart
            )

        for use_bulk, indices in groupby(range(len(files)), is_large.__getitem__):
            if use_bulk:
                for index in indices:
                    yield from (
                        [[index] * len(cols[0]), *cols]
                        for cols in read_file(_decode_in_bulk, index)
                    )
            else:
                yield from _to_column_batches(
                    (i, *record) for i in indices for record in read_file(_records, i)
                )

    for files in batches:
        passthrough = files.drop_columns(["content", "header_row"])
        for indices, *columns in decode_files(files):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, DECODED_SCHEMA)
            ]
            yield pa.RecordBatch.from_arrays(
                [*passthrough.take(pa.array(indices, pa.int32())).columns, *arrays],
                [*passthrough.schema.names, *DECODED_SCHEMA.names],
            )
