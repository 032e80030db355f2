"""Create a fuzzed copy of a dataset. All edge-case values are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from depotbook.sources.schemas import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "row_id",
    "entry_id",
    "report_date",
    "report_month",
    "sheet",
    "row_no",
}
NO_BREAK_SPACE = chr(0xA0)
BEYOND_BMP = chr(0x1F4E6)
LAST_OF_BMP = chr(0xFF21)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "_",
    "_old",
    "NA",
    NO_BREAK_SPACE,
    BEYOND_BMP,
    LAST_OF_BMP,
    'a,"b"\r\n<c>&\\',
]
EDGE_CASE_NUMBERS = [
    Decimal(text) for text in ("0", "-0.0001", "0.125", "-1234.5", "99999999.9999")
]
EDGE_CASE_DATES = [date(1999, 12, 31), date(2026, 2, 28), date(2031, 1, 1)]


def write_fuzzed_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> str:
    """Copy the tables as two extracts per month, injecting nulls, edge cases and duplicate rows."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if "content" not in table.column_names:
            rows = [_fuzz_row(row, rng) for row in table.to_pylist()]
            if name != "lookup_rows":
                rows += [dict(row) for row in rng.sample(rows, len(rows) // 15)]
            _renumber(rows, rng)
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def _fuzz_row(row: dict, rng: random.Random) -> dict:
    for column, value in row.items():
        draw = rng.random()
        if column == "report_date":
            row[column] = value.replace(day=14 if value.day <= 14 else 28)
        elif column in NON_NULLABLE_COLUMNS or draw > 0.06:
            continue
        elif draw > 0.03:
            row[column] = None
        elif isinstance(value, str):
            row[column] = rng.choice(
                [*EDGE_CASE_STRINGS, f"{value} ", value.lower(), f"{value}_old"]
            )
        elif isinstance(value, Decimal):
            row[column] = rng.choice(EDGE_CASE_NUMBERS)
        elif isinstance(value, date):
            row[column] = rng.choice(EDGE_CASE_DATES)
    return row


def _renumber(rows: list[dict], rng: random.Random) -> None:
    for row, new_id in zip(rows, rng.sample(range(-1_000, 1_000_000), len(rows))):
        for column in row.keys() & {"row_id", "entry_id"}:
            row[column] = new_id
