"""Brute-force reference implementations of the library's distributed operations."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta
from html import unescape
from zipfile import BadZipFile, ZipFile

import numpy as np
import pandas as pd


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, prev_row[j + 1] + 1, current_row[-1] + 1)
            )
        prev_row = current_row
    return prev_row[-1]


def greedy_picks(coverage: Iterable[tuple], max_picks: int) -> list[tuple]:
    """Run greedy maximum coverage per group on distinct ``(group, option, member)`` tuples.

    Returns ``(group, rank, option, marginal_gain)`` tuples.
    """
    selected = []
    for group in {row[0] for row in coverage}:
        remaining = [row[1:] for row in coverage if row[0] == group]
        for rank in range(1, max_picks + 1):
            if gains := Counter(option for option, _ in remaining):
                best = min(gains, key=lambda option: (-gains[option], option))
                selected.append((group, rank, best, gains[best]))
                covered = {member for option, member in remaining if option == best}
                remaining = [
                    (option, member)
                    for option, member in remaining
                    if member not in covered
                ]
    return selected


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute AUC as the fraction of positive-negative pairs ranked correctly; ties count half."""
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(differences).mean() + 1) / 2


def parse_sample_sheet(content: bytes) -> dict[int, dict[int, tuple[str, str]]] | None:
    """Parse a sample workbook with regexes into ``{row: {column: (type, value)}}``."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = {}
    cells = re.findall(
        r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{target}"]
    )
    for column_letter, row_no, attributes, inner_xml in cells:
        cell = _parse_sample_cell(
            attributes, re.sub(r"(?s)<f>.*</f>", "", inner_xml), shared_strings
        )
        if cell[1] not in ("", "NA", "N/A"):
            rows.setdefault(int(row_no), {})[ord(column_letter) - ord("A") + 1] = cell
    return rows


def _parse_sample_cell(
    attributes: str, inner_xml: str, shared_strings: list[str]
) -> tuple[str, str]:
    text = unescape(re.sub("<[^>]*>", "", inner_xml))
    if 't="s"' in attributes:
        return _parse_sample_cell('t="str"', shared_strings[int(text)], shared_strings)
    if 't="b"' in attributes:
        return "boolean", str(text == "1").upper()
    if 't="' in attributes:
        return "text", "" if 't="e"' in attributes else text
    if re.search('s="[12]"', attributes):
        return "date", str(date(1899, 12, 30) + timedelta(days=float(text)))
    return "number", np.format_float_positional(float(text), trim="-")
