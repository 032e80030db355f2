"""Column expressions for invoice, return and order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotbook.functions.text import null_safe_not_equal
from depotbook.rules import (
    BAD_STOCK,
    GOOD_STOCK,
    RETIRED_MARKER,
    TAX_ITEM,
    VIRTUAL_FACILITY,
)

_STOCK_TYPE_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}_])({GOOD_STOCK}|{BAD_STOCK})(?![\p{{L}}\p{{N}}_])"
)


def is_goods_line() -> Column:
    """Return true for all invoice lines except tax lines."""
    return null_safe_not_equal("item_type", TAX_ITEM)


def line_key(document_no: Column | str) -> Column:
    """Build the wrong-line join key ``<document number>_<sku>``; null if either part is null."""
    return F.concat(document_no, F.lit("_"), "sku")


def current_code(sku: Column | str = "sku") -> Column:
    """Remove all occurrences of the retirement marker from a SKU."""
    return F.replace(sku, F.lit(RETIRED_MARKER), F.lit(""))


def stock_kind(facility: Column | str = "facility") -> Column:
    """Extract the first whole-word stock type from a facility name, or null if there is none.

    Virtual facilities are treated as good stock.
    """
    normalized = F.replace(facility, F.lit(VIRTUAL_FACILITY), F.lit(GOOD_STOCK))
    return F.regexp_substr(normalized, F.lit(_STOCK_TYPE_PATTERN))
