"""Match document lines against the monthly exclusion lists of incorrectly issued lines.

A line is *listed* if its ``<document number>_<sku>`` key appears on the list for the month in
which it was extracted. A key matches every line with that document number and SKU, but not the
document's other products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.functions.dates import trunc_to_month
from depotbook.functions.lines import line_key
from depotbook.operators.joins import flag_matches, lookup


@dataclass(frozen=True)
class WrongLineList:
    """Maps one of the two independent key columns of ``wrong_lines`` to its document type."""

    kind: str
    key_column: str
    document_column: str

    def entries(self, wrong_lines: DataFrame) -> DataFrame:
        """Return the ``report_month`` and ``line_key`` of every entry, including duplicates."""
        keys = wrong_lines.select(
            "report_month", F.col(self.key_column).alias("line_key")
        )
        return keys.filter(F.col("line_key").isNotNull())

    def line_keys(self) -> dict[str, Column]:
        """Return the join key expressions that match a document line to a list entry."""
        return {
            "line_key": line_key(self.document_column),
            "report_month": trunc_to_month("report_date"),
        }

    def unlisted(self, lines: DataFrame, wrong_lines: DataFrame | None) -> DataFrame:
        """Return the lines that are not on the exclusion list, or all lines if there is no list."""
        if wrong_lines is None:
            return lines
        return lookup(
            lines, self.entries(wrong_lines).distinct(), self.line_keys(), "anti"
        )

    def listed(self, lines: DataFrame, wrong_lines: DataFrame) -> DataFrame:
        """Return the lines that are on the exclusion list."""
        return lookup(
            lines, self.entries(wrong_lines).distinct(), self.line_keys(), "semi"
        )

    def flagged(self, lines: DataFrame, wrong_lines: DataFrame) -> DataFrame:
        """Add a boolean ``listed`` column that flags the lines on the exclusion list."""
        return flag_matches(
            lines, self.entries(wrong_lines), self.line_keys(), "listed"
        )


WRONG_INVOICES = WrongLineList("invoice", "invoice_key", "invoice_no")
WRONG_RETURNS = WrongLineList("return", "return_key", "return_no")
