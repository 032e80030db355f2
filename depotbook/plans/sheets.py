"""Manually maintained key-value sheets stored in ``lookup_rows``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LookupSheet:
    """A sheet with positional key and value columns, preceded by header and sample rows."""

    name: str
    first_data_row: int
    key: str
    value: str

    def rows(self, lookup_rows: DataFrame) -> DataFrame:
        """Return the sheet's data rows as is, including nulls and duplicate keys."""
        is_data = (F.col("sheet") == self.name) & (
            F.col("row_no") >= self.first_data_row
        )
        return (
            lookup_rows.filter(is_data)
            .select("cell_a", "cell_b")
            .toDF(self.key, self.value)
        )

    def smallest_values(self, lookup_rows: DataFrame) -> DataFrame:
        """Return the minimum value per key, ignoring rows with a null key or value."""
        non_null_rows = self.rows(lookup_rows).dropna()
        return non_null_rows.groupBy(self.key).agg(F.min(self.value).alias(self.value))


FIELD_SUPERVISORS = LookupSheet("field_supervisors", 2, "rep_id", "supervisor")
MASTER_SUPERVISORS = LookupSheet("master_supervisors", 4, "rep_id", "supervisor")
ACCOUNT_GROUPS = LookupSheet("account_groups", 4, "party_class", "account_group")
