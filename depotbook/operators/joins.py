"""The equi-join used by every lookup in the library, and related join helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotbook.functions.text import all_not_null, column

Keys = Sequence[str] | Mapping[str, Column | str]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table``, keeping the join key columns from ``rows`` only.

    There is no broadcast hint: Spark broadcasts the table if it is small enough and shuffles it
    otherwise. A shuffle join must handle skewed keys, but adaptive query execution only splits
    skewed partitions when both sides read directly from their own shuffle. A table just grouped
    by the join key gets no extra shuffle with ``=``, but does with ``<=>``. The condition is
    therefore always null-safe, and null keys are filtered from the table when they must not match.

    Args:
        on: Column names shared by both sides, or a mapping from the table's key columns to
            expressions over ``rows``. Sorting is fastest with the highest-cardinality key first.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        nulls_match: Whether null join keys match each other.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if not nulls_match:
        table = table.filter(all_not_null(*keys))
    # Precompute the keys: an expression in the condition is re-evaluated for every sort comparison.
    left_keys = {f"_sought_{name}": column(value) for name, value in keys.items()}
    right_aliases = {name: f"_offered_{name}" for name in keys}
    condition = " AND ".join(map("{} <=> {}".format, left_keys, right_aliases.values()))
    table = table.withColumnsRenamed(right_aliases)
    joined = rows.withColumns(left_keys).join(table, F.expr(condition), how)
    return joined.drop(*left_keys, *right_aliases.values())


def flag_matches(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    flag_col: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``table``, without duplicating rows."""
    distinct_keys = table.select(*on).distinct().withColumn(flag_col, F.lit(True))
    joined = lookup(rows, distinct_keys, on, nulls_match=nulls_match)
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def salted_cross_join(
    rows: DataFrame, other_rows: DataFrame, num_salts: int = 16
) -> DataFrame:
    """Cross join ``rows`` with ``other_rows``, for reports that must include empty cells.

    Both sides are hashed into salt buckets and each pair of buckets gets its own join key, so
    neither side has to be collected in one place.
    """

    def add_salt(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(hash_col, F.pmod(F.hash(*df.columns), F.lit(num_salts)))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )

    salts = ["_row_slice", "_other_slice"]
    return (
        add_salt(rows, *salts)
        .join(add_salt(other_rows, *reversed(salts)), salts)
        .drop(*salts)
    )
