"""Select the first row or the top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotbook.functions.text import column


def nulls_last(*cols: Column | str) -> Column:
    """Build a struct sort key that orders rows by ``cols``, each ascending with nulls last."""
    fields = [field for col in map(column, cols) for field in (col.isNull(), col)]
    return F.struct(*(field.alias(f"_{index}") for index, field in enumerate(fields)))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the smallest ``order`` for each key.

    Partial aggregation means each task shuffles only one candidate row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), order).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``position``.

    Spark applies the row number limit in each task before the shuffle, so a hot key shuffles
    at most ``limit`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
