"""Helpers for unioning and diffing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotbook.functions.text import quoted


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_tables``, with each table's name in a leading ``label_col`` column."""
    return union_tables(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose counts differ between two tables, with the signed change in ``gained``."""
    signed = [
        before.withColumn("gained", F.lit(-1)),
        after.withColumn("gained", F.lit(1)),
    ]
    grouped = union_tables(signed).groupBy(*map(quoted, before.columns))
    return grouped.agg(F.sum("gained").alias("gained")).filter(F.col("gained") != 0)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from unions and joins."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
