"""As-of join that matches each row to the latest event on or before its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotbook.functions.text import all_not_null
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables


def with_latest_event(
    df: DataFrame, events: DataFrame, keys: Sequence[str], day: str, event: Column
) -> DataFrame:
    """Add ``latest``, the maximum ``event`` of the most recent event date on or before the row's ``day``.

    Null keys and dates never match. Both sides are first aggregated to one row per key and date,
    so window partitions are bounded by the number of dates even for skewed keys, and each row
    joins to at most one event.
    """
    join_keys = [*keys, day]
    event_rows = events.select(*join_keys, event.alias("latest"))
    query_rows = df.select(*join_keys, F.lit(True).alias("asked"))
    running_window = (
        Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_events = (
        union_tables([event_rows, query_rows])
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(F.max("latest").alias("latest"), F.bool_or("asked").alias("asked"))
        .withColumn("latest", F.last("latest", ignorenulls=True).over(running_window))
        .filter("asked")
    )
    return lookup(df, latest_events.drop("asked"), join_keys)
