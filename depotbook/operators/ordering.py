"""Row numbers, running totals and lag values over groups too large for one task.

A window function sorts each group in a single task. These operators instead range-partition the
rows into roughly equal partitions, compute within each partition, and combine the results using
one summary row per partition and group. A group may be the whole table.

The sort key should be unique within a group: tied rows cannot be split across partitions, and
their relative order is nondeterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null
from depotbook.operators.joins import lookup
from depotbook.storage.scratch import materialize

Order = Sequence[Column | str]


class _RangePartitions:
    """Sorted rows tagged with their partition ID, plus windows over rows and partition summaries."""

    def __init__(self, rows: DataFrame, order: Order, within: Sequence[str]):
        id_cols = {
            "_slice": F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
        if not within:
            id_cols["_group"] = F.lit(0)
        group_cols = list(within) or ["_group"]
        # Range boundaries are sampled, so materialize the rows before anything depends on them.
        self.rows = materialize(rows.orderBy(*within, *order).withColumns(id_cols))
        self.key = [*group_cols, "_slice"]
        self.inside = Window.partitionBy(*self.key).orderBy("_serial")
        self.whole_group = Window.partitionBy(*group_cols)
        self.in_order = self.whole_group.orderBy("_slice")
        self.earlier = self.in_order.rowsBetween(Window.unboundedPreceding, -1)

    def summaries(self, **aggregates: Column) -> DataFrame:
        aliased = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self.rows.groupBy(*self.key).agg(*aliased)

    def finish(
        self, rows: DataFrame, summaries: DataFrame, result_cols: dict[str, Column]
    ) -> DataFrame:
        joined = lookup(rows, summaries, self.key, nulls_match=True).withColumns(
            result_cols
        )
        temp_cols = [name for name in summaries.columns if name.startswith("_")]
        return joined.drop("_serial", *temp_cols)


def with_position(
    rows: DataFrame, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number in each group, and ``group_size``, its row count."""
    partitions = _RangePartitions(rows, order, within)
    summaries = partitions.summaries(
        _rows=F.count("*"), _start=F.min("_serial")
    ).withColumns(
        {
            "_before": zero_if_null(F.sum("_rows").over(partitions.earlier)),
            "group_size": F.sum("_rows").over(partitions.whole_group),
        }
    )
    position = F.col("_before") + F.col("_serial") - F.col("_start") + 1
    return partitions.finish(partitions.rows, summaries, {"position": position})


def with_running_totals(
    rows: DataFrame, measures: Sequence[str], order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running total ``running_<measure>`` and group total ``group_<measure>``."""
    partitions = _RangePartitions(rows, order, within)
    summaries = partitions.summaries(**{f"_{name}": F.sum(name) for name in measures})
    running_window = partitions.inside.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums, result_cols = partitions.rows, {}
    for name in measures:
        summaries = summaries.withColumns(
            {
                f"_before_{name}": zero_if_null(
                    F.sum(f"_{name}").over(partitions.earlier)
                ),
                f"group_{name}": F.sum(f"_{name}").over(partitions.whole_group),
            }
        )
        local_sums = local_sums.withColumn(
            f"running_{name}", zero_if_null(F.sum(name).over(running_window))
        )
        result_cols[f"running_{name}"] = F.col(f"_before_{name}") + F.col(
            f"running_{name}"
        )
    return partitions.finish(local_sums, summaries, result_cols)


def with_previous(
    rows: DataFrame, value: Column, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: the preceding row's ``value``, or null for the first row of a group."""
    partitions = _RangePartitions(rows, order, within)
    boundaries = partitions.summaries(
        _last=F.max_by(value, "_serial"), _start=F.min("_serial")
    )
    summaries = boundaries.withColumn(
        "_handed_on", F.lag("_last").over(partitions.in_order)
    )
    lagged = partitions.rows.withColumn(
        "previous", F.lag(value).over(partitions.inside)
    )
    is_partition_start = F.col("_serial") == F.col("_start")
    previous = F.when(is_partition_start, F.col("_handed_on")).otherwise(
        F.col("previous")
    )
    return partitions.finish(lagged, summaries, {"previous": previous})
