"""Greedy maximum coverage, computed for many groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotbook.operators.joins import lookup
from depotbook.operators.picking import first_per_key
from depotbook.operators.stacking import union_tables
from depotbook.storage.scratch import materialize


def greedy_cover(coverage: DataFrame, max_picks: int) -> DataFrame:
    """Select up to ``max_picks`` options per ``group``, each adding the most uncovered members.

    ``coverage`` has distinct ``group``, ``option`` and ``member`` rows and is read multiple times.
    The result has ``group``, ``option``, the number of members ``added`` and the ``pick`` number.
    Ties are broken by the smallest option. Each iteration processes all groups and retains only
    the rows of uncovered members.
    """
    selections = []
    is_pick = F.col("pick").isNotNull()
    for pick in range(1, max_picks + 1):
        gains = coverage.groupBy("group", "option").agg(F.count("*").alias("added"))
        best_options = first_per_key(
            gains, ["group"], F.struct(-F.col("added"), "option")
        )
        covered = lookup(coverage, best_options, ["option", "group"], "semi")
        uncovered = lookup(coverage, covered, ["member", "group"], "anti").filter(
            F.lit(pick < max_picks)
        )
        # Materialize this iteration's picks and the next iteration's input as a single table.
        combined = materialize(
            union_tables([best_options.withColumn("pick", F.lit(pick)), uncovered])
        )
        selections.append(combined.filter(is_pick).drop("member"))
        coverage = combined.filter(~is_pick).select("group", "option", "member")
    return union_tables(selections)
