"""Route proposals that balance each rep's call workload across days and weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null, total
from depotbook.functions.routes import (
    EVERY_WEEK,
    WEEK_PREFIX,
    WEEKDAYS,
    route_day,
    route_rep,
    week_tokens,
)
from depotbook.functions.text import all_not_null
from depotbook.operators.joins import lookup
from depotbook.operators.ordering import with_running_totals
from depotbook.operators.picking import first_per_key, nulls_last
from depotbook.plans.customers import active_accounts
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, read_tables
from depotbook.storage.scratch import materialize

SELLING_DAYS = WEEKDAYS[:6]
CYCLE_WEEKS = [f"{WEEK_PREFIX}{week}" for week in (1, 2, 3, 4)]

# Call duration is this base time plus one minute per line in the customer's average order.
_BASE_MINUTES = 10

# Each entry holds per-week weights (+1 and -1 mark the two sets of weeks to compare) and the week
# offset that moves a call from one set to the other.
_WEEK_CONTRASTS = (((1, -1, 1, -1), 1), ((1, 0, -1, 0), 2), ((0, 1, 0, -1), 2))

_STOP_KEY = ["customer_code", "route_code"]
_REP_DAY_KEY = ["rep_id", "day"]
# Identifies stops that move together: a whole district, or a ``single`` stop if it is split.
_LOCATION_KEY = ["city", "district", "single"]
_BUNDLE_KEY = [*_REP_DAY_KEY, *_LOCATION_KEY]


def route_rebalancing(
    spark: SparkSession, source: Source, *, tolerance: float = 0.05
) -> DataFrame:
    """Propose a route code for every planned stop of an active customer.

    Each stop keeps its rep and call frequency. First, days whose minutes exceed the rep's average
    by more than ``tolerance`` have their excess moved to lighter days. Stops in the same district
    and day move together, smallest district first; a district is split only if it is large and
    overloads a day on its own. Next, non-weekly stops shift from a day's heavier weeks to its
    lighter ones. A rep's routes are left unchanged if the moves do not improve workload balance.

    Customers with multiple routes are never moved. Routes without a selling day or week schedule
    no calls and are excluded. Moves are derived from totals and running totals, so there is no
    limit on the number of stops per rep.
    """
    tables = read_tables(
        spark, source, "customer_accounts", "customer_routes", "invoice_lines"
    )
    stops = materialize(_build_stops(*tables))
    rebalanced = _rebalance_days(stops, tolerance).withColumn("week_shift", F.lit(0))
    for contrast, offset in _WEEK_CONTRASTS:
        rebalanced = _rebalance_weeks(
            materialize(rebalanced), contrast, offset, tolerance
        )
    rebalanced = _revert_unimproved_moves(materialize(rebalanced))
    new_day = F.get(F.lit(list(SELLING_DAYS)), "new_day")
    proposed_code = F.concat_ws(
        "_", "rep_id", new_day, F.transform(week_tokens(), _shift_week_token)
    )
    return rebalanced.select(
        "rep_id",
        "customer_code",
        "city",
        "district",
        "call_minutes",
        "route_code",
        proposed_code.alias("proposed_route_code"),
        (proposed_code != F.col("route_code")).alias("moved"),
    )


def _rebalance_days(stops: DataFrame, tolerance: float) -> DataFrame:
    """Add ``new_day``, mapping each moved bundle's running-total midpoint onto spare daily capacity."""
    days = range(len(SELLING_DAYS))
    minutes = F.col("call_minutes") * F.array_size(F.array_remove("weeks", 0))
    rep_loads = stops.groupBy("rep_id").agg(
        F.array(*(total(minutes, F.col("day") == day) for day in days)).alias("loads"),
        (F.sum(minutes) / len(days)).alias("even"),
    )
    district_key = [*_REP_DAY_KEY, "city", "district"]
    district_loads = stops.groupBy(district_key).agg(
        F.sum(minutes).alias("district_minutes"),
        (F.count("*") > len(days)).alias("large"),
    )
    with_loads = lookup(
        lookup(stops, district_loads, district_key, nulls_match=True),
        rep_loads,
        ["rep_id"],
    )
    max_load = F.col("even") * (1 + tolerance)
    should_split = F.col("large") & (F.col("district_minutes") > max_load)
    with_loads = materialize(
        with_loads.withColumn("single", F.when(should_split, F.col("customer_code")))
    )

    candidates = with_loads.filter(
        F.col("movable") & (F.get("loads", "day") > max_load)
    )
    bundles = candidates.groupBy(*_BUNDLE_KEY, "district_minutes", "loads", "even")
    bundles = bundles.agg(F.sum(minutes).alias("minutes"))
    midpoint = F.col("running_minutes") - F.col("minutes") / 2
    running_by_day = with_running_totals(
        bundles, ["minutes"], ["district_minutes", *_LOCATION_KEY], _REP_DAY_KEY
    )
    to_move = running_by_day.filter(
        midpoint < F.get("loads", "day") - F.col("even")
    ).select(bundles.columns)
    running_by_rep = with_running_totals(
        to_move, ["minutes"], [*_LOCATION_KEY, "day"], ["rep_id"]
    )

    spare_capacity = [
        F.greatest(F.col("even") - F.get("loads", day), F.lit(0)) for day in days
    ]
    scaled_midpoint = midpoint / F.col("group_minutes") * sum(spare_capacity)
    target_day = sum(
        (scaled_midpoint >= sum(spare_capacity[: day + 1])).cast("int")
        for day in days[:-1]
    )
    moves = running_by_rep.select(
        *_BUNDLE_KEY, F.lit(True).alias("movable"), target_day.alias("target")
    )
    with_targets = lookup(
        with_loads, moves, [*_BUNDLE_KEY, "movable"], nulls_match=True
    )
    return with_targets.select(
        *stops.columns, F.coalesce("target", "day").alias("new_day")
    )


def _rebalance_weeks(
    stops: DataFrame, contrast: Sequence[int], offset: int, tolerance: float
) -> DataFrame:
    """Update ``week_shift`` to balance each day across two sets of weeks, preferring already moved stops."""
    imbalance = sum(
        sign * _minutes_in_week(week, F.col("week_shift"))
        for week, sign in enumerate(contrast)
    )
    day_key = ["rep_id", "new_day"]
    total_minutes = F.sum(
        F.col("call_minutes") * F.array_size(F.array_remove("weeks", 0))
    )
    day_loads = stops.groupBy(day_key).agg(
        F.sum(imbalance).alias("tilt"), total_minutes.alias("whole")
    )
    unbalanced = lookup(
        stops,
        day_loads.filter(F.abs("tilt") > tolerance * F.col("whole")),
        day_key,
        "inner",
    )
    candidates = unbalanced.withColumn(
        "relief", imbalance * F.signum("tilt").cast("long")
    )
    candidates = candidates.filter(F.col("movable") & (F.col("relief") > 0))
    is_unmoved = (F.col("new_day") == F.col("day")) & (F.col("week_shift") == 0)
    cumulative = with_running_totals(
        candidates, ["relief"], [is_unmoved, "city", "district", *_STOP_KEY], day_key
    )
    to_shift = cumulative.filter(
        2 * F.col("running_relief") - F.col("relief") < F.abs("tilt")
    )
    with_offsets = lookup(
        stops, to_shift.select(*_STOP_KEY, F.lit(offset).alias("slip")), _STOP_KEY
    )
    return with_offsets.withColumn(
        "week_shift", F.col("week_shift") + zero_if_null("slip")
    ).drop("slip")


def _revert_unimproved_moves(stops: DataFrame) -> DataFrame:
    """Revert all moves for reps whose workload balance across days and weeks did not improve."""

    def sum_squared_loads(output_col: str, day_col: str, shift: Column) -> DataFrame:
        squared_loads = sum(
            F.sum(_minutes_in_week(week, shift)) ** 2
            for week in range(len(CYCLE_WEEKS))
        )
        day_totals = stops.groupBy("rep_id", day_col).agg(
            squared_loads.alias("squares")
        )
        return day_totals.groupBy("rep_id").agg(F.sum("squares").alias(output_col))

    before = sum_squared_loads("before", "day", F.lit(0))
    after = sum_squared_loads("after", "new_day", F.col("week_shift"))
    is_improved = F.col("after") < F.col("before")
    return lookup(stops, before.join(after, "rep_id"), ["rep_id"]).withColumns(
        {
            "new_day": F.when(is_improved, F.col("new_day")).otherwise(F.col("day")),
            "week_shift": F.when(is_improved, F.col("week_shift")).otherwise(0),
        }
    )


def _minutes_in_week(week: int, shift: Column) -> Column:
    """Return a stop's minutes in the given cycle week after shifting it by ``shift`` weeks."""
    return F.col("call_minutes") * F.get(
        "weeks", F.pmod(week - shift, F.lit(len(CYCLE_WEEKS)))
    )


def _build_stops(
    accounts: DataFrame, routes: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build the planned stops with their ``day``, 0/1 flag per week, location and call duration."""
    week_flags = F.transform(
        F.lit(CYCLE_WEEKS),
        lambda week: F.arrays_overlap(
            week_tokens(), F.array(F.lit(EVERY_WEEK), week)
        ).cast("int"),
    )
    day_index = (F.array_position(F.lit(list(SELLING_DAYS)), route_day()) - 1).cast(
        "int"
    )
    planned = (
        routes.filter(all_not_null("customer_code", "route_code"))
        .distinct()
        .withColumns({"rep_id": route_rep(), "day": day_index, "weeks": week_flags})
        .filter((F.col("day") >= 0) & F.array_contains("weeks", 1))
    )
    movable_flags = planned.groupBy("customer_code").agg(
        (F.count("*") == 1).alias("movable")
    )
    locations = first_per_key(
        active_accounts(accounts).select("customer_code", "city", "district"),
        ["customer_code"],
        nulls_last("city", "district"),
    )
    order_sizes = (
        goods_lines(invoices, "customer_code", "txn_date")
        .groupBy("customer_code")
        .agg(F.ceil(F.count("*") / F.count_distinct("txn_date")).alias("usual_lines"))
    )
    stops = lookup(
        lookup(planned, movable_flags, ["customer_code"]),
        locations,
        ["customer_code"],
        "inner",
    )
    minutes = _BASE_MINUTES + zero_if_null("usual_lines")
    with_durations = lookup(stops, order_sizes, ["customer_code"]).withColumn(
        "call_minutes", minutes
    )
    return with_durations.drop("usual_lines")


def _shift_week_token(token: Column) -> Column:
    """Shift a week token by ``week_shift`` within the cycle, leaving other tokens unchanged."""
    position = F.array_position(F.lit(CYCLE_WEEKS), token).cast("int")
    shifted_token = F.get(
        F.lit(CYCLE_WEEKS), (position - 1 + F.col("week_shift")) % len(CYCLE_WEEKS)
    )
    return F.when(position > 0, shifted_token).otherwise(token)
