"""Route analytics: compare planned routes with actual customer purchase dates.

Routes and dates are joined on a *slot* key: a weekday plus a week token, such as ``TUE_WKLY`` or
``TUE_WK3``. A route is scheduled on a date if they share a slot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotbook.functions.dates import trunc_to_month
from depotbook.functions.money import zero_if_null, safe_divide
from depotbook.functions.routes import (
    EVERY_WEEK,
    WEEK_PREFIX,
    WEEKDAYS,
    route_day,
    week_tokens,
    weekday_token,
)
from depotbook.functions.text import all_not_null
from depotbook.operators.joins import flag_matches, lookup
from depotbook.plans.customers import active_accounts
from depotbook.sources.tables import Source, read_tables

VISIT_OUTCOMES = ("on_plan", "wrong_week", "wrong_day", "unrouted")


def _slot_key(weekday: Column, week_token: Column | str) -> Column:
    return F.concat(weekday, F.lit("_"), F.lit(week_token))


def _route_slots(routes: DataFrame) -> DataFrame:
    """Explode route codes into ``weekday`` and ``slot`` rows, with nulls for missing parts."""
    return (
        routes.filter(all_not_null("customer_code", "route_code"))
        .withColumn("weekday", F.when(route_day().isin(*WEEKDAYS), route_day()))
        .withColumn("token", F.explode_outer(week_tokens()))
        .withColumn("slot", _slot_key(F.col("weekday"), F.col("token")))
    )


def _calendar_slots(calendar: DataFrame) -> DataFrame:
    """Return one row per calendar ``txn_date`` and matching ``slot``."""
    weekday = weekday_token("txn_date")
    week_token = F.concat(F.lit(WEEK_PREFIX), F.col("week").cast("string"))
    slots = F.array(_slot_key(weekday, EVERY_WEEK), _slot_key(weekday, week_token))
    return (
        calendar.select("txn_date", F.explode(slots).alias("slot")).dropna().distinct()
    )


def route_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales visits per rep and month by whether they match the scheduled day and week."""
    invoices, routes, calendar = read_tables(
        spark, source, "invoice_lines", "customer_routes", "week_calendar"
    )
    date_slots = _calendar_slots(calendar)
    # Keep only slots that can match a date, which limits each customer's array to a few dozen.
    is_schedulable = F.col("on_calendar") | (F.col("token") == EVERY_WEEK)
    customer_schedules = (
        flag_matches(_route_slots(routes), date_slots, ["slot"], "on_calendar")
        .groupBy("customer_code")
        .agg(
            F.collect_set("weekday").alias("weekdays"),
            F.collect_set(F.when(is_schedulable, F.col("slot"))).alias("planned"),
        )
    )
    slots_by_date = date_slots.groupBy("txn_date").agg(
        F.collect_list("slot").alias("slots")
    )
    visits = invoices.select("employee_id", "customer_code", "txn_date")
    visits = visits.filter(all_not_null(*visits.columns)).distinct()

    weekday = weekday_token("txn_date")
    matches_weekly_slot = F.array_contains("planned", _slot_key(weekday, EVERY_WEEK))
    outcome = (
        F.when(matches_weekly_slot | F.arrays_overlap("planned", "slots"), "on_plan")
        .when(F.array_contains("weekdays", weekday), "wrong_week")
        .when(F.col("weekdays").isNotNull(), "wrong_day")
        .otherwise("unrouted")
    )
    return (
        lookup(
            lookup(visits, customer_schedules, ["customer_code"]),
            slots_by_date,
            ["txn_date"],
        )
        .withColumn("outcome", outcome)
        .groupBy(trunc_to_month("txn_date").alias("month"), "employee_id")
        .agg(
            F.count("*").alias("visits"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in VISIT_OUTCOMES
            ),
        )
        .withColumn("adherence", safe_divide("on_plan", "visits"))
    )


def missed_route_calls(
    spark: SparkSession,
    source: Source,
    *,
    first: date = date(2025, 9, 1),
    last: date = date(2026, 3, 28),
) -> DataFrame:
    """Summarise planned and missed calls per active customer from ``first`` through ``last``.

    A call is productive if the customer has any invoice line on that date, and missed otherwise.
    The result includes the longest and current streaks of missed calls.
    """
    routes, accounts, calendar, invoices = read_tables(
        spark,
        source,
        "customer_routes",
        "customer_accounts",
        "week_calendar",
        "invoice_lines",
    )
    active_customers = active_accounts(accounts).select("customer_code").distinct()
    customer_slots = _route_slots(routes).select("customer_code", "slot").distinct()
    customer_slots = lookup(customer_slots, active_customers, ["customer_code"], "semi")
    date_slots = _calendar_slots(
        calendar.filter(F.col("txn_date").between(first, last))
    )
    planned_calls = (
        lookup(customer_slots, date_slots, ["slot"], "inner")
        .select("customer_code", "txn_date")
        .distinct()
    )

    # Window partitions are bounded: each customer has at most one call per calendar day.
    customer_window = Window.partitionBy("customer_code").orderBy("txn_date")
    last_productive_call = F.max(F.when(F.col("productive"), F.col("call_no"))).over(
        customer_window
    )
    return (
        flag_matches(
            planned_calls, invoices, ["customer_code", "txn_date"], "productive"
        )
        .withColumn("call_no", F.count("*").over(customer_window))
        .withColumn("missed_run", F.col("call_no") - zero_if_null(last_productive_call))
        .groupBy("customer_code")
        .agg(
            F.count("*").alias("planned_calls"),
            F.count_if("productive").alias("productive_calls"),
            F.max("missed_run").alias("longest_missed_run"),
            F.max_by("missed_run", "call_no").alias("current_missed_run"),
        )
    )
