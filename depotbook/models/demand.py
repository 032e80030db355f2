"""Demand forecasting and price elasticity models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null
from depotbook.operators.joins import lookup
from depotbook.plans.categories import known_categories
from depotbook.plans.documents import valid_invoices
from depotbook.sources.tables import Source, read_tables
from depotbook.storage.scratch import materialize

# Smoothing parameter grid. Decay is a week's weight relative to the following week. The spike
# limit caps weekly sales at that many standard deviations above the product's mean.
_DECAYS = (1.0, 0.95, 0.85, 0.6)
_SPIKE_LIMITS = (1.5, 2.0, 3.0)

# Down-weighting old weeks is risky for sparse sales, so a decay below 1 is only selected if it
# reduces the error to this fraction of the error without decay.
_ERROR_RATIO_THRESHOLD = 0.95

# Prices are treated as constant when their sum of squared log deviations is below this value.
_MIN_VARIATION = 1e-4


def weekly_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_week: date = date(2026, 3, 2),
    history_weeks: int = 26,
    horizon: int = 4,
) -> DataFrame:
    """Forecast sales per product for ``horizon`` weeks, starting on the Monday ``first_week``.

    The forecast is the exponentially smoothed level of prior weeks, with spikes capped. The decay
    and spike limit are tuned across all products by backtesting on the last weeks of the history.
    The output also includes the historical mean as ``baseline`` and the ``actual`` sales.
    """
    start_date = first_week - timedelta(weeks=history_weeks)
    num_weeks = history_weeks + horizon
    lines = valid_invoices(
        *read_tables(spark, source, "invoice_lines", "wrong_lines"), "sku"
    )
    sales_by_week = F.map_from_entries(F.collect_list(F.struct("week", "sales")))
    week_indices = F.sequence(F.lit(0), F.lit(num_weeks - 1))
    series = materialize(
        lines.filter(
            F.col("txn_date").between(
                start_date, start_date + timedelta(weeks=num_weeks, days=-1)
            )
        )
        .groupBy(
            "sku",
            (F.datediff("txn_date", F.lit(start_date)) / 7).cast("int").alias("week"),
        )
        .agg(F.sum("amount").cast("double").alias("sales"))
        .groupBy("sku")
        .agg(sales_by_week.alias("by_week"), F.min("week").alias("first_sold"))
        .filter(F.col("first_sold") < history_weeks)
        .withColumn(
            "sales",
            F.transform(
                week_indices, lambda week: zero_if_null(F.col("by_week")[week])
            ),
        )
        .select(
            "sku",
            F.slice("sales", 1, history_weeks).alias("history"),
            F.slice("sales", history_weeks + 1, horizon).alias("future"),
        )
    )
    decay, spike_limit = _tune_smoothing_params(series, history_weeks, horizon)
    return (
        _with_moments(series)
        .withColumn("forecast", _smoothed_level(F.lit(decay), F.lit(spike_limit)))
        .select(
            "sku", "forecast", "mean", F.posexplode("future").alias("ahead", "actual")
        )
        .select(
            "sku",
            F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start"),
            "forecast",
            F.col("mean").alias("baseline"),
            "actual",
        )
    )


def _tune_smoothing_params(
    series: DataFrame, history_weeks: int, horizon: int
) -> tuple[float, float]:
    """Select the decay and spike limit by squared error in a rolling-origin backtest."""
    origins = [history_weeks - horizon * lag for lag in (1, 2, 3)]
    squared_errors = F.transform(
        "future", lambda sales: (sales - F.col("forecast")) ** 2
    )
    backtest_errors = (
        series.withColumn("origin", F.explode(F.lit(origins)))
        .filter(F.col("origin") >= horizon)
        .select(
            F.slice("history", 1, F.col("origin")).alias("history"),
            F.slice("history", F.col("origin") + 1, horizon).alias("future"),
        )
        .transform(_with_moments)
        .withColumn("decay", F.explode(F.lit(list(_DECAYS))))
        .withColumn("spike_limit", F.explode(F.lit(list(_SPIKE_LIMITS))))
        .withColumn("forecast", _smoothed_level(F.col("decay"), F.col("spike_limit")))
        .groupBy("decay", "spike_limit")
        .agg(F.sum(_array_sum(squared_errors)).cast("float"))
    )
    ranked = sorted(
        (error if decay == 1 else error / _ERROR_RATIO_THRESHOLD, -decay, -spike_limit)
        for decay, spike_limit, error in backtest_errors.collect()
    )
    return (
        (-ranked[0][1], -ranked[0][2]) if ranked else (max(_DECAYS), max(_SPIKE_LIMITS))
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _with_moments(series: DataFrame) -> DataFrame:
    num_weeks = F.array_size("history")
    squared_deviations = F.transform(
        "history", lambda sales: (sales - F.col("mean")) ** 2
    )
    with_mean = series.withColumn("mean", _array_sum("history") / num_weeks)
    return with_mean.withColumn(
        "deviation", F.sqrt(_array_sum(squared_deviations) / num_weeks)
    )


def _smoothed_level(decay: Column, spike_limit: Column) -> Column:
    sales_cap = F.col("mean") + spike_limit * F.col("deviation")
    num_weeks = F.array_size("history")
    weighted_sum = F.aggregate(
        "history",
        F.lit(0.0),
        lambda acc, sales: acc * decay + F.least(sales, sales_cap),
    )
    total_weight = F.coalesce(F.try_divide(1 - decay**num_weeks, 1 - decay), num_weeks)
    return F.greatest(weighted_sum / total_weight, F.lit(0.0))


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the percent change in line quantity per percent change in price, by category.

    Elasticity is the least-squares slope of log quantity on log price, with a fixed effect per
    product and unit so that expensive and cheap products are never compared. This only requires
    each product's variance and covariance, computed in a single aggregation. The result is null
    for categories with no price variation.
    """
    invoices, wrong_lines, categories = read_tables(
        spark, source, "invoice_lines", "wrong_lines", "sku_categories"
    )
    log_quantity = F.log("quantity")
    log_price = F.log("amount") - log_quantity
    product_stats = (
        valid_invoices(invoices, wrong_lines, "sku", "uom")
        .filter((F.col("quantity") > 0) & (F.col("amount") > 0))
        .groupBy("sku", "uom")
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxx(log_quantity, log_price).alias("variation"),
            F.regr_sxy(log_quantity, log_price).alias("covariation"),
        )
    )
    variation = F.sum("variation")
    slope = F.when(variation >= _MIN_VARIATION, F.sum("covariation") / variation)
    return (
        lookup(product_stats, known_categories(categories), ["sku"], "inner")
        .groupBy("category")
        .agg(F.sum("lines").alias("lines"), slope.alias("elasticity"))
    )
