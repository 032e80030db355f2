"""Customer lapse (churn) prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.dates import date_array
from depotbook.models.logistic import fit_logistic_regression
from depotbook.plans.documents import goods_lines
from depotbook.sources.tables import Source, read_table
from depotbook.storage.scratch import materialize


def customer_lapse_risk(
    spark: SparkSession,
    source: Source,
    *,
    since: date = date(2025, 9, 1),
    today: date = date(2026, 3, 1),
    horizon: int = 28,
) -> DataFrame:
    """Predict each customer's ``risk`` of no purchases in the ``horizon`` days starting ``today``.

    The model is trained on customer snapshots from one and two horizons earlier, so all training
    features and labels predate ``today``. Later lines only populate the actual outcome, ``lapsed``.
    """
    cutoff_dates = [today - timedelta(days=horizon * lag) for lag in range(3)]
    age_days = F.datediff("cut_off", "txn_date")
    snapshots = materialize(
        goods_lines(read_table(spark, source, "invoice_lines"), "customer_code")
        .filter(F.col("txn_date").between(since, today + timedelta(days=horizon - 1)))
        .groupBy("customer_code")
        .agg(F.collect_set("txn_date").alias("days"))
        .select("customer_code", F.explode("days").alias("txn_date"))
        .withColumn("cut_off", F.explode(date_array(cutoff_dates)))
        .groupBy("customer_code", "cut_off")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max(F.when(age_days > 0, F.col("txn_date"))).alias("last_date"),
            F.count_if(age_days > 0).alias("buying_days"),
            F.count_if(age_days.between(1, horizon)).alias("days_lately"),
            F.count_if(age_days.between(horizon + 1, 2 * horizon)).alias(
                "days_before_that"
            ),
            (F.count_if(age_days.between(1 - horizon, 0)) == 0).alias("lapsed"),
        )
        .filter(F.col("buying_days") > 0)
    )
    risk = fit_logistic_regression(
        snapshots.filter(F.col("cut_off") < today), _purchase_features(), "lapsed"
    )
    return snapshots.filter(F.col("cut_off") == today).select(
        "customer_code", "last_date", "buying_days", risk.alias("risk"), "lapsed"
    )


def _purchase_features() -> list[Column]:
    """Build features for recency, frequency, recent activity and how overdue a purchase is."""
    # Pad each time span by two weeks so that a single purchase does not imply daily purchasing.
    recency_days = F.datediff("cut_off", "last_date")
    frequency = F.col("buying_days") / (F.datediff("cut_off", "first_date") + 14)
    avg_interval_days = (F.datediff("last_date", "first_date") + 14) / F.col(
        "buying_days"
    )
    return [
        F.log(recency_days),
        F.log(frequency),
        F.log1p("days_lately"),
        F.log1p("days_before_that"),
        F.log1p(recency_days / avg_interval_days),
    ]
