"""Risk scoring for new invoices that may have been issued in error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null, total
from depotbook.models.logistic import fit_logistic_regression
from depotbook.operators.joins import lookup
from depotbook.plans.documents import goods_lines
from depotbook.plans.wrong_lines import WRONG_INVOICES
from depotbook.sources.tables import Source, read_tables
from depotbook.storage.scratch import materialize

# Each rep's error rate is smoothed with a prior of one error in this many invoices.
_PRIOR_INVOICES = 30
_FOLDS = 5


def wrong_invoice_risk(
    spark: SparkSession, source: Source, *, new_from: date = date(2026, 2, 1)
) -> DataFrame:
    """Predict the ``risk`` that each invoice first extracted on or after ``new_from`` is wrong.

    The model is trained on earlier invoices, labelled using the wrong-invoice lists of prior
    months. Features include price and quantity anomalies, duplicate invoices, rebilled orders and
    the rep's error rate. Later lists are only used to populate ``listed``.
    """
    invoices, wrong_lines = read_tables(spark, source, "invoice_lines", "wrong_lines")
    lines = _with_deviations(goods_lines(invoices, "invoice_no"))
    is_known_wrong = F.col("listed") & (F.col("report_date") < new_from.replace(day=1))
    documents = materialize(
        WRONG_INVOICES.flagged(lines, wrong_lines)
        .groupBy("invoice_no")
        .agg(
            F.min("report_date").alias("first_report_date"),
            F.count("*").alias("lines"),
            F.bool_or("listed").alias("listed"),
            F.bool_or(is_known_wrong).alias("known_wrong"),
            total("amount").alias("amount"),
            *(
                zero_if_null(F.max(name)).alias(name)
                for name in ("odd_price", "odd_quantity")
            ),
            *(F.min(name).alias(name) for name in ("txn_date", "customer_code")),
            *(F.min(name).alias(name) for name in ("employee_id", "order_no")),
        )
        .withColumn("is_new", F.col("first_report_date") >= new_from)
    )
    with_features = materialize(
        _with_rep_error_rate(_with_duplicate_flags(documents), documents)
    )
    features = [
        F.col("odd_price"),
        F.greatest("odd_quantity", F.lit(0)) ** 2,
        F.log("lines"),
        F.col("keyed_again").cast("double"),
        F.col("billed_again").cast("double"),
        F.log("rep_error_rate"),
    ]
    risk = fit_logistic_regression(
        with_features.filter(~F.col("is_new")), features, "known_wrong", 0.001
    )
    return with_features.filter("is_new").select(
        "invoice_no", "first_report_date", "lines", risk.alias("risk"), "listed"
    )


def _with_deviations(lines: DataFrame) -> DataFrame:
    """Add each line's deviation from the mean log price and log quantity of its product and unit."""
    log_quantity = F.log("quantity")
    log_price = F.log("amount") - log_quantity
    product_means = lines.groupBy("sku", "uom").agg(
        _deterministic_mean(log_price).alias("usual_price"),
        _deterministic_mean(log_quantity).alias("usual_quantity"),
    )
    return lookup(lines, product_means, ["sku", "uom"]).withColumns(
        {
            "odd_price": F.abs(log_price - F.col("usual_price")),
            "odd_quantity": log_quantity - F.col("usual_quantity"),
        }
    )


def _deterministic_mean(value: Column) -> Column:
    """Average values in four-decimal fixed point, so the result is independent of summation order."""
    return F.avg(F.rint(value * 10_000)) / 10_000


def _with_duplicate_flags(documents: DataFrame) -> DataFrame:
    """Flag invoices that duplicate an earlier sale and invoices whose order was later rebilled."""
    invoice_no = F.col("invoice_no")
    sale_key = ["customer_code", "txn_date", "amount"]
    first_per_sale = documents.groupBy(sale_key).agg(
        F.min(invoice_no).alias("first_of_sale")
    )
    last_per_order = documents.groupBy("order_no").agg(
        F.max(invoice_no).alias("last_of_order")
    )
    return lookup(
        lookup(documents, first_per_sale, sale_key), last_per_order, ["order_no"]
    ).withColumns(
        {
            "keyed_again": F.coalesce("first_of_sale", invoice_no) < invoice_no,
            "billed_again": F.coalesce("last_of_order", invoice_no) > invoice_no,
        }
    )


def _with_rep_error_rate(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the rep's historical invoice error rate.

    Uses out-of-fold target encoding to prevent label leakage: invoices are hashed into folds, and
    each invoice's rate is computed from the other folds only.
    """
    fold = F.pmod(F.xxhash64("invoice_no"), _FOLDS)
    error_rates = (
        documents.filter(~F.col("is_new"))
        .withColumn("for_fold", F.explode(F.sequence(F.lit(0), F.lit(_FOLDS - 1))))
        .filter(F.col("for_fold") != fold)
        .groupBy("employee_id", "for_fold")
        .agg(
            ((F.count_if("known_wrong") + 1) / (F.count("*") + _PRIOR_INVOICES)).alias(
                "error_rate"
            )
        )
    )
    with_rates = lookup(
        df, error_rates, {"employee_id": "employee_id", "for_fold": fold}
    )
    return with_rates.withColumn(
        "rep_error_rate", F.coalesce("error_rate", F.lit(1 / _PRIOR_INVOICES))
    )
