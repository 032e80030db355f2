"""Tests for the models: holdout accuracy, data leakage, determinism and edge cases."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from depotbook import Tables
from depotbook.definitions import load_sql_definition
from depotbook.models.categories import category_suggestions
from depotbook.models.demand import price_elasticity, weekly_demand_forecast
from depotbook.models.lapse import customer_lapse_risk
from depotbook.models.recommendations import product_recommendations
from depotbook.models.routes import route_rebalancing
from depotbook.models.segments import customer_segments
from depotbook.models.wrong_invoices import wrong_invoice_risk
from tests.brute_force import pairwise_auc
from tests.building import FEBRUARY, MARCH, row_multiset, march, tables
from tests.comparing import run_sql

SEPTEMBER = date(2025, 9, 1)


@pytest.fixture(scope="module")
def lines(sample):
    return run_sql(load_sql_definition("goods_lines"), sample).to_pandas()


@pytest.fixture(scope="module")
def purchases(lines):
    return lines.dropna(subset=["customer_code", "txn_date"])


@pytest.fixture(scope="module")
def known(sample):
    return (
        run_sql(load_sql_definition("known_categories"), sample)
        .to_pandas()
        .set_index("sku")
        .category
    )


def sample_before(spark, sample, cutoff_date):
    """Return the sample with only invoice lines before ``cutoff_date``, in a different row order."""
    history_df = Tables(spark, sample)["invoice_lines"].where(
        F.col("txn_date") < cutoff_date
    )
    return Tables(spark, sample, invoice_lines=history_df.repartition(5, "amount"))


def test_suggested_categories_agree_with_held_out_labels(
    spark, sample, lines, known, out
):
    products = category_suggestions(spark, sample, out).toPandas().set_index("sku")
    modal_names = lines.groupby("sku").sku_name.agg(
        lambda names: min(names.mode(), default="")
    )
    assert products.sku_name.to_dict() == modal_names.to_dict()
    labelled = products.dropna(subset="known_category")
    assert (
        labelled.known_category.to_dict()
        == known[known.index.isin(modal_names.index)].to_dict()
    )

    accuracy = (labelled.suggested_category == labelled.known_category).mean()
    assert accuracy > 0.9
    assert set(products.suggested_category) <= set(labelled.known_category)
    assert products.confidence.between(0, 1).all()
    assert spark.read.parquet(f"{out}/suggestion_agreement").first().share == accuracy
    suggestions_df = spark.read.parquet(f"{out}/suggested_categories")
    assert suggestions_df.count() == len(products) - len(labelled)


@pytest.mark.parametrize(
    ("labels", "suggested"),
    [
        ({}, [None, None, None]),
        ({"A": "Tea"}, [None, "Tea", "Tea"]),
        ({"A": "Tea", "C": "Soap"}, ["Soap", "Tea", "Tea"]),
    ],
)
def test_category_suggestions_have_no_label_leakage(spark, labels, suggested):
    names = {"A": "Green tea", "B": "GREEN, loose", "C": None}
    inputs = tables(
        spark,
        invoice_lines=[{"sku": sku, "sku_name": name} for sku, name in names.items()],
        sku_categories=[
            {"sku": sku, "category": label} for sku, label in labels.items()
        ],
    )
    products = category_suggestions(spark, inputs).orderBy("sku").collect()
    assert [product.suggested_category for product in products] == suggested
    assert [product.confidence is None for product in products] == [
        not name for name in suggested
    ]


def test_forecast_is_no_worse_than_mean_baseline(spark, sample, lines):
    forecast_df = weekly_demand_forecast(spark, sample)
    weeks = forecast_df.toPandas()
    errors = {
        name: ((weeks[name] - weeks.actual) ** 2).sum()
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] <= errors["baseline"]
    assert (weeks.forecast >= 0).all()

    valid = lines[~lines.listed].dropna(subset="txn_date").astype({"amount": float})
    means = (
        valid[valid.txn_date.between(SEPTEMBER, MARCH)].groupby("sku").amount.sum() / 26
    )
    actuals = (
        valid[valid.txn_date.between(march(23), march(29))].groupby("sku").amount.sum()
    )
    last_week = weeks[weeks.week_start == march(23)].set_index("sku")
    assert len(weeks) == 4 * len(means)
    assert last_week.baseline.to_dict() == pytest.approx(means.to_dict())
    assert last_week.actual.to_dict() == pytest.approx(
        actuals.reindex(means.index).fillna(0).to_dict()
    )

    no_holdout_df = weekly_demand_forecast(
        spark, sample_before(spark, sample, march(2))
    )
    assert row_multiset(no_holdout_df.drop("actual")) == row_multiset(
        forecast_df.drop("actual")
    )


def test_forecast_follows_trend_and_is_non_negative(spark):
    rising = [
        {"txn_date": SEPTEMBER + timedelta(weeks=week), "amount": week}
        for week in range(26)
    ]
    refunded = [{"txn_date": FEBRUARY, "sku": "B", "amount": -5}]
    forecast_df = weekly_demand_forecast(
        spark, tables(spark, invoice_lines=rising + refunded)
    )
    forecast_by_sku = dict(forecast_df.select("sku", "forecast").collect())
    assert forecast_by_sku["A"] > 20 and forecast_by_sku["B"] == 0


def test_elasticity_is_invariant_to_product_price_scale(spark):
    sales = [
        {"sku": sku, "quantity": 64 / price**2, "amount": 64 / price * price_scale}
        for sku, price_scale in (("A", 1), ("B", 50))
        for price in (1, 2, 4)
    ]
    inputs = tables(
        spark,
        invoice_lines=[*sales, {"sku": "C"}, {"sku": "C", "quantity": 0}],
        sku_categories=[{}, {"sku": "B"}, {"sku": "C", "category": "Steady"}],
    )
    slopes = {
        row.category: row[1:] for row in price_elasticity(spark, inputs).collect()
    }
    assert slopes == {"Snacks": (6, pytest.approx(-2)), "Steady": (1, None)}


def test_lapse_risk_meets_auc_threshold_and_is_calibrated(spark, sample, purchases):
    risks_df = customer_lapse_risk(spark, sample)
    customers = risks_df.toPandas()
    assert pairwise_auc(customers.lapsed, customers.risk) > 0.72
    assert customers.risk.mean() == pytest.approx(customers.lapsed.mean(), abs=0.05)

    history = purchases[purchases.txn_date.between(SEPTEMBER, MARCH, inclusive="left")]
    retained = set(
        purchases[purchases.txn_date.between(MARCH, march(28))].customer_code
    )
    dates_by_customer = history.groupby("customer_code").txn_date
    expected = [
        (code, max(dates), dates.nunique(), code not in retained)
        for code, dates in dates_by_customer
    ]
    assert row_multiset(risks_df.drop("risk")) == row_multiset(expected)

    no_holdout_df = customer_lapse_risk(spark, sample_before(spark, sample, MARCH))
    assert row_multiset(no_holdout_df.drop("lapsed")) == row_multiset(
        risks_df.drop("lapsed")
    )


def test_wrong_invoices_score_higher_without_label_leakage(spark, sample, lines):
    risks_df = wrong_invoice_risk(spark, sample)
    invoices = risks_df.toPandas()
    assert invoices.risk.between(0, 1).all()
    assert pairwise_auc(invoices.listed, invoices.risk) > 0.9

    aggregations = {"report_date": "min", "row_id": "size", "listed": "any"}
    summary = lines.groupby("invoice_no").agg(aggregations)
    assert row_multiset(risks_df.drop("risk")) == Counter(
        summary[summary.report_date >= FEBRUARY].itertuples()
    )

    inputs = Tables(spark, sample)
    no_holdout_inputs = inputs.replacing(
        wrong_lines=inputs["wrong_lines"].where(F.col("report_month") < FEBRUARY),
        invoice_lines=inputs["invoice_lines"].repartition(5, "amount"),
    )
    assert row_multiset(
        wrong_invoice_risk(spark, no_holdout_inputs).drop("listed")
    ) == row_multiset(risks_df.drop("listed"))


def test_risk_scores_default_to_half_without_training_data(spark):
    sparse_line = {
        "txn_date": date(2026, 2, 20),
        **dict.fromkeys(["sku", "amount", "employee_id"]),
    }
    inputs = tables(spark, invoice_lines=[sparse_line])
    assert row_multiset(customer_lapse_risk(spark, inputs), "risk") == row_multiset(
        [0.5]
    )
    assert row_multiset(wrong_invoice_risk(spark, inputs), "risk") == row_multiset(
        [0.5]
    )


def test_recommendations_beat_popularity_baseline(spark, sample, purchases):
    pairs = purchases.dropna(subset="sku")
    history = pairs[pairs.txn_date < MARCH].groupby("customer_code").sku.agg(set)
    holdout = set(
        pairs[pairs.txn_date >= MARCH][["customer_code", "sku"]].itertuples(index=False)
    )
    buyer_counts = Counter(sku for purchased in history for sku in purchased)
    ranking = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        (code, sku)
        for code, purchased in history.items()
        for sku in [sku for sku in ranking if sku not in purchased][:5]
    }

    recommendations_df = product_recommendations(spark, sample)
    rows = recommendations_df.toPandas().sort_values("position")
    assert len(holdout & set(zip(rows.customer_code, rows.sku))) > len(
        holdout & baseline
    )
    assert set(rows.customer_code) == set(history.index)
    for code, group in rows.groupby("customer_code"):
        assert (
            list(group.position) == [1, 2, 3, 4, 5]
            and group.score.is_monotonic_decreasing
        )
        assert len(set(group.sku) & buyer_counts.keys() - history[code]) == 5
    no_holdout_inputs = sample_before(spark, sample, MARCH)
    reordered_df = no_holdout_inputs["invoice_lines"].withColumn(
        "row_id", F.xxhash64("row_id")
    )
    rerun_df = product_recommendations(
        spark, no_holdout_inputs.replacing(invoice_lines=reordered_df)
    )
    assert row_multiset(rerun_df) == row_multiset(recommendations_df)


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    pairs = [
        ("all", "A"),
        ("all", "B"),
        ("all", "C"),
        ("one", "A"),
        (None, "D"),
        ("none", None),
    ]
    lines = [
        {"customer_code": code, "sku": sku, "txn_date": FEBRUARY} for code, sku in pairs
    ]
    recommendations_df = product_recommendations(
        spark, tables(spark, invoice_lines=lines)
    )
    assert row_multiset(recommendations_df.drop("score")) == row_multiset(
        [("one", 1, "B"), ("one", 2, "C")]
    )


def test_segments_are_compact_converged_and_deterministic(spark, sample, lines, known):
    segments_df = customer_segments(spark, sample)
    counts = pd.crosstab(lines.customer_code, lines.sku.map(known))
    profiles = counts.div(counts.sum(axis=1), axis=0)
    customers = segments_df.toPandas().set_index("customer_code").sort_index()
    assert customers.lines.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(customers.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.99
    assert np.allclose(
        distances[np.arange(len(customers)), customers.segment], customers.distance
    )
    assert (customers.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()

    shuffled_df = Tables(spark, sample)["invoice_lines"].repartition(5, "amount")
    rerun_df = customer_segments(
        spark, Tables(spark, sample, invoice_lines=shuffled_df)
    )
    assert row_multiset(rerun_df) == row_multiset(segments_df)


@pytest.mark.parametrize(
    "baskets", [["A"] * 3, ["A"] * 200 + ["B", "AB", "AAB", "ABB"]]
)
def test_few_distinct_profiles_get_one_segment_each(spark, baskets):
    lines = [
        {"customer_code": str(index), "sku": sku}
        for index, skus in enumerate(baskets)
        for sku in skus
    ]
    categories = [{}, {"sku": "B", "category": "Candy"}]
    inputs = tables(spark, invoice_lines=lines, sku_categories=categories)
    segments_df = customer_segments(spark, inputs)
    assert set(row_multiset(segments_df, "segment")) == set(range(len(set(baskets))))
    assert max(row_multiset(segments_df, "distance")) < 1e-9


def test_rebalancing_reduces_daily_workload_imbalance_with_few_moves(spark, sample):
    stops = route_rebalancing(spark, sample).collect()

    def compute_route_metrics(route_col):
        minutes, district_days = Counter(), set()
        for stop in stops:
            rep, day, *weeks = stop[route_col].split("_")
            district_days.add((rep, stop.city, stop.district, day))
            for week in ("WK1", "WK2", "WK3", "WK4"):
                minutes[rep, day, week] += stop.call_minutes * bool(
                    {week, "WKLY"} & set(weeks)
                )
        minutes_by_rep = Counter()
        for (rep, _, _), load in minutes.items():
            minutes_by_rep[rep] += load
        balanced_sum_of_squares = sum(load**2 / 24 for load in minutes_by_rep.values())
        imbalance = sum(load**2 for load in minutes.values()) - balanced_sum_of_squares
        return minutes_by_rep, imbalance, len(district_days)

    (workload, imbalance, visits), (new_workload, new_imbalance, new_visits) = map(
        compute_route_metrics, ("route_code", "proposed_route_code")
    )
    assert new_workload == workload
    assert new_imbalance < 0.6 * imbalance and new_visits <= visits
    assert sum(stop.moved for stop in stops) < 0.25 * len(stops)


@pytest.mark.parametrize("per_slot", [2, 250])
def test_overloaded_day_is_rebalanced_across_days_and_alternate_weeks(spark, per_slot):
    codes = [f"C{index}" for index in range(12 * per_slot)]
    routes = [
        {"customer_code": code, "route_code": "R1_MON_WK1_WK3"} for code in codes * 2
    ]
    routes += [
        {"route_code": code} for code in (None, "R1", "R1_SUN_WKLY", "R1_MON_MONTHLY")
    ]
    accounts = [{"customer_code": code, "district": None} for code in codes]
    inputs = tables(spark, customer_routes=routes, customer_accounts=accounts)
    stops_df = route_rebalancing(spark, inputs)
    assert (
        list(row_multiset(stops_df, "proposed_route_code").values()) == [per_slot] * 12
    )


def test_large_balanced_schedule_is_unchanged_and_call_minutes_are_uncapped(spark):
    days = ["MON", "TUE", "WED", "THU", "FRI", "SAT"] * 200
    stops = [(f"C{index}", day) for index, day in enumerate(days)]
    inputs = tables(
        spark,
        customer_routes=[
            {"customer_code": code, "route_code": f"R1_{day}_WKLY"}
            for code, day in stops
        ],
        customer_accounts=[
            {"customer_code": code, "district": day} for code, day in stops
        ],
        invoice_lines=[{}] * 90,
    )
    proposal_df = route_rebalancing(spark, inputs)
    assert row_multiset(proposal_df, "moved", "call_minutes") == {
        (False, 10): 1199,
        (False, 100): 1,
    }
