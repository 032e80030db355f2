"""Tests for sketch-based estimates and sampling, compared with exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from depotbook import Tables
from depotbook.analytics import estimates
from depotbook.audits.invoices import invoice_audit_sample
from tests.building import MARCH, MONDAY, TUESDAY, row_multiset, tables


@pytest.fixture(scope="module")
def crowded(spark):
    """Build one month with far more codes and invoices than the sketches can track exactly."""
    row_id = F.col("id")
    default_line = tables(spark, invoice_lines=[{}])["invoice_lines"].first().asDict()
    varying_cols = {
        "row_id": row_id,
        "invoice_no": row_id,
        "employee_id": row_id % 3,
        "customer_code": F.expr("if(id % 100 = 0, -1, if(id % 250 = 1, -2, id))"),
        "sku": F.when(row_id % 3 == 0, 7),
        "amount": row_id * row_id % 100_003 - 50,
    }
    constant_cols = {name: F.lit(value) for name, value in default_line.items()}
    return Tables(
        spark,
        invoice_lines=spark.range(90_000).withColumns(constant_cols | varying_cols),
    )


def test_approx_distinct_buyers_at_every_grouping_level(spark, crowded):
    lines = crowded["invoice_lines"].toPandas()
    groups = {rep: rows for rep, rows in lines.groupby("employee_id")} | {None: lines}
    estimated = estimates.approx_buying_accounts(spark, crowded).collect()
    assert {row[:2] for row in estimated} == {
        (m, rep) for m in (MARCH, None) for rep in groups
    }
    for row in estimated:
        assert row.lines == len(groups[row.employee_id])
        assert row.customers == pytest.approx(
            groups[row.employee_id].customer_code.nunique(), 0.03
        )


def test_persisted_sketches_merge_across_extracts(spark, out):
    lines = [{}, {"customer_code": ""}, {"report_date": TUESDAY, "employee_id": "R2"}]
    for day in (MONDAY, TUESDAY, MONDAY):
        estimates_df = estimates.approx_buying_accounts(
            spark, tables(spark, invoice_lines=lines), out, first=day, last=day
        )
    grand_total_df = estimates_df.where("month IS NULL AND employee_id IS NULL")
    assert row_multiset(grand_total_df, "lines", "customers") == row_multiset([(3, 2)])


def test_approx_quantiles_are_within_rank_error(spark, crowded):
    values = np.sort(crowded["invoice_lines"].toPandas().amount.astype(float))
    stats = estimates.approx_invoice_value_quantiles(spark, crowded).first()
    assert (stats.invoices, stats.smallest, stats.largest) == (
        len(values),
        values[0],
        values[-1],
    )
    for quantile, estimate in ((0.5, stats.p50), (0.9, stats.p90), (0.99, stats.p99)):
        ranks = np.flatnonzero(values == estimate) + 1
        assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values)


def test_finds_frequent_codes_and_excludes_nulls(spark, crowded):
    frequent = estimates.approx_frequent_codes(spark, crowded).collect()
    counts = {(row.kind, row.code): row.lines for row in frequent}
    assert counts == pytest.approx(
        {("customer", "-1"): 900, ("product", "7"): 30_000}, abs=90
    )


def test_audit_sample_meets_quotas_and_is_uniform_and_deterministic(spark, sample):
    lines = pd.read_parquet(f"{sample}/invoice_lines.parquet").dropna(
        subset="invoice_no"
    )
    strata = {}
    for line in lines.itertuples():
        stratum = line.report_date.replace(day=1), line.employee_id
        strata.setdefault(stratum, set()).add(line.invoice_no)

    sampled = invoice_audit_sample(spark, sample).collect()
    quotas = {
        stratum: math.ceil(len(invoice_nos) / 50)
        for stratum, invoice_nos in strata.items()
    }
    assert row_multiset([row[:2] for row in sampled]) == quotas
    percentile_ranks = []
    for row in sampled:
        invoice_nos = sorted(strata[row[:2]])
        assert (row.stratum_size, row.weight) == (
            len(invoice_nos),
            len(invoice_nos) / quotas[row[:2]],
        )
        percentile_ranks.append(
            (invoice_nos.index(row.invoice_no) + 0.5) / len(invoice_nos)
        )
    assert np.mean(percentile_ranks) == pytest.approx(
        0.5, abs=1.2 / math.sqrt(len(percentile_ranks))
    )

    lines_df = Tables(spark, sample)["invoice_lines"]
    duplicated_df = lines_df.union(lines_df.where("amount > 500")).repartition(5, "sku")
    rerun_df = invoice_audit_sample(spark, Tables(spark, invoice_lines=duplicated_df))
    assert (
        row_multiset(rerun_df)
        == row_multiset(sampled)
        != row_multiset(invoice_audit_sample(spark, sample, seed=2))
    )
