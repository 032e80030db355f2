"""Table-driven tests for column expressions."""

import math
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depotbook.functions import dates, lines, money, text


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, settings, request):
    """Return a helper that asserts an expression maps each input to its expected value."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(expression, cases, input_type=None):
        df = spark.createDataFrame(
            pa.table({"given": pa.array(list(cases), input_type)})
        )
        assert dict(df.select("given", expression(F.col("given"))).collect()) == cases

    return assert_cases


def test_trimming_strips_all_unicode_whitespace(check):
    spaces = "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"
    check(
        text.trimmed,
        {f"\t{spaces} Cold Drinks\r\n{spaces}": "Cold Drinks", spaces: "", None: None},
    )
    check(
        text.not_blank,
        {None: False, "": False, spaces: False, "\N{ZERO WIDTH SPACE}": True},
    )


def test_null_safe_not_equal_treats_null_as_different(check):
    check(
        lambda value: text.null_safe_not_equal(value, "X"),
        {"X": False, "x": True, None: True},
    )


def test_plain_form_keeps_letters_digits_and_accents(check):
    check(text.plain_form, {"Ño's  Mart,\t#2_": "ñosmart2", "½ & ²": "", None: None})


def test_stock_kind_uses_first_whole_word_match(check):
    check(
        lines.stock_kind,
        {
            "BO-FG Hub": "BO",
            "Virtual BO Bay": "FG",
            "Van 7 (BO)": "BO",
            "COMBO Yard/FG": "FG",
            **dict.fromkeys(
                ["WH_FG", "fg annex", "VirtualStore", "ÑBO Shed", "FG2", "", None]
            ),
        },
    )


def test_current_code_removes_all_retirement_markers(check):
    check(
        lines.current_code,
        {"A_old": "A", "A_old_B_old": "A_B", "A_OLD": "A_OLD", None: None},
    )


def test_date_parsers_return_null_for_invalid_dates(check):
    invalid = [
        "02/30/2025",
        "13/01/2025",
        "7/4/23",
        "3/7/2025\n",
        " 3/7/2025",
        "1/1/0000",
        None,
    ]
    valid = {"3/7/2025": date(2025, 3, 7), "02/29/2024": date(2024, 2, 29)}
    check(dates.slashed_date, {**valid, **dict.fromkeys([*invalid, "2024-03-07"])})
    check(
        dates.cell_date, {**valid, "2024-03-07": date(2024, 3, 7), "2024-02-30": None}
    )
    check(
        dates.dotted_date,
        {"03.9.98": date(2098, 3, 9), "2.30.26": None, "3.9.2026": None},
    )


def test_formats_dates_as_folder_paths_and_labels(check):
    check(dates.day_folder, {date(2026, 3, 8): "2026/03.March/3.8.26"})
    check(dates.day_label, {date(2025, 10, 1): "October 1, 2025"})


def test_accounting_text_rounds_half_away_from_zero(check):
    formatted = {
        "1234567.5": "1,234,567.50",
        "-1234.5": "(1,234.50)",
        "0.125": "0.13",
        "-0.125": "(0.13)",
        "-0.001": "(0.00)",
        "999.995": "1,000.00",
        "0": "-",
    }
    cases = {Decimal(amount): expected for amount, expected in formatted.items()}
    check(money.accounting_text, cases, pa.decimal128(18, 4))


def test_parse_decimal_accepts_only_plain_in_range_values(check):
    check(
        lambda value: money.parse_decimal(value, "decimal(18, 4)"),
        {
            "007": Decimal(7),
            "-0.00005": Decimal("-0.0001"),
            "1." + "3" * 60: Decimal("1.3333"),
            **dict.fromkeys(
                ["1,200", "1e3", "+1", " 1", "1\n", "2 cs", "1" + "0" * 14, None]
            ),
        },
    )


def test_volume_is_zero_without_a_price(check):
    check(
        lambda price: money.case_volume(F.lit(224), price),
        {112.0: 2.0, 0.0: 0.0, None: 0.0},
    )


def test_deterministic_sum_is_order_independent(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 9) for _ in range(2_000)]
    df = spark.createDataFrame(pa.table({"value": [*values, None]}))
    variants = (df, df.repartition(7), df.sortWithinPartitions("value"))
    totals = {
        variant.agg(money.deterministic_sum("value")).first()[0] for variant in variants
    }
    assert len(totals) == 1
    assert totals.pop() == pytest.approx(math.fsum(values), rel=1e-14)
