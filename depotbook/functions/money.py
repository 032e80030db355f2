"""Column expressions for amounts, VAT and ratios.

Amounts stay decimal for tax calculations, sums and comparisons, and are cast to double for
reporting. With either type, totals are independent of partition merge order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from depotbook.functions.text import column
from depotbook.rules import VAT_FACTOR

_PLAIN_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def with_vat(amount: Column | str) -> Column:
    """Return the unrounded amount including VAT, treating null as 0."""
    return zero_if_null(amount) * F.lit(VAT_FACTOR)


def total(number: Column | str, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 if there are no non-null values."""
    return zero_if_null(
        F.sum(number if where is None else F.when(where, column(number)))
    )


def deterministic_sum(number: Column | str) -> Column:
    """Sum doubles with a result that is independent of partitioning.

    Integer-valued doubles add exactly, so the units, millionths and trillionths of each value are
    summed separately. This is much cheaper than casting every value to decimal.
    """
    units = F.rint(number)
    remainder = (column(number) - units) * 1e6
    millionths = F.rint(remainder)
    trillionths = F.rint((remainder - millionths) * 1e6)
    return zero_if_null(
        (F.sum(units) * 1e6 + F.sum(millionths) + F.sum(trillionths) / 1e6) / 1e6
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0 or null."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def case_volume(amount: Column | str, case_price: Column | str) -> Column:
    """Convert an amount to a volume in cases, returning 0 if the product has no case price."""
    return zero_if_null(safe_divide(amount, case_price))


def parse_decimal(text: Column, data_type: DataType | str) -> Column:
    """Parse digits with an optional minus sign and fraction; null on invalid input or overflow."""
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast(data_type))


def accounting_text(amount: Column | str) -> Column:
    """Format an amount in accounting style: ``1,234.50``, ``(1,234.50)`` if negative, ``-`` if 0."""
    amount = column(amount)
    # format_number rounds half to even, so round half away from zero first.
    formatted = F.format_number(F.round(F.abs(amount), 2), 2)
    return (
        F.when(amount == 0, "-")
        .when(amount < 0, F.concat(F.lit("("), formatted, F.lit(")")))
        .otherwise(formatted)
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
