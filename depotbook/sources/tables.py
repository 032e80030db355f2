"""Load, validate and filter a run's input tables."""

from __future__ import annotations

import logging
import posixpath
from calendar import monthrange
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StructField

from depotbook.functions.dates import in_date_range, is_in_dates, trunc_to_month
from depotbook.functions.text import quoted
from depotbook.operators.stacking import union_tables
from depotbook.session import run_concurrently
from depotbook.sources.schemas import (
    EXTRACTS,
    OPEN_SCHEMA_TABLES,
    SCHEMAS,
    SNAPSHOTS,
    TEXT,
)

log = logging.getLogger(__name__)

# Maps each day or month in a run to its extract row count.
Periods = Mapping[date, int]


class InputError(ValueError):
    """Raised when an input is missing or lacks a column declared in its schema."""


class Tables:
    """Provides access to input tables by name, e.g. ``tables["invoice_lines"]``.

    Each table is read from ``<folder>/<name>.parquet`` (a file or directory), unless a keyword
    argument of the same name overrides it with a path or DataFrame. Tables are validated against
    their declared schema on first access. If customers, routes or prices contain daily snapshots,
    the latest snapshot is returned.

    Attributes:
        copy_days: Snapshot dates to return instead of the latest; see ``with_own_copies``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **inputs: str | DataFrame
    ):
        if unknown := sorted(inputs.keys() - SCHEMAS.keys()):
            raise InputError(f"unknown inputs: {', '.join(unknown)}")
        self.spark = spark
        self.copy_days: list[date] | None = None
        self._folder = folder
        self._inputs = inputs
        self._opened: dict[str, DataFrame] = {}
        self._changes: list[tuple[Sequence[str], Callable[[DataFrame], DataFrame]]] = []

    def __getitem__(self, name: str) -> DataFrame:
        df = self._open(name)
        for names, transform in self._changes:
            if name in names:
                df = transform(df)
        if name not in SNAPSHOTS or not snapshot_key(df):
            return df
        if self.copy_days is not None:
            return df.filter(is_in_dates("report_date", self.copy_days))
        latest_date = df.agg(F.max("report_date")).scalar()
        return df.filter(F.col("report_date") == latest_date).drop("report_date")

    def bad_cells(self, name: str) -> DataFrame:
        """Return the input's values that cannot be cast to their declared type and become null."""
        return bad_cells(self._stored(name), name)

    def path(self, name: str) -> str:
        """Return the path to the named table's files."""
        override = self._inputs.get(name)
        if isinstance(override, DataFrame) or (
            override is None and self._folder is None
        ):
            raise InputError(f"input {name} has no location")
        return str(override or posixpath.join(self._folder, f"{name}.parquet"))

    def require(self, *names: str) -> Tables:
        """Validate the named inputs eagerly, so that a job fails before writing any output."""
        unopened = [name for name in names if name not in self._opened]
        run_concurrently(self.spark, (partial(self._open, name) for name in unopened))
        return self

    def replacing(self, **inputs: str | DataFrame) -> Tables:
        """Return a copy with the given inputs overridden."""
        clone = Tables(self.spark, self._folder, **{**self._inputs, **inputs})
        clone._opened = {
            name: df for name, df in self._opened.items() if name not in inputs
        }
        clone._changes, clone.copy_days = list(self._changes), self.copy_days
        return clone

    def with_own_copies(self, days: Collection[date]) -> Tables:
        """Return a copy that uses the customer, route and price snapshots for ``days``.

        Tables without daily snapshots are unaffected.
        """
        clone = self.replacing()
        clone.copy_days = sorted(days)
        return clone

    def changing(
        self, names: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> Tables:
        """Return a copy that lazily applies ``transform`` to the named tables on access."""
        clone = self.replacing()
        clone._changes.append((names, transform))
        return clone

    def between(self, start: date | None, end: date | None) -> Tables:
        """Filter the tables to an inclusive range of extract dates; ``None`` means unbounded."""
        if start is None and end is None:
            return self
        month_filter = in_date_range(
            "report_month", start and start.replace(day=1), end
        )
        return self._narrowed(in_date_range("report_date", start, end), month_filter)

    def on(self, days: Collection[date]) -> Tables:
        """Return a copy filtered to the given extract dates."""
        month_filter = is_in_dates(
            "report_month", sorted({day.replace(day=1) for day in days})
        )
        return self._narrowed(is_in_dates("report_date", days), month_filter)

    def by_month(self, months: Collection[date] | None = None) -> Tables:
        """Return a copy with each extract's ``report_date`` truncated to the first of the month.

        ``months`` holds any date in each month to keep; by default all months are kept.
        """
        filtered = (
            self
            if months is None
            else self.on([d for day in months for d in _month_days(day)])
        )
        return filtered.changing(
            EXTRACTS,
            lambda df: df.withColumn("report_date", trunc_to_month("report_date")),
        )

    def report_dates(self, extracts: Sequence[str] = EXTRACTS) -> Periods:
        """Return the row count per ``report_date`` across the given extracts, sorted by date."""
        dates_df = union_tables(self[name].select("report_date") for name in extracts)
        return dict(sorted(dates_df.groupBy("report_date").count().collect()))

    def _narrowed(self, date_filter: Column, month_filter: Column) -> Tables:
        """Filter extracts and snapshots by date, and exclusion lists by month."""
        with_extracts = self.changing(EXTRACTS, lambda df: df.filter(date_filter))
        with_snapshots = with_extracts.changing(
            SNAPSHOTS, lambda df: df.filter(date_filter) if snapshot_key(df) else df
        )
        return with_snapshots.changing(
            ["wrong_lines"], lambda df: df.filter(month_filter)
        )

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            raw_df = self._stored(name)
            self._opened[name] = conform_to_schema(raw_df, name)
            if _build_casts(raw_df, name) and not raw_df.isStreaming:
                for column, count in (
                    bad_cells(raw_df, name).groupBy("column_name").sum().collect()
                ):
                    log.warning(
                        "%s.%s has %d unreadable values, now null", name, column, count
                    )
        return self._opened[name]

    def _stored(self, name: str) -> DataFrame:
        if isinstance(override := self._inputs.get(name), DataFrame):
            return override
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            raise InputError(
                f"input {name} cannot be read at {self.path(name)}"
            ) from error


Source = str | Tables


def open_tables(spark: SparkSession, source: Source, *required: str) -> Tables:
    """Resolve ``source`` (a data directory or ``Tables``) and validate the ``required`` inputs."""
    tables = source if isinstance(source, Tables) else Tables(spark, source)
    return tables.require(*required)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    tables = open_tables(spark, source, *names)
    return [tables[name] for name in names]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a single table by name."""
    return open_tables(spark, source)[name]


def snapshot_key(df: DataFrame) -> list[str]:
    """Return the key identifying a dimension table's daily snapshots, or ``[]`` if it has none."""
    return ["report_date"] if "report_date" in df.columns else []


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the named input's declared schema.

    Passing the schema to the Parquet reader instead would silently fill missing columns with nulls.
    Codes stored as numbers become plain digit strings, and values that cannot be cast become null.
    """
    schema = SCHEMAS[name]
    if missing := [column for column in schema.names if column not in df.columns]:
        raise InputError(f"input {name} lacks the columns {', '.join(missing)}")
    casts = _build_casts(df, name)
    if not casts and df.columns == schema.names:
        return df
    passthrough_columns = (
        df.columns
        if name in OPEN_SCHEMA_TABLES
        else snapshot_key(df) if name in SNAPSHOTS else ()
    )
    extra_columns = (
        quoted(column) for column in passthrough_columns if column not in schema.names
    )
    return df.withColumns(casts).select(*schema.names, *extra_columns)


def bad_cells(df: DataFrame, name: str) -> DataFrame:
    """Count values that ``conform_to_schema`` casts to null, by ``column_name`` and ``raw_text``."""
    failed_casts = (
        F.when(value.isNull(), F.struct(F.lit(column), F.col(column).cast("string")))
        for column, value in _build_casts(df, name).items()
    )
    cell_schema = "struct<column_name: string, raw_text: string>"
    cells = df.select(
        F.inline(
            F.array(*(expr.cast(cell_schema) for expr in failed_casts)).cast(
                f"array<{cell_schema}>"
            )
        )
    )
    return (
        cells.filter(F.col("raw_text").isNotNull())
        .groupBy("column_name", "raw_text")
        .count()
    )


def _build_casts(df: DataFrame, name: str) -> dict[str, Column]:
    source_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = (
        field for field in SCHEMAS[name] if field.dataType != source_types[field.name]
    )
    return {
        field.name: _cast_column(field, source_types[field.name])
        for field in mismatched_fields
    }


def _cast_column(target_field: StructField, source_type: DataType) -> Column:
    value = F.col(target_field.name)
    if target_field.dataType != TEXT or not isinstance(source_type, FractionalType):
        return value.try_cast(target_field.dataType)
    # A direct cast to string gives values like 123.0 or 1.2345678E7, which would not match any code.
    integer_value = value.try_cast("decimal(38, 0)")
    return F.when(integer_value == value, integer_value.cast(TEXT)).otherwise(
        value.cast(TEXT)
    )


def _month_days(day: date) -> list[date]:
    _, days_in_month = monthrange(day.year, day.month)
    return [
        day.replace(day=day_of_month) for day_of_month in range(1, days_in_month + 1)
    ]
