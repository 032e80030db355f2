"""Publish reports as plain Parquet directories."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotbook.functions.dates import date_array, is_in_dates
from depotbook.functions.money import cast_decimals_to_double, deterministic_sum
from depotbook.operators.joins import lookup
from depotbook.operators.packed_sort import sort_packed
from depotbook.operators.stacking import empty_dataframe
from depotbook.plans.layouts import ReportLayout
from depotbook.storage.files import Location
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import COMPRESSION_OPTIONS

# Columns added by ``with_file_order``.
FILE_ORDER = ("file_of_row", "row_in_file")

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def publish(rows: DataFrame, folder: Location) -> DataFrame:
    """Overwrite the table in ``folder`` and return a DataFrame that reads the written files."""
    rows.write.mode("overwrite").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def replace_periods(
    rows: DataFrame,
    folder: Location,
    period: str,
    periods: Collection[date],
    **options: str,
) -> DataFrame:
    """Overwrite the ``<period>=<date>`` partitions for ``periods`` and read them back."""
    previous_files = {
        name: (folder / name).names()
        for name in _existing_partitions(folder, period, periods)
    }
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**options).partitionBy(period).parquet(folder.path)

    # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
    empty_partitions = [
        name
        for name, files in previous_files.items()
        if (folder / name).names() == files
    ]
    partitions = _existing_partitions(folder, period, periods)
    if periods and not partitions:
        # Readers need at least one file to infer the schema.
        partitions = empty_partitions = [f"{period}={min(periods)}"]
    for name in empty_partitions:
        writer = (
            rows.drop(period)
            .limit(0)
            .write.mode("overwrite")
            .option(_SUCCESS_MARKER_SETTING, False)
        )
        writer.parquet((folder / name).path)
    return _read_periods(folder, rows.schema, partitions).select(rows.columns)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the ``FILE_ORDER`` columns (file name and row index) to recover the published order.

    ``df`` must be read directly from Parquet.
    """
    metadata_columns = (F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.withColumns(dict(zip(FILE_ORDER, metadata_columns)))


def _read_periods(
    folder: Location, schema: StructType, partitions: list[str]
) -> DataFrame:
    paths = [f"{folder.path}/{name}" for name in partitions]
    if not paths:
        return empty_dataframe(folder.spark, schema).withColumns(
            dict.fromkeys(FILE_ORDER, F.lit(0))
        )
    rows = (
        folder.spark.read.schema(schema).option("basePath", folder.path).parquet(*paths)
    )
    return with_file_order(rows)


def _existing_partitions(
    folder: Location, period: str, periods: Collection[date]
) -> list[str]:
    requested_partitions = {f"{period}={day}" for day in periods}
    return [name for name in folder.names() if name in requested_partitions]


def control_totals(layout: ReportLayout) -> list[Column]:
    """Return aggregate expressions for a report's ``row_count`` and the sum of each measure."""
    sums = (deterministic_sum(name).alias(name) for name in layout.measures)
    return [F.count("*").alias("row_count"), *sums]


class DatedReport:
    """A report partitioned as ``<name>/<period>=<date>``, with control totals in ``<name>_totals``.

    Reading a partition's files in name order yields the rows in the layout's sort order.
    """

    def __init__(self, out: Location, layout: ReportLayout):
        self.layout = layout
        self._spark = out.spark
        self._folder = out / layout.name
        self._totals = VersionedTable(out / f"{layout.name}_totals", key=layout.periods)

    def publish(
        self, rows: DataFrame, periods: Collection[date], *, in_order: bool = False
    ) -> DataFrame:
        """Overwrite only the partitions for ``periods`` with ``rows`` and read them back.

        The sort distributes a period of any size across the cluster. It scans ``rows`` several
        times, so expensive inputs should be materialized to a scratch table first. With
        ``in_order``, the input is treated as already sorted, scanned once and written as is.

        Control totals are computed from the written files and upserted last, so a period that has
        totals has been fully published.
        """
        period = self.layout.period
        order = [self.layout.period, *self.layout.order]
        selected_df = cast_decimals_to_double(
            rows.select(*dict.fromkeys([*order, *self.layout.headers]))
        )
        output_df = self.layout.shown(
            selected_df if in_order else sort_packed(selected_df, order)
        )
        written_df = replace_periods(
            output_df, self._folder, period, periods, **COMPRESSION_OPTIONS
        )
        totals = written_df.groupBy(period).agg(*control_totals(self.layout))
        periods_df = self._spark.tvf.explode(date_array(periods)).toDF(period)
        self._totals.upsert(lookup(periods_df, totals, [period]).fillna(0))
        return written_df

    def totals(self, periods: Collection[date]) -> DataFrame:
        """Return control totals for the ``periods`` that are published, including empty ones."""
        return self._all_totals().filter(is_in_dates(self.layout.period, periods))

    def published_periods(self) -> set[date]:
        return {
            day for (day,) in self._all_totals().select(self.layout.period).collect()
        }

    def read_in_order(self, periods: Collection[date]) -> DataFrame:
        """Read the published rows for ``periods``, with the ``FILE_ORDER`` sort columns."""
        period = self.layout.period
        sample_partition = next(
            name for name in self._folder.names() if name.startswith(f"{period}=")
        )
        schema = self._spark.read.parquet(
            (self._folder / sample_partition).path
        ).schema.add(period, "date")
        return _read_periods(
            self._folder, schema, _existing_partitions(self._folder, period, periods)
        )

    def _all_totals(self) -> DataFrame:
        schema = StructType().add(self.layout.period, "date").add("row_count", "long")
        for name in self.layout.measures:
            schema.add(name, "double")
        return self._totals.read_or_empty(schema)
