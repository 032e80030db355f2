"""Read Excel workbooks into a DataFrame of sheet rows and look up cell values by header.

Cell values are decoded as strings: text unchanged, numbers as the shortest plain decimal, dates as
``yyyy-MM-dd``, booleans as ``TRUE`` or ``FALSE`` and formulas as their cached result. Empty cells,
error cells and the strings in ``xlsx.NULL_VALUES`` become null. Only the first worksheet is read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, DateType, NumericType, StructType

from depotbook.functions.dates import cell_date, dotted_date
from depotbook.functions.money import parse_decimal
from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables
from depotbook.sources import xlsx
from depotbook.storage.files import Location, escape_glob

cloudpickle.register_pickle_by_value(xlsx)

_FILES_PER_TASK = 2_000


@dataclass(frozen=True)
class SheetKind:
    """The sheet layout shared by all files of one ``kind``.

    Attributes:
        columns: The required columns, as a mapping from column name to exact header text.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    header_row: int = 1
    first_data_row: int = 2

    def values(self) -> dict[str, Column]:
        """Return a cell value expression for each required column."""
        return {name: value_by_header(header) for name, header in self.columns.items()}


def read_files(
    root: Location, patterns: Sequence[str] = ("",), name_glob: str = "*.xlsx"
) -> DataFrame:
    """Recursively load files matching ``patterns`` and ``name_glob`` as a ``workbook_files`` table.

    Paths are relative to ``root``, and ``kind`` is the name of the file's parent directory. File
    contents are read only if the ``content`` column is used. Empty files have a null ``modified_at``.
    """
    base_uri = root.qualified.rstrip("/")
    reader = root.spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=name_glob)
    binary_df = reader.load(
        [f"{escape_glob(base_uri)}/{pattern}" for pattern in patterns]
    )
    path_col = F.substr("path", F.lit(len(base_uri) + 2)).alias("path")
    uris = _input_files(binary_df)
    # Spark's per-file open cost is several megabytes, so small files would create too many tasks.
    num_partitions = max(
        len(uris) // _FILES_PER_TASK, 4 * root.spark.sparkContext.defaultParallelism
    )
    non_empty_df = binary_df.select(
        path_col, F.col("modificationTime").alias("modified_at"), "content"
    )
    non_empty_df = non_empty_df.coalesce(num_partitions)
    # Spark lists empty files but returns no rows for them. Add them back to avoid a silent drop.
    paths = (unquote(urlsplit(uri).path) for uri in uris)
    rel_paths = pa.array(
        [path.removeprefix(root.absolute).lstrip("/") for path in paths], pa.string()
    )
    paths_df = root.spark.createDataFrame(pa.table({"path": rel_paths}))
    empty_df = lookup(paths_df, non_empty_df.select("path"), ["path"], "anti")
    empty_df = empty_df.withColumn("content", F.lit(b""))
    kind = F.regexp_extract(
        F.concat(F.lit(f"{base_uri}/"), "path"), r"([^/]*)/[^/]*\z", 1
    )
    return union_tables([non_empty_df, empty_df]).select(
        "path", kind.alias("kind"), "modified_at", "content"
    )


def _input_files(df: DataFrame) -> list[str]:
    """Return the same URIs as ``inputFiles`` without a JVM round trip per file."""
    uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return [uri for uri in uris.mkString(" ").split(" ") if uri]


def scan_sheets(
    files: DataFrame,
    kinds: Sequence[SheetKind] = (),
    no_value: Sequence[str] = xlsx.NULL_VALUES,
    tell_apart: xlsx.HeaderRule = xlsx.numbered_repeats,
) -> DataFrame:
    """Decode workbook files on the executors into one row per non-empty sheet row.

    Each row has the file's metadata columns plus ``row_no``, ``cells`` and ``cell_types`` (in column
    order), ``headers`` (duplicates resolved by ``tell_apart``), ``missing_headers`` and ``is_data``.
    Every file also produces a file-level row with ``row_no`` 0, whose ``error`` is set if the file
    is unreadable. For files that match none of ``kinds``, headers are read from row 1.

    Workbooks are not splittable and cost far more to decode than to shuffle, so the files are
    first rebalanced by size.
    """

    def build_setting_column(get_setting: Callable[[SheetKind], object]) -> Column:
        expr = F.lit(get_setting(SheetKind("")))
        for kind in kinds:
            expr = F.when(
                F.col("kind") == kind.name, F.lit(get_setting(kind))
            ).otherwise(expr)
        return expr

    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(xlsx.DECODED_SCHEMA)]
    )
    required_headers = build_setting_column(
        lambda kind: list(kind.columns.values())
    ).cast("array<string>")
    decode = partial(
        xlsx.decode_batches, no_value=tuple(no_value), tell_apart=tell_apart
    )
    return (
        files.withColumn(
            "header_row", build_setting_column(lambda kind: kind.header_row)
        )
        .hint("rebalance", "path")
        .mapInArrow(decode, schema)
        .withColumn(
            "is_data",
            F.col("row_no") >= build_setting_column(lambda kind: kind.first_data_row),
        )
        .withColumn("missing_headers", F.array_except(required_headers, "headers"))
    )


def scan_kind(files: DataFrame, kind: SheetKind) -> DataFrame:
    """Decode only the files of the given kind."""
    return scan_sheets(files.where(F.col("kind") == kind.name), [kind])


def data_rows(scanned_df: DataFrame) -> DataFrame:
    """Return the data rows of readable files that have all required headers."""
    return scanned_df.where(F.col("is_data") & (F.array_size("missing_headers") == 0))


def file_rows(scanned_df: DataFrame) -> DataFrame:
    """Return one row per file with its rejection ``reason``, which is null for valid files."""
    header_error = F.concat(
        F.lit("missing headers: "), F.array_join("missing_headers", ", ")
    )
    reason = F.coalesce(
        F.concat(F.lit("unreadable: "), "error"),
        F.when(F.array_size("missing_headers") > 0, header_error),
    )
    return scanned_df.where(F.col("row_no") == 0).withColumn("reason", reason)


def rejected_files(scanned_df: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their rejection reasons."""
    rejected_df = file_rows(scanned_df).where(F.col("reason").isNotNull())
    return rejected_df.select("path", "kind", "modified_at", "reason")


def column_of(*headers: str) -> Column:
    """Return the 1-based column number of the first of ``headers`` present in the file, or null."""
    return F.coalesce(
        *(F.nullif(F.array_position("headers", name), F.lit(0)) for name in headers)
    )


def leftmost_column(predicate: Callable[[Column, Column], Column]) -> Column:
    """Return the first column number that satisfies ``predicate(header, column_no)``, or null."""
    matches = F.transform("headers", lambda header, index: predicate(header, index + 1))
    return F.nullif(F.array_position(matches, True), F.lit(0))


def value_in(column_no: Column | int) -> Column:
    """Return the cell value at a 1-based column number, or null."""
    return F.get("cells", (F.lit(column_no) - 1).cast("int"))


def value_by_header(header: str) -> Column:
    """Return the cell value in the leftmost column whose header matches exactly, or null."""
    return value_in(column_of(header))


def type_by_header(header: str) -> Column:
    """Return the cell type under ``header``: ``text``, ``number``, ``date`` or ``boolean``."""
    return F.get("cell_types", (column_of(header) - 1).cast("int"))


def cast_cell(value: Column, data_type: DataType) -> Column:
    """Cast a cell value to a date, number or string, returning null if it cannot be parsed."""
    if isinstance(data_type, DateType):
        return cell_date(value)
    return (
        parse_decimal(value, data_type) if isinstance(data_type, NumericType) else value
    )


def parent_folder(path: Column | str = "path") -> Column:
    """Return the parent directory of a path."""
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def folder_date(path: Column | str = "path") -> Column:
    """Parse the date from a path like ``2026/03.March/3.9.26/...``, or return null."""
    return dotted_date(F.regexp_extract(path, r"\A[^/]*/[^/]*/([^/]*)/", 1))
