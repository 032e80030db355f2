"""Tests for input loading, scratch tables and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depotbook import InputError, Tables
from depotbook.storage.files import Journal, Location
from depotbook.storage.saved_table import VersionedTable
from depotbook.storage.scratch import materialize, materialized, shared_folder
from tests.building import arrow_table, row_multiset, write_input_file, files_under


@pytest.fixture
def rows(spark):
    schema = pa.schema({"key": pa.string(), "value": pa.int64()})

    def create_df(*pairs):
        records = [dict(zip(schema.names, pair)) for pair in pairs]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema))

    return create_df


def test_rejects_missing_columns_and_missing_or_unknown_inputs(spark, tmp_path):
    write_input_file(
        tmp_path,
        "invoice_lines",
        arrow_table("invoice_lines", [{}]).drop_columns("amount"),
    )
    with pytest.raises(InputError, match="invoice_lines lacks the columns amount"):
        Tables(spark, str(tmp_path)).require("invoice_lines")
    with pytest.raises(InputError, match="return_lines cannot be read"):
        Tables(spark, str(tmp_path)).require("return_lines")
    with pytest.raises(InputError, match="unknown inputs: invoices"):
        Tables(spark, invoices="anywhere")


def test_input_from_custom_path_is_cast_to_declared_schema(spark, tmp_path):
    write_input_file(
        tmp_path,
        "old",
        pa.table({"note": ["x"], "route_code": ["R"], "customer_code": [123]}),
    )
    routes_df = Tables(spark, customer_routes=str(tmp_path / "old.parquet"))[
        "customer_routes"
    ]
    assert row_multiset(routes_df) == row_multiset([("123", "R")])


def test_casts_double_codes_to_strings_and_reports_invalid_values(
    spark, tmp_path, caplog
):
    raw_table = arrow_table("price_entries", [{}] * 4).drop_columns(["sku", "price"])
    raw_table = raw_table.append_column("sku", pa.array([123.0, 12345678.0, 4.5, None]))
    raw_table = raw_table.append_column("price", pa.array(["1.5", "TBA", "TBA", None]))
    write_input_file(tmp_path, "price_entries", raw_table)
    inputs = Tables(spark, str(tmp_path))
    expected = [("123", 1.5), ("12345678", None), ("4.5", None), (None, None)]
    assert row_multiset(inputs["price_entries"], "sku", "price") == row_multiset(
        expected
    )
    assert row_multiset(inputs.bad_cells("price_entries")) == row_multiset(
        [("price", "TBA", 2)]
    )
    assert "price_entries.price has 2 unreadable values" in caplog.text


def test_materialize_writes_to_shared_folder(spark, rows):
    (file_path,) = materialize(rows(("a", 1)).coalesce(1)).inputFiles()
    assert Location(spark, file_path).qualified.startswith(
        shared_folder(spark).qualified
    )


def test_materialized_deletes_scratch_table_on_context_exit(spark, rows):
    with materialized(rows(("a", 1)).coalesce(1)) as materialized_df:
        location = Location(spark, *materialized_df.inputFiles())
        assert location.exists()
    assert not location.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_upsert_replaces_all_rows_with_matching_keys(spark, rows, out, partition_by):
    table = VersionedTable(Location(spark, out), ["key"], partition_by)
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5), ("", None)))
    snapshot_df = table.read()
    initial_files = files_under(out)
    table.upsert(rows(("a", 6), (None, 7), ("d", 8)), withdraw=rows(("b", 0), ("d", 0)))
    table.upsert(rows())

    expected = [("a", 6), ("c", 4), ("d", 8), (None, 7), ("", None)]
    assert row_multiset(VersionedTable(Location(spark, out)).read()) == row_multiset(
        expected
    )
    assert snapshot_df.count() == 6
    assert initial_files < files_under(out)


def test_failed_write_preserves_previous_version(spark, rows, out, monkeypatch):
    table = VersionedTable(Location(spark, out), ["key"])
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(
            rows(("a", 2)).withColumn("value", F.raise_error("executor lost") + 0)
        )
    with monkeypatch.context() as patch:
        patch.setattr(Journal, "record", lambda *_: None)
        table.replace(rows(("never", 3)))
    assert row_multiset(table.read()) == row_multiset([("a", 1)])

    table.upsert(rows(("b", 4)))
    assert row_multiset(table.read()) == row_multiset([("a", 1), ("b", 4)])


def test_compaction_preserves_rows_deletes_and_batch_id(spark, rows, out):
    table, expected = VersionedTable(Location(spark, out), ["key"], compact_every=2), {}
    for batch_id in range(7):
        updates, deleted_key = {"a": batch_id, f"k{batch_id}": 0}, f"k{batch_id - 3}"
        table.upsert(
            rows(*updates.items()), withdraw=rows((deleted_key, 0)), batch_id=batch_id
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | updates
        assert row_multiset(table.read()) == row_multiset(list(expected.items()))
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    assert len(table.unused_folders()) == 8
    assert table.has_batch(6) and not table.has_batch(7)


def test_append_preserves_duplicate_rows(spark, rows, out):
    table = VersionedTable(Location(spark, out), partition_by=["key"], compact_every=2)
    for _ in range(3):
        table.append(rows(("a", 1)))
    assert row_multiset(table.read()) == {("a", 1): 3}
