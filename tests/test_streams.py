"""Test that streaming results match batch results despite out-of-order data, failures and replays."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from depotbook.cli import discover_commands
from depotbook.sources.schemas import SCHEMAS
from depotbook.storage.saved_table import VersionedTable
from depotbook.streaming.categories import stream_uncategorised_alerts
from depotbook.streaming.invoices import (
    stream_invoice_dedupe,
    stream_order_invoice_match,
)
from depotbook.streaming.runner import Pace
from depotbook.streaming.totals import (
    stream_buying_spells,
    stream_wrong_line_corrections,
)
from depotbook.streaming.workbooks import stream_workbook_arrivals
from tests.building import MARCH, row_multiset, write_input_file, march, saved, workbook
from tests.stopping import fail_when

STREAM_INPUTS = {
    "stream_served_invoices": ["invoice_lines"],
    "stream_invoice_dedupe": ["invoice_lines"],
    "stream_order_invoice_match": ["invoice_lines", "order_lines"],
    "stream_weekly_sellout": ["invoice_lines", "return_lines"],
    "stream_wrong_line_corrections": ["invoice_lines", "wrong_lines"],
    "stream_buying_spells": ["invoice_lines"],
    "stream_uncategorised_alerts": ["invoice_lines"],
    "stream_category_upsert": ["category_assignments"],
}


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = Path(output_dir).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def run_out_of_order(spark, source_dir, work_dir, stream_name):
    """Return a stream's output on empty input and on shuffled input with a restart and replay.

    The last files are backdated by two months to simulate moved or restored files.
    """
    stream = discover_commands()[stream_name]
    rng = random.Random(5)
    splits = {}
    input_dir = work_dir / "inbox"
    output_dir = str(work_dir / "out put")
    input_dir.mkdir()
    for table_name in SCHEMAS:
        if table_name in STREAM_INPUTS[stream_name]:
            source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
            shuffled_indices = rng.sample(
                range(source_table.num_rows), source_table.num_rows
            )
            splits[table_name] = [
                source_table.take(shuffled_indices[start::3]) for start in range(3)
            ]
            (input_dir / f"{table_name}.parquet").mkdir()
        else:
            shutil.copy(f"{source_dir}/{table_name}.parquet", input_dir)
    initial_result = stream(spark, str(input_dir), f"{output_dir} early").toArrow()

    for table_name, (first, second, _) in splits.items():
        write_input_file(input_dir, table_name, first)
        write_input_file(input_dir, table_name, second)
    stream(spark, str(input_dir), output_dir, pace=Pace(files_per_batch=1))
    delete_last_commit(output_dir)
    for table_name, (_, _, third) in splits.items():
        write_input_file(input_dir, table_name, third, days_old=60)
    return initial_result, stream(spark, str(input_dir), output_dir).toArrow()


def test_late_invoice_line_merges_two_buying_sessions(spark, tmp_path, out):
    write_input_file(
        tmp_path, "invoice_lines", [{"txn_date": march(day)} for day in (1, 15, 30)]
    )
    sessions_df = stream_buying_spells(spark, str(tmp_path), out)
    assert row_multiset(sessions_df, "first_date", "last_date") == row_multiset(
        [(MARCH, march(15)), (march(30),) * 2]
    )

    write_input_file(
        tmp_path, "invoice_lines", [{"txn_date": march(day)} for day in (15, 16)]
    )
    sessions_df = stream_buying_spells(spark, str(tmp_path), out)
    assert row_multiset(sessions_df) == row_multiset(
        [("C1", MARCH, march(30), 4, 5, 500)]
    )


def test_late_invoice_matches_previously_unmatched_order(spark, tmp_path, out):
    write_input_file(tmp_path, "order_lines", [{"txn_date": march(28)}])
    write_input_file(
        tmp_path, "invoice_lines", [{"order_no": "S1", "txn_date": march(27)}]
    )
    assert row_multiset(
        stream_order_invoice_match(spark, str(tmp_path), out), "invoice_no"
    ) == {None: 1}

    april_lines = [
        {"row_id": day, "order_no": "S1", "txn_date": date(2026, 4, day)}
        for day in (4, 5)
    ]
    write_input_file(tmp_path, "invoice_lines", april_lines)
    with fail_when(VersionedTable, "append"), pytest.raises(StreamingQueryException):
        stream_order_invoice_match(spark, str(tmp_path), out)
    matches_df = stream_order_invoice_match(spark, str(tmp_path), out)
    assert row_multiset(
        matches_df, "invoice_row_id", "days_to_invoice"
    ) == row_multiset([(4, 7)])


def test_exclusions_apply_exactly_once_after_partial_batch_failure(
    spark, tmp_path, out
):
    write_input_file(tmp_path, "invoice_lines", [{}, {}, {"sku": "B"}])
    write_input_file(tmp_path, "wrong_lines", [])
    stream_wrong_line_corrections(spark, str(tmp_path), out)

    write_input_file(tmp_path, "wrong_lines", [{"invoice_key": "I1_A"}] * 2)
    with fail_when(VersionedTable, "append"), pytest.raises(StreamingQueryException):
        stream_wrong_line_corrections(spark, str(tmp_path), out)
    write_input_file(tmp_path, "wrong_lines", [{"invoice_key": "I1_A"}])
    write_input_file(tmp_path, "invoice_lines", [{}])
    totals_df = stream_wrong_line_corrections(spark, str(tmp_path), out)
    assert row_multiset(totals_df) == row_multiset([(MARCH, "R1", 1, 100, 3, 300)])


@pytest.mark.parametrize(
    ("stream", "history"),
    [
        (stream_invoice_dedupe, "distinct_invoice_lines"),
        (stream_order_invoice_match, "matchable_lines"),
        (stream_wrong_line_corrections, "correctable_lines"),
    ],
)
def test_micro_batch_prunes_irrelevant_history_partitions(
    spark, tmp_path, out, stream, history
):
    def ingest_day(day):
        write_input_file(
            tmp_path, "invoice_lines", [{"txn_date": march(day), "order_no": "S1"}]
        )
        write_input_file(
            tmp_path, "order_lines", [{"txn_date": march(day), "row_id": day}]
        )
        write_input_file(tmp_path, "wrong_lines", [])
        stream(spark, str(tmp_path), out)

    ingest_day(2)
    initial_files = list(Path(out, history).rglob("*.parquet"))
    for path in initial_files:
        path.write_bytes(b"damaged for the test, so that reading it would fail")
    ingest_day(20)
    assert initial_files and len(
        list(Path(out, history).rglob("*.parquet"))
    ) == 2 * len(initial_files)


def test_emits_one_alert_per_uncategorised_sku(spark, tmp_path, out):
    write_input_file(tmp_path, "sku_categories", [{}])
    for skus in ("ABB", "BC"):
        write_input_file(tmp_path, "invoice_lines", [{"sku": sku} for sku in skus])
        uncategorised_df = stream_uncategorised_alerts(spark, str(tmp_path), out)
        delete_last_commit(out)
    assert row_multiset(uncategorised_df, "sku", "lines") == row_multiset(
        [("B", 3), ("C", 1)]
    )

    write_input_file(tmp_path, "sku_categories", [{"sku": "B"}])
    assert row_multiset(
        stream_uncategorised_alerts(spark, str(tmp_path), out), "sku"
    ) == row_multiset(["C"])
    assert row_multiset(
        saved(spark, out, "uncategorised_alerts"), "sku"
    ) == row_multiset(["B", "C"])


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path, out):
    (tmp_path / "invoice_lines.parquet").mkdir()
    pace = Pace(every="1 second")
    deadline = time.monotonic() + 300
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_invoice_dedupe, spark, str(tmp_path), out, pace=pace
        )
        try:
            for batch_id, skus in enumerate(["AA", "AB"]):
                write_input_file(
                    tmp_path, "invoice_lines", [{"sku": sku} for sku in skus]
                )
                while not any(Path(out).glob(f"checkpoints/*/commits/{batch_id}")):
                    assert not stream_future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert row_multiset(stream_future.result(), "sku") == row_multiset(["A", "B"])


def test_each_workbook_is_validated_once(spark, tmp_path, out):
    files = [
        {"path": "good", "kind": "claims", "content": workbook(["Amount"], [1], [1])},
        {"path": "bare", "kind": "claims", "content": workbook(["Amount"])},
        {
            "path": "other",
            "kind": "receipts",
            "content": workbook(["GRN Status"], ["Pending"]),
        },
        {"path": "junk", "kind": "receipts", "content": b"not a workbook"},
    ]
    write_input_file(tmp_path, "workbook_files", [*files[:3], files[0]])
    with fail_when(
        VersionedTable, "append", lambda table, df, *_: "outcome" in df.columns
    ):
        with pytest.raises(StreamingQueryException):
            stream_workbook_arrivals(spark, str(tmp_path), out)
    write_input_file(tmp_path, "workbook_files", files, days_old=60)
    assert row_multiset(
        stream_workbook_arrivals(spark, str(tmp_path), out)
    ) == row_multiset(
        [
            ("good", "claims", "loaded", 2),
            ("bare", "claims", "empty", 0),
            ("other", "receipts", "missing_header", 1),
            ("junk", "receipts", "unreadable", None),
        ]
    )
    loaded_df = saved(spark, out, "arrived_rows")
    assert row_multiset(loaded_df, "path", "row_no") == row_multiset(
        [("good", 2), ("good", 3)]
    )
    assert row_multiset(
        saved(spark, out, "arrival_quarantine"), "path"
    ) == row_multiset(["other", "junk"])
