"""Test the command-line interface."""

import pytest

from depotbook import Rules
from depotbook.cli import main, read_rules
from tests.building import MONDAY, TUESDAY, row_multiset, write_input_file


def test_job_runs_with_rules_file_date_filter_and_input_override(spark, tmp_path, out):
    write_input_file(tmp_path, "invoice_lines", [{}, {"report_date": TUESDAY}])
    write_input_file(tmp_path / "elsewhere", "return_lines", [{}])
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text('product_scope = ""\nhouse_accounts = ["X"]')
    assert read_rules(rules_path) == Rules(product_scope=None, house_accounts=("X",))

    returns_path = tmp_path / "elsewhere" / "return_lines.parquet"
    args = ["net_sellout_report", tmp_path, "--out-dir", out, "--last", MONDAY]
    args += ["--rules", rules_path, "--input", "return_lines", returns_path]
    assert main(list(map(str, args))) == 0
    assert row_multiset(
        spark.read.parquet(f"{out}/net_sellout_report"), "quantity"
    ) == row_multiset([1, -1])
