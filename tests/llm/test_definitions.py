"""Test the text queries against SQL definitions, for the columns that SQL can express."""

import duckdb
import pandas as pd
import pytest

from depotbook.definitions import load_sql_definition
from depotbook.llm import queries
from tests.comparing import assert_same_table
from tests.llm.writing import EDGE_CASE_TEXTS

QUERIES_BY_DEFINITION = {
    "exact_duplicates": queries.exact_duplicates,
    "surface_counts": queries.quality_verdicts,
    "single_word_scores": queries.language_model_scores,
    "text_digests": queries.token_round_trip,
}


@pytest.mark.parametrize("name", QUERIES_BY_DEFINITION)
def test_query_matches_sql_definition(spark, labelled, tmp_path, name):
    edge_cases = pd.DataFrame(
        {"text": EDGE_CASE_TEXTS * 2, "doc_id": range(-2 * len(EDGE_CASE_TEXTS), 0)}
    )
    pd.concat([labelled.reset_index(), edge_cases]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    with duckdb.connect() as conn:
        conn.read_parquet(str(tmp_path / "documents.parquet")).create_view("documents")
        expected = conn.sql(load_sql_definition(name)).to_arrow_table()
    assert_same_table(
        QUERIES_BY_DEFINITION[name](spark, str(tmp_path)).select(expected.column_names),
        expected,
    )
