"""Built-in queries compared with their reference SQL, where available, run in DuckDB."""

from pathlib import Path

import pytest

import landfall
from landfall.catalog import discover_queries
from landfall.jobs.queries import route_targets
from tests.support import assert_matches_sql, assert_rows, run_sql

QUERIES = discover_queries()
SQL_FILES = sorted(
    path
    for path in Path(landfall.__file__).parent.glob("*/sql/*.sql")
    if path.stem in QUERIES
)


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, statement):
    result_df = QUERIES[statement.stem](spark, data_dir)
    assert_matches_sql(result_df, statement.read_text("utf-8"), data_dir)


def test_entities_with_shared_target_are_read_as_one_table(spark, odd_export):
    expected_sql = """
        SELECT 'books.shared', count(*), count(amount)
        FROM (SELECT amount FROM ledger_postings WHERE modified_at > '2024-03-01'
              UNION ALL SELECT NULL FROM journal_lines)
        UNION ALL
        SELECT '...a/b', count(*), count(place.bin) FROM stock_moves
    """
    stats_df = route_targets(spark, odd_export).filter(
        "column_name IN ('amount', 'place.bin')"
    )
    assert_rows(stats_df.drop("column_name"), run_sql(expected_sql, odd_export))
