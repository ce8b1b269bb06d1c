"""Compare each query that has a companion SQL file with the result of running that SQL in DuckDB."""

import pathlib

import duckdb
import pytest

from keyfold import queries
from tests.odd_data import SCHEMAS
from tests.support import assert_same_rows

QUERY_NAMES = sorted(
    path.stem for path in pathlib.Path(queries.__file__).parent.glob("*.sql")
)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(spark, data, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data.folder}/{table}.parquet").create_view(table)
        result = connection.sql(queries.duckdb_sql(name))
        columns, rows = result.columns, result.fetchall()
    actual_df = queries.named_queries()[name](spark, data.folder)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, (dict(zip(columns, row)) for row in rows))
