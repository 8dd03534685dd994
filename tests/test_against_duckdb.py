"""Check that queries with a DuckDB SQL equivalent return the same rows in Spark and DuckDB."""

import os
from importlib import import_module
from pathlib import Path

import duckdb
import pytest

from tests.support import assert_same_rows


def _iter_query_sql_pairs():
    for topic in ("quality", "typed_tables", "analytics", "hierarchies"):
        statements = vars(import_module(f"flatkin.queries.{topic}_sql"))
        for name, query in vars(import_module(f"flatkin.queries.{topic}")).items():
            if callable(query) and name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_iter_query_sql_pairs()))
def test_query_matches_duckdb(spark, query, sql):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(sql)
        actual_df = query(spark, str(data_dir))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
