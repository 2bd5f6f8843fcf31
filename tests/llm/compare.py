"""Compare a query with SQL that DuckDB runs over the same Parquet tables."""

import os

import duckdb

from tests.oracle import assert_same_rows


def check_against_sql(spark, query, sql, base_dir):
    """Assert that both give the same rows, in any order, and return them."""
    connection = duckdb.connect()
    for name in os.listdir(base_dir):
        table = name.removesuffix(".parquet")
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    got = [tuple(r) for r in query(spark, base_dir).collect()]
    assert_same_rows(got, connection.execute(sql).fetchall())
    return got
