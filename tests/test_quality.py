"""Source validation counts against DuckDB over the same files."""

from __future__ import annotations

import os

import duckdb

from conftest import data_root
from learnledger.plans import analyses as an


def test_source_validation_counts(spark):
    table_dir = os.path.join(data_root(), "odd")
    if not os.path.isdir(table_dir):
        table_dir = os.path.join(data_root(), "sf0.001")
    got = {r.table_name: (r.row_count, r.repeated_rows, r.null_first_column, r.required_ok)
           for r in an.source_validation(spark, table_dir).collect()}
    con = duckdb.connect()
    for name, (rows, repeated, null_first, ok) in got.items():
        path = os.path.join(table_dir, f"{name}.parquet")
        first = con.sql(f"SELECT * FROM '{path}' LIMIT 0").columns[0]
        n, distinct, nulls = con.sql(
            f"SELECT (SELECT COUNT(*) FROM '{path}'), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM '{path}')), "
            f"(SELECT COUNT(*) FROM '{path}' WHERE \"{first}\" IS NULL)").fetchall()[0]
        assert (rows, repeated, null_first, ok) == (n, n - distinct, nulls, True), name
