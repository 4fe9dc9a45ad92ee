"""Connectors: an embedded database over JDBC, the roster CSV export, validation and report files."""

from __future__ import annotations

import os
import tempfile

import pytest

from learnledger.sources import connectors as con
from learnledger.sources.tables import SourceError


def test_jdbc_partitioned_read_pushes_filters(spark):
    url = "jdbc:derby:memory:learnledger_test;create=true"
    rows = [(i, f"C{i}", i % 3, 1000 * i, None) for i in range(1, 41)]
    courses = spark.createDataFrame(rows, "serial bigint, title string, category_serial bigint, "
                                          "price_normal bigint, created_at timestamp_ntz").drop("created_at")
    courses.write.format("jdbc").option("url", url).option("dbtable", "courses") \
        .option("createTableColumnTypes", "title VARCHAR(64)").mode("overwrite").save()
    df = con.scan_database(spark, url, "courses", partition_column="serial", lower_bound=1, upper_bound=41,
                           num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    cheap = df.where("price_normal < 5000").select("serial")
    assert sorted(r.serial for r in cheap.collect()) == [1, 2, 3, 4]


def test_sheet_export_keeps_blank_cells_as_text(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    path = os.path.join(folder, "roster.csv")
    # Made-up roster rows for the test.
    with open(path, "w", encoding="utf-8") as f:
        f.write("email,employee_no,region,work_unit,position\n")
        f.write("\tani@corp.example ,E1,West,HR,Analyst\n")
        f.write("budi@corp.example,E2,,IT,\n")
    rows = con.scan_sheet(spark, path).collect()
    assert rows[1].region == "" and rows[1].position == ""
    assert rows[0].email == "\tani@corp.example "


def test_validation_raises_or_gives_an_empty_table(spark):
    no_email = spark.createDataFrame([("West",)], "region string")
    with pytest.raises(SourceError):
        con.validate_source(no_email, "roster")
    empty = con.validate_source(no_email, "roster", on_error="empty")
    assert empty.count() == 0 and "email" in empty.columns


def test_report_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="report-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n bigint, s string")
    for fmt in ("parquet", "csv", "json"):
        path = con.write_report(df, os.path.join(folder, fmt), fmt)
        back = spark.read.format(fmt).option("header", True).load(path)
        assert sorted((int(r.n), r.s) for r in back.collect()) == [(1, "a"), (2, "b")]
