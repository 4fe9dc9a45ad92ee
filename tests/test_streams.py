"""Streams fed in several deliveries, restarted in between, end where a batch run over everything ends."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from oracle import compare
from learnledger.streaming import progress as sp
from learnledger.streaming import purchases as pu
from learnledger.streaming import reminders
from learnledger.streaming import streams_sql
from learnledger.streaming import summaries


@pytest.fixture(scope="module")
def table_dir():
    return os.path.join(data_root(), "sf0.001")


def _deliver(table_dir, feed_dir, table, parts, part):
    """Copy the part-th slice of a table into the feed folder as its own file."""
    t = pq.read_table(os.path.join(table_dir, f"{table}.parquet"))
    size = -(-t.num_rows // parts)
    pq.write_table(t.slice(part * size, size), os.path.join(feed_dir, f"{table}-{part}.parquet"))


def _lookups(table_dir, feed_dir):
    for name in ("vouchers", "courses"):
        shutil.copy(os.path.join(table_dir, f"{name}.parquet"), feed_dir)


def test_daily_sponsored_resumes_without_loss_or_repeats(spark, table_dir):
    feed_dir, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
    _lookups(table_dir, feed_dir)
    _deliver(table_dir, feed_dir, "transactions", 3, 0)
    pu.stream_daily_sponsored(spark, feed_dir, work)
    for part in (1, 2):
        _deliver(table_dir, feed_dir, "transactions", 3, part)
    pu.stream_daily_sponsored(spark, feed_dir, work)
    again = pu.stream_daily_sponsored(spark, feed_dir, work)
    compare(again, streams_sql.STREAM_DAILY_SPONSORED_SQL, table_dir)


def test_only_months_with_new_rows_are_summarised_again(spark):
    def delivered(rows):
        days = spark.createDataFrame([(dt.date.fromisoformat(day), price) for day, price in rows], "day date, price long")
        return days.withColumn("month", F.trunc("day", "month"))

    def totals(rows):
        asked.append({r.day.isoformat() for r in rows.collect()})
        return rows.groupBy("day").agg(F.sum("price").alias("spend"))

    asked, table = [], tempfile.mkdtemp(prefix="summary-")
    first = [("2025-01-05", 1), ("2025-01-09", 2), ("2025-02-01", 4)]
    late = [*first, ("2025-01-09", 8), ("2025-03-31", 16)]
    for rows in (first, first, late):
        found = summaries.refresh_summary(delivered(rows), totals, "day", table)
    assert asked == [{"2025-01-05", "2025-01-09", "2025-02-01"}, {"2025-01-05", "2025-01-09", "2025-03-31"}]
    assert {(r.day.isoformat(), r.spend) for r in found.collect()} == {
        ("2025-01-05", 1), ("2025-01-09", 10), ("2025-02-01", 4), ("2025-03-31", 16)}


def test_progress_streams_resume(spark, table_dir):
    feed_dir, work_latest, work_weekly = (tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-"),
                                          tempfile.mkdtemp(prefix="stream-"))
    for part in range(3):
        _deliver(table_dir, feed_dir, "course_user_progress", 3, part)
        latest = sp.stream_progress_latest(spark, feed_dir, work_latest)
        weekly = sp.stream_weekly_active(spark, feed_dir, work_weekly)
    compare(latest, streams_sql.STREAM_PROGRESS_LATEST_SQL, table_dir)
    compare(weekly, streams_sql.STREAM_WEEKLY_ACTIVE_SQL, table_dir)


def test_late_activity_withdraws_reminders(spark, table_dir):
    feed_dir, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
    _lookups(table_dir, feed_dir)
    shutil.copy(os.path.join(table_dir, "users.parquet"), feed_dir)
    shutil.copy(os.path.join(table_dir, "transactions.parquet"), feed_dir)
    counts = []
    for part in range(2):
        _deliver(table_dir, feed_dir, "course_user_progress", 2, part)
        found = reminders.stream_start_reminders(spark, feed_dir, work)
        counts.append(found.count())
    assert counts[0] > counts[1] > 0
    compare(found, streams_sql.STREAM_START_REMINDERS_SQL, table_dir)


def test_late_rows_against_a_scan_in_file_order(spark, table_dir):
    rows = pq.read_table(os.path.join(table_dir, "course_user_progress.parquet"),
                         columns=["serial", "updated_at"]).to_pandas()
    seen = rows["updated_at"].cummax().shift(1)
    gap_us = (seen - rows["updated_at"]).dt.total_seconds().mul(1_000_000).round()
    late = gap_us > 24 * 3600 * 1_000_000
    expected = sorted(zip(rows["serial"][late], gap_us[late].astype("int64")))
    got = sorted((r.serial, round(r.lateness_hours * 3_600_000_000))
                 for r in sp.stream_late_progress(spark, table_dir).collect())
    assert got == expected


def test_late_rows_across_delivery_files(spark, table_dir):
    import pandas as pd

    feed_dir = tempfile.mkdtemp(prefix="feed-")
    for part in range(3):
        _deliver(table_dir, feed_dir, "course_user_progress", 3, part)
    rows = pd.concat([pq.read_table(os.path.join(feed_dir, f"course_user_progress-{p}.parquet"),
                                    columns=["serial", "updated_at"]).to_pandas() for p in range(3)],
                     ignore_index=True)
    seen = rows["updated_at"].cummax().shift(1)
    gap_us = (seen - rows["updated_at"]).dt.total_seconds().mul(1_000_000).round()
    late = gap_us > 24 * 3600 * 1_000_000
    expected = sorted(zip(rows["serial"][late], gap_us[late].astype("int64")))
    got = sorted((r.serial, round(r.lateness_hours * 3_600_000_000))
                 for r in sp.stream_late_progress(spark, feed_dir).collect())
    assert got == expected
