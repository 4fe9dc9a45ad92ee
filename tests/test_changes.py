"""Changes that a stored ledger must pick up, title positions, and streams over folders and after stops."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from golden import PROGRAMME, golden_rows, ts
from oracle import compare
from learnledger.operators import ledger as led
from learnledger.operators.graph import identity_clusters
from learnledger.operators.ranking import ordinal
from learnledger.plans import jobs, programme
from learnledger.settings import Filters
from learnledger.sources.tables import sources_from_rows
from learnledger.streaming import progress as sp
from learnledger.streaming import purchases as pu
from learnledger.streaming import streams_sql


def _write(spark, rows):
    folder = tempfile.mkdtemp(prefix="changes-")
    src = sources_from_rows(spark, rows)
    for name in rows:
        src[name].write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _changed_flag(rows):
    rows["course_users"] = [(*r[:3], 1 - (r[3] or 0), r[4], None) for r in rows["course_users"]]


def _late_claim(rows):
    first = rows["transactions"][0]
    rows["voucher_claims"] = [*rows["voucher_claims"], *[(first[2], first[4], ts("2020-01-01 00:00"))] * 3]


def _deleted_progress(rows):
    rows["course_user_progress"] = rows["course_user_progress"][1:]


def _email_as_phone(rows):
    rows["users"] = [(*r[:2], r[3], None, *r[4:]) for r in rows["users"]]


@pytest.mark.parametrize("change", [_changed_flag, _late_claim, _deleted_progress, _email_as_phone])
def test_changes_without_a_recent_time_reach_the_stored_ledger(spark, change):
    state, old, new = tempfile.mkdtemp(prefix="state-"), golden_rows(), golden_rows()
    change(new)
    first = jobs.incremental_ledger_refresh(spark, _write(spark, old), state, run_id=1, programme=PROGRAMME)
    before = sorted(map(repr, first.collect()))
    second = jobs.incremental_ledger_refresh(spark, _write(spark, new), state, run_id=2, programme=PROGRAMME)
    full = led.enrollment_ledger(sources_from_rows(spark, new), PROGRAMME)
    assert sorted(map(repr, second.collect())) == sorted(map(repr, full.collect())) != before


def test_positions_of_many_titles(spark):
    titles = spark.range(5000).selectExpr("concat(hex(id * 7919 % 5000), ' é') AS title").repartition(13)
    for _ in range(2):
        found = {r.title: r.ordinal for r in ordinal(titles, "title", partitions=9).collect()}
        assert [found[t] for t in sorted(found)] == list(range(1, 5001))


def test_a_long_chain_of_accounts_is_one_cluster(spark):
    # Accounts made up so that each shares its phone with the next but one and its e-mail with the next.
    rows = [(i, "n", f"08{i // 2:010d}", f"m{(i + 1) // 2}@x.example", None) for i in range(60)]
    users = spark.createDataFrame(rows, "serial long, full_name string, phone_number string, email string, created_at timestamp_ntz")
    assert {(r.cluster_id, r.cluster_size) for r in identity_clusters(users).collect()} == {(0, 60)}


@pytest.fixture(scope="module")
def table_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def folders(table_dir):
    """The tables stored as folders of three part files each."""
    top = tempfile.mkdtemp(prefix="folders-")
    for table in ("transactions", "vouchers", "courses", "course_user_progress"):
        rows = pq.read_table(os.path.join(table_dir, f"{table}.parquet"))
        os.makedirs(os.path.join(top, f"{table}.parquet"))
        size = -(-rows.num_rows // 3)
        for part in range(3):
            pq.write_table(rows.slice(part * size, size), os.path.join(top, f"{table}.parquet", f"part-{part}.parquet"))
    return top


@pytest.mark.parametrize("stream,sql", [
    (pu.stream_daily_sponsored, streams_sql.STREAM_DAILY_SPONSORED_SQL),
    (pu.stream_budget_alerts, streams_sql.STREAM_BUDGET_ALERTS_SQL),
    (sp.stream_progress_latest, streams_sql.STREAM_PROGRESS_LATEST_SQL),
    (sp.stream_weekly_active, streams_sql.STREAM_WEEKLY_ACTIVE_SQL),
])
def test_streams_read_folders_and_resume_from_their_own_folder(spark, folders, table_dir, stream, sql):
    for _ in range(2):
        compare(stream(spark, folders), sql, table_dir)


STREAMS = [(pu.stream_daily_sponsored, "transactions"), (pu.stream_budget_alerts, "transactions"),
           (sp.stream_progress_latest, "course_user_progress"), (sp.stream_weekly_active, "course_user_progress")]


@pytest.mark.parametrize("stream,table", STREAMS)
def test_streams_start_anew_on_a_replaced_file_of_equal_time(spark, table_dir, stream, table):
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    rows = pq.read_table(os.path.join(table_dir, f"{table}.parquet"))

    def deliver(name, part):
        path = os.path.join(feed_dir, f"{name}.parquet")
        pq.write_table(part, path)
        os.utime(path, (0, 0))

    for name in {"vouchers", "courses"}:
        deliver(name, pq.read_table(os.path.join(table_dir, f"{name}.parquet")))
    results = []
    for name, part in ((table, rows), (table, rows.slice(0, len(rows) // 2)), (f"{table}-2", rows.slice(len(rows) // 2))):
        deliver(name, part)
        results.append(sorted(map(str, stream(spark, feed_dir).collect())))
    assert results[0] == results[2] != results[1]


def test_late_progress_reads_folders(spark, folders, table_dir):
    one, many = (sorted(map(tuple, sp.stream_late_progress(spark, d).collect())) for d in (table_dir, folders))
    assert one == many and one


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_read_only_what_they_need(spark, table_dir):
    for report in (programme.top_titles, programme.spend_trend_monthly, programme.filter_options):
        assert "progress_percentage" not in _plan(report(spark, table_dir))


def test_reports_take_filters_and_a_combined_table(spark, table_dir):
    combined = programme.combined_table(spark, table_dir)
    region = combined.where("region IS NOT NULL AND voucher IS NOT NULL").first()
    filters = Filters(regions=(region.region,), voucher=region.voucher)
    given = programme.kpi_summary(spark, "nowhere", filters, combined).first()
    assert given == programme.kpi_summary(spark, table_dir, filters).first()
    assert given.headcount < programme.kpi_summary(spark, "nowhere", combined=combined).first().headcount
    assert [r.region for r in programme.region_adoption(spark, "nowhere", filters, combined).collect()] == [region.region]
