"""The dated roster history and the erasure of unused accounts."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import data_root
from golden import PROGRAMME, ts
from learnledger.plans import audits_sql as sql
from learnledger.plans import jobs
from learnledger.schemas import SOURCE_SCHEMAS
from learnledger.sources.tables import SourceError
from oracle import compare


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_people_jobs_match_reference_sql(spark, folder):
    table_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(table_dir):
        pytest.skip("no irregular tables")
    for job, reference in ((jobs.roster_history, sql.ROSTER_HISTORY_SQL), (jobs.expired_account_erasure, sql.EXPIRED_ACCOUNT_ERASURE_SQL)):
        compare(job(spark, table_dir, tempfile.mkdtemp(prefix="people-") + "/out"), reference, table_dir)


def test_joiners_leavers_and_returns(spark):
    # Employees made up for the test.
    ani, ani_moved, budi = ("a@x.example", None, "West", "HR", None), ("a@x.example", None, "East", "HR", None), ("b@x.example", "1", None, None, "")
    runs = [("2025-01-01", [ani, ani, budi]), ("2025-02-01", [(" A@X.example", *ani[1:]), budi]), ("2025-03-01", [ani_moved, budi]),
            ("2025-04-01", [ani]), ("2025-04-01", [ani_moved]), ("2025-05-01", [ani_moved])]
    stored = tempfile.mkdtemp(prefix="history-")
    for day, rows in runs:
        folder = tempfile.mkdtemp(prefix="roster-")
        spark.createDataFrame(rows, SOURCE_SCHEMAS["roster"]).write.parquet(f"{folder}/roster.parquet")
        found = jobs.roster_history(spark, folder, stored, ts(day), PROGRAMME)
    days = {n: ts(f"2025-0{n}-01") for n in range(1, 6)}
    assert {tuple(r) for r in found.collect()} == {
        (*ani, days[1], days[3]), (*ani_moved, days[3], days[4]), (*budi, days[1], days[4]), (*ani_moved, days[4], None)}
    broken = tempfile.mkdtemp(prefix="roster-")
    spark.createDataFrame([("West",)], "region string").write.parquet(f"{broken}/roster.parquet")
    with pytest.raises(SourceError):
        jobs.roster_history(spark, broken, stored, days[5], PROGRAMME)


def test_a_second_erasure_finds_nothing(spark):
    table_dir, out = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="erased-") + "/out"
    gone = [r.user_serial for r in jobs.expired_account_erasure(spark, table_dir, out).collect()]
    assert gone and jobs.expired_account_erasure(spark, out).count() == 0
    for table in ("transactions", "voucher_claims", "course_users", "course_user_progress", "course_user_quiz_answers"):
        before, after = (spark.read.parquet(f"{d}/{table}.parquet") for d in (table_dir, out))
        named = before["user_serial"].isin(gone)
        assert after.where(after["user_serial"].isin(gone)).isEmpty()
        assert after.count() == before.count() - (0 if table == "transactions" else before.where(named).count())
