"""The hand-worked example: ledger, combined table and every report, in order."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import FILTERS, PROGRAMME, golden_rows, golden_sources, ts
from learnledger.operators import ledger as led
from learnledger.operators import reports as rep
from learnledger.operators import roster as ros


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


@pytest.fixture(scope="module")
def ledger(src):
    return led.enrollment_ledger(src, PROGRAMME).cache()


@pytest.fixture(scope="module")
def combined(ledger, src):
    return ros.combined_table(ledger, src["roster"], PROGRAMME).cache()


def test_ledger_rows(ledger):
    rows = {r.transaction_id: r for r in ledger.collect()}
    assert sorted(rows) == [100, 101, 102, 103, 104]
    r = rows[100]
    assert (r.progress, r.duration, r.total_correct_answers, r.status, r.pre_test, r.post_test) == \
        (100.0, 1080.0, 2, "Finished", 90.0, 90.0)
    r = rows[101]
    assert (r.progress, r.duration, r.total_correct_answers, r.status, r.pre_test, r.post_test) == \
        (37.5, 1800.0, None, "In Progress", 70.0, None)
    r = rows[102]
    assert (r.progress, r.duration, r.status, r.pre_test) == (100.0, 60.0, "In Progress", None)
    for tid in (103, 104):
        r = rows[tid]
        assert (r.progress, r.duration, r.is_accomplished, r.status) == (None, None, None, "In Progress")
    assert rows[100].email == " Ani@Corp.example "


def test_combined_rows(combined):
    rows = combined.collect()
    assert len(rows) == 6
    assert sorted(r.transaction_id for r in rows if r.transaction_id) == [100, 101, 102, 104]
    assert sorted(r.email for r in rows if r.transaction_id is None) == ["eka@corp.example", "fajar@corp.example"]
    ani = [r for r in rows if r.email == "ani@corp.example"]
    assert {r.region for r in ani} == {"West"} and len(ani) == 2


def test_kpis(combined):
    k = rep.kpi_summary(combined, FILTERS, PROGRAMME).collect()[0]
    assert (k.headcount, k.enrolled, k.enrollment_pct) == (4, 2, 50.0)
    assert k.average_progress == 68.75
    assert k.learning_hours == pytest.approx(0.8)
    assert (k.vouchers_redeemed, k.spend, k.remaining_budget) == (3, 1_700_000, 300_000)
    labels = rep.kpi_labels(rep.kpi_summary(combined, FILTERS, PROGRAMME)).collect()[0]
    assert labels.enrollment_label == "50.00%"
    assert labels.progress_label == "68.75%"
    assert labels.hours_label == "0.80"
    assert labels.spend_label == "Rp 1,700,000"
    assert labels.remaining_label == "Rp 300,000"


def test_duplicate_enrollment_doubles_duration(spark):
    rows = golden_rows()
    rows["course_users"] = rows["course_users"] + [(9, 1, 10, 1, rows["course_users"][0][4], None)]
    ledger = led.enrollment_ledger(golden_sources(spark, course_users=rows["course_users"]), PROGRAMME)
    r = ledger.where("transaction_id = 100").collect()
    assert len(r) == 1 and r[0].duration == 2160.0


def test_three_flags_give_three_rows(spark):
    rows = golden_rows()
    extra = [(7, 1, 10, 0, rows["course_users"][0][4], None), (8, 1, 10, None, rows["course_users"][0][4], None)]
    ledger = led.enrollment_ledger(golden_sources(spark, course_users=rows["course_users"] + extra), PROGRAMME)
    r = ledger.where("transaction_id = 100").collect()
    assert sorted((x.is_accomplished is None, x.status) for x in r) == [
        (False, "Finished"), (False, "In Progress"), (True, "In Progress")]


def test_mean_of_99_96_counts_as_complete(spark):
    rows = golden_rows()
    progress = [(100 + i, 2, 10, None, rows["users"][0][4], rows["users"][0][4], 100, 1, None) for i in range(24)]
    progress.append((200, 2, 10, None, rows["users"][0][4], rows["users"][0][4], 99, 1, None))
    ledger = led.enrollment_ledger(golden_sources(spark, course_user_progress=progress), PROGRAMME)
    assert ledger.where("transaction_id = 102").collect()[0].progress == 100.0


def test_lower_case_status_is_not_settled(spark):
    rows = golden_rows()
    tx = [(300, ts("2025-01-05 09:00"), 1, 10, 0, "succeeded", "z", None, None)]
    ledger = led.enrollment_ledger(golden_sources(spark, transactions=rows["transactions"] + tx), PROGRAMME)
    assert ledger.where("transaction_id = 300").count() == 0
