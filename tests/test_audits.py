"""Dashboard views, audits, tests and outreach: reference SQL, laws and small made-up programmes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from golden import FILTERS, PROGRAMME, golden_rows, golden_sources, ts
from learnledger.operators import assessments, audits, outreach
from learnledger.operators import ledger as led
from learnledger.operators import reports as rep
from learnledger.operators import roster as ros
from learnledger.operators.joins import null_safe_full_join, null_safe_key, spread_frequent_keys
from learnledger.operators.ranking import running_sums
from learnledger.plans import audits_sql as sql
from learnledger.plans import programme as pg
from learnledger.plans.jobs import counted_rows


def test_running_sums_spread_a_huge_group(spark):
    rows = [(None if i % 3 else i % 5, i // 2, i % 7 or None) for i in range(900)]
    df = spark.createDataFrame(rows, "k int, t int, v int").withColumn("row", F.monotonically_increasing_id()).cache()
    found = running_sums(df, ["k"], ["t", "row"], {"place": F.lit(1), "total": F.col("v")}, partitions=6).collect()
    seen: dict = {}
    expected = []
    for r in sorted(df.collect(), key=lambda r: (r.t, r.row)):
        place, total = seen.get(r.k, (0, 0))
        seen[r.k] = place + 1, total + (r.v or 0)
        expected.append((*r, *seen[r.k]))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


@pytest.fixture(scope="module")
def combined(spark):
    return pg.combined_of(spark, os.path.join(data_root(), "sf0.001")).cache()


def _figures(rows):
    return sorted(((r.report, r.item, r.item_region, r.measure, r.value) for r in rows), key=str)


def _with_blank_emails():
    rows = golden_rows()
    users = [(9, "Gita", None, None, ts("2024-01-01")), (10, "Hadi", None, "", ts("2024-01-01"))]
    tx = [(200 + i, ts("2025-01-04 09:00"), 9 + i % 2, 10 + i % 2, 0, "SUCCEEDED", "x", None, None) for i in range(12)]
    roster = [(m, None, r, w, None) for m in (None, "", " ") for r in ("West", "East", None) for w in ("HR", "IT")] * 3
    return {"users": rows["users"] + users, "transactions": rows["transactions"] + tx,
            "roster": rows["roster"] + roster + rows["roster"][:1]}


def test_the_bridge_adds_up_to_the_reported_spend(spark):
    src = golden_sources(spark, **_with_blank_emails())
    ledger = led.enrollment_ledger(src, PROGRAMME)
    steps = {r.step: (r.row_count, r.spend) for r in audits.spend_bridge(ledger, src["roster"], PROGRAMME).collect()}
    reported = steps.pop("reported")
    assert list(steps) == ["purchases", "completion_flags", "roster_repeats", "blank_emails"]
    assert reported == tuple(map(sum, zip(*steps.values()))) and steps["roster_repeats"][0] == 2 and steps["blank_emails"][0] > 0
    assert reported[1] == rep.kpi_summary(ros.combined_table(ledger, src["roster"], PROGRAMME), FILTERS, PROGRAMME).first().spend
    nothing = audits.spend_bridge(ledger.limit(0), src["roster"], PROGRAMME).collect()
    assert [tuple(r)[1:] for r in nothing] == [(0, 0)] * 5


def test_each_breach_of_the_sponsorship_rules(spark):
    rows = golden_rows()
    rows["vouchers"] = [(0, "V0", 3, ts("2024-12-30"), ts("2025-01-20")), (1, "V1", None, ts("2024-01-01"), None)]
    tx = [(300 + i, ts("2025-01-05 09:00"), 1, 10, 0, "SUCCEEDED", "x", None, None) for i in range(40)]
    extra = [(400, ts("2025-01-05"), None, 99, 1, "SUCCEEDED", "x", None, None), (401, ts("2025-01-05"), 4, 10, 1, "SUCCEEDED", "x", None, None)]
    src = golden_sources(spark, vouchers=rows["vouchers"], transactions=rows["transactions"] + tx + extra)
    bought = led.sponsored_transactions(src["transactions"], src["vouchers"], PROGRAMME)
    found = {r.serial: (r.price, r.breaches) for r in audits.sponsorship_breaches(
        bought, src["vouchers"], src["users"], src["courses"], src["roster"], PROGRAMME).collect()}
    assert found.pop(100) == (150000, ["outside_validity"])
    assert found.pop(102) == (150000, ["outside_validity", "over_quota"])
    assert found.pop(103) == (150000, ["off_roster", "staff"])
    assert found.pop(400) == (None, ["off_roster"]) and found.pop(401) == (150000, ["off_roster"])
    assert found == {300 + i: (150000, ["over_quota"]) for i in range(1, 40)}


def test_later_attempts_change_no_question(spark):
    columns = "serial long, user_serial long, course_serial long, question_serial long, is_correct int, answered_at timestamp_ntz"
    rows = [(1, 1, 1, 1, 1, ts("2025-01-02")), (2, 1, 1, 2, 0, ts("2025-01-02")), (3, 2, 1, 1, 0, ts("2025-01-02")),
            (4, 2, 1, 2, 1, ts("2025-01-02")), (5, 3, 1, 1, 1, ts("2025-01-02")), (6, 1, 2, 1, 1, ts("2025-01-02"))]
    later = [(10, 1, 1, 1, 0, ts("2025-01-02")), (11, 2, 1, 1, 1, ts("2025-01-03")), (0, 3, 1, 1, None, ts("2025-01-01"))]
    found = [sorted(map(tuple, assessments.question_quality(spark.createDataFrame(r, columns)).collect())) for r in (rows, rows + later)]
    assert found[0] == found[1] == [(1, 1, 3, 2 / 3, 0.0, 1.0), (1, 2, 2, 0.5, 0.0, 1.0), (2, 1, 1, 1.0, None, None)]


def test_only_tests_count_for_the_learning_gain(spark):
    t = ts("2025-01-01")
    contents = [(1, 10, None, "PRE-TEST", None), (2, 10, None, "Final Post Test", None), (3, 10, None, "Presentation Skills", None),
                (4, 10, None, "Pretest or posttest", None), (5, 10, None, None, None)]
    scores = [(1, 1, 1, 40.0), (2, 1, 2, 90.0), (3, 1, 3, 99.0), (4, 2, 1, 80.0), (5, 2, 2, 70.0), (6, 2, 2, float("nan")),
              (7, 4, 1, 10.0), (8, 4, 4, 99.0), (9, 1, 1, 30.0)]
    progress = [(s, u, 10, c, t, t, 100, 1, score) for s, u, c, score in [*scores, scores[0]]]
    src = golden_sources(spark, course_contents=contents, course_user_progress=progress)
    found = assessments.learning_gain(src["course_user_progress"], src["course_contents"], src["courses"]).collect()
    assert [tuple(r) for r in found] == [(10, "SQL", 2, 60.0, 80.0, 1, 1)]


def test_suggestions_follow_region_and_position(spark):
    taken = [(1, "a", "T1"), (1, "b", "T1"), (1, "a", "T2"), (1, "b", "T3"), (1, "b", "T0"), (1, None, "T9"), (1, "b", None), (None, "c", "T7")]
    combined = spark.createDataFrame([(*r, "West", None) for r in taken] + [(1, "z", "T5", None, "Lead")],
                                     "transaction_id int, email string, title string, region string, position string")
    people = spark.createDataFrame([("n", "West", None), ("n", "West", None), ("n", None, "Lead"), ("m", "West", "Lead")],
                                   "email string, region string, position string")
    found = outreach.outreach_suggestions(people, combined).collect()
    assert len(found) == 4 and set(map(tuple, found)) == {
        ("n", "West", None, 1, "T1", 2), ("n", "West", None, 2, "T0", 1), ("n", "West", None, 3, "T2", 1), ("n", None, "Lead", 1, "T5", 1)}


def test_frequent_emails_are_joined_in_parts(spark):
    src = golden_sources(spark, **_with_blank_emails())
    ledger = ros.clean_emails(led.enrollment_ledger(src, PROGRAMME), PROGRAMME.staff_domain).cache()
    roster = ros.roster_clean(src["roster"], PROGRAMME)
    whole = null_safe_full_join(ledger, roster, "email")
    spread = null_safe_full_join(ledger, roster, "email", spread_by="transaction_id", hot_rows=5)
    assert sorted(map(str, spread.collect())) == sorted(map(str, whole.collect()))
    keyed = [null_safe_key(df, "email") for df in (ledger, roster.union(roster))]
    dealt, repeated = spread_frequent_keys(*keyed, ["_kn", "_kv"], "transaction_id", hot_rows=5)
    assert dealt.count() == ledger.count() and dealt.where("email is null").select("_part").distinct().count() > 1
    assert repeated.where("email is not null and email != ''").agg(F.max("_part")).first()[0] == 0
