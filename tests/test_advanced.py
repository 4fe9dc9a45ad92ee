"""Sketch answers within their error bounds, identity clusters against union-find, audit sample laws."""

from __future__ import annotations

import os
import re

import duckdb
import pandas as pd
import pytest

from conftest import data_root
from learnledger.operators.graph import _pair_counts
from learnledger.plans import advanced as adv
from learnledger.plans.programme_sql import EXACT_LEARNERS_BY_REGION_SQL
from oracle import duckdb_rows


@pytest.fixture(scope="module")
def table_dir():
    return os.path.join(data_root(), "sf0.01")


def _duck(table_dir, sql):
    con = duckdb.connect()
    for name in ("course_user_progress", "users", "transactions", "vouchers", "course_users"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return con.sql(sql).fetchall()


def test_daily_active_within_bounds(spark, table_dir):
    estimates = {r.day: r.active_estimate for r in adv.approx_daily_active(spark, table_dir).collect()}
    exact = dict(_duck(table_dir, "SELECT CAST(updated_at AS DATE), COUNT(DISTINCT user_serial) "
                                  "FROM course_user_progress GROUP BY 1"))
    assert set(estimates) == set(exact)
    errors = [abs(estimates[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.08
    assert sum(e <= 0.03 for e in errors) >= 0.95 * len(errors)


def test_learners_by_region_within_bounds(spark, table_dir):
    estimates = {r.region: r.learners_estimate for r in adv.approx_learners_by_region(spark, table_dir).collect()}
    exact = dict(duckdb_rows(EXACT_LEARNERS_BY_REGION_SQL, table_dir)[1])
    assert set(estimates) == set(exact)
    errors = [abs(estimates[r] - exact[r]) / exact[r] for r in exact]
    assert max(errors) <= 0.1
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_rank_bound(spark, table_dir):
    rows = adv.approx_duration_quantiles(spark, table_dir).collect()
    durations = {}
    for course, d in _duck(table_dir, "SELECT course_serial, progress_duration FROM (SELECT DISTINCT * "
                                      "FROM course_user_progress) WHERE progress_duration IS NOT NULL"):
        durations.setdefault(course, []).append(d)
    assert {r.course_serial for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r.course_serial])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _brute_clusters(users):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for serial, email, phone in users:
        parent[serial] = serial
    spaces = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    for serial, email, phone in users:
        keys = []
        if email is not None:
            e = email.strip(spaces).lower()
            if e:
                keys.append("e:" + e)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if digits.startswith("62"):
                digits = "0" + digits[2:]
            if len(digits) >= 8:
                keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                union(serial, owner[k])
            else:
                owner[k] = serial
    roots = {s: find(s) for s in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {s: (r, sizes[r]) for s, r in roots.items()}


def test_identity_clusters_match_union_find(spark, table_dir):
    users = _duck(table_dir, "SELECT serial, email, phone_number FROM users")
    expected = _brute_clusters(users)
    got = {r.user_serial: (r.cluster_id, r.cluster_size) for r in adv.account_identity_clusters(spark, table_dir).collect()}
    assert got == expected


def test_audit_sample_is_reproducible(spark, table_dir):
    a = adv.ledger_audit_sample(spark, table_dir, rate=0.2, seed=5)
    b = adv.ledger_audit_sample(spark, table_dir, rate=0.2, seed=5).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = adv.ledger_audit_sample(spark, table_dir, rate=0.2, seed=6)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_audit_sample_shares_per_region(spark, table_dir):
    from pyspark.sql import functions as F
    from learnledger.plans import programme as pg

    rate = 0.2
    purchases = pg.combined_of(spark, table_dir).where("transaction_id IS NOT NULL AND region IS NOT NULL") \
        .groupBy("region").agg(F.count_distinct("transaction_id").alias("n"))
    drawn = adv.ledger_audit_sample(spark, table_dir, rate=rate, seed=17).groupBy("region") \
        .agg(F.count_distinct("transaction_id").alias("k"))
    for r in purchases.join(drawn, "region", "left").fillna(0, subset=["k"]).collect():
        if r.n >= 30:
            se = (rate * (1 - rate) / r.n) ** 0.5
            assert abs(r.k / r.n - rate) <= 3 * se, (r.region, r.n, r.k)


def test_course_pairs_leave_a_task_in_bounded_parts():
    taken = pd.DataFrame([(u, c) for u in range(6) for c in range(u, 40)], columns=["user_serial", "course_serial"])
    parts = list(_pair_counts([taken[:50], taken[50:]], at_once=100, held=200))
    assert len(parts) > 1 and max(map(len, parts)) <= 2 * 200 + 100 + 40
    found = pd.concat(parts).groupby(["course_a", "course_b"])["users_both"].sum().to_dict()
    assert found == {(a, b): min(a, b, 5) + 1 for a in range(40) for b in range(40) if a != b}
