"""Stored-table jobs: snapshot expiry, nightly export, upsert and incremental refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from golden import PROGRAMME, golden_rows, golden_sources, ts
from learnledger.operators import ledger as led
from learnledger.operators import roster as ros
from learnledger.plans import jobs
from learnledger.sources.tables import sources_from_rows


def _write_sources(spark, rows, folder):
    src = sources_from_rows(spark, rows)
    for name in rows:
        src[name].write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows_equal(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="jobs-test-")


def _old_and_new(untimed: bool = False):
    old = golden_rows()
    new = golden_rows()
    # Purchase 105 was pending when the ledger was stored and has since settled.
    new["transactions"] = [
        (r[0], r[1], r[2], r[3], r[4], "SUCCEEDED", "f", None, ts("2025-02-03 10:00")) if r[0] == 105 else r
        for r in new["transactions"]
    ]
    if untimed:
        # Budi changed the e-mail of his account and the SQL course got a new price; neither table has change times.
        new["users"] = [(r[0], r[1], r[2], "budi.new@corp.example", r[4]) if r[0] == 2 else r for r in new["users"]]
        new["courses"] = [(r[0], r[1], r[2], 175000, r[4]) if r[0] == 10 else r for r in new["courses"]]
        # Purchase 104 was deleted from the export.
        new["transactions"] = [r for r in new["transactions"] if r[0] != 104]
    # Purchase 100 was refunded after the cut-off and must disappear.
    new["transactions"] = [
        (r[0], r[1], r[2], r[3], r[4], "REFUNDED", r[6], None, ts("2025-02-04 10:00")) if r[0] == 100 else r
        for r in new["transactions"]
    ]
    return old, new


def test_upsert_replaces_changed_purchases(spark):
    old, new = _old_and_new()
    stored = led.enrollment_ledger(golden_sources(spark), PROGRAMME)
    new_src = sources_from_rows(spark, new)
    changed = new_src["transactions"].where("updated_at > timestamp_ntz'2025-02-01 00:00:00'") \
        .selectExpr("serial AS transaction_id")
    merged = jobs.merge_ledger(stored, new_src, changed, PROGRAMME)
    _rows_equal(merged, led.enrollment_ledger(new_src, PROGRAMME))
    ids = {r.transaction_id for r in merged.collect()}
    assert 105 in ids and 100 not in ids


def test_exported_figures_come_from_counted_rows(spark):
    src = golden_sources(spark)
    roster = src["roster"].unionByName(src["roster"])
    combined = ros.combined_table(led.enrollment_ledger(src, PROGRAMME), roster, PROGRAMME).cache()
    whole = jobs.build_reports(combined, programme=PROGRAMME)
    counted = jobs.build_reports(combined, programme=PROGRAMME, counted=jobs.counted_rows(spark, combined))
    for name in ("kpi_labels", "titles_by_spend", "filtered_listing", "filter_options"):
        _rows_equal(counted[name], whole[name])
