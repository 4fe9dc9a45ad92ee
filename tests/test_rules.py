"""Edge cases of the definitions: matching, filtering, rounding, labels and failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import FILTERS, PROGRAMME, golden_sources
from learnledger.functions.numbers import adoption_ratio
from learnledger.functions.text import normalize_email
from learnledger.operators import ledger as led
from learnledger.operators import reports as rep
from learnledger.operators import roster as ros
from learnledger.schemas import COMBINED_SCHEMA
from learnledger.settings import Filters
from learnledger.sources.tables import SourceError


def _combined(spark, rows):
    """Combined-table rows from (name, email, region, category, voucher, enroll_date, price, progress) tuples."""
    full = []
    for i, (name, email, region, category, voucher, when, price, progress) in enumerate(rows):
        r = {f.name: None for f in COMBINED_SCHEMA.fields}
        r.update(transaction_id=100 + i, name=name, email=email, region=region, category_name=category,
                 voucher=voucher, enroll_date=when, price=price, progress=progress, title="T")
        full.append(tuple(r[f.name] for f in COMBINED_SCHEMA.fields))
    return spark.createDataFrame(full, COMBINED_SCHEMA)


def test_filter_matching_nothing(spark):
    df = _combined(spark, [("a", "a@x", "W", "C", "V0", None, 100, 50.0)])
    k = rep.kpi_summary(df, Filters(regions=("Nowhere",))).collect()[0]
    assert (k.headcount, k.enrolled, k.enrollment_pct, k.learning_hours, k.vouchers_redeemed) == (0, 0, 0.0, 0.0, 0)
    assert k.average_progress is None and k.spend == 100


def test_ties_break_by_name(spark):
    rows = [(f"n{i}", f"{i}@x", "W", f"Cat{10 - i:02d}", "V0", None, 1, None) for i in range(11)]
    top = rep.top_categories(_combined(spark, rows)).collect()
    assert [r.category_name for r in top] == sorted(f"Cat{10 - i:02d}" for i in range(11))[:10]


def test_ratios_round_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(adoption_ratio("a", "b")).collect()] == [0.12, 0.57, None]


def test_email_cleaning_strips_unicode_space(spark):
    # A tab plus a no-break space and an ideographic space around a made-up address.
    df = spark.createDataFrame([("\t Ani@Corp.example　",), ("",), (None,)], "email string")
    assert [r[0] for r in df.select(normalize_email("email")).collect()] == ["ani@corp.example", "", None]


def test_staff_domain_keeps_sub_domains_and_null(spark):
    df = spark.createDataFrame([("a@internal.example",), ("a@sub.internal.example",), (None,)], "email string")
    kept = ros.clean_emails(df, "internal.example").collect()
    assert sorted((r.email is None, r.email) for r in kept) == [(False, "a@sub.internal.example"), (True, None)]


def test_null_emails_match_each_other(spark):
    src = golden_sources(spark)
    ledger = led.enrollment_ledger(src, PROGRAMME)
    ledger = ledger.withColumn("email", F.lit(None).cast("string")).limit(2)
    roster = spark.createDataFrame([(None, None, "West", "HR", None)], "email string, employee_no string, "
                                   "region string, work_unit string, position string")
    combined = ros.combined_table(ledger, roster, PROGRAMME)
    rows = combined.collect()
    assert len(rows) == 2 and all(r.region == "West" for r in rows)
    assert rep.kpi_summary(combined, Filters(start=None, end=None)).collect()[0].headcount == 0


def test_repeated_roster_row_doubles_spend_not_headcount(spark):
    src = golden_sources(spark)
    ledger = led.enrollment_ledger(src, PROGRAMME)
    roster = src["roster"].unionByName(src["roster"].where("email = 'ani@corp.example'"))
    combined = ros.combined_table(ledger, roster, PROGRAMME)
    one = rep.kpi_summary(ros.combined_table(ledger, src["roster"], PROGRAMME), FILTERS, PROGRAMME).collect()[0]
    two = rep.kpi_summary(combined, FILTERS, PROGRAMME).collect()[0]
    assert two.headcount == one.headcount and two.spend == one.spend + 150000 + 1250000


def test_roster_without_email_fails(spark):
    src = golden_sources(spark)
    with pytest.raises(SourceError):
        ros.combined_table(led.enrollment_ledger(src, PROGRAMME), src["roster"].drop("email"), PROGRAMME)


def test_learning_time_beyond_64_bits(spark):
    rows = [(n, f"{n}@x", "W", "C", "V0", None, 1, None) for n in "abc"]
    df = _combined(spark, rows).withColumn("duration", F.lit(6e17))
    summary = rep.kpi_summary(df, Filters())
    assert summary.first().learning_hours == 5e14
    assert rep.kpi_labels(summary).first().hours_label == "500,000,000,000,000.00"
    parts = spark.createDataFrame([(10**15, 10**3, 10, 10, 10)], "duration_sum long, e long, claims long, sections long, contents long")
    assert parts.select(led.repeated_duration()).first()[0] == 1e21


def test_scorecard_of_counted_rows(spark):
    rows = [("a", "a@x", "W", "C", "V0", None, 5, 50.0), ("a", "a@x", "W", "C", "V0", None, 7, 100.0)]
    df = _combined(spark, rows).withColumn("duration", F.lit(6e18)).withColumn("copies", F.lit(3))
    whole = df.withColumn("copies", F.explode(F.array_repeat("copies", 3))).drop("copies")
    score = rep.learner_scorecard(df).first()
    assert score == rep.learner_scorecard(whole).first()
    assert (score.transactions, score.avg_progress, score.learning_hours, score.spend) == (2, 75.0, 1e16, 36)
