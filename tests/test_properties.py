"""Laws that hold for any input, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from learnledger.operators import reports as rep
from learnledger.plans import programme as pg
from learnledger.settings import Filters


@pytest.fixture(scope="module")
def table_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def combined(spark, table_dir):
    return pg.combined_of(spark, table_dir).cache()


def test_funnel_laws(spark, table_dir):
    for r in pg.region_adoption(spark, table_dir).collect():
        assert r.completed <= r.enrolled <= r.headcount
    for r in pg.work_unit_adoption(spark, table_dir).collect():
        assert r.completed <= r.enrolled <= r.headcount


def test_weeks_and_months_add_up(combined):
    weekly = sum(r.spend for r in rep.spend_trend(combined, "week").collect())
    monthly = sum(r.spend for r in rep.spend_trend(combined, "month").collect())
    assert weekly == monthly


def test_spend_ignores_filters(combined):
    everything = rep.kpi_summary(combined, Filters(start=None, end=None)).collect()[0]
    narrow = rep.kpi_summary(combined, Filters(name_pattern="zz-no-such-name")).collect()[0]
    assert narrow.spend == everything.spend and narrow.headcount == 0


def test_results_do_not_depend_on_partitioning(spark, table_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, pg.kpi_summary(spark, table_dir).collect()))
                           + sorted(map(tuple, pg.titles_by_spend(spark, table_dir).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", ["enrollment_ledger", "combined_table", "kpi_summary", "region_adoption",
                                  "top_titles", "titles_by_spend", "top_learners"])
def test_plans_stay_in_the_jvm_without_products(spark, table_dir, name):
    df = getattr(pg, name)(spark, table_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


@pytest.mark.parametrize("name", ["top_titles", "top_categories", "top_learners", "region_adoption"])
def test_top_k_plans_as_take_ordered(spark, table_dir, name):
    df = getattr(pg, name)(spark, table_dir)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_exact_median_on_groups_larger_than_the_sketch(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from learnledger.operators.ranking import exact_median

    df = spark.range(20_001).select((F.col("id") % 2).alias("g"),
                                    (F.xxhash64("id") % 100_000).alias("v"))
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=10).collect()}
    values = {g: np.array([r.v for r in df.where(F.col("g") == g).collect()]) for g in (0, 1)}
    assert got == {g: float(np.median(v)) for g, v in values.items()}


def test_exact_median_with_heavy_ties(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from learnledger.operators.ranking import exact_median

    df = spark.range(10_000).select(F.lit(1).alias("g"),
                                    F.when(F.col("id") % 10 < 7, F.lit(500)).otherwise(F.col("id")).alias("v"))
    got = exact_median(df, ["g"], "v", accuracy=10).collect()[0].median
    assert got == float(np.median([r.v for r in df.collect()]))
