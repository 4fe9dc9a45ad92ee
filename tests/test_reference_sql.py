"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from conftest import data_root
from oracle import compare

# (jobs module, reference SQL module) pairs; a job NAME is checked against NAME_SQL.
MODULES = (
    ("learnledger.plans.programme", "learnledger.plans.programme_sql"),
    ("learnledger.plans.analyses", "learnledger.plans.analyses_sql"),
    ("learnledger.plans.advanced", "learnledger.plans.advanced_sql"),
)

# Results whose row order is part of the definition.
ORDERED = {"spend_trend_weekly", "spend_trend_monthly", "titles_by_spend", "filter_options"}


def _cases():
    cases = []
    for jobs_name, sql_name in MODULES:
        jobs = importlib.import_module(jobs_name)
        sql = importlib.import_module(sql_name)
        for attr in sorted(dir(sql)):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[:-4].lower()
                if hasattr(jobs, name):
                    cases.append(pytest.param(getattr(jobs, name), getattr(sql, attr), name, id=name))
    return cases


@pytest.mark.parametrize("job,sql,name", _cases())
def test_matches_reference_sql(spark, job, sql, name):
    table_dir = os.path.join(data_root(), "sf0.001")
    compare(job(spark, table_dir), sql, table_dir, ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["enrollment_ledger", "combined_table", "kpi_summary", "latest_progress",
                                  "duplicate_roster_emails", "learner_activity_streaks"])
def test_matches_reference_sql_on_irregular_rows(spark, name):
    """The irregular copy of the tables: NULL keys, repeated rows and repeated keys."""
    table_dir = os.path.join(data_root(), "odd")
    if not os.path.isdir(table_dir):
        pytest.skip("no irregular tables")
    for jobs_name, sql_name in MODULES:
        jobs = importlib.import_module(jobs_name)
        sql = importlib.import_module(sql_name)
        if hasattr(jobs, name):
            compare(getattr(jobs, name)(spark, table_dir), getattr(sql, name.upper() + "_SQL"), table_dir)
