"""Sketch-based, graph and sampling jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnledger.operators import approx as apx
from learnledger.operators import graph
from learnledger.plans.programme import combined_of, counted_of, sources
from learnledger.session import shared_dir


def approx_learners_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct enrolled learners per region (HyperLogLog++)."""
    return apx.approx_learners_by_region(counted_of(spark, source_dir))


def approx_daily_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct learners with progress per day (HyperLogLog++)."""
    return apx.approx_daily_active(sources(spark, source_dir)["course_user_progress"])


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of duration per course."""
    return apx.approx_duration_quantiles(sources(spark, source_dir)["course_user_progress"])


def approx_top_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty courses with the most progress rows."""
    return apx.approx_top_courses(sources(spark, source_dir)["course_user_progress"])


def ledger_audit_sample(spark: SparkSession, source_dir: str, rate: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible hash-based sample of purchases, all rows of a drawn purchase included."""
    return apx.audit_sample(combined_of(spark, source_dir), rate, seed)


def account_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts linked by shared e-mail or phone, grouped into connected components."""
    shared_dir(spark)
    return graph.identity_clusters(sources(spark, source_dir)["users"])


def course_co_enrollment(spark: SparkSession, source_dir: str, min_users: int = 5) -> DataFrame:
    """Course pairs taken by at least ``min_users`` common learners, with confidence and lift."""
    return graph.course_co_enrollment(sources(spark, source_dir)["course_users"], min_users)
