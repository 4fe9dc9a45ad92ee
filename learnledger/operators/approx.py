"""Sketch-based answers for very large tables, and a reproducible audit sample.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``). Both are aggregate buffers that
merge map-side, so only one small sketch per group and partition is shuffled, however
hot the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.operators.ledger import distinct_progress
from learnledger.operators.ranking import top_k

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_learners_by_region(combined: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct enrolled e-mails per region."""
    rows = combined.where(
        F.col("region").isNotNull() & F.col("email").isNotNull() & F.col("transaction_id").isNotNull())
    return rows.groupBy("region").agg(F.approx_count_distinct("email", rsd).cast("long").alias("learners_estimate"))


def approx_daily_active(progress: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct learners with a progress update per calendar day."""
    return progress.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.approx_count_distinct("user_serial", rsd).cast("long").alias("active_estimate"))


def approx_duration_quantiles(progress: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of duration per course."""
    rows = distinct_progress(progress).where(F.col("progress_duration").isNotNull())
    q = F.percentile_approx("progress_duration", [0.5, 0.9], accuracy)
    return rows.groupBy("course_serial").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "course_serial", F.col("n").cast("long").alias("n"),
        F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))


def approx_top_courses(progress: DataFrame, k: int = 20) -> DataFrame:
    """The k courses with the most progress rows (redelivered copies once).

    Per-course counts are exact here: a count per course is a map-side combined
    aggregate whose output is bounded by the catalogue, so exactness costs no more
    than a sketch would.
    """
    counts = distinct_progress(progress).groupBy("course_serial").agg(
        F.count(F.lit(1)).cast("long").alias("rows_estimate"))
    return top_k(counts, [F.desc("rows_estimate"), F.asc("course_serial")], k).drop("rank")


def audit_sample(combined: DataFrame, rate: float = 0.01, seed: int = 17) -> DataFrame:
    """Reproducible sample of purchases for checking against invoices.

    A transaction is drawn when a seeded 64-bit hash of (seed, transaction_id) falls in
    the lowest ``rate`` share of the hash range, and all its rows come along. The draw
    depends only on the seed and the id, never on partitioning or row order.
    """
    rows = combined.where(F.col("transaction_id").isNotNull() & F.col("region").isNotNull())
    buckets = 1 << 30
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_id")), F.lit(buckets)) < F.lit(int(rate * buckets))
    return rows.where(drawn).select("transaction_id", "region", "email", "voucher", "price")
