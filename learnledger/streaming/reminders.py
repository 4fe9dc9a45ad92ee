"""Reminders for learners who have not started a course they bought, from two streams.

Purchases and first activity are appended to two logs by Spark's exactly-once file sink, each with a
checkpoint of its own. Reminders are derived from both whole logs, so rows may be late by any time, and
activity that arrives late withdraws a reminder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnledger.operators.ledger import is_settled, sponsored_vouchers
from learnledger.settings import DEFAULT_PROGRAMME, Programme
from learnledger.sources import store
from learnledger.sources.tables import read_source
from learnledger.streaming.feeds import feed, run_to_end, stream_dir

DAYS_TO_START = 14


def due_reminders(purchases: DataFrame, activity: DataFrame, days: int = DAYS_TO_START) -> DataFrame:
    """Sponsored purchases without activity up to ``days`` days later, once the feed has passed that time.

    ``purchases`` has all purchase attempts with a flag ``sponsored``, because any of them shows how far the
    feed has come. Activity before the purchase counts.
    """
    latest = purchases.agg(F.max("created_at")).first()[0]
    first = activity.groupBy("user_serial", "course_serial").agg(F.min("created_at").alias("first_activity"))
    due = F.col("created_at") + F.make_dt_interval(F.lit(days))
    late = F.col("first_activity").isNull() | (F.col("first_activity") > F.col("due_at"))
    return purchases.where("sponsored and user_serial is not null").withColumn("due_at", due) \
        .where(F.col("due_at") <= F.lit(latest).cast("timestamp_ntz")) \
        .join(first, ["user_serial", "course_serial"], "left").where(late).select("serial", "user_serial", "course_serial", "due_at")


def stream_start_reminders(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                           programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Run both streams to the end of their feeds and store the reminders that hold now as a new version."""
    bought, active = (f"{work_dir}/{kind}" if work_dir else stream_dir(spark, f"reminder_{kind}", source_dir, table)
                      for kind, table in (("purchases", "transactions"), ("activity", "course_user_progress")))
    codes = sponsored_vouchers(read_source(spark, source_dir, "vouchers"), programme.codes)
    attempts = feed(spark, source_dir, "transactions").join(codes, "voucher_serial", "left").select(
        "serial", "created_at", "user_serial", "course_serial", (is_settled() & F.col("code").isNotNull()).alias("sponsored"))
    activity = feed(spark, source_dir, "course_user_progress").select("user_serial", "course_serial", "created_at")
    for rows, folder in ((attempts, bought), (activity, active)):
        run_to_end(rows.writeStream.format("parquet").option("path", f"{folder}/log"), f"{folder}/checkpoint")
    due = due_reminders(spark.read.parquet(f"{bought}/log"), spark.read.parquet(f"{active}/log"))
    users = read_source(spark, source_dir, "users").select(F.col("serial").alias("user_serial"), "email")
    courses = read_source(spark, source_dir, "courses").select(F.col("serial").alias("course_serial"), "title")
    reminders = due.join(users, "user_serial", "left").join(courses, "course_serial", "left").select(
        "serial", "user_serial", "course_serial", "email", "title", "due_at")
    return store.publish(reminders, f"{bought}/reminders", store.next_id(spark, f"{bought}/reminders"))
