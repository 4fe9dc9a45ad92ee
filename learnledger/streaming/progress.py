"""Streams over the progress feed: the current progress table, weekly activity and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnledger.functions.dates import micros_between, week_start
from learnledger.operators.activity import latest_progress
from learnledger.schemas import SOURCE_SCHEMAS
from learnledger.sources import store
from learnledger.streaming.feeds import feed, feed_path, run_to_end, stream_dir
from learnledger.streaming.summaries import log_by_month, refresh_summary

# Deliveries taken together, since every batch writes the table anew.
FILES_PER_BATCH = 1000


def stream_progress_latest(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maintain the current progress table from the progress feed.

    Every micro-batch joins the stored table, and the latest row per (user, course, content) (latest
    updated_at, ties by larger serial) goes into the table's next version. Redelivered rows, rows older
    than the stored one and a batch replayed after a restart therefore change nothing.
    """
    work_dir = work_dir or stream_dir(spark, "progress_latest", source_dir, "course_user_progress")
    table = f"{work_dir}/current"
    schema = SOURCE_SCHEMAS["course_user_progress"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = store.read_latest(spark, table)
        rows = batch if stored is None else batch.unionByName(stored)
        store.publish(latest_progress(rows).select(*schema.fieldNames()), table, store.next_id(spark, table))

    changes = feed(spark, source_dir, "course_user_progress", FILES_PER_BATCH)
    run_to_end(changes.writeStream.foreachBatch(merge), f"{work_dir}/checkpoint")
    current = store.read_latest(spark, table)
    return spark.createDataFrame([], schema) if current is None else current


def weekly_activity(activity: DataFrame) -> DataFrame:
    """Distinct learners and seconds per week; redelivered copies (same serial, so same week) count once."""
    once = activity.groupBy("week_start", "serial").agg(
        F.max("user_serial").alias("user_serial"), F.max("progress_duration").alias("progress_duration"))
    return once.groupBy("week_start").agg(
        F.count_distinct("user_serial").alias("active_learners"),
        F.coalesce(F.sum("progress_duration"), F.lit(0)).cast("long").alias("seconds"),
    )


def stream_weekly_active(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Weekly active learners and seconds from the progress feed, exact over everything delivered.

    The stream appends (week, serial, user, duration) to an activity log. Weeks in months with new rows
    are summarised again, so a late row counts in its own week.
    """
    work_dir = work_dir or stream_dir(spark, "active_by_month", source_dir, "course_user_progress")
    stream = feed(spark, source_dir, "course_user_progress").select(
        week_start("updated_at").alias("week_start"), "serial", "user_serial", "progress_duration")
    activity = log_by_month(stream, "week_start", f"{work_dir}/activity", f"{work_dir}/checkpoint")
    return refresh_summary(activity, weekly_activity, "week_start", f"{work_dir}/weeks")


def late_progress(rows: DataFrame, lateness_hours: float = 24.0, chunk_rows: int = 1_000_000) -> DataFrame:
    """Rows whose updated_at is more than ``lateness_hours`` before the latest updated_at delivered before them.

    ``rows`` carries a file-order position ``_pos``. The running maximum over file order
    is computed without a global sort: rows are cut into chunks of consecutive
    positions, each chunk's maximum is prefixed over the (few) chunks, and each chunk
    then runs its own window starting from the maximum of all chunks before it.
    """
    chunked = rows.withColumn("_chunk", F.floor(F.col("_pos") / chunk_rows))
    chunk_max = chunked.groupBy("_chunk").agg(F.max("updated_at").alias("_cmax"))
    before = chunk_max.select(
        "_chunk", F.max("_cmax").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    within = F.max("updated_at").over(
        Window.partitionBy("_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1))
    seen = chunked.join(F.broadcast(before), "_chunk").withColumn(
        "seen_max", F.greatest(within, F.col("_carry")))
    gap = micros_between("seen_max", "updated_at")
    return seen.where(gap > F.lit(int(lateness_hours * 3600 * 1_000_000))).select(
        "serial", "updated_at", "seen_max", (gap.cast("double") / F.lit(3_600_000_000.0)).alias("lateness_hours"))


def file_ordered(rows: DataFrame) -> DataFrame:
    """Add ``_pos``: position in delivery order, files by full path and rows by their index in the file.

    Files are ranked through the small table of distinct file names; the position packs
    (file rank, row index) into one long, which orders exactly like the pair.
    """
    files = rows.select("_file").distinct()
    ranked = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).alias("_rank"))
    return rows.join(F.broadcast(ranked), "_file").withColumn(
        "_pos", F.shiftleft(F.col("_rank").cast("long"), 40) + F.col("_row"))


def stream_late_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Progress rows delivered more than a day later than rows already seen, in delivery order.

    Delivery order is the order of the feed's files by full path and of rows within each file.
    """
    rows = (
        spark.read.schema(SOURCE_SCHEMAS["course_user_progress"])
        .parquet(feed_path(source_dir, "course_user_progress"))
        .select("serial", "updated_at", F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.row_index").alias("_row"))
    )
    return late_progress(file_ordered(rows))
