"""Summaries of a stream's log that are brought up to date month by month.

The log is written by Spark's exactly-once file sink and partitioned by month. It only grows, so a month
that still has the same number of rows has not changed and keeps its stored figures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.sources import store
from learnledger.streaming.feeds import run_to_end

MONTH = "month"


def log_by_month(stream: DataFrame, day_col: str, log_dir: str, checkpoint: str) -> DataFrame:
    """Append all new rows of ``stream`` to the log, filed under the month of ``day_col``; return the whole log."""
    dated = stream.withColumn(MONTH, F.trunc(day_col, "month"))
    run_to_end(dated.writeStream.format("parquet").partitionBy(MONTH).option("path", log_dir), checkpoint)
    return stream.sparkSession.read.schema(dated.schema).parquet(log_dir)


def refresh_summary(log: DataFrame, summarise: Callable[[DataFrame], DataFrame], day_col: str, table: str) -> DataFrame:
    """The summary of ``log``, with only the months read that have got rows since the last version of ``table``.

    ``summarise`` gives one row for each ``day_col`` of its input. Months are compared by their number of rows,
    which needs no column of the log.
    """
    spark, stored = log.sparkSession, store.read_latest(log.sparkSession, table)
    logged = {r[MONTH]: r["logged"] for r in log.groupBy(MONTH).agg(F.count(F.lit(1)).alias("logged")).collect()}
    known = {} if stored is None else {r[MONTH]: r["logged"] for r in stored.select(MONTH, "logged").distinct().collect()}
    changed = [(month, rows) for month, rows in logged.items() if known.get(month) != rows]
    if stored is None or changed:
        months = [month for month, _ in changed]
        fresh = summarise(log.where(F.col(MONTH).isin(months))).withColumn(MONTH, F.trunc(day_col, "month")) \
            .join(spark.createDataFrame(changed, f"{MONTH} date, logged long"), MONTH)
        summary = fresh if stored is None else fresh.unionByName(stored.where(~F.col(MONTH).isin(months)))
        stored = store.publish(summary, table, store.next_id(spark, table))
    return stored.drop(MONTH, "logged")
