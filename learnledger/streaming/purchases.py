"""Streams over the purchase feed: daily sponsored totals and budget alerts.

The stream itself is stateless: settled sponsored purchases are enriched with their
voucher code and list price (both fixed lookups) and appended to a purchase log by
Spark's file sink, whose own commit log makes every micro-batch land exactly once,
also after a stop and restart. Daily totals are brought up to date for the months with new
purchases, so a late purchase updates its day and can move an alert earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnledger.operators.ledger import is_settled, sponsored_vouchers
from learnledger.settings import DEFAULT_PROGRAMME, Programme
from learnledger.sources import store
from learnledger.sources.tables import read_source
from learnledger.streaming.feeds import feed, stream_dir
from learnledger.streaming.summaries import MONTH, log_by_month, refresh_summary

THRESHOLDS = (0.5, 0.75, 0.9, 1.0)


def sponsored_purchases(transactions: DataFrame, vouchers: DataFrame, courses: DataFrame,
                        programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Settled sponsored purchases with day, buyer and list price (stream or batch)."""
    codes = sponsored_vouchers(vouchers, programme.codes)
    prices = courses.select(F.col("serial").alias("course_serial"), F.col("price_normal").alias("price"))
    return (
        transactions.where(is_settled())
        .join(codes, "voucher_serial", "inner")
        .join(prices, "course_serial", "left")
        .select(F.to_date("created_at").alias("day"), "serial", "created_at", "user_serial", "price")
    )


def log_purchases(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                  programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Append every new settled sponsored purchase of the feed to the purchase log; return the log, filed by month."""
    stream = sponsored_purchases(
        feed(spark, source_dir, "transactions"), read_source(spark, source_dir, "vouchers"),
        read_source(spark, source_dir, "courses"), programme)
    return log_by_month(stream, "day", log_dir, checkpoint)


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and list-price spend per day."""
    return purchases.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_serial").alias("buyers"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("long").alias("spend"),
    )


def budget_alerts(purchases: DataFrame, daily: DataFrame, budget: int, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """For each threshold share of the budget reached, the purchase at which spend crossed it.

    Purchases are ordered by (created_at, serial) and priced at list price (NULL as 0).
    The running total is found without a global ordering, by narrowing in steps: the totals
    in ``daily`` (a window over the calendar) give the spend before each day and so the day
    on which each threshold is crossed; hour totals of those days give the crossing
    hour; only the purchases of that hour are then ordered, one window per threshold.
    Of ``purchases``, which are filed by month, only the months of those days are read.
    """
    priced = purchases.select(
        MONTH, F.to_date("created_at").alias("day"), F.hour("created_at").alias("hour"),
        "serial", "created_at", F.coalesce("price", F.lit(0)).alias("price"))
    targets = F.array(*[F.lit(float(t)) for t in thresholds])

    def crosses(before: str, amount: str):
        return F.filter(targets, lambda t: (F.col(before) < t * budget) & (F.col(before) + F.col(amount) >= t * budget))

    day_before = F.coalesce(F.sum("spend").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = daily.select("day", "spend", day_before.alias("before"))
    crossing_days = days.select("day", "before", F.explode(crosses("before", "spend")).alias("threshold"))

    # At most one day for each threshold.
    dates = [r.day for r in crossing_days.select("day").distinct().collect()]
    priced = priced.where(F.col(MONTH).isin([day.replace(day=1) for day in dates]) & F.col("day").isin(dates))
    hourly = priced \
        .groupBy("day", "hour").agg(F.sum("price").alias("hour_spend"))
    within_day = Window.partitionBy("threshold", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.join(crossing_days, "day").select(
        "threshold", "day", "hour", "hour_spend",
        (F.col("before") + F.coalesce(F.sum("hour_spend").over(within_day), F.lit(0))).alias("hour_before"))
    crossing_hours = hours.where(
        (F.col("hour_before") < F.col("threshold") * budget)
        & (F.col("hour_before") + F.col("hour_spend") >= F.col("threshold") * budget)
    ).select("threshold", "day", "hour", "hour_before")

    rows = priced.join(crossing_hours, ["day", "hour"])
    order = Window.partitionBy("threshold").orderBy("created_at", "serial")
    running = F.col("hour_before") + F.sum("price").over(order.rowsBetween(Window.unboundedPreceding, 0))
    reached = rows.withColumn("cumulative_spend", running).where(
        F.col("cumulative_spend") >= F.col("threshold") * budget)
    first = reached.groupBy("threshold").agg(
        F.min(F.struct("created_at", "serial", "cumulative_spend")).alias("_first"))
    return first.select(
        "threshold", F.col("_first.created_at").alias("crossed_at"),
        F.col("_first.serial").alias("transaction_id"),
        F.col("_first.cumulative_spend").cast("long").alias("cumulative_spend"))


def stream_daily_sponsored(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                           programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Run the purchase stream to the end of its feed and bring the stored daily totals up to date."""
    work_dir = work_dir or stream_dir(spark, "sponsored_by_month", source_dir, "transactions")
    log = log_purchases(spark, source_dir, f"{work_dir}/purchases", f"{work_dir}/checkpoint", programme)
    return refresh_summary(log, daily_totals, "day", f"{work_dir}/daily")


def stream_budget_alerts(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                         programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Run the purchase stream to the end of its feed; record newly reached thresholds once; return all alerts."""
    work_dir = work_dir or stream_dir(spark, "alerts_by_month", source_dir, "transactions")
    log = log_purchases(spark, source_dir, f"{work_dir}/purchases", f"{work_dir}/checkpoint", programme)
    daily = refresh_summary(log, daily_totals, "day", f"{work_dir}/daily")
    alerts = budget_alerts(log, daily, programme.budget)
    emitted = store.read_latest(spark, f"{work_dir}/emitted")
    fresh = alerts.select("threshold") if emitted is None else \
        alerts.select("threshold").join(emitted.select("threshold"), "threshold", "left_anti")
    all_emitted = fresh if emitted is None else emitted.select("threshold").unionByName(fresh)
    store.publish(all_emitted, f"{work_dir}/emitted", store.next_id(spark, f"{work_dir}/emitted"))
    return store.publish(alerts, f"{work_dir}/alerts", store.next_id(spark, f"{work_dir}/alerts"))
