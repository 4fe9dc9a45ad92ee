"""Finding accounts that are no longer used and taking them out of every platform table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnledger.sources.tables import Sources

# Tables with rows about a user, and the name of their number on a receipt.
ABOUT_USERS = {
    "transactions": "transactions", "voucher_claims": "claims", "course_users": "enrollments",
    "course_user_progress": "progress_rows", "course_user_quiz_answers": "quiz_answers",
}


def _latest_time(df: DataFrame):
    """The latest time in any column of a row."""
    times = [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))]
    return F.greatest(*times, *times[:1])


def expired_accounts(src: Sources, as_of: dt.datetime, keep_months: int = 24) -> DataFrame:
    """Accounts whose latest trace in any table is older than ``keep_months``, with the rows that each table has of them.

    Each table is reduced to one row per user before the tables meet.
    """
    limit = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz") - F.make_ym_interval(F.lit(0), F.lit(keep_months))
    accounts = src["users"].select(F.col("serial").alias("user_serial"), _latest_time(src["users"]).alias("in_users"))
    for table, name in ABOUT_USERS.items():
        traces = src[table].where("user_serial is not null").groupBy("user_serial").agg(
            F.count(F.lit(1)).alias(name), F.max(_latest_time(src[table])).alias(f"in_{table}"))
        accounts = accounts.join(traces, "user_serial", "left")
    last_used = F.greatest("in_users", *[f"in_{table}" for table in ABOUT_USERS])
    return accounts.withColumn("last_used", last_used).where(F.col("last_used") < limit).select(
        "user_serial", "last_used", *[F.coalesce(name, F.lit(0)).alias(name) for name in ABOUT_USERS.values()])


def without_accounts(src: Sources, expired: DataFrame) -> dict[str, DataFrame]:
    """The platform tables without the rows of the expired accounts.

    Purchases stay, so that no spend is lost, but no longer name the user. All other rows are unchanged.
    """
    gone = expired.select("user_serial")
    tables = {"users": src["users"].join(gone.withColumnRenamed("user_serial", "serial"), "serial", "left_anti")}
    for table in ABOUT_USERS:
        tables[table] = src[table].join(gone, "user_serial", "left_anti")
    purchases = src["transactions"]
    marked = purchases.join(gone.withColumn("gone", F.lit(True)), "user_serial", "left")
    tables["transactions"] = marked.withColumn("user_serial", F.when(F.col("gone").isNull(), F.col("user_serial")))
    return {table: df.select(*src[table].columns) for table, df in tables.items()}
