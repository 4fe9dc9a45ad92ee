"""Scheduled jobs: snapshot refresh, report export, ledger upkeep, roster history and account erasure.

All stored outputs are versioned tables (see ``learnledger.sources.store``): a job
commits a new version only after every part of it is written, so a stopped or failed
run leaves the previous version readable and a rerun never sees half a result.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnledger.operators import erasure
from learnledger.operators import filters as flt
from learnledger.operators import ledger as led
from learnledger.operators import reports as rep
from learnledger.operators import roster as ros
from learnledger.operators.changes import changed_transactions, fingerprints
from learnledger.schemas import SOURCE_SCHEMAS
from learnledger.session import work_path
from learnledger.settings import DEFAULT_FILTERS, DEFAULT_PROGRAMME, Filters, Programme
from learnledger.sources import store
from learnledger.sources.tables import Sources

DAY_SECONDS = 86_400
RUN_TIME = dt.datetime(2026, 12, 1)


def _micros(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _store_for(spark: SparkSession, kind: str, source_dir: str) -> str:
    """A folder below the shared work folder, one per kind of table and source folder."""
    return work_path(spark, kind, hashlib.sha1(source_dir.encode()).hexdigest()[:16])


def validated_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Sources whose file footers are checked before anything is built from them."""
    return Sources(spark, source_dir=source_dir, validate=tuple(SOURCE_SCHEMAS))


# ---------------------------------------------------------------- snapshot of the combined table

def refresh_snapshot(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                     now: dt.datetime | None = None, ttl: int = DAY_SECONDS,
                     programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The combined table from a stored snapshot younger than ``ttl`` seconds, else rebuilt and stored.

    A rebuild validates every source first; a failed read or validation raises before
    anything is written, so the previous snapshot stays current and no empty table is
    ever stored in place of a failed read.
    """
    now = now or _now()
    store_dir = store_dir or _store_for(spark, "snapshots", source_dir)
    current = store.latest(spark, store_dir)
    if current is not None and _micros(now) - current.id < ttl * 1_000_000:
        return spark.read.parquet(f"{current.path}/data")
    src = validated_sources(spark, source_dir)
    path = work_path(spark, "ledger", unique=True)
    led.enrollment_ledger(src, programme).write.parquet(path)
    combined = ros.combined_table(spark.read.parquet(path), src["roster"], programme)
    return store.publish(combined, store_dir, _micros(now))


def snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current combined table, served from its snapshot (rebuilt at most once a day)."""
    return refresh_snapshot(spark, source_dir)


def counted_rows(spark: SparkSession, combined: DataFrame) -> DataFrame:
    """The stored combined table with equal rows counted, stored as well, for jobs that build many reports from it.

    NULL and blank e-mails pair each purchase with each such roster row; reports need those pairs only once per region.
    """
    path = work_path(spark, "counted", unique=True)
    ros.count_equal_rows(combined).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- nightly export

def build_reports(combined: DataFrame, filters: Filters = DEFAULT_FILTERS,
                  programme: Programme = DEFAULT_PROGRAMME, counted: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every report of the programme dashboard over one combined table.

    Reports that aggregate read ``counted``, the same table with equal rows counted, if it is given.
    """
    listing = flt.apply_filters(combined, filters)
    counted = combined if counted is None else counted
    filtered = flt.apply_filters(counted, filters)
    summary = rep.kpi_summary(counted, filters, programme)
    return {
        "kpi_summary": summary,
        "kpi_labels": rep.kpi_labels(summary),
        "spend_trend_weekly": rep.spend_trend(filtered, "week"),
        "spend_trend_monthly": rep.spend_trend(filtered, "month"),
        "region_adoption": rep.region_adoption(filtered),
        "top_titles": rep.top_titles(filtered),
        "top_categories": rep.top_categories(filtered),
        "titles_by_spend": rep.titles_by_spend(filtered),
        "top_learners": rep.top_learners(filtered),
        "filtered_listing": listing,
        "progress_detail": rep.progress_detail(listing),
        "filter_options": rep.filter_options(counted),
    }


def export_reports(spark: SparkSession, combined: DataFrame, out_dir: str, run_id: int,
                   filters: Filters = DEFAULT_FILTERS, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Write each report as a new version of its own folder and return (report, row_count).

    A rerun commits newer versions, which replace the earlier ones for every reader;
    nothing is appended. Any failing report fails the job before its version commits.
    """
    counts = []
    for name, df in build_reports(combined, filters, programme, counted_rows(spark, combined)).items():
        stored = store.publish(df, f"{out_dir.rstrip('/')}/{name}", run_id)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly export of every report from the current snapshot."""
    combined = snapshot(spark, source_dir)
    return export_reports(spark, combined, _store_for(spark, "reports", source_dir), _micros(_now()))


# ---------------------------------------------------------------- ledger maintenance

def _restricted(src: Sources, transaction_ids: DataFrame) -> Sources:
    """Sources whose transactions are limited to the given ids (a semi join, pushed to the scan)."""
    tx = src["transactions"].join(transaction_ids.select(F.col("transaction_id").alias("serial")),
                                  "serial", "left_semi")
    return src.with_table("transactions", tx)


def merge_ledger(stored: DataFrame, src: Sources, changed_ids: DataFrame,
                 programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The stored ledger with every row of a changed transaction replaced by its recomputed rows."""
    fresh = led.enrollment_ledger(_restricted(src, changed_ids), programme)
    kept = stored.join(changed_ids, "transaction_id", "left_anti")
    return kept.unionByName(fresh)


def ledger_upsert(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                  cutoff: dt.datetime = dt.datetime(2026, 6, 1), run_id: int | None = None,
                  programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Merge purchases changed after ``cutoff`` into the stored ledger and commit it as a new version.

    Changed transactions are those with updated_at after the cut-off (NULL never counts).
    When no ledger is stored yet, the full ledger is built, stored and returned.
    """
    store_dir = store_dir or _store_for(spark, "ledger", source_dir)
    src = Sources.from_dir(spark, source_dir)
    vid = run_id if run_id is not None else _micros(_now())
    stored = store.read_latest(spark, store_dir)
    if stored is None:
        return store.publish(led.enrollment_ledger(src, programme), store_dir, vid)
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    changed = src["transactions"].where(F.col("updated_at") > cut).select(
        F.col("serial").alias("transaction_id")).distinct()
    return store.publish(merge_ledger(stored, src, changed, programme), store_dir, vid)


def incremental_ledger_refresh(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                               run_id: int | None = None, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Bring the stored ledger up to date with the sources, recomputing only affected transactions.

    The ledger and the fingerprints of the sources it reflects are written into one version
    and committed together, so the fingerprints are the checkpoint of processed changes: a
    run stopped before its commit is simply repeated from the previous version, losing and
    repeating nothing, because merging replaces whole transactions. A version without
    comparable fingerprints is replaced by a full build.
    """
    state_dir = state_dir or _store_for(spark, "incremental_ledger", source_dir)
    src = Sources.from_dir(spark, source_dir)
    current = store.latest(spark, state_dir)
    vid = run_id if run_id is not None else _micros(_now())
    path = store.write_version(fingerprints(src), state_dir, vid, "fingerprints")
    prints = spark.read.parquet(f"{path}/fingerprints")
    previous = None
    if current is not None and store.exists(spark, f"{current.path}/fingerprints"):
        previous = spark.read.parquet(f"{current.path}/fingerprints")
    if previous is None or previous.columns != prints.columns:
        ledger = led.enrollment_ledger(src, programme)
    else:
        stored = spark.read.parquet(f"{current.path}/data")
        ledger = merge_ledger(stored, src, changed_transactions(src, previous, prints), programme)
    store.write_version(ledger, state_dir, vid, "data")
    store.commit(spark, path)
    return spark.read.parquet(f"{path}/data")


# ---------------------------------------------------------------- people

def roster_history(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                   now: dt.datetime = RUN_TIME, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Add the current roster to its stored history and return the whole history.

    The sponsor overwrites the roster in place; the history tells joiners, leavers and transfers apart.
    ``now`` must not lie before an earlier run. A failed run leaves the stored history as it is.
    """
    store_dir = store_dir or _store_for(spark, "roster_history", source_dir)
    run = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    history = ros.updated_history(Sources.from_dir(spark, source_dir)["roster"], store.read_latest(spark, store_dir), run, programme)
    return store.publish(history, store_dir, store.next_id(spark, store_dir))


def expired_account_erasure(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            as_of: dt.datetime = RUN_TIME, keep_months: int = 24) -> DataFrame:
    """Write the platform tables without accounts unused for two years and return a receipt per account.

    The tables go to a new folder, ``<table>.parquet`` each, so the folder can replace the source.
    """
    out_dir = out_dir or work_path(spark, "erased", unique=True)
    src = Sources.from_dir(spark, source_dir)
    erasure.expired_accounts(src, as_of, keep_months).write.parquet(f"{out_dir}/receipts")
    receipts = spark.read.parquet(f"{out_dir}/receipts")
    for table, df in erasure.without_accounts(src, receipts).items():
        df.write.parquet(f"{out_dir}/{table}.parquet")
    return receipts
