"""Matching the ledger with the employee roster on cleaned e-mail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnledger.functions.text import has_domain, normalize_email
from learnledger.operators.joins import null_safe_full_join
from learnledger.schemas import COMBINED_SCHEMA, ROSTER_COLUMNS
from learnledger.settings import DEFAULT_PROGRAMME, Programme
from learnledger.sources.tables import SourceError

# What the aggregating reports and the report filters read of the combined table.
REPORT_COLUMNS = ("transaction_id", "enroll_date", "name", "email", "title", "category_name", "voucher", "price",
                  "progress", "duration", "region")


def require_email(df: DataFrame, what: str) -> None:
    """Fail when a table has no email column: the two inputs cannot be matched."""
    if "email" not in df.columns:
        raise SourceError(f"{what} has no email column")


def clean_emails(df: DataFrame, staff_domain: str) -> DataFrame:
    """Normalise ``email`` and drop staff accounts; NULL and sub-domain e-mails stay."""
    cleaned = df.withColumn("email", normalize_email("email"))
    return cleaned.where(~has_domain(F.col("email"), staff_domain))


def roster_clean(roster: DataFrame, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The roster with e-mails cleaned and staff rows removed; repeats kept."""
    require_email(roster, "roster")
    return clean_emails(roster, programme.staff_domain).select(
        "email", *[c for c in roster.columns if c != "email"])


def _reconcile(ledger: DataFrame, right: DataFrame, programme: Programme, emails: DataFrame | None,
               spread_by: str | None = None) -> DataFrame:
    require_email(ledger, "ledger")
    left = clean_emails(ledger, programme.staff_domain)
    keys = None if emails is None else clean_emails(emails.select("email"), programme.staff_domain)
    return null_safe_full_join(left, right, "email", keys, spread_by)


def combined_table(ledger: DataFrame, roster: DataFrame, programme: Programme = DEFAULT_PROGRAMME,
                   emails: DataFrame | None = None) -> DataFrame:
    """Full outer join of ledger and roster on cleaned e-mail, NULL matching NULL.

    Every matching pair is one row (a roster e-mail listed twice doubles that person's
    ledger rows), and unmatched rows of either side are kept with the other side NULL.
    ``emails`` may give the ledger's e-mails from a cheaper source than the ledger.
    """
    listed = roster_clean(roster, programme).select("email", *ROSTER_COLUMNS)
    joined = _reconcile(ledger, listed, programme, emails, spread_by="transaction_id")
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in COMBINED_SCHEMA.fields])


def counted_table(ledger: DataFrame, roster: DataFrame, programme: Programme = DEFAULT_PROGRAMME,
                  roster_columns: Sequence[str] = ("region",), emails: DataFrame | None = None) -> DataFrame:
    """The combined table with equal roster rows counted instead of repeated, for reports that aggregate.

    Of the roster only ``roster_columns`` remain, and ``copies`` tells how many rows of the combined table a row
    stands for. NULL and blank e-mails, which pair each ledger row with each such roster row, give as
    many rows per purchase as there are regions, whatever the size of the roster.
    """
    counted = roster_clean(roster, programme).groupBy("email", *roster_columns).agg(F.count(F.lit(1)).alias("copies"))
    joined = _reconcile(ledger, counted, programme, emails)
    return joined.withColumn("copies", F.coalesce("copies", F.lit(1))).select(*ledger.columns, *roster_columns, "copies")


def count_equal_rows(combined: DataFrame) -> DataFrame:
    """The combined table reduced to ``REPORT_COLUMNS``, with equal rows counted in ``copies``, for reports that aggregate."""
    return combined.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def reconciliation_counts(ledger: DataFrame, roster: DataFrame,
                          programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Paired, ledger-only and roster-only rows of the combined table, without building it.

    Only per-key row counts are needed: a key with l ledger rows and r roster rows yields
    l x r pairs, or l (or r) unmatched rows when the other side is empty.
    """
    require_email(ledger, "ledger")
    require_email(roster, "roster")

    def counts(df: DataFrame, name: str) -> DataFrame:
        cleaned = clean_emails(df.select("email"), programme.staff_domain)
        return cleaned.groupBy(F.col("email").isNull().alias("kn"), F.coalesce("email", F.lit("")).alias("kv")) \
            .agg(F.count(F.lit(1)).alias(name))

    per_key = counts(ledger, "l").join(counts(roster, "r"), ["kn", "kv"], "full") \
        .select("kn", "kv", F.coalesce("l", F.lit(0)).alias("l"), F.coalesce("r", F.lit(0)).alias("r"))
    both = (F.col("l") > 0) & (F.col("r") > 0)
    out_rows = F.when(both, F.col("l") * F.col("r")).otherwise(F.col("l") + F.col("r"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(both, F.col("l") * F.col("r"))), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("r") == 0, F.col("l"))), F.lit(0)).cast("long").alias("ledger_only_rows"),
        F.coalesce(F.sum(F.when(F.col("l") == 0, F.col("r"))), F.lit(0)).cast("long").alias("roster_only_rows"),
        F.coalesce(F.sum(F.when(F.col("kn"), out_rows)), F.lit(0)).cast("long").alias("null_email_rows"),
        F.coalesce(F.sum(F.when(~F.col("kn") & (F.col("kv") == ""), out_rows)), F.lit(0))
        .cast("long").alias("blank_email_rows"),
    )


def employees_not_enrolled(roster: DataFrame, ledger: DataFrame,
                           programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Roster rows (staff excluded, repeats kept) whose cleaned e-mail no ledger row has: the outreach list."""
    listed = roster_clean(roster, programme).where(F.col("email").isNotNull() & (F.col("email") != ""))
    bought = ledger.select(normalize_email("email").alias("email")).where(F.col("email").isNotNull()).distinct()
    return listed.join(bought, "email", "left_anti").select("email", "employee_no", "region", "work_unit", "position")


def region_transfers(roster: DataFrame, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """All roster rows of employees (cleaned, non-empty e-mails) listed under two or more regions, with the count."""
    listed = roster_clean(roster, programme).where(F.col("email").isNotNull() & (F.col("email") != ""))
    regions = listed.groupBy("email").agg(F.count_distinct("region").alias("region_count")).where("region_count >= 2")
    return listed.join(regions, "email").select(
        "email", "employee_no", "region", "work_unit", "position", "region_count")


def updated_history(roster: DataFrame, history: DataFrame | None, now: Column,
                    programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The dated history of the roster after a run at ``now``.

    Every distinct roster row has a row per unbroken period on the roster; ``valid_to`` is NULL while it is
    listed. NULL cells equal each other. A period that would end when it began is left out.
    """
    listed = roster_clean(roster, programme)
    columns, none = listed.columns, F.lit(None).cast("timestamp_ntz")
    rows = listed.select("*", none.alias("valid_from"), F.lit(True).alias("listed"))
    if history is not None:
        rows = rows.unionByName(history.where("valid_to is null").select(*columns, "valid_from", F.lit(False).alias("listed")))
    periods = rows.groupBy(*columns).agg(F.max("valid_from").alias("since"), F.bool_or("listed").alias("listed")).select(
        *columns, F.coalesce("since", now).alias("valid_from"), F.when(~F.col("listed"), now).alias("valid_to"))
    periods = periods.where("valid_to is null or valid_from < valid_to")
    return periods if history is None else history.where("valid_to is not null").unionByName(periods)
