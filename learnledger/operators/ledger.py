"""The enrollment ledger: eleven platform tables reduced to one row per settled
sponsored purchase and completion flag.

The ledger's definition joins enrollments, progress, voucher claims, course sections
and course contents side by side, so the summed learning time is multiplied by the
number of enrollment rows, claims, sections and contents ("fan-out"). Building that
product would grow with the square of the activity on hot courses, so every one-to-many
input is reduced to its key first and the multiplier is applied arithmetically:

    duration = sum(progress_duration) x e x max(1, claims) x max(1, sections) x max(1, contents)

MIN, MAX and the mean are unaffected by uniform repetition. ``serial`` is assumed to
identify a row in every table that has one; progress rows sharing a serial are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.functions.numbers import WIDE, round_ratio_half_away_1dp
from learnledger.functions.text import completion_status, content_matches
from learnledger.settings import DEFAULT_PROGRAMME, Programme
from learnledger.sources.tables import Sources

SUCCEEDED = "SUCCEEDED"


def is_settled(status: str = "status", invoice: str = "invoice_id"):
    """Status exactly 'SUCCEEDED' (case and spaces matter) with an invoice."""
    return (F.col(status) == F.lit(SUCCEEDED)) & F.col(invoice).isNotNull()


def settled_transactions(transactions: DataFrame) -> DataFrame:
    """Purchases that completed payment; all columns unchanged."""
    return transactions.where(is_settled())


def sponsored_vouchers(vouchers: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Voucher rows whose code is exactly one of the sponsored codes: voucher_serial, code."""
    return vouchers.where(F.col("code").isin(list(codes))).select(
        F.col("serial").alias("voucher_serial"), "code"
    )


def sponsored_transactions(transactions: DataFrame, vouchers: DataFrame,
                           programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Settled purchases made with a sponsored voucher code, with that code.

    The voucher catalogue filtered to the sponsored codes is tiny; the planner broadcasts
    it on its size estimate, so the purchase table is not shuffled for this step.
    """
    codes = sponsored_vouchers(vouchers, programme.codes)
    return (
        settled_transactions(transactions)
        .join(codes, "voucher_serial", "inner")
        .select("serial", "created_at", "user_serial", "course_serial", "voucher_serial", "code",
                *[c for c in transactions.columns
                  if c not in ("serial", "created_at", "user_serial", "course_serial", "voucher_serial")])
    )


def distinct_progress(progress: DataFrame) -> DataFrame:
    """Progress rows with redelivered copies (same serial) counted once and NaN scores as NULL.

    Copies are identical, so one row per serial is kept. Learner and course are grouping keys as
    well, so rows that are already partitioned by them are not shuffled again.
    """
    keys = ["user_serial", "course_serial", "serial"]
    others = [c for c in progress.columns if c not in keys]
    return (
        progress.groupBy(*keys)
        .agg(*[F.max(c).alias(c) for c in others])
        .withColumn("score", F.when(~F.isnan("score"), F.col("score")))
        .select(*progress.columns)
    )


def progress_by_enrollment(progress: DataFrame) -> DataFrame:
    """Per (user_serial, course_serial): activity span, exact progress and duration sums, best score."""
    p = distinct_progress(progress)
    return p.groupBy("user_serial", "course_serial").agg(
        F.min("created_at").alias("first_activity"),
        F.max("updated_at").alias("last_activity"),
        F.sum(F.col("progress_percentage").cast("long")).alias("pct_sum"),
        F.count("progress_percentage").alias("pct_count"),
        F.sum("progress_duration").alias("duration_sum"),
        F.max("score").alias("best_score"),
        F.count(F.lit(1)).alias("content_rows"),
    )


def enrollment_flags(course_users: DataFrame) -> DataFrame:
    """Per (user_serial, course_serial, is_accomplished): e = enrollment rows; NULL is a flag value."""
    return course_users.groupBy("user_serial", "course_serial", "is_accomplished").agg(
        F.count(F.lit(1)).alias("e")
    )


def claims_by_user(claims: DataFrame, voucher_serials: DataFrame | None = None) -> DataFrame:
    """Per user_serial: a map voucher_serial -> claim rows (repeats counted).

    Restricting to the sponsored vouchers bounds each map by the number of sponsored
    voucher rows, so the map joins to users on the user key alone.
    """
    if voucher_serials is not None:
        claims = claims.join(voucher_serials.select("voucher_serial"), "voucher_serial", "left_semi")
    per_pair = claims.groupBy("user_serial", "voucher_serial").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("user_serial").agg(
        F.map_from_entries(F.collect_list(F.struct("voucher_serial", "n"))).alias("claims")
    )


def course_structure(sections: DataFrame, contents: DataFrame) -> DataFrame:
    """Per course: section rows, content rows, and whether any content title contains 'pre' / 'post'."""
    s = sections.groupBy("course_serial").agg(F.count(F.lit(1)).alias("n_sections"))
    c = contents.groupBy("course_serial").agg(
        F.count(F.lit(1)).alias("n_contents"),
        F.coalesce(F.bool_or(content_matches("title", "pre")), F.lit(False)).alias("has_pre"),
        F.coalesce(F.bool_or(content_matches("title", "post")), F.lit(False)).alias("has_post"),
    )
    return s.join(c, "course_serial", "full")


def course_catalogue(courses: DataFrame, categories: DataFrame, sections: DataFrame,
                     contents: DataFrame) -> DataFrame:
    """One row per course with its category name and structure counts (a fixed-size lookup)."""
    cats = categories.select(F.col("serial").alias("category_serial"), F.col("name").alias("category_name"))
    structure = course_structure(sections, contents).withColumnRenamed("course_serial", "c_serial")
    return (
        courses.select(F.col("serial").alias("c_serial"), "title", "category_serial",
                       F.col("price_normal").alias("price"))
        .join(cats, "category_serial", "left")
        .join(structure, "c_serial", "left")
        .select("c_serial", "title", "category_name", "price",
                F.coalesce("n_sections", F.lit(0)).alias("n_sections"),
                F.coalesce("n_contents", F.lit(0)).alias("n_contents"),
                F.coalesce("has_pre", F.lit(False)).alias("has_pre"),
                F.coalesce("has_post", F.lit(False)).alias("has_post"))
    )


def quiz_totals(answers: DataFrame) -> DataFrame:
    """Per (user_serial, course_serial) in the answers: rows, answered rows and correct answers."""
    return answers.groupBy("user_serial", "course_serial").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count("is_correct").alias("answered"),
        F.sum(F.col("is_correct").cast("long")).alias("total_correct"),
    )


def ledger_parts(sources: Sources, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The ledger rows with every multiplier and per-key aggregate still visible.

    One row per sponsored transaction and distinct enrollment flag (one NULL-flag row
    when the transaction has no enrollment row).
    """
    vouchers = sponsored_vouchers(sources["vouchers"], programme.codes)
    tx = (
        settled_transactions(sources["transactions"])
        .join(vouchers, "voucher_serial", "inner")
        .select(F.col("serial").alias("transaction_id"), F.col("created_at").alias("enroll_date"),
                "user_serial", "course_serial", "voucher_serial", F.col("code").alias("voucher"))
    )
    catalogue = course_catalogue(
        sources["courses"], sources["categories"], sources["course_sections"], sources["course_contents"])
    wanted = tx.select("user_serial", "course_serial").distinct()
    tx = tx.join(catalogue, tx.course_serial == catalogue.c_serial, "left")

    # Enrollment rows use the transaction's own keys, so they survive a missing user or
    # course; progress is reachable only through an enrollment row.
    flags = enrollment_flags(sources["course_users"])
    progress = sources["course_user_progress"].join(wanted, ["user_serial", "course_serial"], "left_semi")
    per_enrollment = progress_by_enrollment(progress)
    enrolled = flags.join(per_enrollment, ["user_serial", "course_serial"], "left")
    quiz = quiz_totals(sources["course_user_quiz_answers"]).select(
        "user_serial", "course_serial", "total_correct")
    tx = (
        tx.join(enrolled, ["user_serial", "course_serial"], "left")
        .join(quiz, ["user_serial", "course_serial"], "left")
    )

    users = sources["users"].select(
        F.col("serial").alias("u_serial"), F.col("full_name").alias("name"), "phone_number", "email")
    users = users.join(claims_by_user(sources["voucher_claims"], vouchers)
                       .withColumnRenamed("user_serial", "u_serial"), "u_serial", "left")
    tx = tx.join(users, tx.user_serial == users.u_serial, "left")

    found_user = F.col("u_serial").isNotNull()
    found_course = F.col("c_serial").isNotNull()
    claims = F.when(found_user, F.coalesce(F.try_element_at(F.col("claims"), F.col("voucher_serial")), F.lit(0)))
    return tx.select(
        "transaction_id", "is_accomplished", "enroll_date", "name", "phone_number", "email", "title",
        "category_name", "voucher", "price", "user_serial", "course_serial", "voucher_serial",
        F.col("first_activity").alias("created_at"), F.col("last_activity").alias("updated_at"),
        "pct_sum", "pct_count", "duration_sum", "best_score",
        F.coalesce("e", F.lit(0)).cast("long").alias("e"),
        F.coalesce(claims, F.lit(0)).cast("long").alias("claims"),
        F.coalesce("n_sections", F.lit(0)).cast("long").alias("sections"),
        F.coalesce("n_contents", F.lit(0)).cast("long").alias("contents"),
        F.when(found_user & found_course, F.col("total_correct")).alias("total_correct_answers"),
        F.coalesce("has_pre", F.lit(False)).alias("has_pre"),
        F.coalesce("has_post", F.lit(False)).alias("has_post"),
    )


def buyer_emails(sources: Sources, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The distinct e-mails that the ledger has, as stored, from purchases and users alone."""
    buyers = sponsored_transactions(sources["transactions"], sources["vouchers"], programme).select(
        F.col("user_serial").alias("serial")).distinct()
    return buyers.join(sources["users"].select("serial", "email"), "serial", "left").select("email").distinct()


def fanout_factor():
    """e x max(1, claims) x max(1, sections) x max(1, contents); NULL without an enrollment row."""
    return F.when(
        F.col("e") > 0,
        F.col("e") * F.greatest(F.lit(1), "claims") * F.greatest(F.lit(1), "sections")
        * F.greatest(F.lit(1), "contents"),
    ).cast("long")


def repeated_duration():
    """The learning time that the ledger reports; the product can exceed 64 bits."""
    return F.round((F.col("duration_sum").cast(WIDE) * fanout_factor()).cast("double"), 1)


def enrollment_ledger(sources: Sources, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The 18-column enrollment ledger keyed by (transaction_id, is_accomplished)."""
    parts = ledger_parts(sources, programme)
    return parts.select(
        "transaction_id", F.col("is_accomplished").cast("int").alias("is_accomplished"), "enroll_date",
        "name", "phone_number", "email", "title", "category_name", "voucher", "price",
        "created_at", "updated_at",
        round_ratio_half_away_1dp(F.col("pct_sum"), F.col("pct_count")).alias("progress"),
        repeated_duration().alias("duration"),
        F.col("total_correct_answers").cast("long").alias("total_correct_answers"),
        completion_status("is_accomplished").alias("status"),
        F.when(F.col("has_pre"), F.col("best_score")).alias("pre_test"),
        F.when(F.col("has_post"), F.col("best_score")).alias("post_test"),
    )


def duration_fanout_audit(sources: Sources, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """For each ledger row: true seconds, the repetition factor, and the inflated duration."""
    parts = ledger_parts(sources, programme)
    return parts.select(
        "transaction_id", F.col("is_accomplished").cast("int").alias("is_accomplished"),
        F.col("duration_sum").cast("long").alias("true_seconds"),
        fanout_factor().alias("factor"),
        repeated_duration().alias("ledger_duration"),
    )
