"""Analyses of the platform sources: activity, quizzes, vouchers, payments and data quality.

Each job takes a SparkSession and the folder of source tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnledger.operators import activity as act
from learnledger.operators import commerce as com
from learnledger.operators import ledger as led
from learnledger.operators import quality as qual
from learnledger.operators import roster as ros
from learnledger.plans.programme import ledger_of, sources, store
from learnledger.schemas import SOURCE_SCHEMAS
from learnledger.session import work_path
from learnledger.sources.tables import read_raw, source_path


def quiz_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer rows, answered rows and correct answers per learner and course."""
    return led.quiz_totals(sources(spark, source_dir)["course_user_quiz_answers"])


def activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and latest activity and content rows per learner and course."""
    return act.activity_span(sources(spark, source_dir)["course_user_progress"])


def enrollment_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean progress per learner and course, rounded as the ledger rounds it, and whether it is complete."""
    return act.enrollment_progress(sources(spark, source_dir)["course_user_progress"])


def true_learning_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds and hours actually spent per learner and course, each progress row counted once."""
    return act.true_learning_duration(sources(spark, source_dir)["course_user_progress"])


def assessment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-test and post-test values per learner and course as the ledger defines them."""
    src = sources(spark, source_dir)
    return act.assessment_scores(src["course_user_progress"], src["course_sections"], src["course_contents"])


def latest_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deduplicated current progress table, written and read back."""
    current = act.latest_progress(sources(spark, source_dir)["course_user_progress"])
    return store(current, work_path(spark, "latest_progress", unique=True))


def weekly_active_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active learners, courses and seconds per week of progress updates."""
    return act.weekly_active_learners(sources(spark, source_dir)["course_user_progress"])


def learner_activity_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each learner's longest run of consecutive active weeks."""
    return act.learner_activity_streaks(sources(spark, source_dir)["course_user_progress"])


def enrollment_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of first enrollment and the share active in each later month."""
    src = sources(spark, source_dir)
    return act.enrollment_cohort_retention(src["course_users"], src["course_user_progress"])


def content_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learners reaching and finishing each content item, in course order."""
    src = sources(spark, source_dir)
    return act.content_dropoff(src["course_contents"], src["course_user_progress"])


def quiz_accuracy_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quiz accuracy and learners per course."""
    src = sources(spark, source_dir)
    return act.quiz_accuracy_by_course(src["course_user_quiz_answers"], src["courses"])


def quiz_accuracy_by_learner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quiz accuracy, courses and questions per learner."""
    return act.quiz_accuracy_by_learner(sources(spark, source_dir)["course_user_quiz_answers"])


def course_completion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalogue course: enrolled, flagged-finished and progress-complete learners and the rate."""
    src = sources(spark, source_dir)
    return act.course_completion_rates(src["courses"], src["course_users"], src["course_user_progress"])


def voucher_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per voucher: claims, claimants, settled purchases, buyers, list-price spend and quota used."""
    src = sources(spark, source_dir)
    return com.voucher_usage(src["vouchers"], src["voucher_claims"], src["transactions"], src["courses"])


def claims_without_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voucher claims that never became a settled purchase with that voucher."""
    src = sources(spark, source_dir)
    return com.claims_without_purchase(src["voucher_claims"], src["transactions"], src["vouchers"])


def purchases_without_claim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sponsored purchases whose buyer filed no claim for the voucher."""
    src = sources(spark, source_dir)
    return com.purchases_without_claim(src["transactions"], src["vouchers"], src["voucher_claims"])


def repeat_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learners who started several purchases of one course, and how the attempts ended."""
    return com.repeat_purchases(sources(spark, source_dir)["transactions"])


def payment_outcomes_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase attempts per month by outcome, with the failure rate."""
    return com.payment_outcomes_monthly(sources(spark, source_dir)["transactions"])


def category_spend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger spend and purchases per category and month."""
    return com.category_spend_monthly(ledger_of(spark, source_dir))


def status_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows where the finished flag and the progress-based completion disagree."""
    return com.status_disagreement(ledger_of(spark, source_dir))


def time_to_first_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per title, how many days after purchase learners start."""
    return com.time_to_first_activity(ledger_of(spark, source_dir))


def time_to_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per title, mean and median days from purchase to the last activity of completed purchases."""
    return com.time_to_completion(ledger_of(spark, source_dir))


def stalled_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unfinished sponsored enrollments idle for 30 days before 2026-12-01."""
    return com.stalled_enrollments(ledger_of(spark, source_dir))


def employees_not_enrolled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster employees without any sponsored purchase: the outreach list."""
    src = sources(spark, source_dir)
    return ros.employees_not_enrolled(src["roster"], led.enrollment_ledger(src))


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and values of each id column that point at missing rows."""
    return qual.dangling_references(sources(spark, source_dir))


def duplicate_roster_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster e-mails listed more than once, with their regions."""
    return qual.duplicate_roster_emails(sources(spark, source_dir)["roster"])


def shared_email_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """User accounts sharing one cleaned e-mail."""
    return qual.shared_email_accounts(sources(spark, source_dir)["users"])


def duplicate_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learner and course pairs enrolled more than once."""
    return qual.duplicate_enrollments(sources(spark, source_dir)["course_users"])


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every source as read, setting redelivered progress rows aside in the work folder."""
    stored = {name: read_raw(spark, source_dir, name).schema for name in SOURCE_SCHEMAS}
    declared = {name: spark.read.schema(schema).parquet(source_path(source_dir, name))
                for name, schema in SOURCE_SCHEMAS.items()}
    report = qual.source_validation(declared, stored)
    progress = sources(spark, source_dir)["course_user_progress"]
    qual.redelivered_progress(progress).write.mode("overwrite").parquet(
        work_path(spark, "quarantine", "redelivered_progress", unique=True))
    return report


def course_catalogue_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses with catalogue problems (missing category, padded or NULL title, NULL or zero price, shared title)."""
    src = sources(spark, source_dir)
    return qual.course_catalogue_health(src["courses"], src["categories"])


def claim_to_purchase_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per voucher, days from a learner's first claim to their first settled purchase with it."""
    src = sources(spark, source_dir)
    return com.claim_to_purchase_latency(src["voucher_claims"], src["transactions"], src["vouchers"])


def enrollments_outside_programme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment rows without a settled sponsored purchase of the course."""
    src = sources(spark, source_dir)
    return com.enrollments_outside_programme(src["course_users"], src["transactions"], src["vouchers"])
