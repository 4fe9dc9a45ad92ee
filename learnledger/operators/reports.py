"""Reports over the combined table: KPIs, spend trends, funnels and rankings.

Distinct-person counts are computed in two aggregation steps: first one row per
(group, e-mail) with its flags, then counts per group. Both steps combine map-side,
so a region or e-mail holding a large share of the rows never lands whole in one task,
and several conditional distinct counts cost one pass instead of an ``Expand``.

Reports read the combined table itself or its counted form, in which a row stands for ``copies``
equal rows. ``within`` names columns that divide the rows into views; each view gets its own report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnledger.functions.dates import month_label, month_start, week_label, week_start
from learnledger.functions.labels import (
    compact_amount, format_count, format_decimal, format_money, format_percent,
)
from learnledger.functions.numbers import (
    adoption_ratio, enrollment_pct, exact_mean_of_tenths, tenths, wide_tenths, zero_fill,
)
from learnledger.operators import filters as flt
from learnledger.operators.ranking import ordinal, running_sums, top_k
from learnledger.settings import DEFAULT_FILTERS, DEFAULT_PROGRAMME, Filters, Programme

COMPLETE = 100.0


def is_enrolled() -> Column:
    return F.col("transaction_id").isNotNull()


def is_complete() -> Column:
    return F.coalesce(F.col("progress") == F.lit(COMPLETE), F.lit(False))


def copies(df: DataFrame) -> Column:
    """How many rows of the combined table a row stands for."""
    return F.col("copies") if "copies" in df.columns else F.lit(1)


def _person_flags(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, e-mail), NULL e-mail included, with whether the person enrolled and completed."""
    return df.groupBy(*keys, "email").agg(
        F.bool_or(is_enrolled()).alias("enrolled"), F.bool_or(is_complete()).alias("completed"))


def funnel(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: headcount, enrolled and completed people (distinct non-null e-mails).

    The NULL e-mail stays a row of the first step, so a group holding only NULL
    e-mails still appears, with zero counts.
    """
    named = F.col("email").isNotNull()
    return _person_flags(df, keys).groupBy(*keys).agg(
        F.count("email").cast("long").alias("headcount"),
        F.count_if(named & F.col("enrolled")).cast("long").alias("enrolled"),
        F.count_if(named & F.col("completed")).cast("long").alias("completed"),
    )


# ---------------------------------------------------------------- headline figures

def headline_totals(df: DataFrame, keep: Column, within: Sequence[str] = ()) -> DataFrame:
    """Counts and exact sums behind the headline figures over the rows that ``keep`` accepts.

    ``spend`` covers every row. The rows are aggregated per e-mail first, then over all of them.
    """
    n = copies(df)
    per_email = df.groupBy(*within, "email").agg(
        F.bool_or(keep).alias("seen"),
        F.bool_or(keep & is_enrolled()).alias("enrolled"),
        F.sum(F.when(keep, tenths("progress") * n)).alias("progress_tenths"),
        F.sum(F.when(keep & F.col("progress").isNotNull(), n)).alias("progress_rows"),
        F.sum(F.when(keep, wide_tenths("duration") * n)).alias("duration_tenths"),
        F.sum(F.when(keep & F.col("voucher").isNotNull(), n)).alias("vouchers"),
        F.sum(F.col("price") * n).alias("spend"),
    )
    named = F.col("email").isNotNull()
    return per_email.groupBy(*within).agg(
        F.count_if(named & F.col("seen")).alias("headcount"),
        F.count_if(named & F.col("enrolled")).alias("enrolled"),
        *[F.sum(c).alias(c) for c in ("progress_tenths", "progress_rows", "duration_tenths", "vouchers", "spend")],
    )


def headline_figures(totals: DataFrame, programme: Programme = DEFAULT_PROGRAMME, within: Sequence[str] = ()) -> DataFrame:
    """The eight headline figures from their totals; a view without rows has zeros."""
    spend = zero_fill("spend")
    return totals.select(
        *within,
        zero_fill("headcount").alias("headcount"),
        zero_fill("enrolled").alias("enrolled"),
        enrollment_pct("enrolled", "headcount").alias("enrollment_pct"),
        exact_mean_of_tenths(F.col("progress_tenths"), F.col("progress_rows")).alias("average_progress"),
        (F.coalesce(F.col("duration_tenths"), F.lit(0)).cast("double") / F.lit(36000.0)).alias("learning_hours"),
        zero_fill("vouchers").alias("vouchers_redeemed"),
        spend.alias("spend"),
        (F.lit(programme.budget).cast("long") - spend).alias("remaining_budget"),
    )


def kpi_summary(combined: DataFrame, filters: Filters = DEFAULT_FILTERS,
                programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Headline figures in one row; spend ignores every filter, the rest read the filtered view.

    One scan of the combined table: the filter is evaluated per row inside the aggregates.
    """
    return headline_figures(headline_totals(combined, flt.predicate(filters)), programme)


def kpi_labels(summary: DataFrame) -> DataFrame:
    """The headline figures as display text."""
    return summary.select(
        format_count(F.col("headcount")).alias("headcount_label"),
        format_count(F.col("enrolled")).alias("enrolled_label"),
        format_percent(F.col("enrollment_pct")).alias("enrollment_label"),
        format_percent(F.col("average_progress")).alias("progress_label"),
        format_decimal(F.col("learning_hours"), 2).alias("hours_label"),
        format_count(F.col("vouchers_redeemed")).alias("vouchers_label"),
        format_money(F.col("spend")).alias("spend_label"),
        format_money(F.col("remaining_budget")).alias("remaining_label"),
    )


# ---------------------------------------------------------------- spend over time

def spend_trend(filtered: DataFrame, grain: str = "week", within: Sequence[str] = ()) -> DataFrame:
    """Spend per non-empty week (Monday to Sunday) or calendar month of purchase, time-ordered."""
    if grain not in ("week", "month"):
        raise ValueError("grain must be 'week' or 'month'")
    start = week_start("enroll_date") if grain == "week" else month_start("enroll_date")
    per_period = (
        filtered.where(F.col("enroll_date").isNotNull())
        .groupBy(*within, start.alias("period_start"))
        .agg(zero_fill(F.sum(F.col("price") * copies(filtered))).alias("spend"))
    )
    label = week_label("period_start") if grain == "week" else month_label("period_start")
    return per_period.select(
        *within, "period_start", label.alias("period"), "spend", compact_amount(F.col("spend")).alias("label")
    ).orderBy(*within, "period_start")


def cumulative_budget_burn(combined: DataFrame, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Daily spend with its running total and the budget left after each day.

    The running total is a prefix sum over days. Days are few (one row per calendar
    day), so after the per-day aggregation the ordered window runs over a small table.
    """
    from pyspark.sql import Window

    daily = (
        combined.where(F.col("enroll_date").isNotNull() & F.col("price").isNotNull())
        .groupBy(F.to_date("enroll_date").alias("day"))
        .agg(F.sum(F.col("price") * copies(combined)).cast("long").alias("spend"))
    )
    running = F.sum("spend").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select(
        "day", "spend", running.cast("long").alias("cumulative_spend"),
        (F.lit(programme.budget).cast("long") - running).cast("long").alias("remaining_budget"),
    )


def budget_exhaustion_date(burn: DataFrame, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The first day whose cumulative spend reached the budget, and the final total."""
    reached = F.col("cumulative_spend") >= F.lit(programme.budget)
    day_and_total = F.struct("day", "cumulative_spend")
    return burn.agg(
        F.min(F.when(reached, day_and_total)).alias("_first"),
        F.max(day_and_total).alias("_last"),
    ).select(
        F.col("_first.day").alias("exhausted_on"),
        F.col("_first.cumulative_spend").cast("long").alias("cumulative_spend"),
        zero_fill(F.col("_last.cumulative_spend")).alias("total_spend"),
    )


def budget_by_region(combined: DataFrame, budgets: DataFrame) -> DataFrame:
    """Allocated budget, spend, what remains and the share used, per non-null region of either table.

    Each side is reduced to one row per region before they meet.
    """
    spent = combined.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.sum(F.col("price") * copies(combined)).alias("spend"))
    given = budgets.where(F.col("region").isNotNull()).groupBy("region").agg(F.sum("amount").alias("allocated"))
    both = given.join(spent, "region", "full").select(
        "region", zero_fill("allocated").alias("allocated"), zero_fill("spend").alias("spend"))
    share = F.col("spend").cast("double") / F.when(F.col("allocated") > 0, F.col("allocated")).cast("double") * 100
    return both.select("region", "allocated", "spend", (F.col("allocated") - F.col("spend")).alias("remaining"),
                       share.alias("used_pct"))


# ---------------------------------------------------------------- rankings

def learners_by(filtered: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null e-mails per non-null value of ``key``."""
    return (
        filtered.where(F.col(key).isNotNull())
        .groupBy(*within, key)
        .agg(F.count_distinct("email").alias("learners"))
    )


def learners_by_key(filtered: DataFrame) -> DataFrame:
    """Distinct learners per title, per category and per region, all values, in one pass."""
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value"))
                     for d, c in (("title", "title"), ("category", "category_name"), ("region", "region"))])
    pairs = filtered.select("email", F.explode(dims).alias("_d")).select("_d.dimension", "_d.value", "email")
    return pairs.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count_distinct("email").alias("learners"))


def top_titles(filtered: DataFrame, k: int = 10, within: Sequence[str] = ()) -> DataFrame:
    """The k titles with the most distinct learners, ties by title."""
    return top_k(learners_by(filtered, "title", within), [F.desc("learners"), F.asc("title")], k, within=within)


def top_categories(filtered: DataFrame, k: int = 10, within: Sequence[str] = ()) -> DataFrame:
    """The k categories with the most distinct learners, ties by name."""
    return top_k(learners_by(filtered, "category_name", within), [F.desc("learners"), F.asc("category_name")], k, within=within)


def region_adoption(filtered: DataFrame, k: int = 20, within: Sequence[str] = ()) -> DataFrame:
    """The k regions with the largest headcount: enrolled, completed people and adoption ratio."""
    per_region = funnel(filtered.where(F.col("region").isNotNull()), [*within, "region"]).withColumn(
        "adoption", adoption_ratio("enrolled", "headcount"))
    return top_k(per_region, [F.desc("headcount"), F.asc("region")], k, within=within)


def titles_by_spend(filtered: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Every title with learners, mean list price and total spend, by spend descending.

    ``ordinal`` is the title's position in ascending title order, not its spend rank.
    """
    n = copies(filtered)
    per_title = (
        filtered.where(F.col("title").isNotNull())
        .groupBy(*within, "title")
        .agg(
            F.count_distinct("email").alias("learners"),
            F.sum(F.col("price") * n).alias("_sum"),
            F.sum(F.when(F.col("price").isNotNull(), n)).alias("_n"),
        )
        .select(
            *within, "title", "learners",
            F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")).alias("mean_price"),
            zero_fill("_sum").alias("spend"),
        )
    )
    if within:
        numbered = running_sums(per_title, within, ["title"], {"ordinal": F.lit(1)}).withColumn("ordinal", F.col("ordinal").cast("int"))
    else:
        numbered = ordinal(per_title, "title")
    return numbered.select(*within, "ordinal", "title", "learners", "mean_price", "spend").orderBy(
        *within, F.desc("spend"), F.asc("title"))


def top_learners(filtered: DataFrame, k: int = 10, within: Sequence[str] = ()) -> DataFrame:
    """The k (name, region) groups with the most completed rows; namesakes in a region merge."""
    n = copies(filtered)
    per_learner = (
        filtered.where(F.col("name").isNotNull() & F.col("region").isNotNull())
        .groupBy(*within, "name", "region")
        .agg(F.sum(F.when(F.col("title").isNotNull(), n)).alias("titles"), F.sum(F.when(is_complete(), n)).alias("completed"))
        .select(*within, "name", "region", zero_fill("titles").alias("titles"), zero_fill("completed").alias("completed"))
    )
    return top_k(per_learner, [F.desc("completed"), F.asc("name"), F.asc("region")], k, within=within)


def progress_detail(filtered: DataFrame) -> DataFrame:
    """Rows of the filtered view that name a course, with who, where, what and when."""
    return filtered.where(F.col("title").isNotNull()).select(
        "name", "email", "work_unit", "title", "updated_at", "status", "enroll_date", "voucher")


def filter_options(combined: DataFrame) -> DataFrame:
    """Sorted distinct non-null regions and categories of the unfiltered combined table, in one pass."""
    dims = F.array(F.struct(F.lit("region").alias("field"), F.col("region").alias("value")),
                   F.struct(F.lit("category").alias("field"), F.col("category_name").alias("value")))
    options = combined.select(F.explode(dims).alias("_d")).select("_d.field", "_d.value")
    return options.where(F.col("value").isNotNull()).distinct().orderBy("field", "value")


# ---------------------------------------------------------------- people and groups

def learner_scorecard(combined: DataFrame) -> DataFrame:
    """One line per enrolled e-mail: purchases, completions, mean progress, hours, spend, last activity."""
    n = copies(combined)
    rows = combined.where(
        F.col("email").isNotNull() & (F.col("email") != "") & F.col("transaction_id").isNotNull())
    return rows.groupBy("email").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct(F.when(is_complete(), F.col("transaction_id"))).alias("completed"),
        exact_mean_of_tenths(F.sum(tenths("progress") * n), F.sum(F.when(F.col("progress").isNotNull(), n))).alias("avg_progress"),
        (F.coalesce(F.sum(wide_tenths("duration") * n), F.lit(0)).cast("double") / F.lit(36000.0)).alias("learning_hours"),
        zero_fill(F.sum(F.col("price") * n)).alias("spend"),
        F.max("updated_at").alias("last_activity"),
    )


def work_unit_adoption(combined: DataFrame) -> DataFrame:
    """Headcount, enrolled, completed and adoption ratio for every non-null work unit."""
    return funnel(combined.where(F.col("work_unit").isNotNull()), ["work_unit"]).withColumn(
        "adoption", adoption_ratio("enrolled", "headcount"))


def region_category_matrix(combined: DataFrame) -> DataFrame:
    """Learners, purchases and completers per (region, category) pair with rows."""
    rows = combined.where(F.col("region").isNotNull() & F.col("category_name").isNotNull())
    return rows.groupBy("region", "category_name").agg(
        F.count_distinct("email").alias("learners"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct(F.when(is_complete(), F.col("email"))).alias("completed"),
    )


def region_monthly_funnel(combined: DataFrame) -> DataFrame:
    """Enrolled and completing people and spend per region and month of purchase."""
    rows = combined.where(F.col("region").isNotNull() & F.col("enroll_date").isNotNull()) \
        .withColumn("month", month_start("enroll_date"))
    per_person = rows.groupBy("region", "month", "email").agg(
        F.bool_or(is_enrolled()).alias("enrolled"), F.bool_or(is_complete()).alias("completed"),
        F.sum(F.col("price") * copies(combined)).alias("spend"))
    named = F.col("email").isNotNull()
    return per_person.groupBy("region", "month").agg(
        F.count_if(named & F.col("enrolled")).cast("long").alias("enrolled"),
        F.count_if(named & F.col("completed")).cast("long").alias("completed"),
        zero_fill(F.sum("spend")).alias("spend"),
    )


def learners_off_roster(ledger: DataFrame, roster: DataFrame,
                        programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Cleaned e-mails that bought courses but match no roster row, with purchases and spend.

    These are exactly the combined-table purchase rows that found no roster partner, so
    they are computed with an anti join instead of from the combined table.
    """
    from learnledger.operators.roster import clean_emails, roster_clean

    bought = clean_emails(ledger, programme.staff_domain).where(
        F.col("email").isNotNull() & F.col("transaction_id").isNotNull())
    listed = roster_clean(roster, programme).select("email").where(F.col("email").isNotNull())
    return (
        bought.join(listed, "email", "left_anti")
        .groupBy("email")
        .agg(F.count_distinct("transaction_id").alias("transactions"), zero_fill(F.sum("price")).alias("spend"))
    )
