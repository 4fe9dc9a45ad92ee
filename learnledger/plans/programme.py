"""Programme reports as jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the twelve Parquet exports,
builds the ledger and the combined table lazily, and returns the report as a
DataFrame. Nothing is collected to the Spark driver. Reports take the filters of the view
and, as ``combined``, a combined table that is already built, such as the daily snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnledger.operators import filters as flt
from learnledger.operators import ledger as led
from learnledger.operators import reports as rep
from learnledger.operators import roster as ros
from learnledger.session import work_path
from learnledger.settings import DEFAULT_FILTERS, DEFAULT_PROGRAMME, Filters, Programme
from learnledger.sources.tables import Sources, source_path


def sources(spark: SparkSession, source_dir: str) -> Sources:
    """The twelve source tables of ``source_dir``, read lazily with their declared schemas."""
    return Sources.from_dir(spark, source_dir)


def ledger_of(spark: SparkSession, source_dir: str, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The enrollment ledger over the sources, as a lazy plan."""
    return led.enrollment_ledger(sources(spark, source_dir), programme)


def combined_of(spark: SparkSession, source_dir: str, programme: Programme = DEFAULT_PROGRAMME,
                combined: DataFrame | None = None) -> DataFrame:
    """The combined table over the sources as a lazy plan, or ``combined`` if it is given.

    The plan is not stored on the way, so each report reads only the sources it needs.
    """
    if combined is not None:
        return combined
    src = sources(spark, source_dir)
    return ros.combined_table(led.enrollment_ledger(src, programme), src["roster"], programme, led.buyer_emails(src, programme))


def counted_of(spark: SparkSession, source_dir: str, combined: DataFrame | None = None,
               roster_columns: tuple[str, ...] = ("region",), programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """The combined table with equal roster rows counted, for reports that aggregate, or ``combined`` if it is given."""
    if combined is not None:
        return combined
    src = sources(spark, source_dir)
    return ros.counted_table(led.enrollment_ledger(src, programme), src["roster"], programme, roster_columns,
                             led.buyer_emails(src, programme))


def filtered_of(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                combined: DataFrame | None = None) -> DataFrame:
    """The combined table restricted by the report filters."""
    return flt.apply_filters(combined_of(spark, source_dir, combined=combined), filters)


def counted_view(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                 combined: DataFrame | None = None) -> DataFrame:
    """The rows that pass the report filters, for reports that aggregate."""
    return flt.apply_filters(counted_of(spark, source_dir, combined), filters)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- tables

def enrollment_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrollment ledger, written as a table and read back."""
    return store(ledger_of(spark, source_dir), work_path(spark, "ledger", unique=True))


def combined_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined table, stored as a snapshot and read back.

    The ledger is stored first, since the match with the roster reads it twice.
    """
    combined = ros.combined_table(enrollment_ledger(spark, source_dir), sources(spark, source_dir)["roster"])
    return store(combined, work_path(spark, "combined", unique=True))


def filtered_listing(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                     combined: DataFrame | None = None) -> DataFrame:
    """The combined table under the default report filters (purchases from 2024-01-01 to 2026-12-31, undated rows kept)."""
    return filtered_of(spark, source_dir, filters, combined)


def name_search(spark: SparkSession, source_dir: str,
                combined: DataFrame | None = None, pattern: str = "ka") -> DataFrame:
    """Combined-table rows whose learner name contains a match of ``pattern`` (a case-insensitive regular expression)."""
    return flt.name_search(combined_of(spark, source_dir, combined=combined), pattern)


def settled_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases whose payment completed: status exactly SUCCEEDED with an invoice."""
    return led.settled_transactions(sources(spark, source_dir)["transactions"])


def sponsored_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled purchases paid with one of the programme's voucher codes, with the code."""
    src = sources(spark, source_dir)
    return led.sponsored_transactions(src["transactions"], src["vouchers"]).select(
        "serial", "created_at", "user_serial", "course_serial", "voucher_serial", "code")


def roster_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee roster with cleaned e-mails and without staff accounts, ready for matching."""
    return ros.roster_clean(sources(spark, source_dir)["roster"])


def roster_reconciliation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the ledger and the roster matched: paired, ledger-only, roster-only, NULL and blank e-mail rows."""
    src = sources(spark, source_dir)
    return ros.reconciliation_counts(led.enrollment_ledger(src), src["roster"])


def duration_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ledger row, the true learning seconds, the repetition factor and the inflated duration the ledger reports."""
    return led.duration_fanout_audit(sources(spark, source_dir))


# ---------------------------------------------------------------- headline reports

def kpi_summary(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                combined: DataFrame | None = None) -> DataFrame:
    """The eight headline figures in one row; spend ignores the filters, everything else reads the filtered view."""
    return rep.kpi_summary(counted_of(spark, source_dir, combined), filters)


def kpi_labels(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
               combined: DataFrame | None = None) -> DataFrame:
    """The headline figures formatted for display: rupiah amounts, percentages and hours."""
    return rep.kpi_labels(kpi_summary(spark, source_dir, filters, combined))


def spend_trend_weekly(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                       combined: DataFrame | None = None) -> DataFrame:
    """List-price spend per Monday-to-Sunday week of purchase with a compact label."""
    return rep.spend_trend(counted_view(spark, source_dir, filters, combined), "week")


def spend_trend_monthly(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                        combined: DataFrame | None = None) -> DataFrame:
    """List-price spend per calendar month of purchase with a compact label."""
    return rep.spend_trend(counted_view(spark, source_dir, filters, combined), "month")


def region_adoption(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                    combined: DataFrame | None = None) -> DataFrame:
    """Flagship report: the 20 largest regions with employees, enrolled and completing people and adoption."""
    return rep.region_adoption(counted_view(spark, source_dir, filters, combined))


def top_titles(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
               combined: DataFrame | None = None) -> DataFrame:
    """The ten course titles with the most distinct learners."""
    return rep.top_titles(counted_view(spark, source_dir, filters, combined))


def top_categories(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                   combined: DataFrame | None = None) -> DataFrame:
    """The ten course categories with the most distinct learners."""
    return rep.top_categories(counted_view(spark, source_dir, filters, combined))


def titles_by_spend(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                    combined: DataFrame | None = None) -> DataFrame:
    """Every title with learners, mean list price and spend, by spend; ``ordinal`` is the title's alphabetical position."""
    return rep.titles_by_spend(counted_view(spark, source_dir, filters, combined))


def top_learners(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                 combined: DataFrame | None = None) -> DataFrame:
    """The ten (name, region) groups with the most completed course rows."""
    return rep.top_learners(counted_view(spark, source_dir, filters, combined))


def progress_detail(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                    combined: DataFrame | None = None) -> DataFrame:
    """Who is taking which course, where they work, its status and the last update."""
    return rep.progress_detail(filtered_of(spark, source_dir, filters, combined))


def filter_options(spark: SparkSession, source_dir: str,
                   combined: DataFrame | None = None) -> DataFrame:
    """The values the region and category pickers offer."""
    return rep.filter_options(counted_of(spark, source_dir, combined))


def learners_by_key(spark: SparkSession, source_dir: str, filters: Filters = DEFAULT_FILTERS,
                    combined: DataFrame | None = None) -> DataFrame:
    """Distinct learners per title, category and region, without a limit."""
    return rep.learners_by_key(counted_view(spark, source_dir, filters, combined))


# ---------------------------------------------------------------- unfiltered analyses

def learner_scorecard(spark: SparkSession, source_dir: str,
                      combined: DataFrame | None = None) -> DataFrame:
    """One line per enrolled person: purchases, completions, mean progress, hours, spend and last activity."""
    return rep.learner_scorecard(counted_of(spark, source_dir, combined, ()))


def work_unit_adoption(spark: SparkSession, source_dir: str,
                       combined: DataFrame | None = None) -> DataFrame:
    """Employees, enrolled and completing people and adoption for every work unit."""
    return rep.work_unit_adoption(counted_of(spark, source_dir, combined, ("work_unit",)))


def region_category_matrix(spark: SparkSession, source_dir: str,
                           combined: DataFrame | None = None) -> DataFrame:
    """Learners, purchases and completers for every region and category pair."""
    return rep.region_category_matrix(counted_of(spark, source_dir, combined))


def region_monthly_funnel(spark: SparkSession, source_dir: str,
                          combined: DataFrame | None = None) -> DataFrame:
    """Enrolled and completing people and spend per region and month of purchase."""
    return rep.region_monthly_funnel(counted_of(spark, source_dir, combined))


def learners_off_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who bought sponsored courses but match no roster row, with purchases and spend."""
    src = sources(spark, source_dir)
    return rep.learners_off_roster(led.enrollment_ledger(src), src["roster"])


def cumulative_budget_burn(spark: SparkSession, source_dir: str,
                           combined: DataFrame | None = None) -> DataFrame:
    """Daily spend with its running total and the budget left."""
    return rep.cumulative_budget_burn(counted_of(spark, source_dir, combined))


def budget_exhaustion_date(spark: SparkSession, source_dir: str,
                           combined: DataFrame | None = None) -> DataFrame:
    """The first day the running spend reached the budget, and the total spend."""
    return rep.budget_exhaustion_date(cumulative_budget_burn(spark, source_dir, combined))


def budget_by_region(spark: SparkSession, source_dir: str, combined: DataFrame | None = None) -> DataFrame:
    """Spend of every region against the budget allocated to it."""
    budgets = spark.read.parquet(source_path(source_dir, "region_budgets"))
    return rep.budget_by_region(counted_of(spark, source_dir, combined), budgets)


def roster_region_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows of employees listed under more than one region, whom regional funnels count twice."""
    return ros.region_transfers(sources(spark, source_dir)["roster"])
