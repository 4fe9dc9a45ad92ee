"""Checks of what the sponsor pays: disputable purchases and how the reported spend comes about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.functions.text import has_domain, normalize_email
from learnledger.operators.joins import null_safe_key
from learnledger.operators.ranking import running_sums
from learnledger.operators.roster import clean_emails, roster_clean
from learnledger.settings import DEFAULT_PROGRAMME, Programme


def sponsorship_breaches(purchases: DataFrame, vouchers: DataFrame, users: DataFrame, courses: DataFrame,
                         roster: DataFrame, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """Sponsored purchases that break a rule, with the rules and the price at stake.

    * ``outside_validity``: bought before the voucher existed or after it ended.
    * ``over_quota``: the voucher's quota was used up by earlier purchases. A few vouchers share all
      purchases, so positions are counted across tasks.
    * ``staff``: the buyer has an e-mail of the platform operator.
    * ``off_roster``: the buyer is unknown, has no e-mail, or no roster row has it.
    """
    placed = running_sums(purchases.select("serial", "created_at", "user_serial", "course_serial", "voucher_serial", "code"),
                          ["voucher_serial"], ["created_at", "serial"], {"place": F.lit(1)})
    terms = vouchers.select(F.col("serial").alias("voucher_serial"), "quota", F.col("created_at").alias("valid_from"), "valid_until")
    listed = roster.select(normalize_email("email").alias("email")).where("email != ''").distinct().withColumn("listed", F.lit(True))
    buyers = users.select(F.col("serial").alias("user_serial"), normalize_email("email").alias("email")).join(listed, "email", "left")
    prices = courses.select(F.col("serial").alias("course_serial"), F.col("price_normal").alias("price"))
    rules = {
        "off_roster": F.col("listed").isNull(),
        "outside_validity": (F.col("created_at") < F.col("valid_from")) | (F.col("created_at") > F.col("valid_until")),
        "over_quota": F.col("place") > F.col("quota"),
        "staff": has_domain(F.col("email"), programme.staff_domain),
    }
    breaches = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in sorted(rules.items())]))
    return placed.join(terms, "voucher_serial").join(buyers, "user_serial", "left").join(prices, "course_serial", "left") \
        .select("serial", "created_at", "user_serial", "course_serial", "code", "price", breaches.alias("breaches")) \
        .where(F.size("breaches") > 0)


def spend_bridge(ledger: DataFrame, roster: DataFrame, programme: Programme = DEFAULT_PROGRAMME) -> DataFrame:
    """How real purchases become the reported spend: rows and spend that each kind of double counting adds.

    The steps are ``purchases``, ``completion_flags`` (a purchase has a ledger row for each flag), ``roster_repeats``
    (a buyer's e-mail stands on the roster more than once), ``blank_emails`` (NULL and blank e-mails match every such
    roster row) and their sum, ``reported``. Only rows per e-mail are counted, the pairs are never built.
    """
    purchases = clean_emails(ledger, programme.staff_domain).groupBy("transaction_id", "email", "price").agg(
        F.count(F.lit(1)).alias("flags"))
    per_email = null_safe_key(purchases, "email").groupBy("_kn", "_kv").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("spend"),
        F.sum("flags").alias("rows"), F.sum(F.col("price") * F.col("flags")).alias("row_spend"))
    repeats = null_safe_key(roster_clean(roster, programme).select("email"), "email").groupBy("_kn", "_kv").agg(
        F.count(F.lit(1)).alias("listed"))
    counted = per_email.join(repeats, ["_kn", "_kv"], "left").withColumn("further", F.coalesce("listed", F.lit(1)) - 1)
    blank = F.col("_kv") == ""
    steps = {
        "purchases": ("n", "spend", F.lit(1)),
        "completion_flags": (F.col("rows") - F.col("n"), F.col("row_spend") - F.col("spend"), F.lit(1)),
        "roster_repeats": ("rows", "row_spend", F.when(blank, 0).otherwise(F.col("further"))),
        "blank_emails": ("rows", "row_spend", F.when(blank, F.col("further")).otherwise(0)),
        "reported": ("rows", "row_spend", F.col("further") + 1),
    }

    def total(value, times):
        return F.coalesce(F.sum((F.col(value) if isinstance(value, str) else value) * times), F.lit(0)).cast("long")

    sums = counted.agg(*[F.struct(F.lit(name).alias("step"), total(rows, times).alias("row_count"), total(spend, times).alias("spend"))
                         .alias(name) for name, (rows, spend, times) in steps.items()])
    return sums.select(F.inline(F.array(*steps)))
