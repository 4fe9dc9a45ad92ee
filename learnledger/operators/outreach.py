"""Course suggestions for employees who have not enrolled yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.operators.ranking import top_k
from learnledger.settings import DEFAULT_PROGRAMME, Programme

GROUP = ("region", "position")


def colleagues_choices(combined: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` titles with the most learners for every region and position, NULL being a value like any other.

    ``combined`` may be counted. Courses that share a title count as one.
    """
    taken = combined.where(F.col("transaction_id").isNotNull() & F.col("title").isNotNull() & F.col("email").isNotNull())
    learners = taken.groupBy(*GROUP, "title").agg(F.count_distinct("email").alias("learners"))
    return top_k(learners, [F.desc("learners"), F.asc("title")], k, within=GROUP)


def outreach_suggestions(not_enrolled: DataFrame, combined: DataFrame, k: int = 3) -> DataFrame:
    """For every employee in ``not_enrolled``, the courses most taken in the same region and position.

    An employee who is listed under several regions or positions gets suggestions for each. The choices of a
    group are one row in the join, so it grows with the employees only.
    """
    choice = F.struct("rank", "title", "learners")
    groups = colleagues_choices(combined, k).groupBy(*GROUP).agg(F.sort_array(F.collect_list(choice)).alias("choices")) \
        .withColumnsRenamed({c: f"of_{c}" for c in GROUP})
    people = not_enrolled.select("email", *GROUP).distinct()
    same = F.lit(True)
    for c in GROUP:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return people.join(groups, same).select("email", *GROUP, F.inline("choices"))
