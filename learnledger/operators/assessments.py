"""What tests and quiz questions tell about courses and learners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_answers(answers: DataFrame) -> DataFrame:
    """Each learner's first counted answer to every question of a course, and whether it is ``right`` (1 or 0).

    Answers without a verdict are left out; of answers given at once the smallest serial is first.
    """
    first = F.min(F.struct("answered_at", "serial", "is_correct"))
    return answers.where(F.col("is_correct").isNotNull()).groupBy("user_serial", "course_serial", "question_serial") \
        .agg(first.alias("first")).select("user_serial", "course_serial", "question_serial",
                                          (F.col("first.is_correct") == 1).cast("long").alias("right"))


def question_quality(answers: DataFrame) -> DataFrame:
    """Per question, how many learners answer it right and how these and the others do elsewhere in the course.

    A learner's score elsewhere leaves out the question itself: it is the share of right answers among
    their totals in the course minus this answer. A question that strong learners get right has
    ``rest_right`` above ``rest_wrong``; the difference is small or negative if it misleads them.
    """
    first = first_answers(answers)
    totals = first.groupBy("user_serial", "course_serial").agg(
        F.count(F.lit(1)).alias("answered"), F.sum("right").alias("all_right"))
    rest = F.try_divide((F.col("all_right") - F.col("right")).cast("double"), (F.col("answered") - 1).cast("double"))
    right = F.col("right") == 1
    return first.join(totals, ["user_serial", "course_serial"]).withColumn("rest", rest) \
        .groupBy("course_serial", "question_serial").agg(
            F.count(F.lit(1)).alias("learners"),
            (F.sum("right").cast("double") / F.count(F.lit(1))).alias("right_share"),
            F.avg(F.when(right, F.col("rest"))).alias("rest_right"),
            F.avg(F.when(~right, F.col("rest"))).alias("rest_wrong"))


def course_tests(contents: DataFrame) -> DataFrame:
    """Content items that are a pre-test or a post-test, recognised by the letters of their titles.

    'PRE-TEST' and 'Final Post-Test' count, 'Presentation Skills' does not. A title that names both is neither.
    """
    letters = F.regexp_replace(F.lower("title"), "[^a-z]", "")
    pre, post = letters.contains("pretest"), letters.contains("posttest")
    return contents.where(pre != post).select(
        F.col("serial").alias("course_content_serial"), "course_serial", pre.alias("before"))


def learning_gain(progress: DataFrame, contents: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course, scores before and after it of the learners who have both.

    A learner's score is the best one on any of the course's tests of that kind, so repeated rows
    change nothing. The course is that of the test, whatever the progress row says.
    """
    scored = progress.where(F.col("score").isNotNull() & ~F.isnan("score")).select("user_serial", "course_content_serial", "score")
    pairs = scored.join(course_tests(contents), "course_content_serial").groupBy("course_serial", "user_serial").agg(
        F.max(F.when(F.col("before"), F.col("score"))).alias("pre"),
        F.max(F.when(~F.col("before"), F.col("score"))).alias("post")).where("pre is not null and post is not null")
    gains = pairs.groupBy("course_serial").agg(
        F.count(F.lit(1)).alias("learners"), F.avg("pre").alias("mean_pre"), F.avg("post").alias("mean_post"),
        F.count_if(F.col("post") > F.col("pre")).alias("improved"), F.count_if(F.col("post") < F.col("pre")).alias("declined"))
    titles = courses.select(F.col("serial").alias("course_serial"), "title")
    return gains.join(titles, "course_serial", "left").select(
        "course_serial", "title", "learners", "mean_pre", "mean_post", "improved", "declined")
