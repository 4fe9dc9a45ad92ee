"""Account identity clusters and course co-enrollment.

Identity clusters are the connected components of a bipartite graph between user
accounts and identity keys (cleaned e-mail, normalised phone digits). Components are
found by min-label propagation: every round each key takes the smallest label of its
accounts and each account the smallest label of its keys. Each round is two
map-side-combined aggregations; lineage is cut every round with ``checkpoint`` so a
long chain stays cheap to recompute after a lost executor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.functions.text import normalize_email, phone_digits

MIN_PHONE_DIGITS = 8


def identity_keys(users: DataFrame) -> DataFrame:
    """(user_serial, key) edges: 'e:' + cleaned non-empty e-mail, 'p:' + phone digits of length >= 8."""
    email = normalize_email("email")
    digits = phone_digits("phone_number")
    return users.select(
        F.col("serial").alias("user_serial"),
        F.explode(F.array_compact(F.array(
            F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
            F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits)),
        ))).alias("key"),
    ).distinct()


def identity_clusters(users: DataFrame) -> DataFrame:
    """One row per account: its cluster (smallest serial of the component) and the cluster size.

    After taking the smallest label in reach, every account takes the label of the account its
    label names, so labels travel twice as far each round and long chains take few rounds.
    """
    edges = identity_keys(users).cache()
    labels = users.select(F.col("serial").alias("user_serial"), F.col("serial").alias("label"))
    while True:
        key_labels = edges.join(labels, "user_serial").groupBy("key").agg(F.min("label").alias("key_label"))
        reached = edges.join(key_labels, "key").groupBy("user_serial").agg(F.min("key_label").alias("reached"))
        lower = labels.join(reached, "user_serial", "left").select(
            "user_serial", F.col("label").alias("before"), F.coalesce("reached", "label").alias("label")).checkpoint()
        named = lower.select(F.col("user_serial").alias("label"), F.col("label").alias("further"))
        updated = lower.join(named, "label", "left").select(
            "user_serial", F.least("label", F.coalesce("further", "label")).alias("label"), "before")
        updated = updated.withColumn("changed", F.col("label") < F.col("before")).checkpoint()
        labels = updated.select("user_serial", "label")
        if updated.where("changed").limit(1).count() == 0:
            break
    edges.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "user_serial", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long"))


_PAIR_SCHEMA = "course_a long, course_b long, users_both long"


# Most course pairs that a task forms at once, and most counted pairs that it holds.
PAIRS_AT_ONCE = 1 << 18
COUNTED_PAIRS = 1 << 19


def _counted(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts).groupby(["course_a", "course_b"], sort=False)["users_both"].sum().reset_index()


def _pairs(frame: pd.DataFrame, at_once: int):
    """Ordered pairs of different courses of each learner, counted for a bounded number of pairs at a time."""
    users, courses = frame["user_serial"].to_numpy(), frame["course_serial"].to_numpy()
    starts = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
    sizes = np.diff(np.r_[starts, len(users)])
    row_size, row_start = np.repeat(sizes, sizes), np.repeat(starts, sizes)
    block = np.cumsum(row_size) // at_once
    for rows in np.split(np.arange(len(users)), np.flatnonzero(np.diff(block)) + 1):
        n = row_size[rows]
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a, b = np.repeat(courses[rows], n), courses[np.repeat(row_start[rows], n) + offset]
        pairs = pd.DataFrame({"course_a": a[a != b], "course_b": b[a != b]})
        yield pairs.groupby(["course_a", "course_b"], sort=False).size().rename("users_both").reset_index()


def _pair_counts(batches, at_once: int = PAIRS_AT_ONCE, held: int = COUNTED_PAIRS):
    """Course-pair co-occurrence counts of the learners in one partition.

    Rows arrive sorted by user; each learner's courses are distinct. The pairs are formed and
    counted in NumPy. Equal pairs are added up until ``held`` counts are left, which then leave the task,
    so its memory depends neither on the learners nor on the catalogue.
    """
    parts: list[pd.DataFrame] = []
    carry = None

    def count(frame: pd.DataFrame):
        if frame.empty:
            return
        for pairs in _pairs(frame, at_once):
            parts.append(pairs)
            if sum(map(len, parts)) > 2 * held:
                parts[:] = [_counted(parts)]
                if len(parts[0]) > held:
                    yield parts.pop().astype("int64")

    for batch in batches:
        frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
        if frame.empty:
            continue
        last = frame["user_serial"].iloc[-1]
        at_end = frame["user_serial"].to_numpy() == last
        yield from count(frame[~at_end])
        carry = frame[at_end]
    if carry is not None:
        yield from count(carry)
    if parts:
        yield _counted(parts).astype("int64")


def course_co_enrollment(course_users: DataFrame, min_users: int = 5) -> DataFrame:
    """Ordered course pairs taken by at least ``min_users`` common learners, with confidence and lift.

    The co-occurrence matrix is a sum over learners, so it is computed block-wise: the
    (learner, course) pairs are hash-partitioned by learner, each partition adds up its
    own pair counts, and the partial counts are summed per pair.
    """
    taken = course_users.select("user_serial", "course_serial").distinct()
    per_course = taken.groupBy("course_serial").agg(F.count(F.lit(1)).alias("n"))
    everyone = taken.select("user_serial").distinct().agg(F.count(F.lit(1)).alias("all_users"))
    partial = (
        taken.repartition("user_serial")
        .sortWithinPartitions("user_serial", "course_serial")
        .mapInPandas(_pair_counts, _PAIR_SCHEMA)
    )
    both = partial.groupBy("course_a", "course_b").agg(F.sum("users_both").alias("users_both")) \
        .where(F.col("users_both") >= min_users)
    a = per_course.select(F.col("course_serial").alias("course_a"), F.col("n").alias("users_a"))
    b = per_course.select(F.col("course_serial").alias("course_b"), F.col("n").alias("users_b"))
    all_users = everyone.scalar()
    confidence = F.col("users_both").cast("double") / F.col("users_a").cast("double")
    return both.join(a, "course_a").join(b, "course_b").select(
        "course_a", "course_b", F.col("users_both").cast("long").alias("users_both"),
        F.col("users_a").cast("long").alias("users_a"), confidence.alias("confidence"),
        (confidence / (F.col("users_b").cast("double") / all_users.cast("double"))).alias("lift"),
    )
