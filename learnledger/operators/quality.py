"""Data-quality checks on the raw sources: repeats, duplicates and dangling references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnledger.functions.text import normalize_email
from learnledger.schemas import SOURCE_SCHEMAS
from learnledger.sources.tables import Sources, check_columns

# (source table, column, target table, column) for every id that points at another table.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("transactions", "user_serial", "users", "serial"),
    ("voucher_claims", "user_serial", "users", "serial"),
    ("course_users", "user_serial", "users", "serial"),
    ("course_user_progress", "user_serial", "users", "serial"),
    ("course_user_quiz_answers", "user_serial", "users", "serial"),
    ("transactions", "course_serial", "courses", "serial"),
    ("course_users", "course_serial", "courses", "serial"),
    ("course_user_progress", "course_serial", "courses", "serial"),
    ("course_user_quiz_answers", "course_serial", "courses", "serial"),
    ("transactions", "voucher_serial", "vouchers", "serial"),
    ("voucher_claims", "voucher_serial", "vouchers", "serial"),
    ("courses", "category_serial", "categories", "serial"),
    ("course_user_progress", "course_content_serial", "course_contents", "serial"),
)


def _referenced_values(table: DataFrame, name: str) -> DataFrame:
    """``target`` (table and column), ``value`` and ``source`` for each reference in a row; own keys have no source."""
    used = [(f"{target}.{key}", column, f"{source}.{column}") for source, column, target, key in REFERENCES if source == name]
    keys = [(f"{name}.{key}", key, None) for key in dict.fromkeys(key for *_, target, key in REFERENCES if target == name)]
    return table.select(F.inline(F.array(*[
        F.struct(F.lit(target).alias("target"), F.col(column).alias("value"), F.lit(source).cast("string").alias("source"))
        for target, column, source in used + keys]))).where("value is not null")


def dangling_references(sources: Sources) -> DataFrame:
    """Rows and distinct values of each reference that point at a missing row; NULLs are not dangling.

    Every table is read once, for its references and its own keys together. Equal values are counted
    before the shuffle, so a hot id costs one partial count per task.
    """
    tables = dict.fromkeys(name for source, _, target, _ in REFERENCES for name in (source, target))
    values = reduce(DataFrame.unionByName, (_referenced_values(sources[name], name) for name in tables))
    counted = values.groupBy("target", "value", "source").agg(F.count(F.lit(1)).alias("rows"))
    missing = counted.groupBy("target", "value").agg(
        F.bool_or(F.col("source").isNull()).alias("known"), F.collect_list(F.struct("source", "rows")).alias("uses")) \
        .where("not known").select("target", F.inline("uses"))
    totals = missing.groupBy("source", "target").agg(
        F.sum("rows").alias("dangling_rows"), F.count(F.lit(1)).alias("dangling_values"))
    listed = values.sparkSession.createDataFrame(
        [(f"{source}.{column}", f"{target}.{key}") for source, column, target, key in REFERENCES], "source string, target string")
    return listed.join(totals, ["source", "target"], "left").na.fill(0)


def _nan_safe(df: DataFrame) -> DataFrame:
    """Doubles compared as their bit patterns so that NaN equals NaN and NULL equals NULL."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(f.name), F.lit("NaN")).otherwise(F.col(f.name).cast("string")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def required_columns(name: str) -> tuple[str, ...]:
    """Columns a source must carry: every published column, only ``email`` for the roster."""
    return ("email",) if name == "roster" else tuple(SOURCE_SCHEMAS[name].fieldNames())


def source_validation(tables: dict[str, DataFrame], stored: dict[str, T.StructType] | None = None) -> DataFrame:
    """Per table: rows, repeated rows (all columns, NULL = NULL, NaN = NaN), rows with a
    NULL first column, and whether every required column is present with a compatible type.

    ``tables`` are the sources as read (with their declared schemas); ``stored`` gives
    the schemas the files actually carry, which decide ``required_ok`` (by default the
    schemas of ``tables``). Fails when the users table or the roster lacks an email
    column, since nothing can be matched without it.
    """
    stored = stored or {name: df.schema for name, df in tables.items()}
    for name in ("users", "roster"):
        if name in stored and "email" not in stored[name].fieldNames():
            raise ValueError(f"{name} has no email column")
    parts = []
    for name, df in tables.items():
        required_ok = not check_columns(name, stored[name], required_columns(name))
        first = df.columns[0]
        distinct_rows = _nan_safe(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(distinct_rows.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
            F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0)).cast("long")
            .alias("null_first_column"),
            F.lit(required_ok).alias("required_ok"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def redelivered_progress(progress: DataFrame) -> DataFrame:
    """The extra copies of redelivered progress rows (every row of a serial after its first)."""
    counted = progress.groupBy(*progress.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col("_n") > 1).select(
        *progress.columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("copy"))


def _clean_email_groups(df: DataFrame) -> DataFrame:
    cleaned = df.withColumn("email", normalize_email("email"))
    return cleaned.where(F.col("email").isNotNull() & (F.col("email") != ""))


def duplicate_roster_emails(roster: DataFrame) -> DataFrame:
    """Cleaned roster e-mails on two or more rows, the regions listed for them, and whether they conflict.

    Regions are reduced to distinct (email, region) pairs before being gathered, so the
    list per e-mail is bounded by the number of distinct regions.
    """
    rows = _clean_email_groups(roster)
    counts = rows.groupBy("email").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    regions = rows.where(F.col("region").isNotNull()).select("email", "region").distinct() \
        .groupBy("email").agg(F.sort_array(F.collect_list("region")).alias("regions"))
    out = counts.join(regions, "email", "left").select(
        "email", F.col("rows").cast("long").alias("rows"),
        F.coalesce("regions", F.array().cast("array<string>")).alias("regions"))
    return out.withColumn("conflicting", F.size("regions") > 1)


def shared_email_accounts(users: DataFrame) -> DataFrame:
    """Cleaned e-mails held by two or more user accounts, with the account serials."""
    rows = _clean_email_groups(users)
    return rows.groupBy("email").agg(
        F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("serial")).alias("user_serials")
    ).where(F.col("accounts") >= 2).select(
        "email", F.col("accounts").cast("long").alias("accounts"), "user_serials")


def duplicate_enrollments(course_users: DataFrame) -> DataFrame:
    """(user, course) pairs enrolled more than once: serials, distinct flags and whether a flag is NULL."""
    per_pair = course_users.groupBy("user_serial", "course_serial").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("serial")).alias("serials"),
        F.sort_array(F.collect_set("is_accomplished")).alias("flags"),
        F.bool_or(F.col("is_accomplished").isNull()).alias("has_null_flag"),
    )
    return per_pair.where(F.col("rows") >= 2).select(
        "user_serial", "course_serial", F.col("rows").cast("long").alias("rows"), "serials",
        F.col("flags").cast("array<int>").alias("flags"), "has_null_flag")


def course_catalogue_health(courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Courses with catalogue problems that distort reports, and which problems they have.

    Problems: the category id names no category, the title is NULL or has surrounding
    spaces, the price is NULL or 0, or another course carries the same title (their
    reports merge). One row per course with at least one problem; ``issues`` is sorted.
    """
    known = categories.select(F.col("serial").alias("category_serial"), F.lit(True).alias("_known"))
    shared = courses.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("_same"))
    c = courses.join(known, "category_serial", "left").join(shared, "title", "left")
    checks = [
        ("missing_category", F.col("category_serial").isNotNull() & F.col("_known").isNull()),
        ("no_category", F.col("category_serial").isNull()),
        ("null_title", F.col("title").isNull()),
        ("padded_title", F.col("title") != F.btrim(F.col("title"))),
        ("null_price", F.col("price_normal").isNull()),
        ("zero_price", F.col("price_normal") == 0),
        ("shared_title", F.col("_same") > 1),
    ]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return c.select(F.col("serial").alias("course_serial"), "title", F.sort_array(issues).alias("issues")) \
        .where(F.size("issues") > 0)
