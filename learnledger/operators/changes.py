"""Finding the purchases whose ledger rows may have changed since a stored run.

Every source is reduced to one fingerprint per key that ties its rows to purchases. Comparing
the fingerprints of two runs finds every change: new, changed and deleted rows, of any age and
with or without a time of change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.sources.tables import Sources

# Source, its key columns, and the purchases that a change of the key affects.
FINGERPRINTS = (
    ("transactions", ("serial",), "transaction"),
    ("course_users", ("user_serial", "course_serial"), "enrollment"),
    ("course_user_progress", ("user_serial", "course_serial"), "enrollment"),
    ("course_user_quiz_answers", ("user_serial", "course_serial"), "enrollment"),
    ("users", ("serial",), "user"),
    ("voucher_claims", ("user_serial",), "user"),
    ("courses", ("serial",), "course"),
    ("course_sections", ("course_serial",), "course"),
    ("course_contents", ("course_serial",), "course"),
    ("categories", ("serial",), "category"),
    ("vouchers", ("serial",), "voucher"),
)
COLUMNS = ("table_name", "key", "second_key", "fp", "fx", "rows")


def fingerprints(src: Sources) -> DataFrame:
    """(table_name, key, second_key) with an order-independent hash of the key's rows.

    Rows with a null key are left out: they cannot match a purchase.
    """
    parts = []
    for table, keys, _ in FINGERPRINTS:
        df = src[table].dropna(subset=list(keys))
        # A hash skips NULLs, so where they stand is hashed as well.
        row_hash = F.xxhash64(*df.columns, F.array(*[F.col(c).isNull() for c in df.columns]))
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(0).cast("long")
        # Terms below 2**31 keep the sum inside a long for up to 2**32 rows per key.
        parts.append(df.groupBy(F.col(keys[0]).alias("key"), second.alias("second_key")).agg(
            F.sum(F.pmod(row_hash, F.lit(2_147_483_647))).alias("fp"), F.bit_xor(row_hash).alias("fx"),
            F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), *COLUMNS[1:]))
    return reduce(DataFrame.unionByName, parts)


def changed_transactions(src: Sources, previous: DataFrame, current: DataFrame) -> DataFrame:
    """Ids of the purchases, deleted ones included, that a difference between two runs may affect."""
    keys = list(COLUMNS[:3])
    state = F.struct(*COLUMNS[3:])
    changed = current.select(*keys, state.alias("now")).join(previous.select(*keys, state.alias("then")), keys, "full") \
        .where(~F.col("now").eqNullSafe(F.col("then"))).select(*keys)

    def at(level: str, *names: str) -> DataFrame:
        tables = [table for table, _, affected in FINGERPRINTS if affected == level]
        return changed.where(F.col("table_name").isin(tables)) \
            .select(*(F.col(k).alias(n) for k, n in zip(("key", "second_key"), names))).distinct()

    purchases = src["transactions"].select(
        F.col("serial").alias("transaction_id"), "user_serial", "course_serial", "voucher_serial")
    recategorised = src["courses"].join(at("category", "category_serial"), "category_serial", "left_semi") \
        .select(F.col("serial").alias("course_serial"))
    affected = [
        (at("enrollment", "user_serial", "course_serial"), ["user_serial", "course_serial"]),
        (at("user", "user_serial"), ["user_serial"]),
        (at("course", "course_serial").unionByName(recategorised), ["course_serial"]),
        (at("voucher", "voucher_serial"), ["voucher_serial"]),
    ]
    found = [purchases.join(by, on, "left_semi").select("transaction_id") for by, on in affected]
    return reduce(DataFrame.unionByName, found, at("transaction", "transaction_id")).distinct()
