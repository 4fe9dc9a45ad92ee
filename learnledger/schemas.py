"""Declared schemas of the platform exports, the roster and the derived tables.

Sources are always read with these schemas, never inferred, so a drifted export
fails loudly at load time instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eleven platform tables and the roster, with every column the exports carry.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "transactions": _struct(
        ("serial", _L), ("created_at", _TS), ("user_serial", _L), ("course_serial", _L),
        ("voucher_serial", _L), ("status", _S), ("invoice_id", _S), ("payment_method", _S),
        ("updated_at", _TS),
    ),
    "users": _struct(
        ("serial", _L), ("full_name", _S), ("phone_number", _S), ("email", _S), ("created_at", _TS),
    ),
    "courses": _struct(
        ("serial", _L), ("title", _S), ("category_serial", _L), ("price_normal", _L), ("created_at", _TS),
    ),
    "categories": _struct(("serial", _L), ("name", _S)),
    "vouchers": _struct(
        ("serial", _L), ("code", _S), ("quota", _L), ("created_at", _TS), ("valid_until", _TS),
    ),
    "voucher_claims": _struct(("user_serial", _L), ("voucher_serial", _L), ("claimed_at", _TS)),
    "course_users": _struct(
        ("serial", _L), ("user_serial", _L), ("course_serial", _L), ("is_accomplished", _I),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "course_user_progress": _struct(
        ("serial", _L), ("user_serial", _L), ("course_serial", _L), ("course_content_serial", _L),
        ("created_at", _TS), ("updated_at", _TS), ("progress_percentage", _I),
        ("progress_duration", _L), ("score", _D),
    ),
    "course_sections": _struct(("serial", _L), ("course_serial", _L), ("title", _S), ("position", _L)),
    "course_contents": _struct(
        ("serial", _L), ("course_serial", _L), ("section_serial", _L), ("title", _S), ("content_type", _S),
    ),
    "course_user_quiz_answers": _struct(
        ("serial", _L), ("user_serial", _L), ("course_serial", _L), ("question_serial", _L),
        ("is_correct", _I), ("answered_at", _TS),
    ),
    # The roster is a spreadsheet export: every cell is text.
    "roster": _struct(
        ("email", _S), ("employee_no", _S), ("region", _S), ("work_unit", _S), ("position", _S),
    ),
}

LEDGER_TABLES = tuple(n for n in SOURCE_SCHEMAS if n != "roster")

# Columns a table must carry for the ledger to be computable; extra columns pass through.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "transactions": ("serial", "created_at", "user_serial", "course_serial", "voucher_serial", "status", "invoice_id"),
    "users": ("serial", "full_name", "phone_number", "email"),
    "courses": ("serial", "title", "category_serial", "price_normal"),
    "categories": ("serial", "name"),
    "vouchers": ("serial", "code"),
    "voucher_claims": ("user_serial", "voucher_serial"),
    "course_users": ("user_serial", "course_serial", "is_accomplished"),
    "course_user_progress": (
        "serial", "user_serial", "course_serial", "created_at", "updated_at",
        "progress_percentage", "progress_duration", "score",
    ),
    "course_sections": ("course_serial",),
    "course_contents": ("course_serial", "title"),
    "course_user_quiz_answers": ("user_serial", "course_serial", "is_correct"),
    "roster": ("email",),
}

LEDGER_SCHEMA = _struct(
    ("transaction_id", _L), ("is_accomplished", _I), ("enroll_date", _TS), ("name", _S),
    ("phone_number", _S), ("email", _S), ("title", _S), ("category_name", _S), ("voucher", _S),
    ("price", _L), ("created_at", _TS), ("updated_at", _TS), ("progress", _D), ("duration", _D),
    ("total_correct_answers", _L), ("status", _S), ("pre_test", _D), ("post_test", _D),
)

ROSTER_COLUMNS = ("region", "work_unit", "employee_no", "position")

COMBINED_SCHEMA = T.StructType(
    LEDGER_SCHEMA.fields + [T.StructField(c, _S, True) for c in ROSTER_COLUMNS]
)
