"""A small hand-built programme whose reports were worked out by hand.

Names, e-mails and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from learnledger.settings import Filters, Programme
from learnledger.sources.tables import sources_from_rows

PROGRAMME = Programme(codes=("V0", "V1", "V2"), staff_domain="internal.example", budget=2_000_000)
FILTERS = Filters(start=dt.date(2024, 1, 1), end=dt.date(2025, 1, 31))

T0 = dt.datetime(2024, 1, 1)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def golden_rows() -> dict[str, list]:
    return {
        "users": [
            (1, "Ani", None, " Ani@Corp.example ", T0),
            (2, "Budi", None, "budi@corp.example", T0),
            (3, "Citra", None, "citra@internal.example", T0),
            (4, "Dewi", None, "dewi@other.example", T0),
        ],
        "courses": [(10, "SQL", 1, 150000, T0), (11, "Speaking", 2, 1250000, T0)],
        "categories": [(1, "Data"), (2, "Soft Skills")],
        "vouchers": [(0, "V0", None, T0, None), (1, "V1", None, T0, None), (2, "V2", None, T0, None),
                     (3, "V3", None, T0, None)],
        "voucher_claims": [(1, 0, None), (1, 0, None)],
        "course_users": [(1, 1, 10, 1, T0, None), (2, 1, 11, 0, T0, None), (3, 2, 10, 0, T0, None)],
        "course_user_progress": [
            (1, 1, 10, None, T0, T0, 100, 60, 40.0),
            (2, 1, 10, None, T0, T0, 100, 30, 90.0),
            (3, 1, 11, None, T0, T0, 25, 600, 70.0),
            (4, 1, 11, None, T0, T0, 50, 1200, None),
            (5, 2, 10, None, T0, T0, 100, 10, None),
        ],
        "course_sections": [(1, 10, None, None), (2, 10, None, None)],
        "course_contents": [(1, 10, None, "Pre Test", None), (2, 10, None, "Lesson", None),
                            (3, 10, None, "Post Test", None), (4, 11, None, "Presentation", None)],
        "course_user_quiz_answers": [(1, 1, 10, 1, 1, T0), (2, 1, 10, 2, 0, T0), (3, 1, 10, 3, 1, T0)],
        "roster": [
            ("ani@corp.example", None, "West", "HR", None),
            ("budi@corp.example", None, "West", "IT", None),
            ("eka@corp.example", None, "East", "IT", None),
            ("fajar@corp.example", None, "West", "Ops", None),
        ],
        "transactions": [
            (100, ts("2024-12-29 23:00"), 1, 10, 0, "SUCCEEDED", "a", None, None),
            (101, ts("2024-12-30 08:00"), 1, 11, 1, "SUCCEEDED", "b", None, None),
            (102, ts("2025-01-31 10:00"), 2, 10, 0, "SUCCEEDED", "c", None, None),
            (103, ts("2025-01-02 09:00"), 3, 10, 0, "SUCCEEDED", "d", None, None),
            (104, ts("2025-01-01 09:00"), 4, 10, 2, "SUCCEEDED", "e", None, None),
            (105, ts("2025-01-03 09:00"), 2, 11, 0, "PENDING", "f", None, None),
            (106, ts("2025-01-03 09:00"), 2, 11, 0, "SUCCEEDED", None, None, None),
            (107, ts("2025-01-03 09:00"), 2, 11, 3, "SUCCEEDED", "g", None, None),
        ],
    }


def golden_sources(spark, **replace):
    rows = golden_rows()
    rows.update(replace)
    return sources_from_rows(spark, rows)
