"""Parameters of a sponsored learning programme and of the report filters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Programme:
    """What the sponsor pays for and how its staff accounts are recognised.

    codes: voucher codes the sponsor pays for, compared exactly (case and spaces matter).
    staff_domain: e-mail domain of the platform operator's own accounts, excluded from reports.
    budget: the programme budget in whole rupiah.
    """

    codes: tuple[str, ...] = ("UPSKILL24", "UPSKILL24BR", "UPSKILL24X")
    staff_domain: str = "learnhub.example"
    budget: int = 94_572_100


@dataclass(frozen=True)
class Filters:
    """The five report filters. An empty value switches a filter off.

    name_pattern: regular expression searched in the learner name, case-insensitively.
    start, end: purchase-date bounds; both midnights, end inclusive only at 00:00:00.
    regions, categories: allowed values; empty means all.
    voucher: one code, or "All".
    """

    name_pattern: str = ""
    start: dt.date | None = dt.date(2024, 1, 1)
    end: dt.date | None = dt.date(2026, 12, 31)
    regions: tuple[str, ...] = field(default_factory=tuple)
    categories: tuple[str, ...] = field(default_factory=tuple)
    voucher: str = "All"


DEFAULT_PROGRAMME = Programme()
DEFAULT_FILTERS = Filters()
