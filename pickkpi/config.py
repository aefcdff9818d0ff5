"""Report settings.

The defaults are the values the picking report has always used: the reported
company, group and site, the confirmed status, the excluded zone prefix, the
reporting area, the tote capacity and the hour range of the hourly matrix.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Scope:
    """Which raw pick rows belong to the report (compared exactly)."""

    company: str = "002"
    corp_group: str = "999"
    site: str = "GSL"
    status: str = "OK"
    excluded_zone_prefix: str = "V"


@dataclass(frozen=True)
class ReportConfig:
    """Constants of the KPI formulas."""

    scope: Scope = field(default_factory=Scope)
    # Reporting area tag and its number; the number is the last part of the
    # container-order key.
    area: str = "MOK"
    area_no: int = 1
    # Container (tote) capacity in litres; utilisation is volume per
    # container divided by it.
    container_capacity_l: float = 62.5
    # Hours shown in the hourly matrix and stored in history: 0 to 22.
    # Hour 23 counts in the daily summary but has no matrix row.
    first_hour: int = 0
    last_hour: int = 22
    # Route categories: key account, shuttle, straggler.
    key_account_category: str = "GK"
    shuttle_category: str = "P"
    straggler_category: str = "N"
    # Flag values of the unpacked column.
    flag_yes: str = "ja"
    flag_no: str = "nein"


DEFAULT_CONFIG = ReportConfig()
