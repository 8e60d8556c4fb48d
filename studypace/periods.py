"""Inclusive date ranges, used to scope most jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

FISCAL_START_MONTH = 4

_SLASH_DATE_PATTERN = re.compile(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. It is empty when ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def parse(cls, first: str, last: str) -> Period:
        """Parse two ``YYYY/MM/DD`` bounds, raising ``ValueError`` if either is not a valid date."""
        return cls(_parse_day(first), _parse_day(last))

    @classmethod
    def fiscal_year(cls, year: int, start_month: int = FISCAL_START_MONTH) -> Period:
        """Return the twelve-month period starting in ``start_month`` of ``year``."""
        return cls(
            date(year, start_month, 1), date(year + 1, start_month, 1) - date.resolution
        )

    @classmethod
    def fiscal_year_around(
        cls, day: date, start_month: int = FISCAL_START_MONTH
    ) -> Period:
        """Return the fiscal year containing ``day``."""
        return cls.fiscal_year(
            day.year if day.month >= start_month else day.year - 1, start_month
        )

    @classmethod
    def from_name(cls, name: str) -> Period:
        """Parse a period from a string that ends with its :attr:`name`."""
        return cls(*map(date.fromisoformat, name.split("_")[-2:]))

    @property
    def name(self) -> str:
        """An identifier usable as a directory name, such as ``2024-04-01_2024-04-07``."""
        return f"{self.first}_{self.last}"

    @property
    def typed_bounds(self) -> tuple[str, str]:
        """Both bounds as zero-padded ``YYYY/MM/DD`` strings, as accepted by :meth:`parse`."""
        return self.first.isoformat().replace("-", "/"), self.last.isoformat().replace(
            "-", "/"
        )

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def widened(self, before: int = 0, after: int = 0) -> Period:
        """Return the period extended by ``before`` and ``after`` days, clamped to the supported date range."""
        first = max(self.first.toordinal() - before, date.min.toordinal())
        last = min(self.last.toordinal() + after, date.max.toordinal())
        return Period(date.fromordinal(first), date.fromordinal(last))

    def overlaps(self, other: Period) -> bool:
        return max(self.first, other.first) <= min(self.last, other.last)


ALL_DAYS = Period(date.min, date.max)


def _parse_day(text: str) -> date:
    match = _SLASH_DATE_PATTERN.fullmatch(text)
    if match is None:
        raise ValueError(f"{text!r} is not a YYYY/MM/DD date")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real day") from error
