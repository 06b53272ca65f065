"""The calendar month that a report covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple


class Days(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date


@dataclass(frozen=True, order=True)
class Period:
    """A reporting period, identified by year and month."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def containing(cls, day: date) -> Period:
        return cls(day.year, day.month)

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def subfolder(self) -> str:
        """The period's relative path in a table partitioned by year and month."""
        return f"year={self.year}/month={self.month:02d}"

    @property
    def days(self) -> Days:
        return Days(self.first_day, self.next.first_day - timedelta(days=1))

    @property
    def previous(self) -> Period:
        return Period.containing(self.first_day - timedelta(days=1))

    @property
    def next(self) -> Period:
        return Period.containing(self.first_day + timedelta(days=31))


# Default reporting period for the built-in queries.
DEFAULT_PERIOD = Period(2023, 6)
