"""Business calendar expressions. Timestamps are timezone-naive, so no session setting shifts them."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from tillroll.functions.columns import literal
from tillroll.period import Days, Period
from tillroll.vocabulary import CUTOFF_HOUR, DAY_GROUPS


def business_date(timestamp: str, cutoff_hour: int = CUTOFF_HOUR) -> str:
    """Return a timestamp's business date. Times before the cutoff belong to the previous day."""
    return f"CAST({timestamp} - INTERVAL {cutoff_hour:d} HOURS AS DATE)"


def month_start(date: str) -> str:
    """Return the first day of a date's month."""
    return f"trunc({date}, 'MONTH')"


def month_label(date: str) -> str:
    """Format a date or timestamp as a year and month, such as ``2023-06``."""
    return f"substring_index(string({date}), '-', 2)"


def in_period(date: str, period: Period) -> str:
    """Match dates in ``period``, using a simple range to allow predicate pushdown."""
    return f"({date} >= DATE '{period.first_day}' AND {date} < DATE '{period.next.first_day}')"


def in_date_range(timestamp: str, days: Days) -> str:
    """Match timestamps on the given calendar dates, using a range to allow predicate pushdown."""
    end = days.last + timedelta(days=1)
    return f"({timestamp} >= TIMESTAMP_NTZ '{days.first}' AND {timestamp} < TIMESTAMP_NTZ '{end}')"


def day_group(date: str, groups: Mapping[str, Sequence[int]] = DAY_GROUPS) -> str:
    """Map a date to the name of its day-of-week group."""
    cases = " ".join(
        f"WHEN weekday({date}) IN ({', '.join(map(str, weekdays))}) THEN {literal(name)}"
        for name, weekdays in groups.items()
    )
    return f"CASE {cases} END"


def seconds_between(start: str, end: str) -> str:
    """Return the wall-clock time from ``start`` to ``end`` in fractional seconds."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"
