"""Calendar date ranges used to parameterize every mart and report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, sequence

ONE_DAY = timedelta(days=1)


def day_literal(day: date) -> Column:
    """Return ``day`` as a date literal. Unlike ``lit``, this supports years before 1000, which typos can produce."""
    return expr(f"DATE'{day.isoformat()}'")


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def ending_on(cls, last: date, days: int) -> Period:
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the reporting period for ``report_date``: the previous calendar month."""
        last = report_date.replace(day=1) - ONE_DAY
        return cls(last.replace(day=1), last)

    @property
    def opening_day(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def month_name(self) -> str:
        return self.first.strftime("%B").lower()

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(len(self))]

    def months(self) -> list[Period]:
        """Split the period at calendar month boundaries."""
        months = [
            list(days)
            for _, days in groupby(self.days(), lambda day: (day.year, day.month))
        ]
        return [Period(days[0], days[-1]) for days in months]

    def split(self, length: int) -> list[Period]:
        """Split the period into chunks of ``length`` days; the last chunk may be shorter."""
        return [
            Period(first, min(first + timedelta(days=length - 1), self.last))
            for first in self.days()[::length]
        ]

    def holds(self, column: str) -> Column:
        """Return a predicate that checks whether the date in ``column`` falls within the period."""
        return expr(f"{column} >= DATE'{self.first}' AND {column} <= DATE'{self.last}'")

    def each_day(self) -> Column:
        """Return an expression that explodes the period into one row per day."""
        return explode(sequence(day_literal(self.first), day_literal(self.last)))
