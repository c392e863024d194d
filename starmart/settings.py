"""Settings shared by all jobs: home country, calendar range and reporting year."""

import warnings
from dataclasses import dataclass
from datetime import date

from starmart.functions.quarters import YearRange


@dataclass(frozen=True)
class Settings:
    """Configuration for the warehouse's scope and the reference year of its reports.

    Reports cover complete years, so the last one they show is `as_of_year - 1`. If `as_of_year` is
    unset, the current year is used, capped at `last_year + 1`. A city whose boundary changed has
    two columns in a births file, named with `old_series_suffix` and `new_series_suffix`.
    """

    home_country: str = "Homeland"
    first_year: int = 1991
    last_year: int = 2020
    as_of_year: int | None = None
    snapshot_quarter: str = "2020Q4"
    old_series_suffix: str = " (to 2010)"
    new_series_suffix: str = " (from 2011)"

    @property
    def calendar(self) -> YearRange:
        """The year range covered by the calendar dimension."""
        return YearRange(self.first_year, self.last_year)

    @property
    def current_year(self) -> int:
        """The reference year for report lookback windows."""
        if self.as_of_year is not None:
            return self.as_of_year
        return min(date.today().year, self.last_year + 1)

    @property
    def report_year(self) -> int:
        """The last complete year."""
        return self.current_year - 1

    def trailing_years(self, count: int) -> YearRange:
        """Return the last `count` complete years, clamped to the calendar. Warn if truncated."""
        requested = YearRange(self.current_year - count, self.report_year)
        available = YearRange(
            max(self.first_year, requested.first), min(self.last_year, requested.last)
        )
        if available != requested:
            warnings.warn(
                f"a report on {requested.first} to {requested.last} covers only what the calendar of "
                f"{self.first_year} to {self.last_year} holds",
                stacklevel=2,
            )
        return available
