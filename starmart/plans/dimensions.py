"""The three dimensions that loads use for label lookups and foreign key validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from starmart.functions.quarters import QUARTERS, YearRange
from starmart.functions.text import quote_name, quote_text
from starmart.operators.calendar import quarter_calendar
from starmart.plans.star import (
    DIM_CITIES,
    DIM_GENDER,
    DIM_TIMES,
    GENDERS,
    build_dim_gender,
    gender_id,
)
from starmart.sources.store import Release, Store


@dataclass(frozen=True)
class Dimensions:
    """Dimension `tables` by name, plus driver-side values of the two that do not grow with data."""

    tables: Mapping[str, DataFrame]
    quarters: Sequence[str]
    genders: Mapping[int, str]

    @classmethod
    def standard(cls, cities: DataFrame, years: YearRange) -> "Dimensions":
        """Build dimensions from `cities`, the quarters in `years` and the standard gender codes."""
        tables = {
            DIM_TIMES.name: quarter_calendar(cities.sparkSession, years),
            DIM_GENDER.name: build_dim_gender(cities.sparkSession),
            DIM_CITIES.name: cities,
        }
        calendar_years = range(years.first, years.last + 1)
        return cls(
            tables,
            [f"{year:04d}Q{q}" for year in calendar_years for q in QUARTERS],
            GENDERS,
        )

    @classmethod
    def of(
        cls, store: Store | Release, cities: DataFrame, years: YearRange
    ) -> "Dimensions":
        """Read dimensions from the store, falling back to `standard` for any that are missing."""
        defaults = cls.standard(cities, years)
        stored = {name: store.read(name) for name in defaults.tables if name in store}
        quarters = defaults.quarters
        genders = defaults.genders
        if DIM_TIMES.name in stored:
            quarters = [
                time_id
                for (time_id,) in stored[DIM_TIMES.name].select("time_id").collect()
            ]
        if DIM_GENDER.name in stored:
            genders = dict(stored[DIM_GENDER.name].select("gender_id", "sex").collect())
        return cls({**defaults.tables, **stored}, quarters, genders)

    @property
    def cities(self) -> DataFrame:
        return self.tables[DIM_CITIES.name]

    def has_quarter(self, column_name: str) -> Column:
        """Check whether a column's value is a quarter in the time dimension; false for null."""
        quarter_literals = ", ".join(map(quote_text, self.quarters)) or "NULL"
        return expr(f"({quote_name(column_name)} IN ({quarter_literals})) IS TRUE")

    def gender_id(self, column_name: str) -> Column:
        """Map a column of sex labels to gender IDs, ignoring case; null for unknown labels."""
        return (
            gender_id(column_name, self.genders)
            if self.genders
            else lit(None).cast("smallint")
        )
