"""Loading raw files and the directory into the star schema."""

from starmart.plans.loading.birth_files import (
    audit_spliced_series,
    evolve_birth_columns,
    gate_birth_files,
    unpivot_birth_files,
)
from starmart.plans.loading.births import load_births
from starmart.plans.loading.calendar import calendar_coverage, extend_calendar
from starmart.plans.loading.cities import load_cities
from starmart.plans.loading.earnings import check_earnings_files, load_earnings
from starmart.plans.loading.kindergartens import blanks_to_null, load_kindergartens
from starmart.plans.loading.population import load_population, load_population_snapshots
from starmart.plans.loading.staging import stage_birth_files
from starmart.plans.loading.warehouse import build_warehouse

__all__ = [
    "audit_spliced_series",
    "blanks_to_null",
    "build_warehouse",
    "calendar_coverage",
    "check_earnings_files",
    "evolve_birth_columns",
    "extend_calendar",
    "gate_birth_files",
    "load_births",
    "load_cities",
    "load_earnings",
    "load_kindergartens",
    "load_population",
    "load_population_snapshots",
    "stage_birth_files",
    "unpivot_birth_files",
]
