"""Data quality checks and audits of the raw feeds."""

from starmart.plans.quality.constraints import (
    check_foreign_keys,
    check_primary_keys,
    check_required_values,
    check_unique_city_labels,
)
from starmart.plans.quality.deliveries import (
    preview_city_release,
    reconcile_birth_files,
    summarize_rejections,
)
from starmart.plans.quality.directory import (
    check_directory_types,
    check_enrolment_totals,
    find_duplicate_listings,
    profile_directory_columns,
)
from starmart.plans.quality.names import (
    ambiguous_city_names,
    resolve_earnings_keys,
    suggest_city_matches,
    unmatched_city_names,
)
from starmart.plans.quality.series import (
    birth_revisions,
    find_pay_outliers,
    find_series_breaks,
    find_series_gaps,
)

__all__ = [
    "ambiguous_city_names",
    "birth_revisions",
    "check_directory_types",
    "check_enrolment_totals",
    "check_foreign_keys",
    "check_primary_keys",
    "check_required_values",
    "check_unique_city_labels",
    "find_duplicate_listings",
    "find_pay_outliers",
    "find_series_breaks",
    "find_series_gaps",
    "preview_city_release",
    "profile_directory_columns",
    "reconcile_birth_files",
    "resolve_earnings_keys",
    "suggest_city_matches",
    "summarize_rejections",
    "unmatched_city_names",
]
