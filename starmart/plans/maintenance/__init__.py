"""Maintenance jobs for stored tables: merges, key changes, deletes and history tracking."""

from starmart.plans.maintenance.city_keys import (
    cascade_city_rekey,
    resolve_rekey_chains,
    restrict_city_delete,
)
from starmart.plans.maintenance.directory import (
    apply_directory_changes,
    directory_field_changes,
    kindergarten_history,
    rewrite_phone_numbers,
)
from starmart.plans.maintenance.merges import (
    merge_city_release,
    refresh_yearly_births,
    upsert_births,
    upsert_earnings,
)
from starmart.plans.maintenance.population import (
    append_population_snapshot,
    backfill_city_population,
    reattach_population_history,
)
from starmart.plans.maintenance.warehouse_facts import (
    refresh_warehouse,
    roll_warehouse_year,
)
from starmart.plans.maintenance.warehouse_keys import change_warehouse_keys

__all__ = [
    "append_population_snapshot",
    "apply_directory_changes",
    "backfill_city_population",
    "cascade_city_rekey",
    "change_warehouse_keys",
    "directory_field_changes",
    "kindergarten_history",
    "merge_city_release",
    "reattach_population_history",
    "refresh_warehouse",
    "refresh_yearly_births",
    "resolve_rekey_chains",
    "restrict_city_delete",
    "rewrite_phone_numbers",
    "roll_warehouse_year",
    "upsert_births",
    "upsert_earnings",
]
