"""Reports on births, pay and the supply of kindergarten places."""

from starmart.plans.reports.births import (
    birth_growth_history,
    birth_rate_per_thousand,
    births_region_rollup,
    export_births_star,
    pivot_births_by_quarter,
    rolling_child_cohort,
    top_growth_per_region,
)
from starmart.plans.reports.geography import (
    catchment_capacity,
    unserved_cities,
    urban_market_areas,
)
from starmart.plans.reports.ownership import (
    approx_operators_per_region,
    operator_concentration,
    operator_networks,
)
from starmart.plans.reports.pay import (
    approx_pay_quantiles,
    gender_pay_gap,
    overtime_share,
    pay_trend_fit,
    report_living_standard,
)
from starmart.plans.reports.siting import (
    pay_supply_correlation,
    plan_new_sites,
    rank_promising_cities,
    report_city_overview,
)
from starmart.plans.reports.supply import (
    capacity_by_quarter,
    capacity_rank_in_city,
    enrolment_by_birth_cohort,
    report_free_places,
    under_two_coverage,
)
from starmart.plans.reports.survival import kindergarten_survival
from starmart.plans.reports.views import (
    publish_report_views,
    report_birth_trend,
    report_capacity_as_written,
    report_capacity_coverage,
    report_facility_count,
    report_facility_density,
    report_salary_trend,
)
from starmart.plans.reports.warehouse_ranking import rank_warehouse_cities

__all__ = [
    "approx_operators_per_region",
    "approx_pay_quantiles",
    "birth_growth_history",
    "birth_rate_per_thousand",
    "births_region_rollup",
    "capacity_by_quarter",
    "capacity_rank_in_city",
    "catchment_capacity",
    "enrolment_by_birth_cohort",
    "export_births_star",
    "gender_pay_gap",
    "kindergarten_survival",
    "operator_concentration",
    "operator_networks",
    "overtime_share",
    "pay_supply_correlation",
    "pay_trend_fit",
    "pivot_births_by_quarter",
    "plan_new_sites",
    "publish_report_views",
    "rank_promising_cities",
    "rank_warehouse_cities",
    "report_birth_trend",
    "report_capacity_as_written",
    "report_capacity_coverage",
    "report_city_overview",
    "report_facility_count",
    "report_facility_density",
    "report_free_places",
    "report_living_standard",
    "report_salary_trend",
    "rolling_child_cohort",
    "top_growth_per_region",
    "under_two_coverage",
    "unserved_cities",
    "urban_market_areas",
]
