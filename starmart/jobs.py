"""Job registry. Each job takes `(spark, data_dir)` plus options and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart import streaming
from starmart.plans import forecasting, loading, maintenance, quality, reports
from starmart.plans.loading.bulk_copy import (
    copy_birth_panel,
    copy_gazetteer,
    read_quarter_export,
)
from starmart.plans.loading.kindergartens import land_directory
from starmart.plans.loading.warehouse import (
    build_from_files,
    check_warehouse,
    count_violations,
)
from starmart.plans.reports.warehouse_ranking import rank_stored_cities

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (loading, quality, maintenance, reports, forecasting, streaming)
    for name in package.__all__
}

# Jobs that take paths to delimited files or a stored warehouse instead of a data directory.
PATH_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        build_from_files,
        check_warehouse,
        copy_birth_panel,
        copy_gazetteer,
        count_violations,
        land_directory,
        rank_stored_cities,
        read_quarter_export,
    )
}
