"""Final steps of every load: write the table, validate the output and quarantine rejected rows."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart.operators.integrity import (
    require_no_violations,
    find_primary_key_violations,
    find_orphan_keys,
)
from starmart.operators.table_spec import TableSpec
from starmart.plans.star import FACTS
from starmart.session import run_concurrently
from starmart.sources.store import Release, Store

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """Input split into accepted and rejected rows. Each rejected row has a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def enforce_constraints(
    spec: TableSpec, df: DataFrame, parents: Mapping[str, DataFrame] | None = None
) -> None:
    """Raise if `df` violates any of the table's constraints."""
    require_no_violations(
        spec.violations(df, parents or {}), f"{spec.name} breaks its constraints"
    )


def write_and_validate(
    release: Release,
    spec: TableSpec,
    df: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Write a table with its declared schema, and raise if the output violates its constraints."""
    written_df = release.replace(spec.name, spec.conform(df))
    enforce_constraints(spec, written_df, parents)
    return written_df


def enforce_referential_integrity(release: Release, dimension: TableSpec) -> None:
    """Raise if publishing the dimension would leave orphaned foreign keys in any fact table."""
    for fact in (spec for spec in FACTS if spec.name in release):
        for foreign_key, parent, parent_key in fact.foreign_keys:
            if parent == dimension.name:
                orphan_keys = find_orphan_keys(
                    release.read(fact.name),
                    foreign_key,
                    release.read(parent),
                    parent_key,
                )
                require_no_violations(
                    orphan_keys, f"{fact.name} would lose {parent.removeprefix('dim_')}"
                )


def write_quarantine(
    release: Release, table: str, rejected_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Write rejected rows to `<table>_quarantine`. In strict mode, any such row aborts the release."""
    quarantine_table = f"{table}_quarantine"
    written_df = release.replace(quarantine_table, rejected_df)
    if strict:
        require_no_violations(written_df, f"input for {table} was rejected")
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %d refused rows", quarantine_table, written_df.count())
    return written_df


def write_with_quarantine(
    release: Release,
    spec: TableSpec,
    validation_result: ValidationResult,
    parents: Mapping[str, DataFrame] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a table and its quarantine table concurrently, and return the main table."""
    written_df, _ = run_concurrently(
        release.spark,
        lambda: write_and_validate(release, spec, validation_result.accepted, parents),
        lambda: write_quarantine(
            release, spec.name, validation_result.rejected, strict
        ),
    )
    return written_df


def publish_merge(
    store: Store, table: str, merge_result: ValidationResult, key: Sequence[str] = ()
) -> DataFrame:
    """Replace a stored table and its quarantine table with the result of `upsert_rows`.

    Merge metadata columns are returned but excluded from the table, which keeps the merge
    idempotent. If `key` is given, it is validated as a primary key before anything is published.
    """
    metadata_columns = merge_result.accepted.drop(*store.read(table).columns).columns
    with store.release() as release:
        written_df, _ = run_concurrently(
            store.spark,
            lambda: release.replace(
                table, merge_result.accepted, side_columns=metadata_columns
            ),
            lambda: write_quarantine(release, table, merge_result.rejected),
        )
        if key:
            require_no_violations(
                find_primary_key_violations(written_df, key),
                f"the merge would break the key of {table}",
            )
    return written_df
