"""Declarative table specifications: schema, defaults, generated columns and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when
from pyspark.sql.types import StructType

from starmart.functions.json import struct_to_json
from starmart.functions.text import column, quote_name
from starmart.operators.columns import with_defaults
from starmart.operators.integrity import (
    any_null,
    find_primary_key_violations,
    find_null_violations,
    find_orphan_keys,
)
from starmart.operators.reshape import union_with_source_label, union_tables


class ForeignKey(NamedTuple):
    """Constraint that every non-null `column` value exists as a `parent_key` in table `parent`."""

    column: str
    parent: str
    parent_key: str

    @property
    def rule(self) -> str:
        """The rule name under which audits report violations, such as `city_fk`."""
        return f"{self.column.removesuffix('_id')}_fk"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints, equivalent to its DDL in a database.

    `generated` maps columns to SQL expressions evaluated on every write, and `lengths` maps columns
    to their maximum length in characters. If `open_ended` is set, undeclared columns are kept after
    the declared ones. Rows are sorted by `file_order` within each file.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)
    open_ended: bool = False
    file_order: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the declared schema, filling missing columns with their default or null."""
        target_schema = StructType.fromDDL(self.schema)
        filled_df = with_defaults(
            df, dict.fromkeys(target_schema.names) | dict(self.defaults)
        )
        cast_exprs = [
            f"CAST({self.generated.get(schema_field.name, quote_name(schema_field.name))} "
            f"AS {schema_field.dataType.simpleString()}) AS {quote_name(schema_field.name)}"
            for schema_field in target_schema
        ]
        extra_cols = df.drop(*target_schema.names).columns if self.open_ended else []
        conformed_df = filled_df.selectExpr(*cast_exprs, *map(quote_name, extra_cols))
        return (
            conformed_df.sortWithinPartitions(*self.file_order)
            if self.file_order
            else conformed_df
        )

    def first_too_long(self) -> Column:
        """Return the name of a row's first column that exceeds its length limit, or null if none."""
        limits = self.lengths.items()
        return coalesce(*(when(length(name) > limit, name) for name, limit in limits))

    def violations(self, df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
        """Return every constraint violation as its `rule` and the offending values in JSON."""
        violations_by_rule = {"primary key": find_primary_key_violations(df, self.key)}
        if self.required:
            nulls_df = find_null_violations(df, self.required)
            violations_by_rule["required value"] = nulls_df.select(
                *self.key, "column_name"
            )
        if self.lengths:
            too_long_col = self.first_too_long().alias("column_name")
            violations_by_rule["length"] = df.select(*self.key, too_long_col).filter(
                "column_name IS NOT NULL"
            )
        for name in self.unique:
            violations_by_rule[f"unique {name}"] = find_primary_key_violations(
                df.filter(column(name).isNotNull()), [name]
            )
        for name, parent, parent_key in self.foreign_keys:
            violations_by_rule[f"foreign key {name}"] = find_orphan_keys(
                df, name, parents[parent], parent_key
            )
        values_json = struct_to_json(struct("*")).alias("values")
        return union_with_source_label(
            {
                rule: invalid_df.select(values_json)
                for rule, invalid_df in violations_by_rule.items()
            },
            "rule",
        )

    def violation_counts(
        self, df: DataFrame, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return `rule, rows_checked, violations` for each key, required and unique rule."""
        violations_by_rule = {
            "primary_key": [find_primary_key_violations(df, self.key)]
        }
        weighted_df = df.withColumn("row_count", lit(1))
        if self.required:
            violations_by_rule["required"] = [
                weighted_df.filter(any_null(self.required))
            ]
        if self.unique:
            violations_by_rule["unique"] = [
                find_primary_key_violations(df.dropna(subset=col_name), [col_name])
                for col_name in self.unique
            ]
        for foreign_key in self.foreign_keys:
            name, parent, parent_key = foreign_key
            violations_by_rule[foreign_key.rule] = [
                find_orphan_keys(df, name, parents[parent], parent_key)
            ]
        counts_by_rule = {
            rule: union_tables(rule_df.select("row_count") for rule_df in rule_dfs)
            for rule, rule_dfs in (
                violations_by_rule | {"rows_checked": [weighted_df]}
            ).items()
        }
        sum_cols = (
            F.sum(when(col("rule") == rule, col("row_count"))).alias(rule)
            for rule in counts_by_rule
        )
        totals_df = (
            union_with_source_label(counts_by_rule, "rule").agg(*sum_cols).fillna(0)
        )
        summary_df = totals_df.unpivot(
            "rows_checked", list(violations_by_rule), "rule", "violations"
        )
        return summary_df.select("rule", "rows_checked", "violations")
