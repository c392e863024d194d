"""Resolve natural keys in source data to dimension keys."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, upper, when

from starmart.functions.text import column
from starmart.operators.integrity import require_no_violations
from starmart.operators.joins import join_lookup


def resolve_key(
    rows: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    key: str,
    into: str,
    *,
    fold_case: bool = False,
    on_missing: Literal["null", "drop", "error"] = "null",
    on_ambiguous: Literal["smallest", "error"] = "smallest",
    attributes: Sequence[str] = (),
    matches: str | None = None,
    grouped: bool = False,
    census: DataFrame | None = None,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Look up each row's dimension `key` by natural key and add it as the column `into`.

    `on` maps the columns of `rows` to those of `dimension`. The dimension is first deduplicated to
    the smallest `key` per natural key, so the join never fans out. A null natural key matches
    nothing and never raises. `attributes` lists extra columns to take from the matched row, and
    `matches` names an output column for the match count. Set `grouped` if `rows` is already grouped
    by natural key: it cannot have hot keys, so skew detection is skipped. `census` and `identity`
    are passed to `join_lookup`.
    """
    if on_missing not in ("null", "drop", "error") or on_ambiguous not in (
        "smallest",
        "error",
    ):
        raise ValueError(f"unknown lookup policy: {on_missing!r}, {on_ambiguous!r}")

    def normalize(name: str) -> Column:
        return upper(column(name)) if fold_case else column(name)

    join_keys = [f"_name_{i}" for i in range(len(on))]
    dim_exprs = (
        normalize(dim_col).alias(name) for name, dim_col in zip(join_keys, on.values())
    )
    lookup = dimension.groupBy(*dim_exprs).agg(
        F.min(key).alias(into),
        count("*").alias("_matches"),
        *(min_by(name, key).alias(name) for name in attributes),
    )
    source_exprs = {
        name: normalize(source_col) for name, source_col in zip(join_keys, on)
    }
    keyed = rows.withColumns(source_exprs)
    how = "inner" if on_missing == "drop" else "left"
    if grouped:
        resolved = keyed.join(lookup, join_keys, how)
    else:
        census = None if census is None else census.withColumns(source_exprs)
        resolved = join_lookup(
            keyed, lookup, join_keys, how, census=census, identity=identity
        )

    if on_missing == "error":
        unmatched = resolved.filter(col(into).isNull()).dropna(subset=join_keys)
        require_no_violations(unmatched.select(*on), f"names without a {into}")
    if on_ambiguous == "error":
        require_no_violations(
            resolved.filter("_matches > 1").select(*on),
            f"names with more than one {into}",
        )
    if matches:
        resolved = resolved.withColumn(matches, coalesce("_matches", lit(0)))
    return resolved.drop(*join_keys, "_matches")


def fill_nulls_from_lookup(
    rows: DataFrame, source: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """Fill nulls in `value_col` from a source that has one row per key.

    The source's other columns are also added, and are populated only in the rows that were filled.
    """
    extra_cols = source.drop(*on, value_col).columns
    lookup = source.select(*on, struct(value_col, *extra_cols).alias("_offer"))
    fallback = when(col(value_col).isNull(), col("_offer"))
    updates = {value_col: coalesce(value_col, fallback[value_col])} | {
        name: fallback[name] for name in extra_cols
    }
    return (
        join_lookup(rows, lookup, on)
        .withColumns(updates)
        .select(*rows.columns, *extra_cols)
    )
