"""Tests for joins, lookups, deduplication, upserts and constraints."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, spark_partition_id

from starmart.operators.columns import parse_column_types
from starmart.operators.integrity import (
    IntegrityError,
    find_domain_violations,
    find_primary_key_violations,
    find_orphan_keys,
    find_unique_violations,
)
from starmart.operators.joins import join_as_of, join_lookup, with_group_aggregates
from starmart.operators.latest import get_latest_per_key
from starmart.operators.lookup import fill_nulls_from_lookup, resolve_key
from starmart.operators.merge import classify_merge_action, upsert_rows
from starmart.operators.table_spec import ForeignKey, TableSpec
from tests.support import physical_plan, collect_rows, session_settings, values


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(table, either_size, how):
    keys = ["hot"] * 60 + [None] * 20 + ["unknown"] * 20 + ["a", "b"]
    facts_df = table(
        "k string, n int", *((key, n % 2) for n, key in enumerate(keys))
    ).repartition(5)
    lookup_df = table(
        "k string, v int", ("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)
    )
    assert collect_rows(join_lookup(facts_df, lookup_df, ["k"], how)) == collect_rows(
        facts_df.join(lookup_df, "k", how)
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(
    spark, table, as_if_large
):
    duplicates_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "IF(id < 0, 'a', 'hot') AS k"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = join_lookup(
            duplicates_df, table("k string, v int", ("hot", 1)), ["k"]
        )
        partition_sizes = Counter(
            values(joined_df.withColumn("task", spark_partition_id()), "task")
        )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) <= 2000


def test_lookup_join_salts_single_partition_hot_key_by_identity_columns(
    spark, table, as_if_large
):
    skewed_df = spark.range(0, 6000, numPartitions=1).selectExpr(
        "id", "IF(id < 0, 'a', 'hot') AS k"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        lookup_df = table("k string, v int", ("hot", 1), ("cold", 2))
        joined_df = join_lookup(skewed_df, lookup_df, ["k"], identity=["id"])
        partition_sizes = Counter(
            values(joined_df.withColumn("task", spark_partition_id()), "task")
        )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) <= 1000


def test_lookup_join_rejects_inputs_unsafe_for_salting(table):
    with pytest.raises(ValueError, match="full"):
        join_lookup(table("k int"), table("k int"), ["k"], "full")
    with pytest.raises(TypeError, match="different types"):
        join_lookup(table("k int"), table("k bigint"), ["k"])


def test_group_aggregates_match_window_aggregates(table, either_size):
    df = table("k string, n int", *((key, n) for n, key in enumerate("aaaaaaaabbc")))
    expected_df = df.withColumn("mean", avg("n").over(Window.partitionBy("k")))
    assert collect_rows(with_group_aggregates(df, ["k"], [avg("n")])) == collect_rows(
        expected_df
    )


def test_as_of_join_takes_latest_row_at_or_before_period(table):
    years_df = table(
        "k int, year int", (1, 1999), (1, 2000), (1, 2004), (1, 2009), (2, 2004)
    )
    history_df = table(
        "k int, year int, n int", (1, 2000, 5), (1, 2005, None), (3, 2000, 7)
    )
    assert collect_rows(join_as_of(years_df, history_df, ["k"], "year")) == [
        (1, 1999, None),
        (1, 2000, 5),
        (1, 2004, 5),
        (1, 2009, None),
        (2, 2004, None),
    ]


@pytest.mark.parametrize("dtype, value", [("int", 5), ("string", "x")])
def test_deduplication_keeps_latest_version_even_if_value_is_null(table, dtype, value):
    versions = [("a", 1, value), ("a", 2, None), ("a", 2, None), (None, 3, value)]
    latest_df = get_latest_per_key(
        table(f"k string, n int, v {dtype}", *versions), ["k"], ["n"]
    )
    assert collect_rows(latest_df) == [("a", 2, None), (None, 3, value)]


@pytest.fixture
def towns(table):
    return table(
        "id int, name string", (9, "Twin"), (4, "Twin"), (2, "Solo"), (1, None)
    )


def test_resolve_key_preserves_row_count_by_default(table, towns, either_size):
    source_df = table("town string", ("Twin",), ("Twin",), ("SOLO",), (None,))
    resolve = partial(resolve_key, source_df, towns, {"town": "name"}, "id", "town_id")
    assert collect_rows(resolve(matches="n")) == [
        ("SOLO", None, 0),
        *[("Twin", 4, 2)] * 2,
        (None, None, 0),
    ]
    assert collect_rows(resolve(fold_case=True, on_missing="drop")) == [
        ("SOLO", 2),
        *[("Twin", 4)] * 2,
    ]


def test_strict_resolve_key_raises_on_missing_or_ambiguous_names_but_not_nulls(
    table, towns
):
    def resolve(name):
        source_df = table("town string", (name,))
        strict_options = {"on_missing": "error", "on_ambiguous": "error"}
        return resolve_key(
            source_df, towns, {"town": "name"}, "id", "town_id", **strict_options
        )

    with pytest.raises(IntegrityError, match="without a town_id.*Nowhere"):
        resolve("Nowhere")
    with pytest.raises(IntegrityError, match="more than one town_id.*Twin"):
        resolve("Twin")
    assert collect_rows(resolve(None)) == [(None, None)]


def test_backfills_nulls_from_another_column_of_same_table(table):
    df = table("id int, old int, new int", (1, 5, 6), (2, None, 7), (3, None, None))
    filled_df = fill_nulls_from_lookup(
        df, df.selectExpr("id", "new AS old"), ["id"], "old"
    )
    assert collect_rows(filled_df, "id", "old") == [(1, 5), (2, 7), (3, None)]


def test_upsert_overwrites_with_nulls_and_preserves_omitted_columns(table):
    target_df = table("k int, a int, b string", (1, 1, "one"), (2, 2, "two"))
    merged_df = upsert_rows(
        target_df, table("k int, a int", (2, None), (3, 3)), ["k"], lambda *_: {}
    )
    assert collect_rows(merged_df) == [(1, 1, "one"), (2, None, "two"), (3, 3, None)]


def test_small_batch_upsert_does_not_shuffle_large_table(spark, table):
    target_df = spark.range(3_000_000).selectExpr("id AS k", "1 AS a")
    batch_df = table("k bigint, a int", (-1, 7), (5, None), (6, 1))
    merged_df = upsert_rows(
        target_df,
        batch_df,
        ["k"],
        lambda old, new: {"did": classify_merge_action(old, new, "kept")},
    )
    assert "hashpartitioning" not in physical_plan(merged_df)
    assert collect_rows(merged_df.groupBy("did").agg(count("*"), F.sum("a"))) == [
        ("inserted", 1, 7),
        ("kept", 2_999_998, 2_999_998),
        ("unchanged", 1, 1),
        ("updated", 1, None),
    ]


def test_null_keys_violate_primary_key_but_not_unique_or_foreign_key(table):
    df = table("id int, k int", (1, None), (2, None), (3, 7))
    assert collect_rows(find_primary_key_violations(df, ["k"])) == [
        (None, 2, "null_key")
    ]
    assert collect_rows(find_unique_violations(df, ["k"], "id")) == []
    assert (
        collect_rows(find_orphan_keys(df, "k", table("k int", (None,), (7,)), "k"))
        == []
    )


def test_values_are_validated_against_sql_types(table):
    df = table(
        "id int, code string, n string, x string",
        (1, "ééé", "40000", "1,5"),
        (2, "éé", "", "1"),
    )
    column_types = {"code": "varchar(2)", "n": "smallint", "x": "decimal(4,2)"}
    assert collect_rows(find_domain_violations(df, "id", column_types)) == [
        (1, "code", "too_long", 3),
        (1, "n", "out_of_range", 5),
        (1, "x", "malformed", 3),
    ]


SPEC = TableSpec(
    "things",
    "id bigint, name string, label string, kind string, owner int",
    key=("id",),
    required=("label",),
    unique=("name",),
    foreign_keys=(ForeignKey("owner", "owners", "id"),),
    lengths={"name": 1},
    defaults={"kind": "plain"},
    generated={"label": "concat(name, '/', kind)"},
)


def test_conform_applies_schema_defaults_and_generated_columns(table):
    conformed_df = SPEC.conform(
        table("name string, id int, label string, extra int", ("a", 1, "old", 0))
    )
    assert conformed_df.dtypes == list(parse_column_types(SPEC.schema).items())
    assert collect_rows(conformed_df) == [(1, "a", "a/plain", "plain", None)]


def test_reports_violations_for_each_declared_constraint(table):
    records = [(1, "a", 1), (1, "a", 2), (2, None, 1), (3, "bb", None)]
    conformed_df = SPEC.conform(table("id int, name string, owner int", *records))
    assert collect_rows(
        SPEC.violations(conformed_df, {"owners": table("id int", (1,))})
    ) == [
        ("foreign key owner", '{"missing_value":"2","row_count":1}'),
        ("length", '{"id":3,"column_name":"name"}'),
        ("primary key", '{"id":1,"row_count":2,"problem":"repeated"}'),
        ("required value", '{"id":2,"column_name":"label"}'),
        ("unique name", '{"name":"a","row_count":2,"problem":"repeated"}'),
    ]
