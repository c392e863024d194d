"""Tests for the physical plan properties that determine whether a job scales."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from starmart.jobs import JOBS
from starmart.operators import joins, sizing
from starmart.operators.integrity import find_orphan_keys
from starmart.operators.joins import join_lookup
from starmart.plans import reports
from starmart.plans.current import (
    get_current_listings,
    get_pay_records,
    aggregate_quarterly_pay,
    yearly_births,
)
from starmart.plans.loading import build_warehouse
from starmart.plans.loading.kindergartens import validate_directory
from starmart.plans.placing import resolve_kindergarten_city_ids
from starmart.plans.reports import siting
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize
from tests.support import physical_plan, collect_rows, session_settings


@pytest.fixture(scope="module")
def sample(spark, samples):
    return Feeds(spark, str(samples / "sf0.001"))


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", physical_plan(df)))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if "target" not in inspect.signature(job).parameters
    ],
)
def test_jobs_avoid_cross_joins_global_windows_and_python_udfs(
    spark, sample, monkeypatch, name
):
    # Skip materialization, which would hide the original plan behind a file scan.
    monkeypatch.setattr(siting, "materialize_result", lambda _, compute: compute())
    plan = physical_plan(JOBS[name](spark, sample.folder))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


def test_deduplication_reduces_map_side_before_a_single_shuffle(sample):
    years = Settings().calendar
    dfs_by_pattern = {
        "row_number\\(\\), 1, Partial": get_current_listings(sample["kindergartens"]),
        "partial_max_by\\(births_count": yearly_births(sample["births"], years),
        "partial_max_by\\(pay": aggregate_quarterly_pay(
            get_pay_records(sample["earnings"], years)
        ),
    }
    for pattern, df in dfs_by_pattern.items():
        assert count_shuffles(df) == 1
        assert re.search(pattern, physical_plan(df).partition("Exchange")[2])


def test_report_scans_prune_columns_and_push_down_quarter_filters(spark, sample):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(reports.report_capacity_coverage(spark, sample.folder))
    assert (
        "struct<row_id:bigint,ece_id:string,add1_city:string,all_children:string>"
        in plan
    )
    assert "GreaterThanOrEqual(time_id,2016Q1), LessThanOrEqual(time_id,2020Q4)" in plan


def test_gazetteer_above_threshold_is_not_broadcast(spark, sample):
    def get_plan():
        return physical_plan(
            resolve_kindergarten_city_ids(
                sample["kindergartens"], sample["cities_population"]
            )
        )

    assert "BroadcastHashJoin" in get_plan()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_plan()


def test_views_do_not_broadcast_tables_that_grow_with_city_count(
    spark, sample, namespace
):
    plan = physical_plan(
        reports.publish_report_views(spark, sample.folder, namespace=namespace)
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == {"time_id"}


def test_foreign_key_check_does_not_broadcast_parent_table(table):
    orphans_df = find_orphan_keys(
        table("city_id int", [1], [2], [2]), "city_id", table("id int", [1]), "id"
    )
    assert collect_rows(orphans_df) == [("2", 2)]
    assert "Broadcast" not in physical_plan(orphans_df)


def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(spark, monkeypatch):
    def build_join(width):
        lookup_df = spark.range(2_000, numPartitions=1).selectExpr(
            "id", f"space({width}) AS note"
        )
        return join_lookup(spark.range(1_999, 2_001), materialize(lookup_df), ["id"])

    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 2**20)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        narrow_df = build_join(10)
        wide_df = build_join(1_000)
        assert "BroadcastHashJoin" in physical_plan(narrow_df)
        assert "Broadcast" not in physical_plan(wide_df)
        assert collect_rows(wide_df) == [(1_999, " " * 1_000), (2_000, None)]


def test_decoded_size_includes_strings_nested_values_and_nulls(table):
    schema = "n int, text string, raw binary, words array<string>"
    df = table(schema, (1, "é", b"abc", ["xy"]), (None, None, None, None))
    assert sizing.measure_decoded_bytes(df) == 2 * 4 * 8 + len(
        "é".encode() + b"abc" + b"[xy]"
    )
    assert sizing.measure_decoded_bytes(table(schema)) == 0


def test_exploded_side_is_not_broadcast_when_lookup_is_large(spark):
    exploded_df = spark.range(10).selectExpr("explode(sequence(id, 1000)) AS id")
    joined_df = join_lookup(exploded_df, spark.range(10**9), ["id"], "inner")
    assert "Broadcast" not in physical_plan(joined_df)


def test_build_parses_each_feed_once_with_broadcasts_disabled(
    spark, sample, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet
    original_hot_keys = joins.hot_keys

    def spy_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def spy_hot_keys(df, key):
        plans.append(physical_plan(df.select(key)))
        return original_hot_keys(df, key)

    def find_scans(feed):
        return [plan for plan in plans for _ in range(plan.count(f"/{feed}.parquet"))]

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, spark_conf):
        build_warehouse(spark, sample.folder)

    assert len(find_scans("city_lines")) == 1
    assert sorted("posexplode" in plan for plan in find_scans("birth_lines")) == [
        False,
        True,
    ]
    assert sorted("Generate" in plan for plan in find_scans("earnings_lines")) == [
        False,
        True,
    ]
    assert sorted("Exchange" in plan for plan in find_scans("kindergartens")) == [
        False,
        True,
    ]


def test_full_listing_rows_are_shuffled_once_with_broadcasts_disabled(spark, sample):
    def count_notes_shuffles(node):
        is_notes_shuffle = (
            node.nodeName() == "Exchange" and "notes" in node.schema().simpleString()
        )
        children = node.children()
        return is_notes_shuffle + sum(
            count_notes_shuffles(children.apply(i)) for i in range(children.size())
        )

    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        valid_df = validate_directory(
            sample["kindergartens"], sample["cities_population"]
        ).accepted
        assert count_notes_shuffles(valid_df._jdf.queryExecution().executedPlan()) == 1
