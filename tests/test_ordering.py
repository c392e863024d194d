"""Tests comparing block-wise ordered operators with unpartitioned reference results."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, floor

from starmart.operators.ordering import (
    BLOCK_COLUMN,
    collapse_runs,
    split_hot_keys,
    with_previous,
    with_ranks,
    with_running_total,
)
from tests.support import collect_rows, values


def with_block_column(df, order_column, width):
    return (
        df.withColumn(BLOCK_COLUMN, floor(col(order_column) / width)) if width else df
    )


def test_running_total_carries_across_blocks(table, either_size):
    amounts = [n * 7 % 5 - 1 for n in range(200)]
    df = table("id int, n int", *enumerate(amounts)).repartition(4)
    totals_df = with_running_total(df, ["id"], col("n"), "total")
    assert collect_rows(totals_df, "id", "total") == list(
        enumerate(accumulate(amounts))
    )


def test_ties_share_a_rank_in_every_measure(table, either_size):
    rng = random.Random(1)
    records = [
        (n, rng.choice([0, 0, 0, rng.random()]), rng.random()) for n in range(150)
    ]
    ranked_df = with_ranks(
        table("id int, a double, b double", *records),
        "id",
        {"r": -col("a"), "s": col("b")},
    )
    assert collect_rows(ranked_df, "id", "r", "s") == [
        (
            n,
            1 + sum(other > a for _, other, _ in records),
            1 + sum(other < b for *_, other in records),
        )
        for n, a, b in records
    ]


@pytest.mark.parametrize("block_width", [1, 7, 1000, None])
def test_previous_row_is_found_across_blocks(table, block_width):
    rng = random.Random(2)
    series = {
        key: sorted(rng.sample(range(-50, 150), size))
        for key, size in enumerate([1, 9, 120])
    }
    df = table(
        "k int, n int", *((key, n) for key, numbers in series.items() for n in numbers)
    )
    lagged_df = with_previous(
        with_block_column(df, "n", block_width), "k", "n", "before"
    )
    assert collect_rows(lagged_df) == [
        (key, n, previous)
        for key, numbers in series.items()
        for previous, n in pairwise([None, *numbers])
    ]


@pytest.mark.parametrize("block_width", [1, 3, 10, 1000, None])
def test_runs_are_collapsed_across_blocks(table, block_width):
    rng = random.Random(block_width or 0)
    events, expected = [], []
    for key, size in enumerate([1, 12, 150]):
        times = sorted(rng.sample(range(200), size))
        series = [(time, rng.choice(["a"] * 5 + ["b", None, None])) for time in times]
        events += [(key, *event) for event in series]
        run_starts = [
            next(run) for _, run in groupby(series, key=lambda event: event[1])
        ]
        for version, (start, next_start) in enumerate(
            pairwise([*run_starts, (None, None)]), start=1
        ):
            expected.append((key, version, start[0], next_start[0], start[1]))
    df = with_block_column(
        table("k int, t int, state string", *events), "t", block_width
    )
    assert collect_rows(collapse_runs(df, "k", "t", ["state"])) == expected


def test_splits_only_hot_keys_into_even_blocks_despite_skewed_values(spark):
    df = spark.range(400_000).selectExpr(
        "IF(id < 300000, -1, id % 9) AS k", "exp(id / 1e4) AS t"
    )
    block_sizes_df = (
        split_hot_keys(df, "k", col("t")).groupBy("k", BLOCK_COLUMN).count()
    )
    assert (
        values(block_sizes_df.filter("k = -1"), "count")
        == [pytest.approx(50_000, rel=0.15)] * 6
    )
    assert block_sizes_df.filter("k >= 0").count() == 9
    assert split_hot_keys(df.filter("k >= 0"), "k", col("t")).columns == df.columns
