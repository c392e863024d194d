from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from starmart.llm import jobs, mixing
from starmart.llm.mixing import (
    apply_mixture,
    compute_capped_targets,
    fit_mixture,
    compute_document_sizes,
    with_copy_counts,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_by_key,
    read_records,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_rows, values

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    """Cap targets and redistribute the excess until none exceeds three times its source size."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_sampled_size_is_close_to_target_for_each_source(spark, corpus_dir):
    actual = collect_by_key(jobs.mix_sources(spark, corpus_dir))
    sizes = defaultdict(dict)
    for doc in read_records(corpus_dir, "documents"):
        sizes[doc["source"]][doc["doc_id"]] = len(split_on_whitespace(doc["text"]))
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    assert len(actual) == sum(map(len, sizes.values()))
    for source, target in reference_capped_targets(
        totals, dict(zip(sorted_sources, cycle([5, 2, 1])))
    ).items():
        for doc_id, size in sizes[source].items():
            row = actual[doc_id]
            assert (row["size"], row["source_size"]) == (size, totals[source])
            assert row["target"] == pytest.approx(target)
            assert row["taken"] in (0, size, 2 * size, 3 * size)
        sampled_size = sum(actual[doc_id]["taken"] for doc_id in sizes[source])
        assert abs(sampled_size - target) <= max(sizes[source].values()) / 2


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 80, "c": 910, "empty": 0, "unwanted": 50}
    targets = compute_capped_targets(sizes, {"a": 5, "b": 2, "c": 1, "empty": 5}, 1_000)
    assert targets == {"a": 30, "b": 240, "c": 730, "empty": 0, "unwanted": 0}


@pytest.mark.parametrize("power", [0.0, 0.5, 1.0])
def test_sampling_rates_match_exponential_tilt_found_by_bisection(table, power):
    sizes = np.array([1, 2, 2, 30, 400, 5_000])
    targets = {
        "down": 0.01 * sizes.sum(),
        "same": sizes.sum(),
        None: 2.99 * sizes.sum(),
    }
    sizes_df = table(
        DOC_SIZE_SCHEMA,
        *(
            (doc_id, source, size)
            for source in targets
            for doc_id, size in enumerate(sizes)
        ),
    )
    actual = collect_rows(
        with_copy_counts(sizes_df, fit_mixture(sizes_df, targets, length_power=power))
    )
    for source, target in targets.items():
        low, high = -50.0, 50.0
        for _ in range(100):
            tilt = (low + high) / 2
            expected_rates = np.exp(np.minimum(tilt * sizes**power, np.log(3)))
            low, high = (tilt, high) if expected_rates @ sizes < target else (low, tilt)
        fitted_rates = np.array(
            [rate for _, row_source, _, rate, _ in actual if row_source == source]
        )
        assert np.abs(fitted_rates - expected_rates) @ sizes <= 0.26


def test_copy_counts_match_rates_regardless_of_partitioning(spark):
    sizes_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "id % 2 * 90 + 10 AS size"
    )
    rows, repartitioned_rows = (
        collect_rows(
            with_copy_counts(df, fit_mixture(df, {"hot": 400_003})),
            "doc_id",
            "size",
            "rate",
            "copies",
        )
        for df in (sizes_df, sizes_df.repartition(5))
    )
    assert [row[3] for row in rows] == [row[3] for row in repartitioned_rows]
    assert abs(sum(size * copies for _, size, _, copies in rows) - 400_003) <= 50
    for size_group in (rows[0::2], rows[1::2]):
        assert np.mean([row[3] for row in size_group]) == pytest.approx(
            size_group[0][2], abs=0.02
        )


def test_small_documents_offset_rounding_error_from_large_documents(table):
    sizes_df = table(
        DOC_SIZE_SCHEMA,
        *((doc_id, "s", 1_000 if doc_id < 10 else 1) for doc_id in range(2_010)),
    )
    copies_df = with_copy_counts(
        sizes_df, fit_mixture(sizes_df, {"s": 5_500}, length_power=0)
    )
    assert (
        sum(size * copies for size, copies in collect_rows(copies_df, "size", "copies"))
        == 5_500
    )


def test_apply_mixture_replicates_rows_without_shuffle(table):
    docs_df = table(
        "doc_id bigint, source string, text string",
        *[(1, "full", "a b")] * 2,
        (2, "full", None),
        (None, None, "a b c"),
        (3, "none", "a"),
        (4, "unlisted", "a"),
    )
    docs_df = with_conflicting_columns(docs_df)
    mixture = fit_mixture(
        compute_document_sizes(docs_df), {"full": 99, None: 6, "none": 0, "absent": 5}
    )
    mixed_df = apply_mixture(docs_df, mixture)
    assert Counter(values(mixed_df, "doc_id")) == {1: 6, None: 2}
    assert_preserves_conflicting_columns(mixed_df)
    assert "Exchange hashpartitioning" not in physical_plan(mixed_df)


def test_rejects_too_many_sources(table, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources"):
        mixing.compute_source_sizes(table(DOC_SIZE_SCHEMA, (1, "a", 1), (2, "b", 1)))
