"""Test connected components, chain resolution and fuzzy matching against brute-force results."""

import math
import random

import pytest

from starmart.operators import graph
from starmart.operators.graph import connected_components, resolve_chains
from starmart.operators.spelling import match_within_one_edit
from starmart.sources.scratch import materialize
from tests.support import reference_connected_components, group_by_label, collect_rows

GRAPHS = {
    "path": [(n, n + 1) for n in range(300)],
    "hub": [(0, n) for n in range(1, 200)] + [(500, 501), (7, 7), (None, 3)],
    "sparse": [(n * n % 211, n**3 % 199) for n in range(120)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_reference_implementation(table, either_size, shape):
    edges = [(a, b) for a, b in GRAPHS[shape] if a is not None and a != b]
    components_df = connected_components(
        table("source bigint, target bigint", *GRAPHS[shape])
    )
    assert group_by_label(
        collect_rows(components_df)
    ) == reference_connected_components(edges)


def test_long_path_converges_in_logarithmic_iterations(table, as_if_large, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialize_calls.append(1) or materialize(df)
    )
    connected_components(table("source bigint, target bigint", *GRAPHS["path"]))
    assert len(materialize_calls) <= 2 * math.log2(len(GRAPHS["path"])) + 4


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(table, either_size):
    chain_edges = [(n, n + 1) for n in range(70)]
    fan_in_edges = [(n, 30) for n in range(100, 120)]
    cycle_edges = [
        (200, 200),
        (201, 200),
        (210, 211),
        (211, 212),
        (212, 210),
        (213, 210),
    ]
    resolved_df = resolve_chains(
        table("source bigint, target bigint", *chain_edges, *fan_in_edges, *cycle_edges)
    )
    assert collect_rows(resolved_df) == (
        [(n, 70, 70 - n) for n, _ in chain_edges]
        + [(n, 70, 41) for n, _ in fan_in_edges]
        + [(n, None, None) for n, _ in cycle_edges]
    )


def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_match_within_one_edit_counts_each_candidate_once(table):
    rng = random.Random(4)
    words = ["".join(rng.choices("aa😀", k=rng.randint(0, 4))) for _ in range(120)]
    reference_names = list(zip(words[:40], range(40)))
    input_names = {*words[40:], "b", "a" * 5, "a" * 9}
    expected = []
    for word in sorted(input_names):
        candidates = [
            (distance, rank)
            for name, rank in reference_names
            if (distance := edit_distance(word, name)) <= 1
        ]
        expected += [(word, len(candidates), *min(candidates))] if candidates else []
    matches_df = match_within_one_edit(
        table("name string", *zip(input_names)),
        table("name string, preference int", *reference_names),
    )
    assert collect_rows(matches_df) == expected
