from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import decontamination, jobs
from starmart.llm.decontamination import LeakThresholds, decontaminate, with_leaks
from starmart.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    DOCS_SCHEMA,
    SCHEMAS,
    assert_preserves_conflicting_columns,
    assert_matches_sql,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_rows, values

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]
PHRASES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(PHRASES, st.integers(1, 5)), max_size=5), PHRASES, PHRASES)
def test_automaton_matches_brute_force_search(items, prefix, suffix):
    words = [*prefix, b"unknown", *suffix]
    expected = defaultdict(set)
    for item_id, (phrase, window_size) in enumerate(items):
        windows = [
            phrase[i : i + window_size] for i in range(len(phrase) - window_size + 1)
        ]
        for start in range(len(words)):
            if words[start : start + window_size] in windows:
                expected[start, start + window_size].add(item_id)
    automaton = SuffixAutomaton(
        [(item_id, *item) for item_id, item in enumerate(items)]
    )
    assert {
        (start, end): item_ids for start, end, item_ids in automaton.find(words)
    } == expected
    assert len(automaton.edges) <= 2 * sum(len(phrase) for phrase, _ in items) + 1


def test_leaks_match_reference_sql(spark, corpus_dir):
    leaks_df = jobs.find_benchmark_leaks(spark, corpus_dir)
    assert_matches_sql(leaks_df, "find_benchmark_leaks", corpus_dir)


def test_multiple_automata_match_single_automaton(table, monkeypatch):
    benchmark_df = table(
        BENCHMARK_SCHEMA, (10, "b c d"), (9, "d e"), (9, "h"), (None, "j"), (11, "z")
    )
    docs_df = table(DOCS_SCHEMA, (1, "A b, C d; e f g (h) i j"), (2, None))
    spans = [
        {"first_word": first, "last_word": last}
        for first, last in [(1, 4), (7, 7), (9, 9)]
    ]
    expected = [
        (1, 10, 6, spans, ["10", "9"], "A … f g (…) i …"),
        (2, 0, 0, [], [], None),
    ]
    assert collect_rows(with_leaks(docs_df, benchmark_df).drop("text")) == expected
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 2)
    assert collect_rows(with_leaks(docs_df, benchmark_df).drop("text")) == expected


def test_flags_passages_meeting_length_or_coverage_threshold(table):
    benchmark_df = table(
        BENCHMARK_SCHEMA, (1, make_random_text(1, 40)), (2, make_random_text(2, 8))
    )
    docs_df = table(
        DOCS_SCHEMA,
        *enumerate(
            [
                make_random_text(1, 6),
                make_random_text(1, 5),
                make_random_text(2, 4),
                make_random_text(2, 3),
            ]
        ),
    )
    leaks_df = with_leaks(docs_df, benchmark_df, LeakThresholds(words=6, coverage=0.5))
    assert collect_rows(leaks_df, "doc_id", "n_hit") == [(0, 6), (1, 0), (2, 4), (3, 0)]


def test_removing_span_does_not_create_new_leak(table):
    benchmark_df = table(BENCHMARK_SCHEMA, (1, "left right"), (2, "middle"))
    cleaned_df = decontaminate(
        table(DOCS_SCHEMA, (1, "é left middle right")), benchmark_df
    )
    assert values(cleaned_df, "text") == ["é left … right"]
    assert values(with_leaks(cleaned_df, benchmark_df), "n_hit") == [0]


def test_preserves_clean_rows_and_drops_mostly_contaminated_rows(table):
    docs_df = table(
        f"{DOCS_SCHEMA}, n_chars int",
        *[(1, "Secret words, other words.", 26)] * 2,
        (2, "secret words here", 17),
        (None, "clean", 99),
        (3, None, None),
    )
    cleaned_df = decontaminate(
        with_conflicting_columns(docs_df), table(BENCHMARK_SCHEMA, (1, "secret words"))
    )
    assert collect_rows(cleaned_df, *docs_df.columns) == [
        *[(1, "…, other words.", 15)] * 2,
        (3, None, None),
        (None, "clean", 99),
    ]
    assert_preserves_conflicting_columns(cleaned_df)


def test_processes_documents_in_single_pass_without_shuffle(spark, sample_dir):
    docs_df, benchmark_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    plan = physical_plan(decontaminate(docs_df, benchmark_df))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_multiple_automata_share_one_document_scan(
    spark, sample_dir, monkeypatch, as_if_large
):
    docs_df, benchmark_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 200)
    leaks_df = jobs.find_benchmark_leaks(spark, sample_dir)
    assert leaks_df.inputFiles() == docs_df.inputFiles()
    assert_matches_sql(leaks_df, "find_benchmark_leaks", sample_dir)
    assert len(decontamination._build_automata(benchmark_df, LeakThresholds())) > 2
    monkeypatch.setattr(decontamination, "GROUP_BYTES", 100_000)
    assert collect_rows(jobs.find_benchmark_leaks(spark, sample_dir)) == collect_rows(
        leaks_df
    )


def test_empty_benchmark_leaves_text_unchanged(table):
    leaks_df = with_leaks(table(DOCS_SCHEMA, (1, "two words")), table(BENCHMARK_SCHEMA))
    assert collect_rows(leaks_df, "n_words", "n_hit", "clean_text") == [
        (2, 0, "two words")
    ]
