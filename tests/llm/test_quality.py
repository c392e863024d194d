import math
import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from xxhash import xxh64_intdigest

from starmart.llm import jobs
from starmart.llm.quality import QualityRules, fit_log_ratios, keep_good, with_quality
from starmart.operators import joins
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_preserves_conflicting_columns,
    assert_matches_sql,
    assert_runs_in_the_jvm,
    collect_by_key,
    make_random_text,
    read_records,
    split_on_whitespace,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import physical_plan, collect_rows, session_settings, values

NEUTRAL_WEIGHTS = [0.0] * 8


def reference_hash_buckets(text: str | None, num_buckets: int) -> list[int]:
    words = [word.encode() for word in split_on_whitespace(text)]
    unigram_hashes = [xxh64_intdigest(word, 42) for word in words]
    bigram_hashes = [
        xxh64_intdigest(word, seed)
        for seed, word in zip(unigram_hashes, [*words[1:], b""])
    ]
    return [hashed % num_buckets for hashed in unigram_hashes + bigram_hashes]


def collect_keep_flags(spark, data_dir: str, labels=None) -> dict[int, bool]:
    """Return the `kept` flag of each document that passes the base rules, keyed by doc_id."""
    docs = jobs.read_table(spark, data_dir, "documents").repartition(8)
    labels = jobs.read_table(spark, data_dir, "labels") if labels is None else labels
    scored_df = with_quality(docs, jobs.fit_quality_model(docs, labels)).filter(
        "NOT base_failed"
    )
    return dict(collect_rows(scored_df, "doc_id", "kept"))


def test_quality_signals_match_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.judge_quality(spark, corpus_dir), "quality_signals", corpus_dir
    )


def test_scores_match_reference_implementation(table):
    texts = {1: "a b a c", 2: "b b d", 3: "x# y# a", 4: None, 5: "", None: "a b"}
    docs = table(DOCS_SCHEMA, *texts.items())
    trusted = table("doc_id bigint", [1], [1], [2], [None], [9])
    ratios = fit_log_ratios(docs, trusted, buckets=16, prior_per_bucket=0.25)

    raw_counts = Counter(
        bucket for text in texts.values() for bucket in reference_hash_buckets(text, 16)
    )
    trusted_counts = Counter(
        reference_hash_buckets(texts[1], 16) + reference_hash_buckets(texts[2], 16)
    )
    for doc_id, row in collect_by_key(with_quality(docs, ratios)).items():
        bucket_stats = [
            (raw_counts[bucket] / raw_counts.total(), trusted_counts[bucket])
            for bucket in reference_hash_buckets(texts[doc_id], 16)
        ]
        log_ratios = [
            math.log((n + 4 * raw_freq) / (trusted_counts.total() + 4) / raw_freq)
            for raw_freq, n in bucket_stats
        ]
        assert row["score"] == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=1e-4
        )


def test_predicts_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    docs, labels = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    ratios = jobs.fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    predictions = collect_by_key(
        with_quality(docs, ratios).filter("NOT base_failed").select("doc_id", "kept")
    )
    confusion_matrix = Counter(
        (label["quality"], predictions[label["doc_id"]]["kept"])
        for label in read_records(data_dir, "labels")
        if label["doc_id"] % 2 and label["doc_id"] in predictions
    )
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


@pytest.mark.parametrize("edits, labelled", [(0, False), (3, False), (3, True)])
def test_keeps_clean_documents_in_duplicate_clusters(
    spark, samples, tmp_path, edits, labelled
):
    data_dir = str(samples / "sf0.1")
    rng = random.Random(1)
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(data_dir, "documents")}
    labels = [
        (label["doc_id"], label["quality"], label["toxic"])
        for label in read_records(data_dir, "labels")
    ]
    expected = {doc_id: bool(quality) for doc_id, quality, _ in labels}
    untrusted_docs = (
        split_on_whitespace(texts[doc_id])
        for doc_id, quality, toxic in labels
        if quality and toxic
    )
    clean_docs = (
        words for words in untrusted_docs if 150 < len(set(words)) and len(words) < 300
    )
    duplicate_ids = []
    for cluster_size, words in zip([20, 50, 500, 5_300], clean_docs):
        for copy_index in range(cluster_size):
            # The replacement words in these duplicates are synthetic.
            replacements = {
                pos: f"typo{rng.random()}"
                for pos in rng.sample(range(len(words)), edits)
            }
            duplicate_ids.append(doc_id := 10**9 + len(duplicate_ids))
            texts[doc_id] = " ".join(
                replacements.get(pos, word) for pos, word in enumerate(words)
            )
            labels += [(doc_id, 1, 0)] * (labelled and copy_index % 5 < 2)

    keep_flags = collect_keep_flags(
        spark, write_corpus(tmp_path, documents=[*texts.items()], labels=labels)
    )
    assert sum(keep_flags[doc_id] for doc_id in duplicate_ids) == 5_870
    assert (
        sum(
            keep_flags[doc_id] != should_keep
            for doc_id, should_keep in expected.items()
            if doc_id in keep_flags
        )
        == 0
    )


def test_duplicates_do_not_affect_counts_or_trusted_sample(table):
    originals = [
        (1, make_random_text(1)),
        (2, make_random_text(2)),
        (3, "too short"),
        (None, make_random_text(4)),
    ]
    duplicates = [(doc_id, make_random_text(1)) for doc_id in range(10, 40)] + [
        (4, "too  short")
    ]
    unique_df = table(DOCS_SCHEMA, *originals)
    duplicated_df = table(DOCS_SCHEMA, *originals * 3, *duplicates)
    expected = fit_log_ratios(unique_df, unique_df.filter("doc_id < 3"), buckets=64)
    trusted = duplicated_df.filter("doc_id = 2 OR doc_id > 10")
    assert fit_log_ratios(duplicated_df, trusted, buckets=64, max_trusted=2) == expected


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_rejects_bad_documents_within_false_rejection_limit_at_every_scale(
    spark, samples, size
):
    keep_flags = collect_keep_flags(spark, str(samples / size))
    labels = read_records(samples / size, "labels")
    confusion_matrix = Counter(
        (label["quality"], keep_flags.get(label["doc_id"])) for label in labels
    )
    assert confusion_matrix[0, True] == 0
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]


@pytest.mark.parametrize("count, caught", [(100, 0.1), (200, 0.8)])
def test_rejects_bad_documents_within_false_rejection_limit_with_few_labels(
    spark, samples, count, caught
):
    data_dir = str(samples / "sf0.1")
    labels = jobs.read_table(spark, data_dir, "labels")
    train_labels = (
        labels.filter("quality = 1 AND toxic = 0").orderBy("doc_id").limit(count)
    )
    keep_flags = collect_keep_flags(spark, data_dir, train_labels)
    held_out = collect_rows(labels.subtract(train_labels), "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, keep_flags.get(doc_id)) for doc_id, quality in held_out
    )
    assert confusion_matrix[0, False] > caught * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]


def test_warns_when_too_few_labels_to_fit_threshold(table, caplog):
    docs = table(DOCS_SCHEMA, (1, make_random_text(1)), (2, make_random_text(2)))
    ratios = fit_log_ratios(docs, docs.filter("doc_id = 1"), buckets=64)
    assert "too few trusted documents" in caplog.text
    assert values(keep_good(docs, ratios), "doc_id") == [1, 2]


def test_thresholds_are_inclusive(table):
    def make_repetitive_text(num_unique_words: int) -> str:
        return " ".join(["x"] * 25 + [f"w{n}" for n in range(num_unique_words)])

    docs = table(
        DOCS_SCHEMA,
        (1, make_repetitive_text(25)),
        (2, "x " + make_repetitive_text(25)),
        (3, make_random_text(1, 49)),
    )
    assert values(
        keep_good(docs, NEUTRAL_WEIGHTS, QualityRules(min_score=0.0)), "doc_id"
    ) == [1]
    assert keep_good(docs, NEUTRAL_WEIGHTS, QualityRules(min_score=1e-9)).isEmpty()


def test_model_is_neutral_without_trusted_documents(table):
    docs = table(DOCS_SCHEMA, (1, make_random_text(1)))
    assert set(fit_log_ratios(docs, table("doc_id bigint"), buckets=64)) == {0.0}


def test_trusted_sample_is_bounded(table):
    docs = table(DOCS_SCHEMA, (1, "a"), (2, "b"), (3, "c"))
    ratios = fit_log_ratios(docs, docs, buckets=1024, max_trusted=1)
    assert sum(ratio > 0 for ratio in ratios) == 2


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(table):
    docs = table(
        DOCS_SCHEMA,
        (1, make_random_text(1)),
        (1, make_random_text(1)),
        (None, make_random_text(2)),
        (3, None),
    )
    filtered_df = keep_good(with_conflicting_columns(docs), NEUTRAL_WEIGHTS)
    assert collect_rows(filtered_df, "doc_id") == [(1,), (1,), (None,)]
    assert_preserves_conflicting_columns(filtered_df)
    scored_df = with_quality(with_conflicting_columns(docs), NEUTRAL_WEIGHTS)
    assert_preserves_conflicting_columns(scored_df, "score", "kept", "n_words")


def test_scoring_runs_in_jvm_without_shuffle_and_tokenizes_once(spark, sample_dir):
    filtered_df = keep_good(
        jobs.read_table(spark, sample_dir, "documents"), NEUTRAL_WEIGHTS
    )
    assert_runs_in_the_jvm(filtered_df)
    assert "Exchange" not in physical_plan(filtered_df)
    assert physical_plan(filtered_df).count("regexp_extract_all") == 1


def test_fitting_does_not_shuffle_text_with_auto_broadcast_disabled(
    spark, table, monkeypatch
):
    docs = table(DOCS_SCHEMA, *((n, make_random_text(n % 3)) for n in range(9)))
    shuffled_columns = set()
    original_collect = type(docs).collect
    original_write = DataFrameWriter.parquet

    def record_shuffled_columns(node):
        if node.nodeName() == "Exchange":
            shuffled_columns.update(node.schema().fieldNames())
        for i in range(node.children().size()):
            record_shuffled_columns(node.children().apply(i))

    def spy_collect(df):
        record_shuffled_columns(df._jdf.queryExecution().executedPlan())
        return original_collect(df)

    def spy_write(writer, path):
        record_shuffled_columns(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    monkeypatch.setattr(type(docs), "collect", spy_collect)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        fit_log_ratios(docs, docs.filter("doc_id < 2"), buckets=64)
    assert "band" in shuffled_columns and not shuffled_columns & {"text", "words"}


def test_saturated_bloom_filter_does_not_affect_counts(table, monkeypatch, as_if_large):
    records = [(n, make_random_text(n % 40)) for n in range(90)] + [
        (None, make_random_text(50))
    ]
    docs = table(DOCS_SCHEMA, *records, *records[::5])
    trusted = docs.filter("doc_id % 7 = 0")
    expected = fit_log_ratios(docs, trusted, buckets=64)
    monkeypatch.setattr(joins, "SIEVE_BLOCKS", 1)
    actual = fit_log_ratios(docs, trusted, buckets=64)
    assert (actual, actual.min_score) == (expected, expected.min_score)


def test_fitting_and_scoring_sort_each_array_once_with_codegen(table, monkeypatch):
    docs = table(DOCS_SCHEMA, *((n, make_random_text(n)) for n in range(3)))
    sort_counts = Counter()
    original_collect = type(docs).collect
    original_write = DataFrameWriter.parquet

    def seq_to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def count_expression_sorts(expression, interpreted):
        if expression.nodeName() == "SortArray":
            sort_counts["interpreted" if interpreted else "compiled"] += 1
        children = seq_to_list(expression.children())
        has_lambda = any(child.nodeName() == "LambdaFunction" for child in children)
        for child in children:
            count_expression_sorts(child, interpreted or has_lambda)

    def count_plan_sorts(node):
        for expression in seq_to_list(node.expressions()):
            count_expression_sorts(expression, node.nodeName() == "Generate")
        for child in seq_to_list(node.children()):
            count_plan_sorts(child)

    def spy_collect(df):
        count_plan_sorts(df._jdf.queryExecution().optimizedPlan())
        return original_collect(df)

    def spy_write(writer, path):
        count_plan_sorts(writer._df._jdf.queryExecution().optimizedPlan())
        original_write(writer, path)

    monkeypatch.setattr(type(docs), "collect", spy_collect)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    ratios = fit_log_ratios(docs, docs, buckets=64)
    assert sort_counts == {"compiled": 3}
    for transform in with_quality, keep_good:
        sort_counts.clear()
        transform(docs, ratios).collect()
        assert sort_counts == {"compiled": 1}


def test_threshold_uses_leave_one_out_scores_matching_reference(table, monkeypatch):
    texts = {
        1: make_random_text(1),
        2: make_random_text(2, 300),
        3: "a b a c a",
        4: "a",
        5: None,
    }
    repetitive = "x y z " * 30
    unlabelled = make_random_text(7)
    docs = table(
        DOCS_SCHEMA,
        *texts.items(),
        *[(2, texts[2])] * 2,
        (6, repetitive),
        (7, unlabelled),
    )
    captured_scores = []

    def fake_low_quantile(scores, _):
        captured_scores.extend(scores)
        return -1.0

    monkeypatch.setattr("starmart.llm.quality._low_quantile", fake_low_quantile)
    options = {
        "buckets": 50,
        "prior_per_bucket": 2.0,
        "rules": QualityRules(min_words=0),
    }
    assert fit_log_ratios(docs, docs.filter("doc_id < 7"), **options).min_score == -1.0

    def count_buckets(*doc_texts: str | None) -> Counter:
        hashes = (
            hashed
            for text in doc_texts
            for hashed in reference_hash_buckets(text, 2**64)
        )
        return Counter((hashed - 2**64 * (hashed >= 2**63)) % 50 for hashed in hashes)

    trusted_counts = count_buckets(*texts.values(), repetitive)
    raw_counts = trusted_counts + count_buckets(unlabelled)

    def leave_one_out_score(doc_counts: Counter) -> float:
        other_counts = trusted_counts - doc_counts
        bucket_stats = [
            (raw_counts[bucket] / raw_counts.total(), other_counts[bucket])
            for bucket in doc_counts.elements()
        ]
        log_ratios = [
            math.log((n / raw_freq + 100) / (other_counts.total() + 100))
            for raw_freq, n in bucket_stats
        ]
        return sum(log_ratios) / max(len(log_ratios), 1)

    assert sorted(captured_scores) == pytest.approx(
        sorted(leave_one_out_score(count_buckets(text)) for text in texts.values())
    )
