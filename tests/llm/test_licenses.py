import pytest

from starmart.llm import jobs
from starmart.llm.license_templates import NOTICES, LicenseTemplate
from starmart.llm.licenses import scan_licenses
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_sql,
    assert_runs_in_the_jvm,
    collect_by_key,
    make_random_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_rows

WORDS = [f"w{number}" for number in range(20)]
NOTICE_TEMPLATE = LicenseTemplate("own", " ".join(WORDS), 0.7)


def collect_spans_by_doc(scanned_df) -> dict[int, list[tuple]]:
    fields = ("first_word", "last_word", "label", "similarity")
    return {
        doc_id: [tuple(span[field] for field in fields) for span in row["spans"]]
        for doc_id, row in collect_by_key(scanned_df).items()
    }


def test_base_phrases_match_reference_sql(spark, corpus_dir):
    labelled_df = jobs.label_licenses(spark, corpus_dir)
    assert_matches_sql(labelled_df, "base_license_phrases", corpus_dir)
    assert_runs_in_the_jvm(labelled_df)


def test_labels_include_named_licenses_and_base_labels(spark, sample_dir):
    label_by_name = {
        "MIT License": "mit",
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
    }
    actual = collect_by_key(jobs.label_licenses(spark, sample_dir))
    for doc in read_records(sample_dir, "documents"):
        row = actual[doc["doc_id"]]
        named_labels = {
            label for name, label in label_by_name.items() if name in doc["text"]
        }
        assert named_labels | set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert row["score"] == bool(row["labels"])


def test_matches_edited_notices_across_alignment_diagonals(table):
    passages = {
        1: WORDS,
        2: WORDS[:8] + ["extra", "words"] + WORDS[8:],
        3: WORDS[:5] + WORDS[7:12] + ["changed"] + WORDS[13:],
        4: WORDS[:14],
        5: WORDS[:13],
        6: WORDS[10:] + WORDS[:10],
        7: WORDS + WORDS,
        8: WORDS[:10] + ["far"] * 7 + WORDS[10:],
    }
    docs_df = table(
        DOCS_SCHEMA,
        *(
            (doc_id, f"Two before: {' '.join(words)}. After")
            for doc_id, words in passages.items()
        ),
    )
    assert collect_spans_by_doc(scan_licenses(docs_df, [NOTICE_TEMPLATE])) == {
        1: [(2, 21, "own", 1.0)],
        2: [(2, 23, "own", 20 / 22)],
        3: [(2, 19, "own", 17 / 20)],
        4: [(2, 15, "own", 14 / 20)],
        5: [],
        6: [],
        7: [(2, 21, "own", 1.0), (22, 41, "own", 1.0)],
        8: [],
    }


def test_similarity_counts_one_and_two_word_matches(table):
    # Synthetic paraphrase of the BSD notice.
    paraphrase = (
        "Redistribution and use in source and binary forms, with or without modification, is "
        "permitted provided the following condition is met"
    )
    scanned_df = scan_licenses(
        table(DOCS_SCHEMA, (1, paraphrase), (1, paraphrase), (None, paraphrase))
    )
    assert collect_spans_by_doc(scanned_df) == dict.fromkeys(
        [1, None], [(0, 19, "bsd", 17 / 21)]
    )
    assert collect_rows(scanned_df.selectExpr("size(spans)")) == [(1,)] * 3


def test_matches_notices_with_few_or_no_shared_trigrams(table):
    def replace_every_third_word(start: int) -> str:
        words = [
            "other" if i in range(start, 18, 3) else word
            for i, word in enumerate(WORDS)
        ]
        return f"Two before: {' '.join(words)}. After"

    actual = collect_spans_by_doc(
        scan_licenses(
            table(
                DOCS_SCHEMA,
                (1, replace_every_third_word(1)),
                (2, replace_every_third_word(2)),
            ),
            [NOTICE_TEMPLATE],
        )
    )
    assert actual == dict.fromkeys([1, 2], [(2, 21, "own", 14 / 20)])


def test_rejects_band_with_enough_votes_but_reordered_words(table):
    reordered = [
        WORDS[start + offset] for start in (3, 0, 9, 6, 15, 12) for offset in range(3)
    ]
    assert collect_spans_by_doc(
        scan_licenses(table(DOCS_SCHEMA, (1, " ".join(reordered))), [NOTICE_TEMPLATE])
    ) == {1: []}


def test_matches_standard_notices_despite_reformatting_and_missing_word(table):
    def perturb_notice(notice: LicenseTemplate) -> str:
        words = notice.text.upper().split()
        return f"{make_random_text(1)} {'\n * '.join(words[:10] + words[11:])} {make_random_text(2)}"

    actual = collect_spans_by_doc(
        scan_licenses(
            table(DOCS_SCHEMA, *enumerate(map(perturb_notice, NOTICES))), NOTICES
        )
    )
    for doc_id, notice in enumerate(NOTICES):
        ((first_word, _, label, similarity),) = actual[doc_id]
        assert (first_word, label) == (80, notice.label)
        assert 0.9 < similarity < 1


def test_scans_each_row_independently(table):
    docs_df = table(
        DOCS_SCHEMA,
        (1, "no no no"),
        (1, "no no no"),
        (1, "no"),
        (None, "no no"),
        (2, None),
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(docs_df), [LicenseTemplate("twice", "no no")]
    )
    assert collect_rows(scanned_df.selectExpr("doc_id", "n_words", "size(spans)")) == [
        (1, 1, 0),
        (1, 3, 2),
        (1, 3, 2),
        (2, 0, 0),
        (None, 2, 1),
    ]


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("blank", "...")]])
def test_rejects_templates_without_words(table, templates):
    with pytest.raises(ValueError):
        scan_licenses(table(DOCS_SCHEMA), templates)
