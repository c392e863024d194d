"""License detection using k-gram matching and diagonal voting.

Every word k-gram of a document is hashed and joined to an index of template k-grams. Each hit votes
for the diagonal `document position - template position`, which all hits of an exact copy share. An
inserted or deleted word shifts later hits to an adjacent diagonal, so nearby diagonals are merged
into bands. The vote count is enough to confirm an exact match. For templates that allow edits, a
band is only a candidate, and its surrounding words are verified by edit distance to the template.

Only the hits are materialized, so documents with a candidate band are tokenized a second time.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    crc32,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lag,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    position,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from starmart.llm.expressions import (
    NORMALIZED_WORD_PATTERN,
    let,
    tokenize_normalized,
    word_windows,
)
from starmart.llm.license_templates import TEMPLATES, LicenseTemplate
from starmart.operators.columns import with_pushdown_barrier
from starmart.operators.joins import join_lookup
from starmart.sources.scratch import materialize

# Limits the size of the broadcast template k-gram index.
MAX_TEMPLATE_WORDS = 500_000
# For word-level edit distance, each distinct template word maps to one code point from this value up.
_FIRST_CODE_POINT = 0x10000
_UNMATCHED_SYMBOL = "?"
_EPSILON = 1e-9
_SPAN_FIELDS = ("first_word", "last_word", "template", "label", "similarity")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    gram_words: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Return `doc_id, n_words, spans` for each row, with license matches ordered by position.

    Each span has zero-based `first_word` and `last_word` positions, a `template` index, a `label`
    and a `similarity` (1 minus the normalized word-level edit distance to the template). A span
    starts and ends with words from the template. Up to `max_shift` words may be inserted or deleted
    between two matching runs of `gram_words` words. Exact-match templates report every occurrence,
    including overlaps; other templates report only the best of their overlapping spans.

    Matching ignores ASCII case and punctuation. Null and empty texts have no words and no spans,
    and long texts are not truncated. Each row is scanned independently, even if its id is null or
    duplicated. Other columns are ignored.
    """
    compiled_templates = _compile_templates(templates, gram_words, max_shift)
    hits = materialize(_find_kgram_hits(docs, compiled_templates))

    def with_metadata(df: DataFrame, schema: str) -> DataFrame:
        metadata = _records_to_df(
            docs.sparkSession, compiled_templates, f"template int, {schema}"
        )
        return df.join(broadcast(metadata), "template")

    bands = _find_candidate_bands(
        with_metadata(hits.filter("template IS NOT NULL"), "shift int, min_votes int")
    )
    metadata_schema = "label string, min_similarity double, wording string, symbols map<string,string>, k int"
    bands = with_metadata(materialize(bands), metadata_schema)
    exact = bands.filter("min_similarity = 1").withColumns(
        {
            "first_word": col("first_hit").cast("bigint"),
            "last_word": (col("last_hit") + col("k") - 1).cast("bigint"),
            "similarity": lit(1.0),
        }
    )
    fuzzy = _verify_candidates(
        with_metadata(
            _with_context_words(docs, bands.filter("min_similarity < 1")),
            metadata_schema,
        )
    )
    doc_rows = (
        hits.filter("place = 0").select("row", "digest", "doc_id", "n_words").distinct()
    )
    fuzzy = join_lookup(
        doc_rows, materialize(fuzzy), ["digest"], "inner", identity=["row"]
    )
    spans = exact.select("row", *_SPAN_FIELDS).unionByName(
        fuzzy.select("row", inline("spans"))
    )
    spans_by_row = spans.groupBy("row").agg(
        sort_array(collect_list(struct(*_SPAN_FIELDS))).alias("spans")
    )
    return doc_rows.join(spans_by_row, "row", "left").select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _compile_templates(
    templates: Sequence[LicenseTemplate], gram_words: int, max_shift: int
) -> list[dict]:
    """Compute each template's words, one-character-per-word encoding (`wording`), `k` and `shift`.

    `k` is small enough that any passage meeting the similarity threshold gets at least `min_votes`
    votes, where `min_votes` is at least 1.
    """
    compiled_templates = []
    for template_index, template in enumerate(templates):
        words = re.findall(
            NORMALIZED_WORD_PATTERN, template.text.encode().lower().decode()
        )
        if not words:
            raise ValueError(f"a template for {template.label} has no words")
        if not 0 < template.min_similarity <= 1:
            raise ValueError(
                f"a template for {template.label} needs a similarity above 0, up to 1"
            )
        symbols = {word: chr(_FIRST_CODE_POINT + pos) for pos, word in enumerate(words)}
        bounds = _compute_match_bounds(len(words), template.min_similarity)
        k = max(
            min(
                gram_words,
                *(-(-min_shared // max_runs) for min_shared, max_runs in bounds),
            ),
            1,
        )
        compiled_templates.append(
            {
                "template": template_index,
                "label": template.label,
                "min_similarity": template.min_similarity,
                "words": words,
                "wording": "".join(map(symbols.get, words)),
                "symbols": symbols,
                "k": k,
                "min_votes": min(
                    min_shared - (k - 1) * max_runs for min_shared, max_runs in bounds
                ),
                "shift": min(
                    max_shift, int((1 - template.min_similarity) * len(words))
                ),
            }
        )
    if (
        not 0
        < sum(len(compiled["words"]) for compiled in compiled_templates)
        <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"a scan needs between 1 and {MAX_TEMPLATE_WORDS} template words"
        )
    return compiled_templates


def _compute_match_bounds(
    template_length: int, min_similarity: float
) -> list[tuple[int, int]]:
    """Return (minimum shared words, maximum contiguous runs of them) for each passage length."""
    bounds = []
    for passage_length in range(
        template_length, int(template_length / min_similarity + _EPSILON) + 1
    ):
        max_edits = int((1 - min_similarity) * passage_length + _EPSILON)
        bounds.append((passage_length - max_edits, max_edits + 1))
    return bounds


def _records_to_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def _find_kgram_hits(docs: DataFrame, compiled_templates: list[dict]) -> DataFrame:
    """Return the k-grams that match a template, plus position 0 of each row even if unmatched."""
    records = [
        {
            "template": template["template"],
            "offset": offset,
            "words": template["words"][offset : offset + template["k"]],
        }
        for template in compiled_templates
        for offset in range(len(template["words"]) - template["k"] + 1)
    ]
    kgram_sizes = sorted({template["k"] for template in compiled_templates})
    doc_words = [col("window")[str(i)] for i in range(kgram_sizes[-1])]
    template_words = [get("words", i) for i in range(kgram_sizes[-1])]
    kgram_index = _records_to_df(
        docs.sparkSession, records, "template int, offset int, words array<string>"
    ).withColumn("hash", xxhash64(*template_words))

    doc_rows = docs.select(monotonically_increasing_id().alias("row"), "doc_id", "text")
    doc_columns = ["row", "digest", "doc_id", "n_words"]
    kgrams = (
        with_pushdown_barrier(
            doc_rows, words=tokenize_normalized("text"), digest=_text_digest()
        )
        .select(
            "row",
            "digest",
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            word_windows(col("words"), kgram_sizes[-1]).alias("windows"),
        )
        .select(*doc_columns, posexplode_outer("windows").alias("place", "window"))
        .withColumn("place", coalesce("place", lit(0)))
        .withColumn(
            "hash", explode(array(*(xxhash64(*doc_words[:k]) for k in kgram_sizes)))
        )
    )
    words_match = F.slice(array(*doc_words), 1, size("words")) == col("words")
    matched_template = when(col("template").isNotNull() & words_match, col("template"))
    return (
        kgrams.join(broadcast(kgram_index), "hash", "left")
        .select(*doc_columns, "place", matched_template.alias("template"), "offset")
        .filter("template IS NOT NULL OR place = 0")
    )


def _text_digest() -> Column:
    """Build a join key from the id and text, since generated row ids may differ between scans."""
    return struct(
        xxhash64("doc_id", "text").alias("hash"), crc32("text").alias("checksum")
    )


def _find_candidate_bands(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands; return the hit and diagonal ranges of those with enough votes."""
    group_keys = ["row", "digest", "template", "shift", "min_votes"]
    diagonal = col("diagonal")
    diagonals = hits.groupBy(
        *group_keys, (col("place") - col("offset")).alias("diagonal")
    ).agg(
        count("*").alias("votes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    diagonal_window = Window.partitionBy("row", "template").orderBy(diagonal)
    is_band_start = diagonal - lag(diagonal).over(diagonal_window) > col("shift")
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first").alias("first_hit"),
            F.max("last").alias("last_hit"),
            F.min(diagonal).alias("lowest"),
            F.max(diagonal).alias("highest"),
        )
        .filter("votes >= min_votes")
    )


def _with_context_words(docs: DataFrame, bands: DataFrame) -> DataFrame:
    """Add to each band the words its template could cover (`nearby`), starting at word `origin`."""
    context_start = greatest(col("lowest") - col("shift"), lit(0))
    context_length = col("highest") + length("wording") + col("shift") - context_start
    band_struct = struct(
        "template",
        "shift",
        "first_hit",
        "last_hit",
        context_start.alias("origin"),
        context_length.alias("reach"),
    )
    bands_by_digest = materialize(
        bands.groupBy("digest").agg(collect_set(band_struct).alias("bands"))
    )
    texts = docs.select(_text_digest().alias("digest"), "text")

    def add_context(band: Column) -> Column:
        return band.withField(
            "nearby", F.slice("words", band["origin"] + 1, band["reach"])
        )

    candidates = join_lookup(texts, bands_by_digest, ["digest"], "inner")
    tokenized = with_pushdown_barrier(candidates, words=tokenize_normalized("text"))
    return tokenized.select("digest", inline(transform("bands", add_context)))


def _verify_candidates(bands: DataFrame) -> DataFrame:
    """Return `digest, spans` per text and template, keeping spans that meet the similarity threshold."""
    passage = col("passage")
    encoded_template = col("wording")
    context_start = col("origin")
    symbols = transform("nearby", lambda word: try_element_at("symbols", word))
    encoded = with_pushdown_barrier(
        bands,
        passage=array_join(symbols, "", _UNMATCHED_SYMBOL),
        known=array_compact(
            transform(symbols, lambda symbol, pos: when(symbol.isNotNull(), pos))
        ),
    ).filter(size("known") / length(encoded_template) >= col("min_similarity"))
    start_positions = F.filter(
        "known", lambda pos: context_start + pos <= col("first_hit") + col("shift")
    )
    end_positions = F.filter(
        "known", lambda pos: context_start + pos >= col("last_hit") - col("shift")
    )

    def score_span(start: Column, end: Column) -> Column:
        """Build a sortable struct whose maximum is the most similar, then shortest, then earliest span."""
        span_length = end - start + 1
        max_length = greatest(span_length, length(encoded_template))
        similarity = (
            max_length
            - levenshtein(passage.substr(start + 1, span_length), encoded_template)
        ) / max_length
        return struct(
            similarity.alias("similarity"),
            (-span_length).alias("brevity"),
            (-context_start - start).alias("earliness"),
            (context_start + start).cast("bigint").alias("first_word"),
            (context_start + end).cast("bigint").alias("last_word"),
            "template",
            "label",
        )

    def find_best_span_from(start: Column) -> Column:
        return array_max(transform(end_positions, lambda end: score_span(start, end)))

    def find_best_span(exact_start: Column) -> Column:
        exact_match = when(
            exact_start >= 0,
            score_span(exact_start, exact_start + length(encoded_template) - 1),
        )
        return exact_match.otherwise(
            array_max(transform(start_positions, find_best_span_from))
        )

    def has_no_better_overlap(span: Column) -> Column:
        def is_better_overlap(other: Column) -> Column:
            is_disjoint = (other["last_word"] < span["first_word"]) | (
                other["first_word"] > span["last_word"]
            )
            return ~is_disjoint & (other > span)

        return ~exists("found", is_better_overlap)

    spans = transform(
        F.filter("found", has_no_better_overlap),
        lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )
    return (
        with_pushdown_barrier(
            encoded, best=let(position(encoded_template, passage) - 1, find_best_span)
        )
        .filter("best.similarity >= min_similarity")
        .groupBy("digest", "template")
        .agg(collect_set("best").alias("found"))
        .select("digest", spans.alias("spans"))
    )
