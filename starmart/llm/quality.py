"""Quality filtering: score documents by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on the trusted documents and another on all documents. A document's score is the mean log
ratio of the two over its n-grams (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

Exact and near duplicates are counted once during fitting. Otherwise duplication alone would make
their n-grams look typical of raw or trusted text. Every row is still scored.

The scale and spread of the scores depend on the amount of trusted text, so the threshold is also
fitted, using the leave-one-out score of each trusted document.

Spark interprets higher-order functions and their arguments, but generates code for other
expressions. Per-word arrays are therefore sorted and deduplicated in separate columns. The next
step must reference such a column at least twice, or Spark inlines it back into the lambda.
"""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    arrays_zip,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    pmod,
    regexp_count,
    rint,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.expressions import (
    array_as_subquery,
    constant_array,
    let,
    null_to_empty,
    pack_row,
    tokenize_whitespace,
    unpack_row,
    word_windows,
)
from starmart.operators.columns import with_pushdown_barrier
from starmart.operators.joins import join_lookup, join_sparse_lookup
from starmart.sources.scratch import materialize, materialize_result

SYMBOL_PATTERN = "[#*$%&|<>]"
# Near duplicates match in at least one of `_BANDS` LSH bands of `_BAND_HASHES` shingle hashes each.
_BANDS, _BAND_HASHES, _SHINGLE_WORDS = 16, 3, 4
# Scores within this many nats of zero always pass. The prior shrinks both scores and tolerance.
_TOLERANCE = 0.08

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. `min_score`, in nats per n-gram, overrides the fitted value."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_score: float | None = None


class LogRatios(list[float]):
    """Per-bucket log ratios and their fitted `min_score` threshold."""

    def __init__(self, ratios: Iterable[float], min_score: float):
        super().__init__(ratios)
        self.min_score = min_score


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = 2**16,
    prior_per_bucket: float = 8.0,
    max_trusted: int = 100_000,
    max_loss: float = 0.01,
    rules: QualityRules = QualityRules(),
) -> LogRatios:
    """Fit the log ratio of each bucket's probability in trusted text to that in the whole corpus.

    `trusted` lists the `doc_id` of documents labelled as good. Each group of duplicates has one
    representative, preferably a trusted one. The raw counts cover all representatives, and the
    trusted counts cover the `max_trusted` trusted ones with the smallest hashes.

    The trusted multinomial is smoothed with `prior_per_bucket * buckets` pseudo-counts that follow
    the raw distribution. Little data therefore gives ratios near zero, and no labels or no text
    gives exactly zero. Null ids are never trusted, and duplicate labels or documents count once.

    The threshold is the score expected to reject a fraction `max_loss` of good documents, or the
    shrunk `-_TOLERANCE` if that is lower. Fitting it requires two trusted documents that pass the
    base `rules`. With fewer, a warning is logged and every score passes.
    """
    texts = docs.select("doc_id", "text", _document_key().alias("key"))
    weights = materialize_result(
        docs.sparkSession, lambda: _compute_document_weights(texts, trusted)
    )
    eligible = weights.filter("labelled AND weight > 0").select(
        "key", lit(True).alias("trusted")
    )
    trusted_keys = broadcast(materialize(eligible.orderBy("key").limit(max_trusted)))
    weighted = join_sparse_lookup(texts, weights, "key", "weight", usual=(1.0, 0.0))
    flagged = weighted.filter("weight > 0").join(trusted_keys, "key", "left")
    word = col("pair")["0"]
    next_word = col("pair")["1"]
    hashes = xxhash64(word), _bigram_hash(word, next_word)
    bucket = explode(array(*(_hash_to_bucket(h, buckets) for h in hashes)))
    counts = (
        with_pushdown_barrier(flagged, words=tokenize_whitespace("text"))
        .select(
            "weight", "trusted", explode(word_windows(col("words"), 2)).alias("pair")
        )
        .select("weight", "trusted", bucket.alias("bucket"))
        .groupBy("bucket")
        .agg(
            rint(F.sum("weight")).alias("raw"),
            rint(F.sum(when(col("trusted"), col("weight")).otherwise(0))).alias(
                "trusted"
            ),
        )
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    trusted_total = sum(row.trusted for row in counts)
    prior = prior_per_bucket * buckets
    trusted_counts = [0.0] * buckets
    inv_freqs = [0.0] * buckets
    ratios = [0.0] * buckets
    for i, raw_count, trusted_count in counts:
        trusted_counts[i], inv_freqs[i] = trusted_count, raw_total / raw_count
        ratios[i] = math.log(
            (trusted_count * inv_freqs[i] + prior) / (trusted_total + prior)
        )

    sample = with_pushdown_barrier(
        texts.join(trusted_keys, "key"), words=tokenize_whitespace("text")
    )
    failed = _fails_base_rules(
        F.size("words").cast("bigint"), col("n_repeat_words"), rules
    )
    passed = _with_repeated_word_count(_with_bigram_hashes(sample), rules).filter(
        ~failed
    )
    held_out = _leave_one_out_scores(
        passed, trusted_counts, inv_freqs, trusted_total, prior
    )
    scores = [row.score for row in held_out.collect()]
    tolerance = _TOLERANCE * trusted_total / (trusted_total + prior)
    return LogRatios(ratios, min(_low_quantile(scores, max_loss), -tolerance))


def with_quality(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality signals and pass/fail flags to every row, replacing columns of the same names.

    `n_words` and `word_chars` count words and their code points, and `n_symbols` counts matches of
    `SYMBOL_PATTERN`. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words inside trigrams that occur at least twice. `base_failed` flags
    short or repetitive texts. `kept` flags the remaining rows whose `score` is at or above the
    threshold: `rules.min_score` if set, otherwise the fitted one, or `-_TOLERANCE` for a plain list.

    Null and empty texts get zero for every metric and fail. Texts are never truncated, and
    identical texts get identical results.
    """
    text = null_to_empty(col("row.text"))
    words = col("words")
    ratios = array_as_subquery(
        docs.sparkSession, (round(r, 4) for r in log_ratios), "double"
    )
    score = _mean_log_ratio(words, col("pairs"), col("ratios"), len(log_ratios))
    scored = (
        _with_repeated_word_count(
            _with_bigram_hashes(
                with_pushdown_barrier(pack_row(docs), words=tokenize_whitespace(text))
            )
        )
        .withColumn("ratios", ratios)
        .select("row", "words", "n_repeat_words", score.alias("mean"))
    )
    with_score = with_pushdown_barrier(scored, score=col("mean"))
    n_words = F.size(words).cast("bigint")
    failed = _fails_base_rules(n_words, col("n_repeat_words"), rules)
    fitted_min_score = (
        log_ratios.min_score if isinstance(log_ratios, LogRatios) else -_TOLERANCE
    )
    min_score = fitted_min_score if rules.min_score is None else rules.min_score
    signals = {
        "n_words": n_words,
        "word_chars": F.length(concat_ws("", words)).cast("bigint"),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint"),
        "n_dup_lines": _count_repeated_lines(text),
        "n_repeat_words": col("n_repeat_words"),
        "base_failed": failed,
        "kept": ~failed & (col("score") >= min_score),
        "score": col("score"),
    }
    return unpack_row(with_score.withColumns(signals), *signals)


def keep_good(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `with_quality`, with their original columns unchanged."""
    scored = with_quality(pack_row(docs, text=col("text")), log_ratios, rules)
    return unpack_row(scored.filter("kept"))


def _fails_base_rules(
    n_words: Column, n_repeated: Column, rules: QualityRules
) -> Column:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeated_percent * n_words
    )


def _leave_one_out_scores(
    sample: DataFrame,
    trusted_counts: list[float],
    inv_freqs: list[float],
    trusted_total: float,
    prior: float,
) -> DataFrame:
    """Compute the `score` of each trusted `key`, excluding its own n-grams from the trusted counts.

    `trusted_counts` holds each bucket's trusted count, and `inv_freqs` its inverse frequency in the
    raw corpus. Documents are exploded to one row per bucket, then pre-aggregated before the shuffle.
    """
    buckets = len(trusted_counts)
    ngrams = col("ngrams")
    ends = col("ends")
    unigram_buckets = transform(
        "words", lambda word: _hash_to_bucket(xxhash64(word), buckets)
    )
    bigram_buckets = transform("pairs", lambda bigram: _hash_to_bucket(bigram, buckets))
    sorted_ngrams = sample.select(
        "key", sort_array(concat(unigram_buckets, bigram_buckets)).alias("ngrams")
    )

    def find_run_ends(items: Column) -> Column:
        def is_run_end(after: Column, i: Column) -> Column:
            return ~get(items, i).eqNullSafe(get(items, after))

        return F.filter(sequence(lit(1), F.size(items)), is_run_end)

    with_run_ends = sorted_ngrams.withColumn(
        "ends", let(_materialize_array(ngrams), find_run_ends)
    )
    starts = F.slice(array_prepend(ends, 0), 1, F.size(ends))
    runs = arrays_zip(
        array_distinct(ngrams).alias("bucket"), starts.alias("start"), ends.alias("end")
    )
    bucket = col("bucket")
    own_count = col("end") - col("start")
    size = col("size")
    other_count = (
        array_as_subquery(sample.sparkSession, trusted_counts, "double")[bucket]
        - own_count
    )
    log_numerator = log(
        other_count
        * array_as_subquery(sample.sparkSession, inv_freqs, "double")[bucket]
        + prior
    )
    score = F.sum(own_count * log_numerator) / F.sum(own_count) - log(
        trusted_total + prior - size
    )
    return (
        with_run_ends.select("key", F.size(ngrams).alias("size"), runs.alias("runs"))
        .select("key", "size", inline_outer("runs"))
        .groupBy("key", "size")
        .agg(when(size > 0, score).otherwise(0.0).alias("score"))
        .select("score")
    )


def _low_quantile(scores: list[float], probability: float) -> float:
    """Estimate the score quantile at `probability`, minus one standard error.

    If the sample is too small to observe that quantile, extrapolate from the lowest scores with an
    exponential tail. A smaller sample therefore gives a more lenient threshold.
    """
    if len(scores) < 2:
        _log.warning(
            "too few trusted documents to fit a quality cut-off: %d", len(scores)
        )
        return -math.inf
    sorted_scores = sorted(scores)
    rank = probability * (len(scores) + 1)
    *tail, tail_cutoff = sorted_scores[: math.ceil(math.sqrt(len(scores))) + 1]
    scale = tail_cutoff - fmean(tail)
    clamped_rank = min(max(int(rank), 1), len(scores))
    return (
        sorted_scores[clamped_rank - 1]
        + scale * math.log(rank / clamped_rank)
        - scale / math.sqrt(clamped_rank)
    )


def _document_key() -> Column:
    """Return a non-negative hash of `doc_id` and `text`."""
    return shiftrightunsigned(xxhash64("doc_id", "text"), 1)


def _compute_document_weights(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the row count (`_rows`), `labelled` flag and per-row `weight` for each `key`.

    A document represents its duplicates if it ranks first in all its LSH bands; the others get zero
    weight. Rows with the same id and text are indistinguishable, so they split the weight evenly.
    """
    doc_id = col("doc_id").try_cast(texts.schema["doc_id"].dataType).alias("doc_id")
    trusted_ids = materialize(
        trusted.select(doc_id, lit(True).alias("labelled")).dropna().distinct()
    )
    tokenized = with_pushdown_barrier(texts, words=tokenize_whitespace("text"))
    signatures = materialize(
        _with_lsh_bands(tokenized).select("doc_id", "key", "bands")
    )
    key_stats = materialize(
        join_lookup(
            signatures.withColumn("bands", F.size("bands")), trusted_ids, ["doc_id"]
        )
        .groupBy("key")
        .agg(
            count("*").alias("_rows"),
            F.max("bands").alias("bands"),
            (count("labelled") > 0).alias("labelled"),
        )
    )
    rank = when(col("labelled"), bitwise_not("key")).otherwise(col("key"))
    top_rank_counts = (
        join_sparse_lookup(
            signatures.drop("doc_id"), key_stats, "key", "labelled", usual=(False, True)
        )
        .select(rank.alias("rank"), explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.min("rank").alias("rank"))
        .groupBy(greatest("rank", bitwise_not("rank")).alias("key"))
        .agg(count("*").alias("wins"))
    )
    weight = when(col("wins") == col("bands"), 1 / col("_rows")).otherwise(0.0)
    joined = key_stats.join(top_rank_counts.hint("merge"), "key", "left")
    return joined.select("key", "_rows", "labelled", weight.alias("weight"))


def _with_lsh_bands(tokenized: DataFrame) -> DataFrame:
    """Add LSH `bands`. Near duplicates very likely share one, and identical `words` share all.

    Shingles are binned by hash, and the smallest `_BAND_HASHES` hashes in a bin form a band (Li et
    al., "One Permutation Hashing", 2012). Bins with fewer hashes are skipped.
    """
    words = col("words")

    def hash_bands(min_hashes: Column) -> Column:
        def smallest_in_bin(bin_id: Column) -> Column:
            bin_hashes = F.filter(
                min_hashes, lambda h: h.bitwiseAND(_BANDS - 1) == bin_id
            )
            return F.slice(bin_hashes, 1, _BAND_HASHES)

        bins = transform(constant_array(range(_BANDS), "bigint"), smallest_in_bin)
        full_bins = F.filter(bins, lambda band: F.size(band) == _BAND_HASHES)
        return transform(full_bins, lambda band: xxhash64(band))

    hashes = let(
        _materialize_array(words), lambda arr: _window_hashes(arr, _SHINGLE_WORDS)
    )
    shingles = sort_array(array_distinct(hashes))
    with_min_hashes = tokenized.withColumn(
        "smallest", F.slice(shingles, 1, 2 * _BANDS * _BAND_HASHES)
    )
    bands = array_append(
        let(_materialize_array(col("smallest")), hash_bands), xxhash64(words)
    )
    return with_min_hashes.select(*tokenized.columns, bands.alias("bands"))


def _materialize_array(items: Column) -> Column:
    """Copy an array column for `let`, so lambdas avoid decoding an element on every access."""
    return F.slice(items, 1, F.size(items))


def _window_hashes(words: Column, length: int) -> Column:
    """Hash each word n-gram. In a lambda, indexing is much cheaper than zipping shifted arrays."""

    def hash_window(word: Column, i: Column) -> Column:
        return xxhash64(word, *(get(words, i + offset) for offset in range(1, length)))

    n_windows = greatest(F.size(words) - (length - 1), lit(0))
    return transform(F.slice(words, 1, n_windows), hash_window)


def _array_tail(items: Column) -> Column:
    return F.slice(items, 2, F.size(items))


def _bigram_hash(word: Column, after: Column) -> Column:
    """Hash a bigram. The last word is paired with an empty string as the end marker."""
    return xxhash64(word, null_to_empty(after))


def _with_bigram_hashes(tokenized: DataFrame) -> DataFrame:
    """Add `pairs`, the hash of the bigram starting at each position in `words`."""
    return tokenized.withColumn(
        "pairs", zip_with("words", _array_tail(col("words")), _bigram_hash)
    )


def _hash_to_bucket(hash_value: Column, n_buckets: int) -> Column:
    """Map a hash to a bucket. The result is non-nullable so Spark can sort it as a primitive."""
    return coalesce(pmod(hash_value, lit(n_buckets)), lit(0))


def _mean_log_ratio(
    words: Column, bigrams: Column, log_ratios: Column, buckets: int
) -> Column:
    def compute_mean(ratios: Column) -> Column:
        def add_ratios(acc: Column, i: Column) -> Column:
            unigram = xxhash64(get(words, i))
            bigram = get(bigrams, i)
            return (
                acc
                + ratios[_hash_to_bucket(unigram, buckets)]
                + ratios[_hash_to_bucket(bigram, buckets)]
            )

        indices = sequence(lit(0), F.size(words) - 1)
        return aggregate(indices, lit(0.0), add_ratios) / 2 / F.size(words)

    return when(F.size(words) > 0, let(log_ratios, compute_mean)).otherwise(0.0)


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(lines, lambda arr: F.size(arr) - F.size(array_distinct(arr))).cast(
        "bigint"
    )


def _with_repeated_word_count(
    df: DataFrame, filter_rules: QualityRules | None = None
) -> DataFrame:
    """Add `n_repeat_words`. Trigrams are compared by 64-bit hash and sorted only if any repeat.

    A repeated trigram and its earlier occurrence cover at most six words, which gives an upper
    bound. Pass `filter_rules` when only pass/fail matters: rows whose bound already satisfies those
    rules get the bound instead of the exact count.
    """
    bigrams, trigrams, upper_bound, sorted_trigrams = map(
        col, ("pairs", "windows", "most", "ordered")
    )

    def find_duplicate_starts(hashes: Column) -> Column:
        def filter_starts(equals_next: Column) -> Column:
            return F.filter(
                sorted_trigrams["start"],
                lambda _, i: get(equals_next, i) | get(equals_next, i - 1),
            )

        return let(
            zip_with(hashes, _array_tail(hashes), lambda a, b: a == b), filter_starts
        )

    starts = let(sorted_trigrams["hash"], find_duplicate_starts)
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    n_trigrams = greatest(F.size(bigrams) - 2, lit(0))
    adjacent_bigrams = F.slice(bigrams, 1, n_trigrams), F.slice(bigrams, 2, n_trigrams)
    indexed_trigrams = transform(
        trigrams, lambda h, i: struct(h.alias("hash"), i.alias("start"))
    )
    repeat_limit = F.size(bigrams).cast("bigint") * (
        filter_rules.max_repeated_percent if filter_rules else 0
    )
    n_duplicates = (F.size(trigrams) - F.size(array_distinct(trigrams))).cast("bigint")
    n_covered = when(sorted_trigrams.isNull(), upper_bound).otherwise(
        F.size(array_distinct(positions))
    )
    counted = (
        df.withColumn(
            "windows", zip_with(*adjacent_bigrams, lambda a, b: xxhash64(a, b))
        )
        .withColumn("most", 6 * n_duplicates)
        .withColumn(
            "ordered",
            when(100 * upper_bound > repeat_limit, sort_array(indexed_trigrams)),
        )
        .select(*df.columns, n_covered.alias("covered"))
    )
    return with_pushdown_barrier(counted, n_repeat_words=col("covered")).drop("covered")
