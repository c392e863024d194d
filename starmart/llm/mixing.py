"""Resampling of sources to target mixture weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. Among all rates that meet every
source's target word count, the mixture uses those closest in relative entropy to one copy per
document (Hainmueller, "Entropy Balancing for Causal Effects", 2012). These are exponential tilts,

    rate = min(max_copies, exp(tilt * size ** length_power)),

where each source's tilt solves the convex dual by Newton's method, with sums aggregated in Spark. A
document has weight `size ** (1 - length_power)` in the entropy. With a power of 1, documents are
weighted equally and long ones absorb most of the adjustment. With 0, words are weighted equally and
each source has a single rate.

Rates are rounded by Pareto order sampling (Rosén, 1997): documents are rounded up in random
priority order while they fit within the target, and later passes fill the remainder with smaller
documents. A fitted mixture is thus a few parameters per source, and applying it needs no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    count,
    element_at,
    exists,
    exp,
    explode,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from starmart.llm.expressions import pack_row, tokenize_whitespace, unpack_row
from starmart.sources.inline import create_inline_table
from starmart.sources.scratch import materialize

# Weights are set per source, so few sources are expected. Limits the data collected and broadcast.
MAX_SOURCES = 10_000
_MAX_ITERATIONS = 100
# Multiple of the word deficit each rounding pass may add. The last may overshoot to reduce the error.
_SWEEP_REACH = (1, 1, 2)
_DIGIT_BITS, _PRIORITY_BITS = 8, 40

Source = str | None


class RoundingPass(NamedTuple):
    """Per-source thresholds for rounding up rows with size <= `largest` and priority < `cutoff`."""

    largest: np.ndarray
    cutoff: np.ndarray


@dataclass(frozen=True)
class Mixture:
    """Fitted mixture parameters. All arrays are aligned with `sources`."""

    sources: list[Source]
    tilts: np.ndarray
    sweeps: tuple[RoundingPass, ...]
    max_copies: int
    length_power: float
    seed: int


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id, source, size` for each row. `size` is the word count, or 0 for null text."""
    return materialize(docs.select("doc_id", "source", _word_count().alias("size")))


def compute_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return word counts per source in code point order. Null counts as a source and sorts last."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    rows = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"over {MAX_SOURCES} sources; put them into groups before mixing"
        )
    return dict(rows)


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    words: float,
    max_copies: int = 3,
) -> dict[Source, float]:
    """Allocate the `words` budget by weight, redistributing any excess over `max_copies` of a source."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(max_copies * sizes[source], words * weights[source] / remaining_weight)
        )
        words = words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def fit_mixture(
    doc_sizes: DataFrame,
    targets: Mapping[Source, float],
    *,
    max_copies: int = 3,
    length_power: float = 0.5,
    seed: int = 0,
) -> Mixture:
    """Fit a mixture to per-source word targets, given the output of `compute_document_sizes`.

    Each source's sampled word count differs from its target by at most half its largest document,
    unless `max_copies` makes the target unreachable. Rows with the same id, source and size are
    rounded together.
    """
    mixture = Mixture(
        list(targets), np.zeros(len(targets)), (), max_copies, length_power, seed
    )
    target_words = np.array(list(targets.values()), dtype=float)
    mixture = replace(mixture, tilts=_solve_tilts(doc_sizes, mixture, target_words))
    floor_words = F.sum(floor("rate") * col("size"))
    (deficit,) = target_words - _aggregate_by_source(
        _with_sampling_rates(doc_sizes, mixture), mixture, floor_words
    )
    for deficit_multiplier in _SWEEP_REACH:
        rounding_pass, deficit = _fit_rounding_pass(
            doc_sizes, mixture, deficit, deficit_multiplier
        )
        mixture = replace(mixture, sweeps=(*mixture.sweeps, rounding_pass))
    return mixture


def with_copy_counts(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add or overwrite the `rate` and `copies` columns, computed from `doc_id, source, size`.

    Both depend only on those three values, so they are consistent across reruns and duplicate rows.
    A null id is treated like any other. Rows with no words, and sources with no target, get 0 copies.
    """
    input_columns = {name: col(name) for name in ("doc_id", "source", "size")}
    copies = (floor("rate") + col("rounds_up").cast("int")).cast("int")
    prioritized = _with_priorities(pack_row(doc_sizes, **input_columns), mixture)
    return unpack_row(prioritized.withColumn("copies", copies), "rate", "copies")


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the corpus, emitting each row unchanged as many times as `with_copy_counts` specifies."""
    doc_sizes = pack_row(
        docs, doc_id=col("doc_id"), source=col("source"), size=_word_count()
    )
    repeats = explode(array_repeat(lit(0), col("copies")))
    return unpack_row(with_copy_counts(doc_sizes, mixture).select("row", repeats))


def _word_count() -> Column:
    return size(tokenize_whitespace("text")).cast("bigint")


def _with_sampling_rates(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the source index (`number`), rounding passes (`sweeps`), scaled size (`lever`) and `rate`."""
    source_params = create_inline_table(
        df.sparkSession,
        [
            (
                i,
                source,
                mixture.tilts[i],
                [(p.largest[i], p.cutoff[i]) for p in mixture.sweeps],
            )
            for i, source in enumerate(mixture.sources)
        ],
        f"""number int, fitted {dict(df.dtypes)["source"]}, tilt double,
        sweeps array<struct<largest: double, cutoff: bigint>>""",
    )
    scaled_size = F.pow("size", lit(mixture.length_power))
    rate = least(exp(col("tilt") * scaled_size), lit(float(mixture.max_copies)))
    has_rate = (col("size") > 0) & col("tilt").isNotNull()
    joined = df.join(
        broadcast(source_params), col("source").eqNullSafe(col("fitted")), "left"
    )
    return joined.withColumns(
        {"lever": scaled_size, "rate": when(has_rate, rate).otherwise(0.0)}
    )


def _with_priorities(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add sampling rates, a `priority` (null for integer rates) and a `rounds_up` flag.

    The priority ranks rows by the odds ratio of a uniform random draw to the rate's fractional part.
    `rounds_up` is true if any rounding pass selects the row.
    """
    fraction = col("rate") % 1
    row_hash = xxhash64(lit(mixture.seed), "doc_id", "size")
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    numerator = uniform * (1 - fraction)
    priority = floor(
        numerator / (numerator + fraction * (1 - uniform)) * (2**_PRIORITY_BITS - 1)
    )

    def is_selected_by(rounding_pass: Column) -> Column:
        return (col("size") <= rounding_pass["largest"]) & (
            col("priority") < rounding_pass["cutoff"]
        )

    prioritized = _with_sampling_rates(df, mixture).withColumn(
        "priority", when(fraction > 0, priority)
    )
    return prioritized.withColumn(
        "rounds_up", exists("sweeps", is_selected_by).eqNullSafe(True)
    )


def _aggregate_by_source(
    rates: DataFrame, mixture: Mixture, *aggregates: Column
) -> np.ndarray:
    """Return one array of per-source values for each aggregate, with 0 for sources with no words."""
    result = np.zeros((len(aggregates), len(mixture.sources)))
    aggregated = (
        rates.filter("number IS NOT NULL AND size > 0")
        .groupBy("number")
        .agg(*aggregates)
    )
    for source_index, *values in aggregated.collect():
        result[:, source_index] = values
    return result


def _solve_tilts(
    doc_sizes: DataFrame, mixture: Mixture, target_words: np.ndarray
) -> np.ndarray:
    """Solve for the tilts by Newton's method, falling back to bisection if a step leaves the bracket."""
    size_histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    words = col("words")
    scaled_size = col("lever")
    rate = col("rate")
    aggregates = [
        F.sum(words),
        F.sum(words * scaled_size),
        F.min(scaled_size),
        F.max(scaled_size),
    ]
    sizes, weighted_sums, min_scaled, max_scaled = _aggregate_by_source(
        _with_sampling_rates(size_histogram, mixture), mixture, *aggregates
    )
    expected_words_agg = F.sum(words * rate)
    hessian_agg = F.sum(
        when(rate < mixture.max_copies, words * rate * scaled_size).otherwise(0)
    )

    is_unconverged = (target_words > 0) & (target_words < mixture.max_copies * sizes)
    boundary_tilts = np.where(target_words > 0, np.inf, -np.inf)
    with np.errstate(divide="ignore", invalid="ignore"):
        log_rate = np.log(target_words / sizes)
        low, high = np.sort([log_rate / min_scaled, log_rate / max_scaled], axis=0)
        tilts = np.where(
            is_unconverged, log_rate * sizes / weighted_sums, boundary_tilts
        )
        for _ in range(_MAX_ITERATIONS):
            rates = _with_sampling_rates(size_histogram, replace(mixture, tilts=tilts))
            expected_words, hessian = _aggregate_by_source(
                rates, mixture, expected_words_agg, hessian_agg
            )
            gradient = expected_words - target_words
            is_unconverged &= np.abs(gradient) > np.maximum(0.25, 1e-7 * target_words)
            if not is_unconverged.any():
                return tilts
            low, high = np.where(gradient < 0, tilts, low), np.where(
                gradient > 0, tilts, high
            )
            newton_tilts = tilts - gradient / hessian
            next_tilts = np.where(
                (low < newton_tilts) & (newton_tilts < high),
                newton_tilts,
                (low + high) / 2,
            )
            tilts = np.where(is_unconverged, next_tilts, tilts)
    raise ArithmeticError(f"the tilts did not settle in {_MAX_ITERATIONS} steps")


def _fit_rounding_pass(
    doc_sizes: DataFrame, mixture: Mixture, deficit: np.ndarray, deficit_multiplier: int
) -> tuple[RoundingPass, np.ndarray]:
    """Return the next rounding pass and each source's remaining word deficit.

    Cutoffs are found by radix selection, one digit at a time, using map-side partial aggregation.
    This avoids sorting or collecting a source's rows, regardless of its size.
    """
    rounding_pass = RoundingPass(
        deficit_multiplier * deficit, np.zeros(len(deficit), np.int64)
    )
    source_indices = np.arange(len(deficit))
    radix = 2**_DIGIT_BITS
    current_pass = element_at("sweeps", -1)
    for shift in reversed(range(0, _PRIORITY_BITS, _DIGIT_BITS)):
        digit = shiftright(col("priority") - current_pass["cutoff"], shift)
        histogram = (
            _with_priorities(
                doc_sizes, replace(mixture, sweeps=(*mixture.sweeps, rounding_pass))
            )
            .filter(
                ~col("rounds_up")
                & (col("size") <= current_pass["largest"])
                & (digit < radix)
            )
            .groupBy("number", digit)
            .agg(F.sum("size"), count("*"))
        )
        bucket_sources, bucket_digits, *totals = (
            column.to_numpy() for column in histogram.toArrow().columns
        )
        word_counts, row_counts = np.zeros((2, len(deficit), radix))
        (
            word_counts[bucket_sources, bucket_digits],
            row_counts[bucket_sources, bucket_digits],
        ) = totals
        prefix_sums = np.cumsum(word_counts, axis=1) - word_counts
        cutoff_digits = (prefix_sums[:, 1:] <= deficit[:, None]).sum(axis=1)
        deficit = deficit - prefix_sums[source_indices, cutoff_digits]
        rounding_pass = rounding_pass._replace(
            cutoff=rounding_pass.cutoff + (cutoff_digits << shift)
        )
        if (row_counts[source_indices, cutoff_digits] <= 1).all():
            break
    boundary_words = word_counts[source_indices, cutoff_digits]
    fits = boundary_words <= deficit_multiplier * deficit
    return (
        rounding_pass._replace(cutoff=rounding_pass.cutoff + fits * 2**shift),
        deficit - fits * boundary_words,
    )
