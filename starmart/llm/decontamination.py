"""Benchmark decontamination: detect and remove benchmark passages from training documents.

Benchmark items are split into blocks. A task builds a suffix automaton for each block and writes it
to shared storage through `pyarrow.fs`. Documents are scanned once and streamed through each
automaton in turn, so they are never shuffled or materialized, regardless of benchmark size.
"""

import math
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, length, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starmart.llm.batches import configure_arrow_batch_size
from starmart.llm.expressions import (
    NORMALIZED_WORD_PATTERN,
    null_to_empty,
    pack_row,
    tokenize_normalized,
    unpack_row,
)
from starmart.llm.suffix_automaton import SuffixAutomaton
from starmart.llm.warc_io import resolve_uri
from starmart.operators.columns import with_pushdown_barrier
from starmart.operators.ordering import with_running_total
from starmart.sources.filesystem import FileSystem
from starmart.sources.scratch import allocate_scratch_folder

# Target number of words per automaton. Each word takes about 0.5 kB of memory.
AUTOMATON_WORDS = 500_000
# With multiple automata, a task buffers this much text per pass to amortize loading them.
GROUP_BYTES = 32 * 2**20
# Approximate in-memory size of one row's match result.
_ROW_BYTES = 400
# Placeholder for a removed passage. It counts as a word, so no new n-gram forms across the gap.
ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"

_WORD_PATTERN = re.compile(NORMALIZED_WORD_PATTERN.encode())
# Lowercases A-Z and maps every non-word byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 32
    for byte in bytes(range(256)).lower()
)
_MATCH_SCHEMA = """
    n_words bigint, n_hit bigint, spans array<struct<first_word: bigint, last_word: bigint>>,
    item_ids array<string>, cut_text string"""


@dataclass(frozen=True)
class LeakThresholds:
    """Minimum overlap that counts as a leak: `words` words, or a `coverage` fraction of the item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_words: int) -> int:
        return max(min(self.words, math.ceil(self.coverage * item_words)), 1)


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Add or replace the columns `n_words, n_hit, spans, item_ids, clean_text`.

    `benchmark` has columns `item_id, text`. Matching ignores ASCII case and punctuation. `spans`
    holds the zero-based word ranges of the leaks, and `n_hit` their total word count. `item_ids`
    holds the distinct leaked item ids, sorted as strings. `clean_text` replaces each span with
    `ELLIPSIS`.

    Null and empty texts have no words and are left unchanged; long texts are not truncated. Results
    depend only on a row's text, so ids may be null or duplicated. Items without words never match,
    and items with a null id are removed from the text but omitted from `item_ids`. An empty
    benchmark produces no matches.
    """
    configure_arrow_batch_size(docs.sparkSession)
    text = col("row.text")
    packed_df = with_pushdown_barrier(
        pack_row(docs),
        findings=_search_automata(_build_automata(benchmark, thresholds), text),
    )
    matches_df = packed_df.select("row", "findings.*").withColumn(
        "clean_text", coalesce("cut_text", text)
    )
    return unpack_row(matches_df, "n_words", "n_hit", "spans", "item_ids", "clean_text")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    *,
    max_leaked: float = 0.5,
) -> DataFrame:
    """Remove leaked passages from `text`, and update `n_chars` if the column exists.

    A row is dropped if its fraction of leaked words exceeds `max_leaked`. Rows without leaks,
    including those with null text, are returned unchanged.
    """
    leaks_df = with_leaks(pack_row(docs, text=col("text")), benchmark, thresholds)
    cleaned_row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = leaks_df.where(col("n_hit") <= max_leaked * col("n_words"))
    return unpack_row(
        filtered_df.withColumn(
            "row", when(col("n_hit") > 0, cleaned_row).otherwise(col("row"))
        )
    )


def _build_automata(benchmark: DataFrame, thresholds: LeakThresholds) -> list[str]:
    """Write one automaton per block of items and return the file URIs. Items are never split."""
    spark = benchmark.sparkSession
    folder = allocate_scratch_folder(spark, "automata")
    folder = FileSystem(spark, folder).absolute(folder)

    def write_automaton(block: pa.Table) -> pa.Table:
        items = []
        for item in block.to_pylist():
            words = item["text"].translate(_NORMALIZATION_TABLE).split()
            items.append((item["item_id"], words, thresholds.window(len(words))))
        # Each task attempt writes to a unique file, so partially written files are never read.
        (fs, path), filename = resolve_uri(folder), uuid4().hex
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}") as file:
            pickle.dump(vars(SuffixAutomaton(items)), file)
        return pa.table({"file": [f"{folder}/{filename}"]})

    items_df = benchmark.select(
        col("item_id").cast("string"),
        null_to_empty("text").cast("binary").alias("text"),
        size(tokenize_normalized("text")).alias("size"),
    ).distinct()
    cumulative_df = with_running_total(
        items_df, ["item_id", "text"], col("size"), "through"
    )
    blocks_df = cumulative_df.withColumn(
        "block", expr(f"(through - size) div {AUTOMATON_WORDS}")
    )
    # An explicit partition count stops AQE from coalescing the blocks, which are small but slow to build.
    partitioned_df = blocks_df.repartition(
        spark.sparkContext.defaultParallelism, "block"
    )
    return [
        row.file
        for row in partitioned_df.groupBy("block")
        .applyInArrow(write_automaton, "file string")
        .collect()
    ]


def _load_automaton(uri: str | None) -> SuffixAutomaton:
    """Load an automaton. Only its state is pickled, as executors may be unable to import the class."""
    automaton = SuffixAutomaton([])
    if uri:
        fs, path = resolve_uri(uri)
        with fs.open_input_stream(path) as file:
            vars(automaton).update(pickle.loads(file.read()))
    return automaton


def _search_automata(files: list[str], text: Column) -> Column:
    """Match `text` against all automata, loading one at a time. Return a `_MATCH_SCHEMA` struct."""
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    arrow_type = to_arrow_type(schema)
    group_bytes = GROUP_BYTES if len(files) > 1 else 0

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        load_order, cache = files or [None], {}
        for group in _group_batches(batches, group_bytes):
            group_matches = [[None] * len(batch) for batch in group]
            for file in load_order:
                if file not in cache:
                    cache.clear()
                    cache[file] = _load_automaton(file)
                for batch, batch_matches in zip(group, group_matches):
                    for i, value in enumerate(batch):
                        batch_matches[i] = _find_matches(
                            cache[file], value.as_py(), batch_matches[i]
                        )
            yield from (pa.array(matches, arrow_type) for matches in group_matches)
            # Reverse the order so the next group starts with the cached automaton.
            load_order = load_order[::-1]

    return arrow_udf(search_batches, schema)(null_to_empty(text).cast("binary"))


def _group_batches(
    batches: Iterator[pa.Array], min_bytes: int
) -> Iterator[list[pa.Array]]:
    group, buffered_bytes = [], 0
    for batch in batches:
        group.append(batch)
        buffered_bytes += batch.nbytes + _ROW_BYTES * len(batch)
        if buffered_bytes >= min_bytes:
            yield group
            group, buffered_bytes = [], 0
    if group:
        yield group


def _find_matches(
    automaton: SuffixAutomaton, text: bytes, earlier: dict | None
) -> dict:
    words = text.translate(_NORMALIZATION_TABLE).split()
    leaks, item_id_sets = [], set()
    if earlier:
        leaks = [
            (span["first_word"], span["last_word"] + 1) for span in earlier["spans"]
        ]
        item_id_sets = {frozenset(earlier["item_ids"])}
    for start, end, item_ids in automaton.find(words):
        leaks.append((start, end))
        item_id_sets.add(item_ids)

    spans: list[list[int]] = []
    for start, end in sorted(leaks):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in spans),
        "spans": [{"first_word": start, "last_word": end - 1} for start, end in spans],
        "item_ids": sorted(set().union(*item_id_sets) - {None}),
        "cut_text": _remove_spans(text, spans) if spans else None,
    }


def _remove_spans(text: bytes, spans: list[list[int]]) -> str:
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text.lower())]
    segments, offset = [], 0
    for start, end in spans:
        segments.append(text[offset : word_offsets[start][0]])
        offset = word_offsets[end - 1][1]
    return ELLIPSIS.encode().join([*segments, text[offset:]]).decode(errors="replace")
