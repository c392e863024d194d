"""Jobs that run the corpus operators with production parameters on the tables in a data directory.

The tables are Parquet files or directories: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and
`conversations` (conv_id, turn, role, text).
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    sort_array,
)

from starmart.llm import (
    chat,
    decontamination,
    language_id,
    licenses,
    lm_scoring,
    mixing,
    quality,
    sharding,
    simhash,
    text_languages,
    warc,
)
from starmart.llm.license_templates import BASE_PHRASES, TEMPLATES
from starmart.sources.feeds import Feeds
from starmart.sources.inline import create_inline_table
from starmart.sources.scratch import materialize, allocate_scratch_folder

SHARDS = range(64)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory without enforcing a schema."""
    return Feeds(spark, data_dir).as_landed(name)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.LogRatios:
    """Fit log ratios, using documents labelled high-quality and non-toxic as the trusted set."""
    return quality.fit_log_ratios(
        docs, labels.filter("quality = 1 AND NOT toxic <=> 1")
    )


def compute_source_targets(
    sizes: dict[mixing.Source, int],
) -> dict[mixing.Source, float]:
    """Allocate the corpus's total word count across sources according to `SOURCE_WEIGHTS`."""
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    return mixing.compute_capped_targets(sizes, weights, sum(sizes.values()))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals, similarity to trusted text, and keep flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    log_ratios = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.with_quality(docs, log_ratios).drop("text")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards and sort by shard, in pseudorandom order within each shard."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.sort_by_shard(sharding.with_shards(docs, SHARDS))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters_df = simhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of base phrase matches.

    `score` is the similarity of the best match, or 0 if there is no match.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("spans")
    base_spans = F.filter(
        spans, lambda span: span["template"].isin(*map(TEMPLATES.index, BASE_PHRASES))
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the documents."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), is_held_out
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, then read back each record's metadata."""
    output_dir = target or allocate_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records_df = warc.read_archives(spark, output_dir).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(
        materialize(records_df), "page_id", *payload_columns
    ).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as canonical JSON, for logs that should contain no tool calls."""
    return chat.format_conversations(
        read_table(spark, data_dir, "conversations"), tools={}
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, and its source's target."""
    doc_sizes_df = mixing.compute_document_sizes(
        read_table(spark, data_dir, "documents")
    )
    source_sizes = mixing.compute_source_sizes(doc_sizes_df)
    targets = compute_source_targets(source_sizes)
    targets_df = create_inline_table(
        spark,
        [(source, size, targets[source]) for source, size in source_sizes.items()],
        "name string, source_size bigint, target double",
    )
    return (
        mixing.with_copy_counts(doc_sizes_df, mixing.fit_mixture(doc_sizes_df, targets))
        .join(broadcast(targets_df), col("source").eqNullSafe(col("name")))
        .withColumn("taken", col("size") * col("copies"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "rate",
            "copies",
        )
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each page and document with a trigram model fitted on the documents.

    Each row has either a `page_id` or a `doc_id`. A document's source is used as its host. Its
    `lang` label is not used as the declared language, so a differing prediction suggests that the
    document is mislabelled.
    """
    docs = read_table(spark, data_dir, "documents")
    model = text_languages.fit_trigram_model(docs)
    texts_df = docs.selectExpr(
        "doc_id", "source AS host", "string(NULL) AS declared_lang", "text"
    )
    doc_langs_df = language_id.detect_text_languages(texts_df, model)
    page_langs_df = language_id.detect_page_languages(
        read_table(spark, data_dir, "pages"), model
    )
    combined_df = doc_langs_df.unionByName(page_langs_df, allowMissingColumns=True)
    return combined_df.select("doc_id", *page_langs_df.columns)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's leaked word count and a summary of the benchmark items it matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


JOBS = {
    job.__name__: job
    for job in (
        archive_pages,
        find_benchmark_leaks,
        format_chats,
        group_near_copies,
        identify_languages,
        judge_quality,
        label_licenses,
        mix_sources,
        score_with_language_model,
        shard_documents,
    )
}
