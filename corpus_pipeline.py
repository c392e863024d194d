"""A five-stage pipeline from raw documents to shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`: the previous stage's output, and the data directory
containing the `labels` and `benchmark` tables. All stages but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, jobs, mixing, quality, sharding, simhash
from starmart.sources.scratch import materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive or unlike trusted text."""
    log_ratios = jobs.fit_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, log_ratios)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, with one row if that id repeats."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Others are unchanged."""
    return decontamination.decontaminate(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Empty texts are dropped."""
    sized_docs = mixing.compute_document_sizes(docs)
    targets = jobs.compute_source_targets(mixing.compute_source_sizes(sized_docs))
    return mixing.apply_mixture(docs, mixing.fit_mixture(sized_docs, targets))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `shard` and `shard_order` to each row. Copies of a document get the same values."""
    return sharding.sort_by_shard(sharding.with_shards(docs, jobs.SHARDS))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage.

    Once a stage is materialized, its scratch tables and the previous stage's output are deleted.
    Shared storage therefore holds at most two versions of the corpus, and only the last remains.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return jobs.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
