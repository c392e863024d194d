"""Fuzzy name matching within an edit distance of one, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, struct, when

from starmart.operators.reshape import union_tables

# A pattern is a (text, slot) pair. A slot of 1 or more marks a wildcard character at that position.
_AS_IS, _ONE_MORE = 0, -1


def match_within_one_edit(input_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return `candidates, edits, preference` for each distinct `name` in `input_df` with a match.

    A candidate is a row of `reference_df` (`name`, `preference`) whose name differs by at most one
    inserted, deleted or substituted code point. `edits` and `preference` come from the best
    candidate: the one with the fewest edits, then the smallest preference.

    Reference names are aggregated into an index by every pattern they match, and each input name
    looks up its own patterns. The cost grows with name length, not with the number of matches.
    """
    candidate_count = F.sum("candidates").alias("candidates")
    min_preference = F.min("preference").alias("preference")
    names_df = (
        reference_df.withColumn("candidates", lit(1))
        .groupBy("name")
        .agg(candidate_count, min_preference)
    )
    variants_df = _build_deletion_variants(
        names_df, whole=[_AS_IS], shortened=_ONE_MORE
    )
    index_df = variants_df.groupBy("text", "slot").agg(candidate_count, min_preference)

    max_length = reference_df.select(F.max(length("name"))).scalar()
    queries_df = (
        input_df.select("name").filter(length("name") <= max_length + 1).distinct()
    )
    probes_df = _build_deletion_variants(
        queries_df, whole=[_AS_IS, _ONE_MORE], shortened=_AS_IS
    )
    is_exact_match = (col("slot") == _AS_IS) & (col("text") == col("name"))
    # An exact match also matches the wildcard pattern at each position, so offset those duplicates.
    weight = when(is_exact_match, 1 - length("name")).otherwise(1)
    match_rank = struct((~is_exact_match).cast("int").alias("edits"), "preference")
    # Force a sort-merge join: both sides are far larger than Spark's file-based size estimate.
    return (
        probes_df.join(index_df.hint("merge"), ["text", "slot"])
        .groupBy("name")
        .agg(
            F.sum(weight * col("candidates")).alias("candidates"),
            F.min(match_rank).alias("best"),
        )
        .select("name", "candidates", "best.*")
    )


def _build_deletion_variants(
    names_df: DataFrame, whole: list[int], shortened: int
) -> DataFrame:
    """Emit each full name under the slots in `whole`, plus all its single-character deletions.

    Each deletion uses the deleted position as its slot. Each distinct deletion of a name is also
    emitted once under the slot `shortened`.
    """
    unchanged_df = names_df.select(
        "*", col("name").alias("text"), explode(lit(whole)).alias("slot")
    )
    positions_df = names_df.filter("name <> ''").selectExpr(
        "*", "explode(sequence(1, length(name))) AS gap"
    )
    is_run_start = "gap = 1 OR substr(name, gap, 1) <> substr(name, gap - 1, 1)"
    deletions_df = positions_df.selectExpr(
        *names_df.columns,
        "left(name, gap - 1) || substr(name, gap + 1) AS text",
        f"explode(IF({is_run_start}, array(gap, {shortened}), array(gap))) AS slot",
    )
    return union_tables([unchanged_df, deletions_df])
