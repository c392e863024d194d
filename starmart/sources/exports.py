"""Parquet exports at fixed paths, for consumers that are unaware of a store's releases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.text import quote_name
from starmart.sources.filesystem import FolderAllocator


def export_folder(df: DataFrame, root: str, name: str, partition_by: str) -> DataFrame:
    """Replace `<root>/<name>` with a plain partitioned Parquet export of `df`, and read it back.

    The data is written to a staging folder and moved into place once complete, so a failed write
    leaves the previous export intact. The superseded export is archived under `<root>/_exports`
    for a retention job to clean up.
    """
    spark = df.sparkSession
    export_path = f"{root}/{name}"
    allocator = FolderAllocator(spark, root)
    staging_path = f"{root}/{allocator.new(f'_exports/{name}')}"
    try:
        df.hint("rebalance", col(partition_by)).write.parquet(
            staging_path, partitionBy=partition_by
        )
    except Exception:
        allocator.discard()
        raise
    if allocator.exists(export_path):
        allocator.move(export_path, f"{staging_path}.superseded")
    allocator.move(staging_path, export_path)
    return (
        spark.read.schema(df.schema)
        .parquet(export_path)
        .select(*map(quote_name, df.columns))
    )
