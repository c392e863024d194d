"""Arrow batch sizing that bounds Python worker memory by processing a few MB of text at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 8 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already configures a size.

    Each task holds several off-heap copies of a batch, and Spark's default size is 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that column `name` holds at most `SLICE_BYTES` plus one value per slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[name]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = np.unique(slice_ids, return_index=True)[1]
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
