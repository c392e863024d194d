import pyarrow as pa

from starmart.llm import batches
from starmart.llm.batches import SLICE_BYTES, configure_arrow_batch_size, slice_batches
from tests.support import values

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slice_batches_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    batch = pa.record_batch({"text": ["ab", None, "a very long text", "", "c"]})
    slices = [
        chunk["text"].to_pylist() for chunk in slice_batches([batch, batch[:0]], "text")
    ]
    assert slices == [["ab", None, "a very long text"], ["", "c"]]


def test_arrow_batch_size_is_limited_unless_set_in_session(spark):
    def get_batch_sizes(arrow_batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in arrow_batches]})

    session = spark.newSession()
    configure_arrow_batch_size(session)
    df = session.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
    assert (
        max(values(df.mapInArrow(get_batch_sizes, "size bigint"), "size"))
        < 1.1 * SLICE_BYTES
    )

    session.conf.set(MAX_BATCH_BYTES_KEY, "1m")
    configure_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
