"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts in the middle of a file cannot identify record boundaries, because a payload may
embed whole records. Each task therefore lists every candidate record offset in its split, along
with the offset of its successor. The real records are those reachable from the start of the file.
Pointer jumping finds them in a logarithmic number of steps: first within each split, then across
splits. Only offsets are shuffled, never payloads.

Tasks open files through `pyarrow.fs`, so a folder may be on HDFS, S3, GCS or a shared mount.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    when,
)

from starmart.llm.batches import SLICE_BYTES, configure_arrow_batch_size
from starmart.llm.expressions import null_to_empty
from starmart.llm.warc_io import (
    BLANK_LINE,
    GZIP_MAGIC,
    WARC_MAGIC,
    compress_gzip_member,
    is_compressed,
    resolve_uri,
    open_archive,
    read_record,
    skip_record,
    split_block,
)
from starmart.operators.joins import join_lookup
from starmart.sources.filesystem import FileSystem
from starmart.sources.scratch import materialize

SPLIT_BYTES = 8 * 2**20
_SPLITS_PER_TASK = 8
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1_000,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write one record per `page_id, url, html` row to a new folder and return `file, records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. A `gzip_level` of None writes
    uncompressed files. Each task renames its file into place on completion, so retries never
    duplicate records.

    A null html becomes an empty payload, and a null url or id omits that header. Rows tied for the
    largest id are all responses, as are identical payloads whose ids are all null. Line breaks in a
    url are percent-encoded. Other columns are ignored, and empty input produces an empty folder.
    """
    filesystem = FileSystem(pages.sparkSession, folder)
    if filesystem.exists(folder):
        raise FileExistsError(folder)
    folder = filesystem.absolute(folder)
    arrow_fs, path = resolve_uri(folder)
    arrow_fs.create_dir(path)

    payload = null_to_empty("html").cast("binary")
    df = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals = materialize(
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    records = join_lookup(df, originals, ["digest"]).select(
        _build_record(captured_at or datetime.now(UTC)).alias("record")
    )
    configure_arrow_batch_size(pages.sparkSession)
    writer = partial(_write_file, folder=folder, gzip_level=gzip_level)
    return materialize(records.mapInArrow(writer, "file string, records bigint"))


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files under a folder, recursively.

    Returns `file, offset, record_type, record_id, refers_to, url, page_id, headers, http_headers,
    payload`, with null for missing fields. A truncated or corrupt file raises an error; if `strict`
    is False, the records before the point of corruption are returned instead.
    """
    listing = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    files = listing.select(col("path").alias("file"), "length").filter("length > 0")
    last_split = expr(f"(length - 1) DIV {split_bytes}")
    splits = files.select("*", explode(sequence(lit(0), last_split)).alias("split"))
    num_splits, max_hops = splits.agg(
        count("*"), coalesce(F.max("split"), lit(0))
    ).first()
    num_tasks = max(
        num_splits // _SPLITS_PER_TASK,
        min(num_splits, spark.sparkContext.defaultParallelism),
        1,
    )
    candidates = materialize(
        splits.repartition(num_tasks).mapInArrow(
            partial(_list_candidates, split_bytes=split_bytes),
            "file string, offset bigint, successor bigint, exit bigint",
        )
    )
    ranges = find_reachable_ranges(candidates, max_hops)
    if strict:
        range_ends = ranges.select("file", col("exit").alias("length"))
        if corrupt_files := files.join(
            range_ends, ["file", "length"], "left_anti"
        ).take(5):
            raise ValueError(
                f"damaged archives: {', '.join(row.file for row in corrupt_files)}"
            )
    records = ranges.repartition(num_tasks).mapInArrow(
        _read_ranges,
        "file string, offset bigint, headers string, http_headers string, payload binary",
    )
    return records.select(
        "file",
        "offset",
        _get_header_field("WARC-Type").alias("record_type"),
        _get_header_field("WARC-Record-ID").alias("record_id"),
        _get_header_field("WARC-Refers-To").alias("refers_to"),
        _get_header_field("WARC-Target-URI").alias("url"),
        _get_header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
        "headers",
        "http_headers",
        "payload",
    )


def find_reachable_ranges(candidates: DataFrame, most_hops: int) -> DataFrame:
    """Return the byte range of each split that is reachable from offset 0, as `file, offset, exit`.

    A candidate's `exit` is the offset at which its record chain leaves the split, so only offset 0
    and exit offsets are considered. In each iteration, reached offsets mark their targets as
    reached, and every pointer doubles its jump distance.
    """
    key = ["file", "offset"]
    entries = candidates.select("file", explode(array("exit", lit(0))).alias("offset"))
    pointers = materialize(
        candidates.join(entries.distinct(), key, "left_semi").selectExpr(
            *key, "exit", "exit AS jump", "offset = 0 AS reached"
        )
    )
    for _ in range(most_hops.bit_length()):
        targets = pointers.filter("reached").selectExpr(
            "file", "jump AS offset", "true AS arrived"
        )
        next_hops = pointers.selectExpr("file", "offset AS jump", "jump AS further")
        joined = pointers.join(targets, key, "left").join(
            next_hops, ["file", "jump"], "left"
        )
        pointers = materialize(
            joined.selectExpr(
                *key,
                "exit",
                "further AS jump",
                "reached OR arrived IS NOT NULL AS reached",
            )
        )
    return pointers.filter("reached").select(*key, "exit")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the response each revisit refers to.

    It is null for other records. `records` is read more than once, so it should be materialized.
    """
    responses = records.filter("record_type = 'response'")
    originals = responses.groupBy(col("record_id").alias("refers_to")).agg(
        F.min(struct(*columns)).alias("original")
    )
    has_ref = col("refers_to").isNotNull()
    revisits = join_lookup(
        records.filter(has_ref), originals, ["refers_to"], identity=["record_id"]
    )
    return records.filter(~has_ref).unionByName(revisits, allowMissingColumns=True)


def _build_record(captured_at: datetime) -> Column:
    def build_headers(*fields: Column | str) -> Column:
        parts = [lit(field) for field in fields]
        return concat_ws("\r\n", *parts, lit("\r\n")).cast("binary")

    def format_field(name: str, value: Column) -> Column:
        return concat(lit(f"{name}: "), value)

    def build_record_id(id_col: str) -> Column:
        hashed = md5(concat_ws(" ", id_col, "digest"))
        uuid_template = "<urn:uuid:$1-$2-8$3-8$4-$5>"
        return regexp_replace(
            hashed, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", uuid_template
        )

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_headers = build_headers(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        format_field("Content-Length", length("payload")),
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_headers = build_headers(
        "WARC/1.1",
        format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", build_record_id("page_id")),
        f"WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        format_field("WARC-Target-URI", url),
        format_field("WARC-Page-ID", col("page_id")),
        format_field("WARC-Payload-Digest", concat(lit("sha1:"), "digest")),
        when(is_revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        when(is_revisit, format_field("WARC-Refers-To", build_record_id("original"))),
        "Content-Type: application/http; msgtype=response",
        format_field("Content-Length", length(http_headers) + length(body)),
    )
    return concat(warc_headers, http_headers, body, lit(BLANK_LINE))


def _get_header_field(name: str) -> Column:
    values = regexp_extract_all("headers", lit(rf"\r\n(?i){name}:[ \t]*([^\r\n]*)"))
    return get(values, 0)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    context, (filesystem, path) = TaskContext.get(), resolve_uri(folder)
    filename = (
        f"part-{context.partitionId():05d}.warc{'' if gzip_level is None else '.gz'}"
    )
    temp_path = f"{path}/.{filename}.{context.taskAttemptId()}.draft"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record in chain([first], records):
            stream.write(
                record
                if gzip_level is None
                else compress_gzip_member(record, gzip_level)
            )
            record_count += 1
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"file": [f"{folder}/{filename}"], "records": [record_count]})


def _list_candidates(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = split["split"] * split_bytes
        compressed = is_compressed(split["file"])
        magic = GZIP_MAGIC if compressed else WARC_MAGIC
        spans = []
        with open_archive(split["file"], split_bytes + 2**16) as stream:
            stream.seek(start)
            data, pos = stream.read(split_bytes + len(magic) - 1), -1
            while (pos := data.find(magic, pos + 1)) >= 0:
                stream.seek(start + pos)
                if skip_record(stream, compressed, split["length"]):
                    spans.append((start + pos, stream.tell()))
        if spans:
            offsets, successors = np.array(spans).T
            columns = {"offset": offsets, "successor": successors}
            exits = _find_exit_offsets(offsets, successors)
            yield pa.record_batch(
                {"file": [split["file"]] * len(spans), **columns, "exit": exits}
            )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return, for each candidate, the first offset in its chain that is not in `offsets`."""
    next_index = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_index] == successors, next_index, np.arange(len(offsets))
    )
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
    return successors[pointers]


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "file": pa.string(),
            "offset": pa.int64(),
            "headers": pa.string(),
            "http_headers": pa.string(),
            "payload": pa.binary(),
        }
    )
    for span in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, buffered_bytes = [], 0
        with open_archive(span["file"], 2**20) as stream:
            stream.seek(span["offset"])
            while (offset := stream.tell()) < span["exit"]:
                header, block = read_record(stream, is_compressed(span["file"]))
                http, payload = split_block(header, block)
                rows.append(
                    (
                        span["file"],
                        offset,
                        header.decode(errors="replace"),
                        http,
                        payload,
                    )
                )
                buffered_bytes += len(header) + len(block)
                if buffered_bytes >= SLICE_BYTES or stream.tell() >= span["exit"]:
                    yield pa.record_batch(list(zip(*rows)), schema)
                    rows, buffered_bytes = [], 0
