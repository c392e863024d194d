"""Read delimited text files as raw lines, string columns or typed columns, and write them."""

import re
from collections import Counter, defaultdict
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.text import column
from starmart.operators.columns import parse_column_types, cast_columns
from starmart.operators.joins import join_lookup
from starmart.operators.ordering import with_running_total
from starmart.sources.scratch import materialize

# RFC 4180: quotes inside a quoted field are doubled, and whitespace is part of the value.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Columns that identify a record's source file and line. Files are numbered from 1 in path order.
LINEAGE_COLUMNS = ("file_id", "line_no", "file_path")

Paths = str | list[str]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as `file_id, line_no, line`, including headers and empty lines."""
    return read_located_lines(spark, path).drop("file_path")


def read_located_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, also including each line's `file_path`."""
    return _add_lineage_columns([_scan_lines(spark, path)])


def read_records(
    spark: SparkSession, path: str, separator: str = ",", *, multiline: bool = True
) -> DataFrame:
    """Read files whose headers may differ with `read_as_text`, prepending `LINEAGE_COLUMNS`.

    Columns are matched by name, and are null for files that lack them. `line_no` counts records,
    with the header as record 1.
    """
    header_expr = min_by("line", "serial").alias("header")
    first_split_lines = (
        _scan_lines(spark, path)
        .filter("_metadata.file_block_start = 0")
        .select(
            "_metadata.file_path", "line", monotonically_increasing_id().alias("serial")
        )
    )
    # Collects only one row per file; the driver already holds the file listing to plan the scan.
    file_headers = (
        first_split_lines.groupBy("file_path")
        .agg(header_expr)
        .select("file_path", md5("header"))
        .collect()
    )
    paths_by_header = defaultdict(list)
    for file_path, header_hash in sorted(file_headers):
        paths_by_header[header_hash].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_path))
        )
    scans = [
        read_as_text(spark, paths, separator, multiline=multiline)
        for paths in paths_by_header.values() or [path]
    ]
    return _add_lineage_columns(scans).withColumn("line_no", col("line_no") + 1)


def read_header(spark: SparkSession, path: Paths, separator: str = ",") -> list[str]:
    """Return the column names of a file, or of a folder whose files share one header.

    Empty names and case-insensitive duplicates are rejected, since Spark would rename them.
    """
    header = _build_reader(spark, sep=separator).csv(_as_list(path)).first()
    if header is None or not all(header):
        raise ValueError(f"{path} has no header, or an empty name in it")
    name_counts = Counter(name.upper() for name in header)
    if duplicates := [name for name in header if name_counts[name.upper()] > 1]:
        raise ValueError(
            f"{path} has column names that differ at most in case: {duplicates}"
        )
    return list(header)


def read_as_text(
    spark: SparkSession, path: Paths, separator: str = ",", *, multiline: bool = True
) -> DataFrame:
    """Read files of unknown schema as raw string columns named by the header.

    Empty fields are null. A mismatched header or a record with the wrong number of fields fails
    the read. Pass `multiline=False` if no value contains a line break, which lets Spark split a
    large file across tasks.
    """
    names = read_header(spark, path, separator)
    return _read_fields(
        spark, path, names, sep=separator, multiLine=multiline, enforceSchema=False
    )


def read_typed(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = ",",
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read files with a DDL schema applied by position, ignoring the header names.

    A value that cannot be cast fails any job that reads its row, whichever columns it selects.
    Values are read as strings first, because Spark's CSV parser would treat the decimal comma in
    `1,5` as a thousands separator.
    """
    types = parse_column_types(schema)
    return _cast_columns(
        _read_fields(spark, path, list(types), sep=separator, multiLine=multiline),
        types,
    )


def read_wide(
    spark: SparkSession,
    path: str,
    key_schema: str,
    value_type: str = "int",
    separator: str = ",",
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a wide table with known leading key columns and value columns named by the header."""
    key_types = parse_column_types(key_schema)
    raw_df = read_as_text(spark, path, separator, multiline=multiline)
    types = key_types | dict.fromkeys(raw_df.columns[len(key_types) :], value_type)
    return _cast_columns(raw_df.toDF(*types), types)


def write_delimited(df: DataFrame, folder: str, separator: str = ",") -> None:
    """Write UTF-8 delimited files with headers to a new folder. Fails if the folder exists."""
    df.write.options(header=True, sep=separator, **_CSV_OPTIONS).csv(str(folder))


def _as_list(path: Paths) -> list[str]:
    return path if isinstance(path, list) else [str(path)]


def _build_reader(spark: SparkSession, **options) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, **_CSV_OPTIONS, **options)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    return _build_reader(spark).schema("line string").text(str(path))


def _read_fields(
    spark: SparkSession, path: Paths, names: list[str], **options
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in names])
    return _build_reader(spark, header=True, mode="FAILFAST", **options).csv(
        _as_list(path), schema
    )


def _cast_columns(raw_df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the columns, using a generator expression so column pruning cannot skip any cast."""
    return cast_columns(raw_df, types).select(
        inline(array(struct(*map(column, types))))
    )


def _add_lineage_columns(scans: list[DataFrame]) -> DataFrame:
    """Union the file scans and prepend `LINEAGE_COLUMNS`, independently of file read order.

    A large file is read in several splits. Rows are numbered within each split, then offset by the
    row counts of the preceding splits.
    """
    scans_with_metadata = (
        scan.select(
            *map(column, scan.drop(*LINEAGE_COLUMNS).columns),
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_serial"),
        )
        for scan in scans
    )
    records = materialize(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            scans_with_metadata,
        )
    )
    split_key = ["file_path", "_split"]
    split_stats = records.groupBy(split_key).agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("file_path").orderBy("_split")
    )
    file_ids = with_running_total(
        split_stats.select("file_path").distinct(), split_key[:1], lit(1), "file_id"
    )
    offsets = split_stats.select(
        *split_key, (cumulative_rows - col("last")).alias("_shift")
    )
    offsets = materialize(offsets.join(file_ids, "file_path"))
    return (
        join_lookup(records, offsets, split_key, "inner", identity=["_serial"])
        .withColumn("line_no", col("_serial") + col("_shift"))
        .select(
            *LINEAGE_COLUMNS, *map(column, records.drop(*split_key, "_serial").columns)
        )
    )
