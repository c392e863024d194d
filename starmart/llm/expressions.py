"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    translate,
)

from starmart.functions.text import column
from starmart.sources.inline import create_inline_table


def _build_token_pattern(separators: Iterable[str]) -> str:
    """Build a token regex that lists each separator, which Java matches much faster than ranges."""
    return "[^" + "".join(rf"\x{ord(char):02X}" for char in sorted(separators)) + "]+"


# Matches tokens delimited by ASCII whitespace, including their punctuation.
RAW_WORD_PATTERN = _build_token_pattern(whitespace)
# Matches runs of digits, a-z and non-ASCII characters.
NORMALIZED_WORD_PATTERN = _build_token_pattern(
    set(map(chr, range(128))) - set(digits + ascii_lowercase)
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(column(text), lit(""))


def tokenize_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace without normalizing it. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(RAW_WORD_PATTERN), 0)


def tokenize_normalized(text: Column | str) -> Column:
    """Tokenize text, lowercasing A-Z and dropping ASCII punctuation. Null yields an empty array."""
    lowercased = translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(NORMALIZED_WORD_PATTERN), 0)


def word_windows(words: Column, length: int) -> Column:
    """Return the n-gram starting at each word, as a null-padded struct with fields "0", "1", ..."""
    shifted = [F.slice(words, shift + 1, size(words)) for shift in range(1, length)]
    return arrays_zip(
        *(array.alias(str(shift)) for shift, array in enumerate([words, *shifted]))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable, dtype: str) -> Column:
    """Build a large numeric array literal, sent to the JVM as a single string."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{dtype}>")


def array_as_subquery(spark: SparkSession, values: Iterable, dtype: str) -> Column:
    """Wrap a large array in a scalar subquery to keep its values out of the query plan.

    Literals are printed in full in every plan description, and the driver creates and retains many
    of those. To use the result in a lambda, add it as a column and reference that column once,
    through `let`, in the next `select`. Spark then collapses the two projections instead of copying
    the array into each row.
    """
    return create_inline_table(
        spark, [(list(values),)], f"items array<{dtype}>"
    ).scalar()


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions, and append `extra_columns`."""
    row = struct(*map(column, df.columns)).alias("row")
    return df.select(row, *(value.alias(name) for name, value in extra_columns.items()))


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the struct from `pack_row` and append `extra_columns`, replacing same-named fields."""
    replaced_names = {name.lower() for name in extra_columns}
    row_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in row_fields), *extra_columns
    )
