"""String expressions, and safe quoting of SQL identifiers and literals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    upper,
    when,
)


def quote_name(name: str) -> str:
    """Quote a name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote text as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: Column | str) -> Column:
    """Reference a column by its exact name, including dots and spaces. Columns pass through."""
    return col(quote_name(name)) if isinstance(name, str) else name


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    text = column(text)
    return when(text != "", text)


def remove_characters(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    text = column(text)
    for character in characters:
        text = replace(text, lit(character))
    return text


def normalize_alphanumeric(text: Column | str) -> Column:
    """Build an uppercase key of letters and decimal digits, ignoring spacing and punctuation."""
    return regexp_replace(upper(column(text)), r"[^\p{L}\p{Nd}]+", "")


def extract_before_suffix(text: Column | str, suffix: str) -> Column:
    """Return the text before `suffix`; null if the text does not end with it."""
    text = column(text)
    return when(text.endswith(suffix), left(text, length(text) - len(suffix)))
