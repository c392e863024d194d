"""Expressions for splitting delimited lines into fields.

Spark's CSV parser repairs stray quotes and pads short lines. Loads must reject such lines with a
reason, so potentially malformed input is split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

from starmart.functions.text import column


def split_unquoted(line: Column | str, separator: str) -> Column:
    """Split an unquoted line into fields, preserving empty fields, including trailing ones."""
    return split(column(line), _escape_separator(separator))


def split_quoted(line: Column | str, separator: str) -> Column:
    """Split a line into fields, leaving inner quotes escaped; null if the quoting is malformed.

    A field either contains no double quotes, or is enclosed in them with inner quotes doubled.
    """
    line = column(line)
    escaped_sep = _escape_separator(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    quoted = '[^"]*+(?:""[^"]*+)*+'
    unquoted = f'[^"{escaped_sep}]*+'
    terminated = concat(line, lit(separator))
    return when(~line.contains('"'), split_unquoted(line, separator)).when(
        terminated.rlike(rf'\A(?:(?:"{quoted}"|{unquoted}){escaped_sep})++\z'),
        regexp_extract_all(
            terminated, lit(f'"?+((?<="){quoted}|{unquoted})"?{escaped_sep}')
        ),
    )


def field_value(field: Column) -> Column:
    """Unescape the quotes in a field from `split_quoted`; null if the field is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator == '"':
        raise ValueError(
            f"a separator is one character and no letter or quote: {separator!r}"
        )
    return "\\" + separator
