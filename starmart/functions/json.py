"""Expressions for serializing rows to JSON and parsing JSON objects."""

from pyspark.sql import Column
from pyspark.sql.functions import parse_json, to_json


def struct_to_json(row: Column) -> Column:
    """Serialize a struct to JSON, keeping the null fields that Spark omits by default."""
    return to_json(row, {"ignoreNullFields": "false"})


def json_to_map(text: Column) -> Column:
    """Parse a JSON object into a `map<string,string>` that can be exploded.

    Parses via a variant, because `from_json` reads long decimals as doubles and loses precision.
    """
    return parse_json(text).cast("map<string,string>")
