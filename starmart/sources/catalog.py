"""Catalog helpers that expose stored tables and reports to SQL users by name."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.functions.text import quote_name, quote_text


def qualify_name(namespace: str, name: str) -> str:
    """Return the quoted, namespace-qualified name of a table or view."""
    return f"{quote_name(namespace)}.{quote_name(name)}"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_name(namespace)} LOCATION {quote_text(location)}"
    )


def check_table_schema(
    spark: SparkSession, namespace: str, name: str, schema: StructType
) -> None:
    """Raise `ValueError` if the catalog table already exists with a different schema."""
    table = qualify_name(namespace, name)
    if not spark.catalog.tableExists(table):
        return
    actual = spark.table(table).schema.simpleString()
    expected = schema.simpleString()
    if actual.lower() != expected.lower():
        raise ValueError(
            f"{table} exists as {actual}, not {expected}; choose another namespace"
        )


def register_external_table(
    spark: SparkSession, namespace: str, name: str, schema: StructType, folder: str
) -> None:
    """Create or repoint an external Parquet table at `folder`, leaving the old location intact."""
    table = qualify_name(namespace, name)
    location = f"LOCATION {quote_text(folder)}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET {location}")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet {location}"
        )


def create_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a view. Its query is evaluated on each read."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
