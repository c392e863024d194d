"""Load gazetteer files into the city dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, when

from starmart.operators.columns import parse_column_types
from starmart.operators.integrity import any_null
from starmart.operators.latest import get_latest_per_key
from starmart.operators.reshape import parse_delimited_lines
from starmart.plans.publishing import (
    ValidationResult,
    enforce_referential_integrity,
    write_with_quarantine,
)
from starmart.plans.star import CITY_LABEL_SQL, DIM_CITIES, GAZETTEER
from starmart.sources.feeds import LINE_ORDER, Feeds
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store


def validate_city_lines(lines: DataFrame) -> ValidationResult:
    """Return the latest valid line per city as typed columns, along with the rejected lines.

    Lines are parsed once and materialized to shared storage.
    """
    reason = (
        when(~col("well_formed"), "layout")
        .when(col("misfit").isNotNull(), concat(lit("bad_"), "misfit"))
        .when(any_null(["id", "city_ascii", "country"]), "missing_value")
        .otherwise(concat(lit("long_"), DIM_CITIES.first_too_long()))
    )
    column_types = parse_column_types(GAZETTEER.schema)
    rejected_line = when(col("reason").isNotNull(), col("line")).alias("line")
    validated = materialize(
        parse_delimited_lines(lines.filter("line_no > 1"), column_types, ";")
        .withColumn("city_country", expr(CITY_LABEL_SQL))
        .withColumn("reason", reason)
        .select(*column_types, *LINE_ORDER, rejected_line, "reason")
    )
    return ValidationResult(
        get_latest_per_key(
            validated.filter("reason IS NULL"), ["id"], LINE_ORDER
        ).select(*column_types),
        validated.filter("reason IS NOT NULL").select(*LINE_ORDER, "line", "reason"),
    )


def load_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load gazetteer files into `dim_cities`, deriving each city's label.

    Fails if the files omit a city that stored facts still reference. Use `merge_city_release` to
    retain such cities.
    """
    store = Store(spark, target)
    with temporary_scratch(), store.release() as release:
        validation = validate_city_lines(
            Feeds(spark, data_dir).lines("city_lines", files)
        )
        cities = write_with_quarantine(release, DIM_CITIES, validation, strict=strict)
        enforce_referential_integrity(release, DIM_CITIES)
    return cities
