"""Raw feeds, each stored in a data folder as a Parquet file or folder named `<feed>.parquet`."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import read_lines

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
# Precedence order: later files supersede earlier ones, as do later lines within a file.
LINE_ORDER = ("file_id", "line_no")

SCHEMAS = {
    "births": """
        row_id bigint, time_id string, city string, births_count int, country string,
        published_at timestamp_ntz""",
    "earnings": """
        row_id bigint, time_id string, city string, sex string,
        ordinary_time_weekly decimal(18,2), overtime_weekly decimal(18,2),
        published_at timestamp_ntz""",
    "cities_population": """
        id bigint, city string, city_ascii string, latitude decimal(18,4), longitude decimal(18,4),
        country string, iso2 string, iso3 string, admin_name string, capital string,
        population bigint""",
    "city_changes": """
        change_id bigint, op string, old_id bigint, new_id bigint, requested_at timestamp_ntz""",
    "population_history": "city_id bigint, time_id string, population bigint",
    "kindergartens": """
        row_id bigint, ece_id string, org_name string, org_type string, authority string,
        add1_line1 string, add1_suburb string, add1_city string, management_telephone string,
        management_fax string, all_children string, under_2s string, roll_date string,
        age_0 string, age_1 string, age_2 string, age_3 string, age_4 string, age_5 string,
        total string, european string, maori string, pacific string, asian string, other string,
        notes string, listed_at timestamp_ntz""",
    "kindergarten_changes": """
        change_id bigint, ece_id string, op string, add1_city string, all_children string,
        changed_at timestamp_ntz, received_at timestamp_ntz""",
    "kindergarten_archive": """
        change_id bigint, ece_id string, op string, add1_city string, all_children string,
        changed_at timestamp_ntz""",
    "birth_lines": LINES_SCHEMA,
    "city_lines": LINES_SCHEMA,
    "earnings_lines": LINES_SCHEMA,
}


@dataclass(frozen=True)
class Feeds:
    """Reader for a data folder's feeds. `feeds["births"]` reads one with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def lines(self, name: str, override_path: str | None = None) -> DataFrame:
        """Read a feed of text lines, or the file or folder at `override_path` if one is given."""
        return read_lines(self.spark, override_path) if override_path else self[name]

    def as_landed(self, name: str) -> DataFrame:
        """Read a feed with the schema inferred from its files, for jobs that use every column."""
        return self.spark.read.parquet(self.path(name))


# Input type for functions that need several feeds: a `Feeds` reader or DataFrames by feed name.
Tables = Feeds | Mapping[str, DataFrame]
