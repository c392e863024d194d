"""Star schema definitions: three dimension tables shared by four fact tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmart.functions.text import quote_name, quote_text
from starmart.operators.table_spec import ForeignKey, TableSpec
from starmart.sources.inline import create_inline_table

# ISO/IEC 5218 sex codes.
GENDERS = {0: "Not known", 1: "Male", 2: "Female", 9: "Not applicable"}
MALE, FEMALE = 1, 2

# Count columns in the kindergarten directory: licensed capacity (total and under-twos), and
# enrolment by age and by ethnicity.
AGE_COLUMNS = ("age_0", "age_1", "age_2", "age_3", "age_4", "age_5")
COUNT_COLUMNS = ("all_children", "under_2s", *AGE_COLUMNS)
ETHNICITY_COLUMNS = ("european", "maori", "pacific", "asian", "other")
PHONE_COLUMNS = ("management_telephone", "management_fax")

MAX_TEXT_LENGTH = 255
CITY_LABEL_SQL = "concat(city_ascii, ', ', country)"

_CITY_TEXT_COLUMNS = ("city", "city_ascii", "country", "admin_name", "capital")
_CITY_MAX_LENGTHS = {"iso2": 2, "iso3": 3} | dict.fromkeys(
    _CITY_TEXT_COLUMNS, MAX_TEXT_LENGTH
)
_TIME_FOREIGN_KEY = ForeignKey("time_id", "dim_times", "time_id")
_CITY_FOREIGN_KEY = ForeignKey("city_id", "dim_cities", "id")

DIM_TIMES = TableSpec(
    "dim_times",
    """time_id string, start_month_name string, start_month_id int, end_month_name string,
    end_month_id int, calendar_quarter_number int, calendar_year int""",
    key=("time_id",),
    required=(
        "start_month_name",
        "start_month_id",
        "end_month_name",
        "end_month_id",
        "calendar_quarter_number",
        "calendar_year",
    ),
)

DIM_GENDER = TableSpec(
    "dim_gender",
    "gender_id smallint, sex string",
    key=("gender_id",),
    required=("sex",),
    unique=("sex",),
)

DIM_CITIES = TableSpec(
    "dim_cities",
    """id bigint, city string, city_ascii string, city_country string, latitude decimal(18,4),
    longitude decimal(18,4), country string, iso2 string, iso3 string, admin_name string,
    capital string""",
    key=("id",),
    required=("city_country",),
    lengths=_CITY_MAX_LENGTHS | {"city_country": MAX_TEXT_LENGTH},
    generated={"city_country": CITY_LABEL_SQL},
)

# Composite keys list the highest-cardinality column first, so it decides most sort comparisons.
POPULATION = TableSpec(
    "population",
    "time_id string, city_id bigint, population bigint",
    key=("city_id", "time_id"),
    foreign_keys=(_TIME_FOREIGN_KEY, _CITY_FOREIGN_KEY),
)

BIRTHS = TableSpec(
    "births",
    "time_id string, city_id bigint, births_count int",
    key=("city_id", "time_id"),
    foreign_keys=(_TIME_FOREIGN_KEY, _CITY_FOREIGN_KEY),
    file_order=("time_id",),
)

EARNINGS = TableSpec(
    "earnings",
    """time_id string, city_id bigint, gender_id smallint, ordinary_time_weekly decimal(18,2),
    overtime_weekly decimal(18,2)""",
    key=("city_id", "time_id", "gender_id"),
    foreign_keys=(
        _TIME_FOREIGN_KEY,
        _CITY_FOREIGN_KEY,
        ForeignKey("gender_id", "dim_gender", "gender_id"),
    ),
)

KINDERGARTENS = TableSpec(
    "kindergartens",
    """ece_id bigint, row_id bigint, org_name string, org_type string, authority string,
    add1_line1 string, add1_suburb string, city_id bigint, management_telephone string,
    management_fax string, all_children int, under_2s int, age_0 int, age_1 int, age_2 int,
    age_3 int, age_4 int, age_5 int, notes string, listed_at timestamp_ntz""",
    key=("ece_id",),
    foreign_keys=(_CITY_FOREIGN_KEY,),
    open_ended=True,
)

# Source of both dim_cities and population. The column order matches the source files.
GAZETTEER = TableSpec(
    "gazetteer",
    """city string, city_ascii string, latitude decimal(18,4), longitude decimal(18,4),
    country string, iso2 string, iso3 string, admin_name string, capital string,
    population bigint, id bigint""",
    key=("id",),
    lengths=_CITY_MAX_LENGTHS,
)

FACTS = (POPULATION, BIRTHS, EARNINGS, KINDERGARTENS)
DIMENSIONS = (DIM_TIMES, DIM_GENDER, DIM_CITIES)
TABLES = (*DIMENSIONS, *FACTS)

# Maps each fact table to the report column that holds its row count.
ROW_COUNT_COLUMNS = {
    "population": "population_rows",
    "births": "birth_rows",
    "earnings": "earning_rows",
    "kindergartens": "kindergarten_rows",
}


def build_dim_gender(spark: SparkSession) -> DataFrame:
    """Build the `dim_gender` dimension table."""
    return create_inline_table(spark, list(GENDERS.items()), DIM_GENDER.schema)


def gender_id(label_col: str, codes: Mapping[int, str] = GENDERS) -> Column:
    """Map a column of sex labels to codes, case-insensitively. Unknown labels map to null."""
    when_clauses = " ".join(
        f"WHEN {quote_text(sex.upper())} THEN {code}S" for code, sex in codes.items()
    )
    return expr(f"CASE upper({quote_name(label_col)}) {when_clauses} END")
