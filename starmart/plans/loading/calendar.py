"""Build the calendar dimension and extend it to cover the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from starmart.functions.quarters import YearRange, is_in_year_range, extract_year
from starmart.operators.calendar import (
    build_calendar_extension,
    quarter_calendar,
    register_calendar_function,
)
from starmart.operators.reshape import union_with_source_label, union_tables
from starmart.plans.publishing import enforce_referential_integrity, write_and_validate
from starmart.plans.star import DIM_TIMES
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.store import Store


def count_rows_per_quarter(calendar: DataFrame, **feeds: DataFrame) -> DataFrame:
    """Add one column per feed to the calendar with the feed's distinct row count per quarter."""
    rows = union_with_source_label(
        {name: feed.select("time_id", "row_id") for name, feed in feeds.items()}, "feed"
    )
    counts = [count_if(col("feed") == name).alias(name) for name in feeds]
    per_quarter = rows.distinct().groupBy("time_id").agg(*counts)
    return calendar.join(per_quarter, "time_id", "left").fillna(0, subset=list(feeds))


def append_years(store: Store, years: YearRange) -> DataFrame:
    """Append full years to the stored calendar and return their quarters.

    Raises before writing anything if the range is reversed or overlaps stored years.
    """
    return store.append(
        DIM_TIMES.name, build_calendar_extension(store.read(DIM_TIMES.name), years)
    )


def calendar_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write `dim_times`, register the calendar SQL function, and count staged rows per quarter.

    Fails if the calendar is missing a quarter that stored facts reference.
    """
    feeds = Feeds(spark, data_dir)
    register_calendar_function(spark)
    with Store(spark, target).release() as release:
        calendar = write_and_validate(
            release, DIM_TIMES, quarter_calendar(spark, settings.calendar)
        )
        enforce_referential_integrity(release, DIM_TIMES)
    return count_rows_per_quarter(
        calendar, birth_rows=feeds["births"], earning_rows=feeds["earnings"]
    )


def extend_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Extend the stored calendar to the latest year in the feeds and return the new quarters."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    calendar = store.read_or_create(
        DIM_TIMES.name, lambda: quarter_calendar(spark, settings.calendar)
    )
    feed_quarters = union_tables(
        feeds[name].select("time_id") for name in ("births", "earnings")
    )
    quarters = union_with_source_label(
        {"stored": calendar.select("time_id"), "named": feed_quarters}, "origin"
    )
    max_stored_year, max_year = (
        quarters.filter(is_in_year_range("time_id"))
        .select("origin", extract_year("time_id").alias("year"))
        .agg(F.max(when(col("origin") == "stored", col("year"))), F.max("year"))
        .first()
    )
    if max_year == max_stored_year:
        return calendar.filter(lit(False))
    return append_years(store, YearRange(max_stored_year + 1, max_year))
