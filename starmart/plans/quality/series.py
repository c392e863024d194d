"""Time series checks for gaps, structural breaks, revisions and outliers that silently distort trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    max_by,
    median,
    min_by,
    try_divide,
    when,
)

from starmart.functions.numbers import or_zero
from starmart.functions.quarters import YearRange, quarter_index, quarter_label
from starmart.plans.current import (
    SERIES_KEY,
    current_births,
    get_current_earnings,
    is_valid_birth_record,
)
from starmart.settings import Settings
from starmart.sources.feeds import Feeds


def series_gaps(births: DataFrame, years: YearRange) -> DataFrame:
    """Find each run of missing quarters between a series' first count and the end of the calendar."""
    end_quarter_exclusive = (years.last + 1) * 4
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("quarter")
    quarter = col("quarter")
    next_quarter = col("following")
    return (
        _get_current_counts(births, years)
        .withColumn(
            "following",
            lead(quarter, default=end_quarter_exclusive).over(series_window),
        )
        .filter(next_quarter > quarter + 1)
        .select(
            *SERIES_KEY,
            quarter_label(quarter + 1).alias("gap_start"),
            quarter_label(next_quarter - 1).alias("gap_end"),
            (next_quarter - quarter - 1).alias("quarters"),
            (next_quarter == end_quarter_exclusive).alias("is_trailing"),
        )
    )


def series_breaks(
    births: DataFrame, years: YearRange, factor: int = 2, min_births: int = 100
) -> DataFrame:
    """Find quarters starting a full year whose births differ from the prior year's by `factor` or more.

    Quarters with fewer than `min_births` in the prior year are skipped, as small counts can vary
    that much by chance.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("quarter")

    def rolling_sum(start: int, end: int) -> Column:
        return F.sum("births_count").over(series_window.rowsBetween(start, end))

    # Eight rows that span eight quarters have no gap between them.
    is_contiguous = (
        lead("quarter", 3).over(series_window) - lag("quarter", 4).over(series_window)
        == 7
    )
    before = col("births_before")
    after = col("births_after")
    return (
        _get_current_counts(births, years)
        .withColumns(
            {
                "births_before": rolling_sum(-4, -1),
                "births_after": rolling_sum(0, 3),
                "full": is_contiguous,
            }
        )
        .filter(col("full") & (before >= min_births))
        .filter((after >= before * factor) | (after * factor <= before))
        .select(
            *SERIES_KEY,
            "time_id",
            before,
            after,
            try_divide(after, before).alias("ratio"),
        )
    )


def summarize_revisions(births: DataFrame) -> DataFrame:
    """Summarize the number, size and delay of revisions after first publication, per quarter."""
    first_count = col("first")
    latest_count = col("last")
    is_revised = col("is_revised")
    published_date = col("published_at").cast("date")
    revisions_df = (
        births.filter(is_valid_birth_record())
        .groupBy(*SERIES_KEY, "time_id")
        .agg(
            min_by("births_count", "row_id").alias("first"),
            max_by("births_count", "row_id").alias("last"),
            (F.min("row_id") < F.max("row_id")).alias("is_revised"),
            datediff(
                max_by(published_date, "row_id"), min_by(published_date, "row_id")
            ).alias("delay"),
        )
    )
    change = latest_count.cast("bigint") - first_count
    return revisions_df.groupBy("time_id").agg(
        count("*").alias("figures"),
        count_if(is_revised).alias("revised"),
        count_if(first_count.isNotNull() & latest_count.isNull()).alias("withdrawn"),
        or_zero(F.sum(change)).alias("net_change"),
        or_zero(F.sum(F.abs(change))).alias("absolute_change"),
        F.max(when(is_revised, col("delay"))).alias("max_delay_days"),
    )


def flag_pay_outliers(
    earnings: DataFrame, years: YearRange, factor: int = 5
) -> DataFrame:
    """Flag current pay values that differ from the median for their city and sex by `factor` or more."""
    series_window = Window.partitionBy("city", "gender_id")
    cents = col("cents")
    median_cents = col("usual")
    is_outlier = (median_cents > 0) & (
        (cents >= median_cents * factor) | (cents * factor <= median_cents)
    )
    return (
        get_current_earnings(earnings, years)
        .filter("pay IS NOT NULL")
        .withColumn("cents", (col("pay") * 100).cast("double"))
        .withColumn("usual", median(cents).over(series_window))
        .withColumns(
            {"times_median": try_divide(cents, median_cents), "is_outlier": is_outlier}
        )
        .select("city", "time_id", "gender_id", "pay", "times_median", "is_outlier")
    )


def find_series_gaps(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Find the missing quarters of each births series, which trend reports skip."""
    return series_gaps(Feeds(spark, data_dir)["births"], settings.calendar)


def find_series_breaks(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Find the quarters in which a births series doubles or halves, e.g. after a boundary change."""
    return series_breaks(Feeds(spark, data_dir)["births"], settings.calendar)


def birth_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per quarter, how much birth counts were revised after first publication."""
    return summarize_revisions(Feeds(spark, data_dir)["births"])


def find_pay_outliers(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Find implausible weekly pay values, such as an annual amount or a zero."""
    flagged_df = flag_pay_outliers(
        Feeds(spark, data_dir)["earnings"], settings.calendar
    )
    return flagged_df.filter("is_outlier").drop("is_outlier")


def _get_current_counts(births: DataFrame, years: YearRange) -> DataFrame:
    """Return current non-null counts. At most one per series and quarter bounds the window size."""
    counts = current_births(births, years).filter(col("births_count").isNotNull())
    return counts.withColumn("quarter", quarter_index("time_id"))
