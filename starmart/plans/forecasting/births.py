"""Quarterly birth forecasts, one year ahead."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    format_string,
    get,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from starmart.functions.quarters import QUARTERS, YearRange
from starmart.plans.current import QUARTER_COLUMNS, SERIES_KEY, yearly_births
from starmart.plans.forecasting.scoring import save_model_and_scores
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize
from starmart.sources.store import Store

# The weight of each year of history in a series' level, latest first.
_LEVEL_WEIGHTS = (0.75, 0.25, 0.0)
# A series with this many historical births weights its own and the pooled seasonality equally.
_SEASON_PRIOR = 5000


def forecast_quarterly_births(births: DataFrame, year: int) -> DataFrame:
    """Forecast a year's quarters from the previous three years, with `actual` and `baseline`.

    The forecast is a smoothed yearly level times the quarter's seasonal share. Seasonality is noisy
    in small series, so each series' shares are shrunk towards the pooled shares of all series. The
    baseline is seasonal naive: it repeats the previous year. Series with gaps in their history are
    excluded.
    """
    years_ago = lit(year) - col("calendar_year")
    history_years = len(_LEVEL_WEIGHTS)
    is_history = years_ago > 0
    is_valid_year = (col("quarters_observed") == 4) & (least(*QUARTER_COLUMNS) >= 0)
    weight = get(lit(list(_LEVEL_WEIGHTS)), years_ago - 1)

    def aggregate_by_quarter(agg_func, condition: Column) -> Column:
        return array(
            *(agg_func(when(condition, col(name))) for name in QUARTER_COLUMNS)
        )

    series = materialize(
        yearly_births(births, YearRange(year - history_years, year))
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(is_history & is_valid_year).alias("sound_years"),
            F.sum(weight * col("births")).alias("level"),
            F.sum(when(is_history, col("births"))).alias("total"),
            aggregate_by_quarter(F.sum, is_history).alias("season"),
            aggregate_by_quarter(F.max, years_ago == 0).alias("actual"),
            aggregate_by_quarter(F.max, years_ago == 1).alias("baseline"),
        )
        .filter(col("sound_years") == history_years)
    )
    share_exprs = (
        try_divide(F.sum(col("season")[q - 1]), F.sum("total")) for q in QUARTERS
    )
    pooled_shares = series.select(
        array(*(coalesce(share, lit(0.25)) for share in share_exprs))
    ).scalar()
    seasonal_share = (col("quarter.season") + col("quarter.common") * _SEASON_PRIOR) / (
        col("total") + _SEASON_PRIOR
    )
    exploded_quarters = posexplode(arrays_zip("season", "common", "actual", "baseline"))
    return (
        series.withColumn("common", pooled_shares)
        .select(
            *SERIES_KEY,
            "level",
            "total",
            exploded_quarters.alias("position", "quarter"),
        )
        .select(
            *SERIES_KEY,
            format_string(f"{year:04d}Q%d", col("position") + 1).alias("time_id"),
            (col("level") * seasonal_share).alias("forecast"),
            "quarter.actual",
            "quarter.baseline",
        )
    )


def evaluate_forecast(forecast: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the forecast and baseline, relative to `actual` + 10."""

    def mean_relative_error(column_name: str) -> Column:
        actual = col("actual").cast("double")
        return avg(F.abs(col(column_name) - actual) / (actual + 10)).alias(
            f"{column_name}_error"
        )

    return (
        forecast.filter("actual >= 0")
        .agg(mean_relative_error("forecast"), mean_relative_error("baseline"))
        .first()
        .asDict()
    )


def forecast_births(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Forecast each city's births for the last complete year and evaluate against actuals."""
    store = Store(spark, target)
    forecast = forecast_quarterly_births(
        Feeds(spark, data_dir)["births"], settings.report_year
    )
    saved_forecast = store.replace("birth_forecast", forecast)
    save_model_and_scores(
        store, "birth_forecast", lambda: evaluate_forecast(saved_forecast)
    )
    return saved_forecast
