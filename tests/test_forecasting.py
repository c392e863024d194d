"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

import math
import statistics

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.crosscheck import prepend_shared_subqueries
from starmart.functions.quarters import YearRange
from starmart.operators.columns import update_where
from starmart.plans import forecasting
from starmart.plans.current import parse_service_id, yearly_births
from starmart.plans.forecasting.births import forecast_quarterly_births
from starmart.plans.forecasting.kindergartens import (
    estimate_capacity,
    estimate_closure_risk,
)
from starmart.plans.forecasting.segments import FEATURES
from starmart.plans.placing import aggregate_births_by_city
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from tests.support import (
    assert_matches_sql,
    make_birth,
    city,
    make_listing,
    make_earnings,
    collect_rows,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def sample(spark, samples):
    return Feeds(spark, str(samples / "sf0.01"))


def read_scores(store, name):
    return dict(collect_rows(store.read(f"{name}_scores"), "metric", "value"))


def test_birth_forecast_beats_seasonal_naive_baseline(spark, sample, store):
    forecast_df = forecasting.forecast_births(spark, sample.folder, target=store.root)
    holdout_rows = collect_rows(
        forecast_df.where("actual >= 0"), "actual", "forecast", "baseline"
    )
    model_error, baseline_error = (
        statistics.fmean(
            abs(row[index] - row[0]) / (row[0] + 10) for row in holdout_rows
        )
        for index in (1, 2)
    )
    assert len(holdout_rows) >= 200 and model_error < 0.9 * baseline_error
    expected_scores = {"forecast_error": model_error, "baseline_error": baseline_error}
    assert read_scores(store, "birth_forecast") == pytest.approx(expected_scores)


def test_forecast_year_does_not_leak_into_birth_forecast(sample):
    births_df = sample["births"]
    altered_df = update_where(
        births_df, {"births_count": lit(0)}, col("time_id") >= "2020"
    )
    original_rows, altered_rows = (
        collect_rows(forecast_quarterly_births(df, 2020).drop("actual"))
        for df in (births_df, altered_df)
    )
    assert original_rows == altered_rows


def test_birth_forecast_requires_twelve_valid_quarters(spark, feeds):
    quarters = [f"{year}Q{q}" for year in (2017, 2018, 2019) for q in (1, 2, 3, 4)]
    levels = {"Steady": 50, "Zero": 0, "Withdrawn": 9, "Negative": 9, "Short": 9}
    history = [
        make_birth(name, time_id, n)
        for name, n in levels.items()
        for time_id in quarters
    ][:-1]
    revisions = [
        make_birth("Withdrawn", "2017Q1", None),
        make_birth("Negative", "2018Q2", -1),
    ]
    data_dir = feeds(births=[*history, *revisions, make_birth("Steady", "2020Q2", 55)])
    assert collect_rows(
        forecasting.forecast_births(spark, data_dir).drop("country")
    ) == [
        (
            name,
            f"2020Q{q}",
            pytest.approx(level),
            55 if (level, q) == (50, 2) else None,
            level,
        )
        for name, level in (("Steady", 50), ("Zero", 0))
        for q in (1, 2, 3, 4)
    ]


def test_capacity_model_beats_median_baseline_and_is_saved(spark, sample, store):
    estimates_df = forecasting.impute_capacity(spark, sample.folder, target=store.root)
    median = statistics.median(values(estimates_df.where("role = 'train'"), "capacity"))
    holdout_rows = collect_rows(
        estimates_df.where("role = 'test'"), "capacity", "predicted"
    )
    model_mae = statistics.fmean(
        abs(actual - predicted) for actual, predicted in holdout_rows
    )
    baseline_mae = statistics.fmean(abs(actual - median) for actual, _ in holdout_rows)
    assert len(holdout_rows) >= 100 and model_mae <= 0.75 * baseline_mae
    assert read_scores(store, "capacity") == pytest.approx(
        {"model_error": model_mae, "median_error": baseline_mae}
    )
    assert PipelineModel.load(store.read("capacity_scores").first().model).stages


def test_holdout_capacities_do_not_leak_into_model(sample):
    directory_df = sample["kindergartens"]
    altered_df = update_where(
        directory_df, {"all_children": lit("999")}, parse_service_id() % 5 == 0
    )
    original_rows, altered_rows = (
        collect_rows(estimate_capacity(df)[0], "ece_id", "predicted")
        for df in (directory_df, altered_df)
    )
    assert original_rows == altered_rows


def test_closure_model_meets_holdout_auc_threshold_and_is_saved(spark, sample, store):
    risks_df = forecasting.predict_closures(spark, sample.folder, target=store.root)
    holdout_df = risks_df.where("role = 'test'")
    closed_risks, open_risks = (
        np.array(values(holdout_df.where(condition), "risk"))
        for condition in ("closed", "NOT closed")
    )
    auc = (np.sign(closed_risks[:, None] - open_risks).mean() + 1) / 2
    assert min(len(closed_risks), len(open_risks)) >= 50 and auc >= 0.65
    assert read_scores(store, "closure") == pytest.approx(
        {"area_under_roc": auc}, abs=0.005
    )
    assert PipelineModel.load(store.read("closure_scores").first().model).stages


def test_holdout_closures_do_not_leak_into_model(sample):
    directory_df = sample["kindergartens"]
    changes_df = sample["kindergarten_changes"]
    altered_df = update_where(
        changes_df, {"op": lit("close")}, parse_service_id() % 5 == 0
    )
    original_rows, altered_rows = (
        collect_rows(estimate_closure_risk(directory_df, df)[0], "ece_id", "risk")
        for df in (changes_df, altered_df)
    )
    assert original_rows == altered_rows


def test_every_kindergarten_gets_valid_estimates_on_edge_case_listings(spark, odd_dir):
    _, expected = run_sql(
        prepend_shared_subqueries("""
            SELECT service, if(service % 5 = 0, 'test', 'train'), places,
                   service IN (SELECT service FROM service_changes WHERE op = 'close')
            FROM services"""),
        odd_dir,
    )
    capacity_rows = collect_rows(forecasting.impute_capacity(spark, odd_dir))
    assert [row[:3] for row in capacity_rows] == [
        (service_id, "missing" if capacity is None else role, capacity)
        for service_id, role, capacity, _ in expected
    ]
    assert all(0 <= row[3] < math.inf for row in capacity_rows)
    risk_rows = collect_rows(forecasting.predict_closures(spark, odd_dir))
    assert [row[:3] for row in risk_rows] == [
        (service_id, role, closed) for service_id, role, _, closed in expected
    ]
    assert all(0 <= row[3] <= 1 for row in risk_rows)


@pytest.mark.parametrize("ids, capacity", [([5], 0), ([1], 20), ([1, 2, 5], 20)])
def test_models_handle_empty_or_tiny_training_sets(spark, feeds, ids, capacity):
    data_dir = feeds(kindergartens=[make_listing(ece_id, "A", 20) for ece_id in ids])
    assert values(forecasting.impute_capacity(spark, data_dir), "predicted") == [
        capacity
    ] * len(ids)
    assert values(forecasting.predict_closures(spark, data_dir), "risk") == [0] * len(
        ids
    )


def test_segment_features_are_log_transformed_rates(spark, odd_dir):
    sql = prepend_shared_subqueries("""
        SELECT id AS city_id, ln(1 + population) AS log_population,
               ln(1 + 1000 * greatest(born, 0) / population) AS log_births,
               ln(1 + 1000 * greatest(capacity, 0) / population) AS log_places
        FROM (SELECT city_id, sum(births_count) AS born FROM latest_births
              WHERE calendar_year = 2020 GROUP BY ALL HAVING count(births_count) = 4)
        LEFT JOIN supply USING (city_id) JOIN cities_population ON id = city_id
        WHERE country = 'Homeland' AND population > 0""")
    assert_matches_sql(
        forecasting.segment_cities(spark, odd_dir).drop("segment"), sql, odd_dir
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_centroids_are_saved(spark, samples, store, size):
    segments_pdf = forecasting.segment_cities(
        spark, str(samples / size), target=store.root
    ).toPandas()
    features = segments_pdf[list(FEATURES)]
    labels = segments_pdf["segment"].to_numpy()
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(labels).mean().to_numpy()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == set(range(5))
    assert (squared_distances.argmin(axis=1) != labels).mean() <= 0.05
    assert squared_distances[np.arange(len(labels)), labels].sum() <= 0.55 * scaled.size
    saved_centroids = collect_rows(store.read("segment_centres"), "segment", *FEATURES)
    assert np.allclose(
        [row[1:] for row in saved_centroids], features.groupby(labels).mean()
    )


@pytest.fixture
def outlook(spark, feeds):
    """Return a function that runs the shortfall forecast and keys its rows by (city, year).

    Each named city defaults to 100 births a year, 300 children enrolled and 2 x 200 places.
    """

    def run_forecast(names, births=(), earnings=(), changes=(), listings=(), cities=()):
        quarters = [f"{year}Q{q}" for year in range(2011, 2021) for q in (1, 2, 3, 4)]
        base_listings = [
            make_listing(i, name, 200, age_3="150") for i, name in enumerate(names * 2)
        ]
        data_dir = feeds(
            cities_population=[
                *(city(name, population=6000) for name in [*names, "Unserved"]),
                *cities,
            ],
            births=[
                *(make_birth(n, q, 25) for n in [*names, "Unserved"] for q in quarters),
                *births,
            ],
            kindergartens=[*base_listings, *listings],
            earnings=list(earnings),
            kindergarten_changes=list(changes),
        )
        forecast_df = forecasting.forecast_place_shortfall(spark, data_dir)
        return {
            (row.city_ascii, row.calendar_year): row for row in forecast_df.collect()
        }

    return run_forecast


def test_steady_city_stays_flat_and_unserved_city_uses_national_enrolment_rate(outlook):
    forecast = outlook(["Steady"])
    assert sorted(forecast) == [
        (name, year) for name in ("Steady", "Unserved") for year in range(2022, 2027)
    ]
    assert forecast["Steady", 2026][3:] == (600, 0.5, 300, 400, -100, "births")
    assert forecast["Unserved", 2026][3:] == (600, 0.5, 300, 0, 300, "births")


def test_every_domestic_city_is_forecast_from_best_available_source(outlook):
    foreign_attrs = {"country": "Abroad", "population": 500}
    forecast = outlook(
        ["Steady"],
        cities=[
            *(city("Counted", population=1200), city("Enrolled"), city("Unknown")),
            *(city("Border", **foreign_attrs), city("Distant", **foreign_attrs)),
        ],
        listings=[
            make_listing(7, "Enrolled", 40, age_1="30"),
            make_listing(8, "Border", 10),
        ],
    )
    assert {
        name: row[3:] for (name, year), row in forecast.items() if year == 2026
    } == {
        "Steady": (600, 0.5, 300, 400, -100, "births"),
        "Unserved": (600, 0.5, 300, 0, 300, "births"),
        "Counted": (120, 0.5, 60, 0, 60, "population"),
        "Border": (50, 0.5, 25, 10, 15, "population"),
        "Enrolled": (60, 0.5, 30, 40, -10, "enrolment"),
        "Unknown": (None, 0.5, None, 0, None, "none"),
    }


def test_trends_are_robust_to_birth_level_shift_and_earnings_outlier(outlook):
    quarters = [f"{2011 + n // 4}Q{n % 4 + 1}" for n in range(40)]
    base_earnings = [
        make_earnings(name, quarter, "Male", 800)
        for name in ("Stepped", "Steady")
        for quarter in quarters
    ]
    forecast = outlook(
        ["Stepped", "Steady"],
        births=[make_birth("Stepped", quarter, 12) for quarter in quarters[:15]],
        earnings=[*base_earnings, make_earnings("Stepped", "2020Q4", "Male", 800 * 52)],
    )
    assert forecast["Stepped", 2026][3:] == forecast["Steady", 2026][3:]


def test_city_at_capacity_uses_at_least_national_enrolment_rate(outlook):
    # "Full" and "Roomy" both enrol 190 children, but only "Roomy" has spare capacity.
    updated_listings = [
        make_listing(0, "Full", 20, age_3="20"),
        make_listing(3, "Full", 170, age_3="170"),
    ]
    forecast = outlook(
        ["Full", "Roomy", "Steady"],
        listings=[*updated_listings, make_listing(1, "Roomy", 200, age_3="40")],
    )
    national_rate = pytest.approx((190 + 190 + 300) / 1800, abs=1e-4)
    spare_capacity_rate, at_capacity_rate = (
        forecast[name, 2022].enrolment_rate for name in ("Roomy", "Full")
    )
    assert spare_capacity_rate < at_capacity_rate == national_rate


def test_rising_births_rising_earnings_and_closures_each_increase_shortfall(outlook):
    forecast = outlook(
        ["Closing", "Growing", "Richer", "Steady"],
        births=[
            make_birth("Growing", f"{2011 + n}Q1", 25 + 4 * (n - 6)) for n in range(10)
        ],
        earnings=[
            make_earnings(name, f"{2016 + n // 4}Q{n % 4 + 1}", "Male", 800 + n * slope)
            for name, slope in (("Richer", 20), ("Steady", 0))
            for n in range(20)
        ],
        changes=[
            make_listing(0, op="close"),
            make_listing(9, "Steady", 200, op="open"),
        ],
    )
    final_year = {name: row for (name, year), row in forecast.items() if year == 2026}
    assert final_year["Growing"].children > forecast["Growing", 2022].children > 600
    assert (
        final_year["Richer"].demand
        > final_year["Closing"].demand
        > final_year["Steady"].demand
    )
    assert final_year["Closing"].places < 200 and final_year["Steady"].places > 600


def test_child_count_forecast_beats_naive_baseline_on_holdout_years(spark, samples):
    sample_feeds = Feeds(spark, str(samples / "sf0.1"))

    def count_children(year):
        cohorts_df = yearly_births(sample_feeds["births"], YearRange(year - 5, year))
        agg_exprs = F.sum("births").alias(f"in_{year}"), F.sum(
            "quarters_observed"
        ).alias("quarters")
        return aggregate_births_by_city(
            cohorts_df, sample_feeds["cities_population"], *agg_exprs
        ).where("quarters = 24")

    forecast_df = forecasting.forecast_place_shortfall(
        spark, sample_feeds.folder, settings=Settings(as_of_year=2017)
    )
    actuals_df = count_children(2016).join(count_children(2020), "city_id")
    holdout_df = forecast_df.where("calendar_year = 2020").join(actuals_df, "city_id")
    model_error, baseline_error = holdout_df.selectExpr(
        "avg(abs(children - in_2020) / (in_2020 + 10))",
        "avg(abs(in_2016 - in_2020) / (in_2020 + 10))",
    ).first()
    assert model_error < baseline_error
