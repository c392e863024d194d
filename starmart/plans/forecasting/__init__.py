"""Forecasts and models."""

from starmart.plans.forecasting.births import forecast_births
from starmart.plans.forecasting.kindergartens import impute_capacity, predict_closures
from starmart.plans.forecasting.segments import segment_cities
from starmart.plans.forecasting.shortfall import forecast_place_shortfall

__all__ = [
    "forecast_births",
    "forecast_place_shortfall",
    "impute_capacity",
    "predict_closures",
    "segment_cities",
]
