"""Kindergarten-level models: imputation of missing capacity and prediction of closure risk.

The features are small counts and a few categoricals, so most kindergartens share a feature vector
with many others. Models are fitted to, and applied to, the distinct feature vectors (profiles),
weighted by row count. That gives the same coefficients as fitting every row, at a cost that hardly
grows with the directory.
"""

from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    median,
    rint,
    trim,
    upper,
    when,
)

from starmart.functions.numbers import or_zero, sum_non_null, unless_negative
from starmart.operators.columns import cast_columns, get_string_columns
from starmart.operators.joins import join_lookup
from starmart.plans.current import get_current_kindergartens, get_valid_changes
from starmart.plans.forecasting.scoring import save_model_and_scores
from starmart.plans.star import AGE_COLUMNS
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize
from starmart.sources.store import Store

# Categorical features are hashed, so the models need no vocabulary and can handle unseen values.
_LABEL_BUCKETS = 128
_MAX_CAPACITY = 2**31 - 1


class Estimates(NamedTuple):
    """Per-kindergarten predictions and the fitted model. Without training data, predictions are 0."""

    rows: DataFrame
    model: PipelineModel | None


def estimate_capacity(directory: DataFrame) -> Estimates:
    """Return each kindergarten's `role`, reported `capacity` and `predicted` capacity.

    Capacity is roughly proportional to enrolment, so the regression uses log-transformed values,
    which also reduces the influence of large outliers.
    """
    features = {
        **_impute_with_missing_flag("roll", log1p("enrolled")),
        **_impute_with_missing_flag("infant_places", log("under_2s")),
        "org_type": _normalize_category("org_type"),
        "authority": _normalize_category("authority"),
        "type_without_roll": when(
            isnull("enrolled"), _normalize_category("org_type")
        ).otherwise("-"),
    }
    role = when(isnull("capacity"), "missing").otherwise(_train_test_split_column())
    features_df = _prepare_kindergarten_features(directory).withColumns(
        {"role": role, **features}
    )
    dataset = materialize(features_df.select("ece_id", "role", "capacity", *features))

    label = expr("IF(role = 'train' AND capacity >= 0, log1p(capacity), NULL)")
    profiles = materialize(
        dataset.groupBy(*features).agg(
            count(label).alias("weight"), avg(label).alias("label")
        )
    )
    model = _fit_pipeline(
        profiles, LinearRegression(weightCol="weight", solver="normal", regParam=1e-4)
    )
    predicted_capacity = least(
        greatest(expm1("prediction"), lit(0)), lit(_MAX_CAPACITY)
    )
    return _predict(
        model,
        dataset,
        profiles.select(*features),
        F.round(predicted_capacity, 2),
        "predicted",
    )


def estimate_closure_risk(directory: DataFrame, changes: DataFrame) -> Estimates:
    """Return each kindergarten's `role`, `closed` label and predicted closure `risk`.

    The change feed provides only the labels. Size, occupancy and type features come from the older
    directory.
    """
    capacity = when(col("capacity") > 0, col("capacity"))
    enrolled = col("enrolled")
    # Cap occupancy: enrolment far above licensed capacity carries no more signal than being full.
    occupancy = when(enrolled > capacity * 1.2, 1.2).otherwise(enrolled / capacity)
    features = {
        **_impute_with_missing_flag("occupancy", rint(occupancy * 20) / 20),
        **_impute_with_missing_flag(
            "size", rint(log1p(coalesce(capacity, enrolled)) * 10) / 10
        ),
        "has_fax": (_normalize_category("management_fax") != "").cast("double"),
        "org_type": _normalize_category("org_type"),
        "authority": _normalize_category("authority"),
    }
    closures = (
        get_valid_changes(changes)
        .filter("NOT is_open")
        .selectExpr("ece_id", "true AS closed")
    )
    dataset = materialize(
        _prepare_kindergarten_features(directory)
        .withColumns({"role": _train_test_split_column(), **features})
        .join(closures.distinct(), "ece_id", "left")
        .select("ece_id", "role", isnotnull("closed").alias("closed"), *features)
    )

    profiles = materialize(
        dataset.groupBy(*features).agg(
            expr("count_if(role = 'train' AND closed) AS closures"),
            expr("count_if(role = 'train' AND NOT closed) AS others"),
        )
    )
    train_df = profiles.selectExpr(
        *features, "stack(2, 1, closures, 0, others) AS (label, weight)"
    )
    model = _fit_pipeline(
        train_df, LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-3)
    )
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return _predict(model, dataset, profiles.select(*features), risk, "risk")


def evaluate_capacity_model(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute test error of the model and of a training-median baseline."""
    train_median = (
        predictions.filter("role = 'train'").select(median("capacity")).scalar()
    )
    test_df = predictions.filter("role = 'test'").withColumn("median", train_median)
    errors = test_df.selectExpr(
        "avg(abs(predicted - capacity)) AS model_error",
        "avg(abs(median - capacity)) AS median_error",
    )
    return errors.first().asDict()


def closure_scores(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC on the test set, computed from a 10,000-bin histogram of risk."""
    histogram = (
        predictions.filter("role = 'test'")
        .groupBy(floor(col("risk") * 10_000))
        .agg(count_if("closed"), count_if(~col("closed")))
    )
    cum_positives = cum_negatives = concordant_pairs = 0
    for _, positives, negatives in sorted(histogram.collect()):
        concordant_pairs += positives * (cum_negatives + negatives / 2)
        cum_positives = cum_positives + positives
        cum_negatives = cum_negatives + negatives
    total_pairs = cum_positives * cum_negatives
    return {"area_under_roc": concordant_pairs / total_pairs if total_pairs else None}


def impute_capacity(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Predict licensed capacity from enrolment and type, to impute missing directory values."""
    predictions, model = estimate_capacity(Feeds(spark, data_dir)["kindergartens"])
    save_model_and_scores(
        Store(spark, target),
        "capacity",
        lambda: evaluate_capacity_model(predictions),
        model,
    )
    return predictions


def predict_closures(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Score each kindergarten's risk of closing within a year."""
    feeds = Feeds(spark, data_dir)
    predictions, model = estimate_closure_risk(
        feeds["kindergartens"], feeds["kindergarten_changes"]
    )
    save_model_and_scores(
        Store(spark, target), "closure", lambda: closure_scores(predictions), model
    )
    return predictions


def _train_test_split_column() -> Column:
    """Assign every fifth `ece_id` to `test` and the rest to `train`, for a deterministic split."""
    return when(col("ece_id") % 5 == 0, "test").otherwise("train")


def _prepare_kindergarten_features(directory: DataFrame) -> DataFrame:
    """Return current kindergartens with `capacity` and `enrolled` (reported, or summed over ages)."""
    kindergartens = cast_columns(
        get_current_kindergartens(directory), {"total": "int"}, strict=False
    )
    enrolled = coalesce(
        unless_negative("total"), sum_non_null(map(unless_negative, AGE_COLUMNS))
    )
    return kindergartens.withColumns(
        {"capacity": col("all_children"), "enrolled": enrolled}
    )


def _impute_with_missing_flag(name: str, value: Column) -> dict[str, Column]:
    """Return a nullable feature with nulls imputed as 0, plus a missing-value indicator."""
    return {name: or_zero(value), f"no_{name}": value.isNull().cast("double")}


def _normalize_category(column_name: str) -> Column:
    return coalesce(upper(trim(column_name)), lit(""))


def _fit_pipeline(train_df: DataFrame, estimator: Estimator) -> PipelineModel | None:
    """Fit on `label` and `weight`. All other columns are features; only strings are hashed."""
    train_df = train_df.filter("weight > 0")
    if train_df.isEmpty():
        return None
    categorical_columns = get_string_columns(train_df)
    numeric_columns = train_df.drop("label", "weight", *categorical_columns).columns
    stages = [
        FeatureHasher(
            inputCols=categorical_columns,
            outputCol="labels",
            numFeatures=_LABEL_BUCKETS,
        ),
        VectorAssembler(inputCols=[*numeric_columns, "labels"], outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(train_df)


def _predict(
    model: PipelineModel | None,
    dataset: DataFrame,
    profiles: DataFrame,
    prediction: Column,
    output_column: str,
) -> Estimates:
    """Score the distinct profiles, join the predictions back to `dataset` and drop the features."""
    feature_columns = profiles.columns
    if model is None:
        return Estimates(
            dataset.drop(*feature_columns).withColumn(output_column, lit(0.0)), None
        )
    scored_profiles = model.transform(profiles).select(
        *feature_columns, prediction.alias(output_column)
    )
    return Estimates(
        join_lookup(dataset, scored_profiles, feature_columns).drop(*feature_columns),
        model,
    )
