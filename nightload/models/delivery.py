"""Delivery time model: predicts the number of days from order to delivery."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek, percentile_approx, when

from nightload.defaults import DELIVERY_TRAINING_END
from nightload.functions.dates import days_between, moment
from nightload.models.additive import fit_additive_model
from nightload.models.store import ModelMetrics, save_model
from nightload.operators.counts import count_per_key
from nightload.operators.joins import lookup
from nightload.plans.sales.lines import ITEM_KEY
from nightload.sources.scratch import materialize_and_count
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse

MODEL = "delivery_days"

# All features are known at order time, which avoids target leakage.
FEATURES = ["prod_ofr_id", "sale_cnl_id", "weekday"]


def build_shipment_examples(staging: Staging) -> DataFrame:
    """Return items to ship with their features. ``actual_days`` is null if delivery is missing or predates ordering."""
    items = staging.latest("cust_ord_item").where(
        "is_need_shpmt = 1 AND cdate IS NOT NULL"
    )
    ordered_at = col("cdate")
    delivered_at = col("actl_dlv_date")
    delivery_days = when(
        delivered_at >= ordered_at, days_between(ordered_at, delivered_at)
    )
    return (
        lookup(items, staging.source("cust_ord"), "cust_ord_id")
        .withColumns({"weekday": dayofweek("cdate"), "actual_days": delivery_days})
        .select(ITEM_KEY, "cdate", *FEATURES, "actual_days")
    )


def with_predicted_days(items: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a non-negative ``predicted_days`` to a DataFrame that has the feature columns."""
    return model.transform(items).selectExpr(
        *items.columns, "greatest(prediction, 0D) AS predicted_days"
    )


def delivery_days_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    training_end: datetime = DELIVERY_TRAINING_END,
) -> DataFrame:
    """Train on shipments ordered before ``training_end`` and score the rest. Save the model with its holdout MAE."""
    items, counts = materialize_and_count(
        build_shipment_examples(Staging(spark, source)).withColumn(
            "is_older", col("cdate") < moment(training_end)
        ),
        training="is_older AND actual_days IS NOT NULL",
        held_out="NOT is_older AND actual_days IS NOT NULL",
    )
    training_df = items.where("is_older AND actual_days IS NOT NULL")
    # Use the median as the label because it minimizes absolute error.
    median_bounds = percentile_approx("actual_days", [0.499, 0.501])
    weighted_df = count_per_key(
        training_df,
        FEATURES,
        "weight",
        ((median_bounds[0] + median_bounds[1]) / 2).alias("label"),
    )
    if not counts["training"]:
        weighted_df = weighted_df.unionByName(
            spark.range(1).selectExpr("0D AS label", "1L AS weight"),
            allowMissingColumns=True,
        )
    fitted_model = fit_additive_model(
        LinearRegression(), weighted_df, FEATURES, counts["training"]
    )
    scoring_df = items.where("NOT is_older")

    def evaluate(model: PipelineModel) -> ModelMetrics:
        (mae,) = (
            with_predicted_days(scoring_df, model)
            .selectExpr("avg(abs(predicted_days - actual_days))")
            .first()
        )
        return {"mean_absolute_error": mae, **counts}

    model = save_model(Warehouse(spark, warehouse), MODEL, fitted_model, evaluate)
    return with_predicted_days(scoring_df, model).select(
        ITEM_KEY, "actual_days", "predicted_days"
    )
