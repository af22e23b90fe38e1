"""Churn model: predicts which plans end within a year of activation without a successor product."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from nightload.defaults import CHURN_LABELS_END, CHURN_TRAINING_END
from nightload.functions.dates import moment
from nightload.functions.flags import flag
from nightload.models.additive import fit_additive_model
from nightload.models.store import ModelMetrics, save_model
from nightload.operators.counts import count_per_key
from nightload.operators.joins import lookup, with_exists_flags
from nightload.plans.product.kinds import get_plan_offers
from nightload.sources.scratch import materialize_and_count
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse

MODEL_NAME = "plan_churn"

# All features are known at plan activation, which avoids target leakage.
FEATURES = ["prod_ofr_id", "acct_tp_id", "acct_sub_tp_id", "cust_tp_id"]


def build_churn_examples(staging: Staging, labels_end: datetime) -> DataFrame:
    """Return activated plans of any status with their features. ``churned`` is null from ``labels_end`` onwards."""
    products = staging.extract("prod")
    successors = products.where("trans_prod_id IS NOT NULL").selectExpr(
        "trans_prod_id AS prod_id"
    )
    accounts = (
        staging.extract("cust_acct")
        .withColumnRenamed("cust_acct_id", "bill_acct_id")
        .drop("etl_date")
    )
    has_churned = flag(
        "edate - prod_actv_date < INTERVAL 365 DAYS AND has_successor = 0"
    )
    label = when(col("prod_actv_date") < moment(labels_end), has_churned)
    return (
        staging.join_catalog(
            products,
            get_plan_offers(staging).select("prod_ofr_id"),
            "prod_ofr_id",
            "inner",
        )
        .where("prod_actv_date IS NOT NULL")
        .transform(with_exists_flags, "prod_id", even=True, has_successor=successors)
        .transform(lookup, accounts, "bill_acct_id")
        .transform(
            lookup, staging.extract("cust").select("cust_id", "cust_tp_id"), "cust_id"
        )
        .select("prod_id", "prod_actv_date", *FEATURES, label.alias("churned"))
    )


def with_churn_probability(plans: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``churn_probability`` to a DataFrame that has the feature columns."""
    return model.transform(plans).select(
        *plans.columns, vector_to_array("probability")[1].alias("churn_probability")
    )


def plan_churn_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    training_end: datetime = CHURN_TRAINING_END,
    labels_end: datetime = CHURN_LABELS_END,
) -> DataFrame:
    """Train on plans activated before the cutoff and score the rest. Save the model with its holdout ROC AUC."""
    plans = build_churn_examples(Staging(spark, source), labels_end)
    plans, counts = materialize_and_count(
        plans.withColumn(
            "is_older", col("prod_actv_date") < moment(min(training_end, labels_end))
        ),
        training="is_older",
        stayed="NOT is_older AND churned = 0",
        churned="NOT is_older AND churned = 1",
    )
    weighted_df = count_per_key(
        plans.where("is_older").withColumnRenamed("churned", "label"),
        [*FEATURES, "label"],
        "weight",
    )
    # Add one featureless example per class so the model is defined even if the training data lacks either or both.
    prior = spark.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "1L AS weight"
    )
    weighted_df = weighted_df.unionByName(prior, allowMissingColumns=True)
    fitted_model = fit_additive_model(
        LogisticRegression(), weighted_df, FEATURES, counts["training"]
    )
    scoring_df = plans.where("NOT is_older")

    def evaluate(model: PipelineModel) -> ModelMetrics:
        holdout_df = with_churn_probability(
            scoring_df.where("churned IS NOT NULL"), model
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="churn_probability", labelCol="churned"
        )
        has_both_classes = counts["stayed"] and counts["churned"]
        return {
            "area_under_roc": (
                evaluator.evaluate(holdout_df) if has_both_classes else None
            ),
            **counts,
        }

    model = save_model(Warehouse(spark, warehouse), MODEL_NAME, fitted_model, evaluate)
    return with_churn_probability(scoring_df, model).select(
        "prod_id", "churned", "churn_probability"
    )
