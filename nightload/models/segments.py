"""Customer segmentation by order recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from nightload.defaults import RUN_TIME
from nightload.functions.dates import moment
from nightload.functions.money import total
from nightload.models.store import save_model
from nightload.operators.counts import count_per_key
from nightload.sources.scratch import materialize_and_count
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse

MODEL = "spend_segments"
FEATURES = ["item_count", "recurring_amount", "idle_days"]


def build_spend_features(staging: Staging, run_time: datetime) -> DataFrame:
    """Compute the RFM features for each customer in ``cust`` that has placed an order."""
    items = staging.latest("cust_ord_item").where("cdate IS NOT NULL")
    amount = total("bs_prc_prd").alias("recurring_amount")
    idle_days = datediff(moment(run_time), F.max("cdate")).alias("idle_days")
    buyers = count_per_key(items, "cust_id", "item_count", amount, idle_days)
    return buyers.join(staging.extract("cust"), "cust_id", "semi")


def _with_log_features(customers: DataFrame) -> DataFrame:
    """Log-transform the features so that outliers such as wholesale customers do not form their own clusters."""
    log_features_sql = ", ".join(
        f"log1p(greatest({feature}, 0))" for feature in FEATURES
    )
    return customers.withColumn(
        "magnitudes", array_to_vector(expr(f"array({log_features_sql})"))
    )


def with_segment(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``segment`` with the nearest centroid to a DataFrame that has the feature columns."""
    return model.transform(_with_log_features(customers)).select(
        *customers.columns, "segment"
    )


def customer_spend_segments(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime = RUN_TIME,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with k-means on standardized features, and save the fitted scaler and centroids."""
    customers, counts = materialize_and_count(
        build_spend_features(Staging(spark, source), run_time), customers="true"
    )
    if not counts["customers"]:
        return customers.withColumn("segment", lit(0))
    scaler = StandardScaler(inputCol="magnitudes", outputCol="features", withMean=True)
    # The row solver also works when there are fewer distinct feature vectors than clusters.
    kmeans = KMeans(k=segments, predictionCol="segment", solver="row", seed=1)
    fitted_model = Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(customers))
    metrics = {
        "squared_distances": fitted_model.stages[-1].summary.trainingCost,
        **counts,
    }
    return with_segment(
        customers,
        save_model(
            Warehouse(spark, warehouse), MODEL, fitted_model, lambda model: metrics
        ),
    )
