"""Product job: upsert all live products, with their plans and labels, into the product summary table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightload.defaults import RUN_TIME
from nightload.operators.history import LOAD_DATE_COLUMN
from nightload.operators.joins import lookup, lookup_all
from nightload.plans.product import assignment, labels
from nightload.plans.runs import Job, Run, replay_runs
from nightload.sources.staging import Staging


def join_products_to_plans(staging: Staging, run_time: datetime) -> DataFrame:
    """Return one row per live product and plan, with the product's columns and category."""
    products = assignment.materialize_products(staging)
    product_plan_pairs = assignment.build_product_plan_pairs(
        products, staging, run_time
    )
    return lookup(
        product_plan_pairs, labels.with_category(products, staging), "prod_id", "inner"
    )


def build_summary_rows(staging: Staging, run_time: datetime) -> DataFrame:
    """Build one row per live product, plan, service and resource, joining all four in one shuffle on ``prod_id``."""
    products = assignment.materialize_products(staging)
    enriched_products = lookup_all(
        labels.with_catalog_labels(
            labels.with_category(products.drop("is_plan"), staging), staging
        ),
        assignment.assign_plans(products, staging, run_time),
        *labels.get_specification_links(staging),
        on="prod_id",
        how="inner",
        even=True,
        sized_by=[
            assignment.get_product_relations(staging),
            *labels.get_raw_links(staging),
        ],
    )
    return enriched_products.selectExpr(
        "prod_id",
        "bill_acct_id",
        "prod_ofr_id",
        "trans_prod_id",
        "st_id AS prod_st_id",
        "cdate AS prod_cdate",
        "udate AS prod_udate",
        "frst_actv_date",
        "prod_actv_date",
        "edate",
        "plan_prod_id",
        "plan_prod_ofr_id",
        *labels.LABEL_COLUMNS,
        "srvc_spec_id",
        "rsrc_spec_id",
    )


PRODUCT_JOB = Job(
    name="product",
    extracts=("prod", "prod_detail", "cust_acct", "ref_data"),
    batch=lambda run: build_summary_rows(run.staging, run.run_time),
    key="prod_id",
    landing_table="dwt_pre_prod_summary",
    current_table="dwt_prod_summary",
)


def product_summary_rows(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write one run's product batch to the landing table and return it."""
    return (
        Run(spark, source, warehouse, run_time).land(PRODUCT_JOB).drop(LOAD_DATE_COLUMN)
    )


def product_summary_job(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Execute the product job for the last two runs and return the summary. Closed products keep their last rows."""
    return replay_runs(spark, source, warehouse, PRODUCT_JOB).published(
        PRODUCT_JOB.current_table
    )
