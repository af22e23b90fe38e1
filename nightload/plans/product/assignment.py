"""Assign each product a plan: its own parent, else a related product's parent, else the plan in force at creation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightload.defaults import RUN_TIME
from nightload.operators.intervals import join_periods
from nightload.operators.joins import lookup, lookup_all
from nightload.operators.sets import union_all
from nightload.plans.product.accounts import (
    build_plan_spans,
    resolve_plans,
    count_plan_spans,
)
from nightload.plans.product.kinds import classify_products
from nightload.sources.scratch import materialize
from nightload.sources.staging import Staging

_HAS_PARENT = "prnt_prod_id IS NOT NULL"


def _get_parentless_add_ons(products: DataFrame) -> DataFrame:
    return products.where(f"is_add_on AND NOT {_HAS_PARENT}").select(
        "prod_id", "bill_acct_id", "cdate"
    )


def get_product_relations(staging: Staging) -> DataFrame:
    """Return the mapping from ``prod_id`` to related ``parent_prod_id``, including duplicates."""
    return staging.source("prod_rel").selectExpr(
        "prod_id2 AS prod_id", "prod_id1 AS parent_prod_id"
    )


def _with_inherited_plan(
    add_ons: DataFrame, products: DataFrame, staging: Staging
) -> DataFrame:
    """Return one row per add-on and ``parent_prod_id``, with the related add-on's parent as ``inherited_plan``."""
    attached_add_ons = products.where(f"is_add_on AND {_HAS_PARENT}")
    parent_plans = attached_add_ons.selectExpr(
        "prod_id AS parent_prod_id", "prnt_prod_id AS inherited_plan"
    )
    inherited_plans = lookup(
        get_product_relations(staging), parent_plans, "parent_prod_id"
    )
    return lookup_all(
        add_ons,
        inherited_plans,
        on="prod_id",
        even=True,
        sized_by=[get_product_relations(staging)],
    ).distinct()


def _find_plans_in_force(
    products: DataFrame, run_time: datetime, *, every: bool = False
) -> DataFrame:
    """Join each parentless add-on to the ``plan_prod_id`` in force on its account at its creation time.

    If validity spans overlap, pick the plan with the latest start. With ``every``, return one row per matching plan.
    """
    plans = products.where("is_plan")
    return join_periods(
        _get_parentless_add_ons(products),
        build_plan_spans(plans, run_time).withColumnRenamed("prod_id", "plan_prod_id"),
        "bill_acct_id",
        at="cdate",
        start="start_date_plan",
        end="finish_date_plan",
        take=["start_date_plan", "plan_prod_id"],
        every=every,
        counts=count_plan_spans(plans),
    ).drop("start_date_plan")


def materialize_products(staging: Staging) -> DataFrame:
    """Materialize the classified products, sorted by kind so that scans filtering on kind benefit from data skipping."""
    return materialize(
        classify_products(staging).sortWithinPartitions(
            "is_plan", "is_add_on", expr(_HAS_PARENT)
        )
    )


def build_product_plan_pairs(
    products: DataFrame, staging: Staging, run_time: datetime
) -> DataFrame:
    """Build the distinct (product, plan) pairs for classified products. Plans have a null ``plan_prod_id``.

    A product with multiple related products may be assigned multiple plans.
    """
    parentless_add_ons = _with_inherited_plan(
        _find_plans_in_force(products, run_time), products, staging
    )
    attached_products = products.where(f"is_sim_card OR (is_add_on AND {_HAS_PARENT})")
    # Exclude parentless SIM cards that are also plans, since attached_products already includes them.
    plans = resolve_plans(products.where("is_plan")).where(
        f"NOT is_sim_card OR {_HAS_PARENT}"
    )
    return union_all(
        [
            plans.selectExpr("prod_id", "CAST(NULL AS bigint) AS plan_prod_id"),
            attached_products.selectExpr("prod_id", "prnt_prod_id AS plan_prod_id"),
            parentless_add_ons.selectExpr(
                "prod_id", "coalesce(inherited_plan, plan_prod_id) AS plan_prod_id"
            ).distinct(),
        ]
    )


def assign_plans(
    products: DataFrame, staging: Staging, run_time: datetime
) -> DataFrame:
    """Return the pairs from ``build_product_plan_pairs`` with each plan's offer ID added."""
    plan_offers = products.where("is_plan").selectExpr(
        "prod_id AS plan_prod_id", "prod_ofr_id AS plan_prod_ofr_id"
    )
    return lookup(
        build_product_plan_pairs(products, staging, run_time),
        plan_offers,
        "plan_prod_id",
    )


def product_plan_inheritance(spark: SparkSession, source: str) -> DataFrame:
    """Return the plans that parentless add-ons inherit from directly related products (one hop only)."""
    staging = Staging(spark, source)
    products = classify_products(staging)
    inherited_plans = _with_inherited_plan(
        _get_parentless_add_ons(products), products, staging
    )
    return inherited_plans.selectExpr(
        "prod_id", "parent_prod_id", "inherited_plan AS plan_prod_id"
    )


def product_plan_in_force(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the plan that was in force when each parentless add-on was created."""
    return _find_plans_in_force(classify_products(Staging(spark, source)), run_time)


def product_candidate_plans(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return all plans valid at each parentless add-on's creation time, to help identify ambiguous assignments."""
    return _find_plans_in_force(
        classify_products(Staging(spark, source)), run_time, every=True
    )


def product_plan_assignment(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return all live products with their assigned plans."""
    staging = Staging(spark, source)
    return assign_plans(materialize_products(staging), staging, run_time)
