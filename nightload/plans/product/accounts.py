"""Duplicate detection, deduplication and validity spans for the plans of a billing account.

An account normally has one original plan. A plan with a non-null ``trans_prod_id`` was transferred from an
earlier product and is a reactivation, not a duplicate.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from nightload import codes
from nightload.defaults import RUN_TIME
from nightload.functions.dates import moment
from nightload.functions.flags import decode, flag
from nightload.operators.counts import find_duplicate_keys, find_unique_keys
from nightload.operators.ranking import first_per_key
from nightload.operators.sequences import Sequences, lead_scan, group_sum
from nightload.plans.product.kinds import plans
from nightload.sources.staging import Staging

_IS_ORIGINAL = "trans_prod_id IS NULL"
_HAS_ACCOUNT = "bill_acct_id IS NOT NULL"
_IS_UNAMBIGUOUS = "originals <= 1"


def resolve_plans(plans_df: DataFrame) -> DataFrame:
    """Keep all transferred plans and one original plan per account, chosen by status priority, then lowest ID."""
    ranked_df = plans_df.where(_HAS_ACCOUNT).withColumn(
        "decoded_st_id", decode("st_id", codes.PLAN_STATUS_PRIORITY)
    )
    best_original_df = first_per_key(
        ranked_df.where(_IS_ORIGINAL),
        "bill_acct_id",
        "decoded_st_id NULLS LAST, prod_id",
    )
    return ranked_df.where(f"NOT {_IS_ORIGINAL}").union(best_original_df)


def build_plan_spans(
    plans_df: DataFrame, run_time: datetime, *, by_activation: bool = False
) -> DataFrame:
    """Return each plan's validity span, from its activation to that of the account's next plan, or to the run time.

    Accounts with multiple original plans are ambiguous and are excluded. Plans are ordered by ID, so spans may
    overlap or end before they start, unless ``by_activation`` orders them by activation date.
    """
    plan_starts_df = plans_df.where(_HAS_ACCOUNT).selectExpr(
        "prod_id",
        "bill_acct_id",
        "prod_actv_date",
        f"{_IS_ORIGINAL} AS is_original",
        f"if({_IS_ORIGINAL}, frst_actv_date, prod_actv_date) AS start_date_plan",
        (
            "struct(prod_actv_date, prod_id) AS turn"
            if by_activation
            else "prod_id AS turn"
        ),
    )
    ordered_plans = Sequences.of(plan_starts_df, "bill_acct_id", "turn")
    with_next_df = ordered_plans.add(
        originals=group_sum("int(is_original)"), next_plan=lead_scan("prod_actv_date")
    ).rows()
    finish_date = coalesce("next_plan.prod_actv_date", moment(run_time)).alias(
        "finish_date_plan"
    )
    return with_next_df.where(_IS_UNAMBIGUOUS).select(
        "prod_id", "bill_acct_id", "start_date_plan", finish_date
    )


def count_plan_spans(plans_df: DataFrame) -> DataFrame:
    """Count the spans per account (``periods``) that ``build_plan_spans`` would return, without sorting the plans."""
    grouped_by_account = plans_df.where(_HAS_ACCOUNT).groupBy("bill_acct_id")
    counts_df = grouped_by_account.agg(
        expr("count(*) AS periods"), expr(f"count_if({_IS_ORIGINAL}) AS originals")
    )
    return counts_df.where(_IS_UNAMBIGUOUS).drop("originals")


def multi_plan_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts with multiple plans, setting ``is_duplicating`` if more than one plan is original."""
    original_count = expr(f"count_if({_IS_ORIGINAL}) AS untransferred_count")
    accounts_df = find_duplicate_keys(
        plans(Staging(spark, source)), "bill_acct_id", "plan_count", original_count
    )
    return accounts_df.withColumn("is_duplicating", flag("untransferred_count > 1"))


def single_plan_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts with exactly one plan, along with that plan. These need no deduplication."""
    plan_aggs = expr("min(prod_id) AS prod_id"), expr("min(prod_ofr_id) AS prod_ofr_id")
    return find_unique_keys(
        plans(Staging(spark, source)).where(_HAS_ACCOUNT), "bill_acct_id", *plan_aggs
    )


def account_plan_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated plans for each account."""
    return resolve_plans(plans(Staging(spark, source))).select(
        "prod_id",
        "bill_acct_id",
        "prod_ofr_id",
        "trans_prod_id",
        "st_id",
        "decoded_st_id",
    )


def plan_validity_spans(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the validity spans used by the product job, with plans ordered by ID."""
    return build_plan_spans(plans(Staging(spark, source)), run_time)


def plan_spans_by_activation(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return validity spans with plans ordered by activation date (nulls first), for IDs issued out of order."""
    return build_plan_spans(plans(Staging(spark, source)), run_time, by_activation=True)
