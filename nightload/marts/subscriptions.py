"""Subscription marts: active plan counts, migrations between offers, and add-on attach rates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from nightload.defaults import BUSINESS_START, RUN_TIME
from nightload.functions.dates import calendar_months_between, next_month_index_sql
from nightload.operators.counts import count_per_key
from nightload.operators.joins import lookup
from nightload.plans.product.kinds import get_live_products, plans
from nightload.sources.staging import Staging


def plan_migration_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the migration count, share of the old offer's migrations, and mean tenure in days per offer pair."""
    staging = Staging(spark, source)
    predecessors = staging.extract("prod").selectExpr(
        "prod_id AS trans_prod_id",
        "prod_ofr_id AS from_ofr_id",
        "prod_actv_date AS former_actv_date",
    )
    migrations = lookup(
        plans(staging).where("trans_prod_id <> prod_id"),
        predecessors,
        "trans_prod_id",
        "inner",
    )
    matrix = migrations.groupBy(
        "from_ofr_id", col("prod_ofr_id").alias("to_ofr_id")
    ).agg(
        expr("count(*) AS move_count"),
        expr("avg(datediff(prod_actv_date, former_actv_date)) AS mean_days"),
    )
    # Window partitions stay small: each has at most one row per plan offer in the catalog.
    share = col("move_count") / F.sum("move_count").over(
        Window.partitionBy("from_ofr_id")
    )
    return matrix.select(
        "from_ofr_id", "to_ofr_id", "move_count", share.alias("move_share"), "mean_days"
    )


def active_plans_by_month(
    spark: SparkSession,
    source: str,
    first: datetime = BUSINESS_START,
    last: datetime = RUN_TIME,
) -> DataFrame:
    """Count active plans, accounts and new activations per offer at each month start from ``first`` to ``last``.

    Plans are shuffled as month ranges and only exploded into individual months afterwards.
    """
    active_ranges = _active_snapshot_ranges(plans(Staging(spark, source)), first, last)
    group_keys = ["month", "prod_ofr_id"]
    plan_counts = (
        count_per_key(
            active_ranges, ["prod_ofr_id", "begins", "ends", "is_new"], "plans"
        )
        .selectExpr("*", "explode(sequence(begins, ends - 1)) AS month")
        .groupBy(*group_keys)
        .agg(
            expr("sum(plans) AS plan_count"),
            expr("sum(if(is_new AND month = begins, plans, 0)) AS new_count"),
        )
    )
    # The number of distinct ranges per account is bounded by the snapshot count, however many plans it has.
    active_months_sql = "array_distinct(flatten(transform(runs, run -> sequence(run.begins, run.ends - 1))))"
    account_months = (
        active_ranges.where("bill_acct_id IS NOT NULL")
        .groupBy("bill_acct_id", "prod_ofr_id")
        .agg(expr("collect_set(struct(begins, ends)) AS runs"))
        .selectExpr("prod_ofr_id", f"explode({active_months_sql}) AS month")
    )
    return plan_counts.join(
        count_per_key(account_months, group_keys, "account_count"), group_keys, "left"
    ).selectExpr(
        f"add_months(DATE '{first:%Y-%m}-01', month) AS snapshot_day",
        "prod_ofr_id",
        "plan_count",
        "coalesce(account_count, 0) AS account_count",
        "new_count",
    )


def _active_snapshot_ranges(
    subscriptions: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Return the half-open range [``begins``, ``ends``) of zero-based snapshot indexes in which each plan is active."""
    start_index, end_index = (
        next_month_index_sql(column, first) for column in ("prod_actv_date", "edate")
    )
    ranges = subscriptions.where("prod_actv_date IS NOT NULL").selectExpr(
        "prod_ofr_id",
        "bill_acct_id",
        f"greatest({start_index}, 0) AS begins",
        f"least({end_index}, {calendar_months_between(first, last) + 1}) AS ends",
        f"{start_index} >= 0 AS is_new",
    )
    return ranges.where("begins < ends")


def offer_attach_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return the attach count, attach rate and lift over all plans for each plan offer and add-on offer."""
    staging = Staging(spark, source)
    parents = plans(staging).selectExpr(
        "prod_id AS prnt_prod_id", "prod_ofr_id AS plan_ofr_id"
    )
    children = get_live_products(staging).where(
        "prnt_prod_id <> prod_id AND prod_ofr_id IS NOT NULL"
    )
    addons = children.selectExpr(
        "prnt_prod_id", "prod_ofr_id AS addon_ofr_id"
    ).distinct()
    plan_addons = lookup(addons, parents, "prnt_prod_id", "inner")
    plan_counts = count_per_key(parents, "plan_ofr_id", "offer_plans")
    rules = lookup(
        count_per_key(plan_addons, ["plan_ofr_id", "addon_ofr_id"], "attach_count"),
        plan_counts,
        "plan_ofr_id",
        "inner",
    )

    # Window partitions stay small: an add-on offer has at most one rule per plan offer in the catalog.
    total_attach_count = F.sum("attach_count").over(Window.partitionBy("addon_ofr_id"))
    overall_rate = total_attach_count / plan_counts.agg(F.sum("offer_plans")).scalar()
    rate = col("attach_count") / col("offer_plans")
    return rules.select(
        "plan_ofr_id",
        "addon_ofr_id",
        "attach_count",
        rate.alias("attach_rate"),
        (rate / overall_rate).alias("lift"),
    )
