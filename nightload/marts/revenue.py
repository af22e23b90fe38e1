"""Monthly recurring revenue (MRR) bridge: month-over-month revenue movements of the installed base."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightload import codes
from nightload.defaults import BUSINESS_START, RUN_TIME
from nightload.functions.dates import calendar_months_between, next_month_index_sql
from nightload.functions.money import total
from nightload.operators.joins import lookup
from nightload.plans.product.kinds import get_live_products
from nightload.sources.staging import Staging

MOVEMENT_TYPES = ["new", "returned", "growth", "shrink", "lost"]

_MOVEMENT_TYPE_SQL = """CASE
    WHEN revenue = change THEN if(earlier_changes > 0, 'returned', 'new')
    WHEN revenue = 0 THEN 'lost'
    ELSE if(change > 0, 'growth', 'shrink') END"""


def compute_revenue_changes(
    staging: Staging, first: datetime, num_months: int
) -> DataFrame:
    """Return each customer's revenue ``change`` at the first month start it affects, and the resulting ``revenue``.

    Month starts are indexed from 0 to ``num_months``. Each product emits a start and an end event rather than one
    row per active month.
    """
    prices = staging.source("prod_prc").where(
        f"prc_chrg_tp_id = {codes.RECURRING_CHARGE}"
    )
    fees = prices.groupBy("prod_id").agg(total("calc_prod_ofr_prc_val").alias("fee"))
    accounts = (
        staging.extract("cust_acct")
        .where("cust_id IS NOT NULL")
        .withColumnRenamed("cust_acct_id", "bill_acct_id")
    )
    activated_products = get_live_products(staging).where("prod_actv_date IS NOT NULL")
    active_periods = activated_products.selectExpr(
        "prod_id",
        "bill_acct_id",
        f"greatest({next_month_index_sql('prod_actv_date', first)}, 0) AS begins",
        f"least({next_month_index_sql('edate', first)}, {num_months + 1}) AS ends",
    )
    # The window runs after aggregation, so each customer partition has at most one row per month start.
    running_window = "OVER (PARTITION BY cust_id ORDER BY month_start)"
    return (
        lookup(
            active_periods.where("begins < ends").join(fees, "prod_id"),
            accounts,
            "bill_acct_id",
            "inner",
        )
        .selectExpr(
            "cust_id", "stack(2, begins, fee, ends, -fee) AS (month_start, change)"
        )
        .where(f"month_start <= {num_months}")
        .groupBy("cust_id", "month_start")
        .agg(expr("sum(change) AS change"))
        .where("change <> 0")
        .selectExpr(
            "*",
            f"sum(change) {running_window} AS revenue",
            f"count(*) {running_window} - 1 AS earlier_changes",
        )
    )


def recurring_revenue_bridge(
    spark: SparkSession,
    source: str,
    first: datetime = BUSINESS_START,
    end: datetime = RUN_TIME,
) -> DataFrame:
    """Return monthly opening revenue, five movement amounts and closing revenue from ``first`` up to ``end``'s month.

    A customer with no opening revenue is 'new', or 'returned' (reactivation) if they had revenue at an earlier month
    start. A customer with no closing revenue is 'lost' (churn). Other changes are 'growth' (expansion) or 'shrink'
    (contraction).
    """
    num_months = calendar_months_between(first, end)
    movements = compute_revenue_changes(
        Staging(spark, source), first, num_months
    ).selectExpr(
        "month_start",
        "change",
        f"{_MOVEMENT_TYPE_SQL} AS movement",
        "int(revenue <> 0) - int(revenue <> change) AS customers",
    )
    calendar = spark.range(num_months + 1).selectExpr("int(id) AS month_start")
    amount_exprs = (
        f"zeroifnull(sum(change) FILTER (WHERE movement = '{name}')) AS {name}_amount"
        for name in MOVEMENT_TYPES
    )
    total_exprs = (
        f"zeroifnull(sum({name})) AS {name}" for name in ("change", "customers")
    )
    by_month = movements.unionByName(calendar, allowMissingColumns=True).groupBy(
        "month_start"
    )
    # An unpartitioned window is safe here: there is only one row per month.
    running_window = "OVER (ORDER BY month_start)"
    return (
        by_month.agg(*map(expr, [*amount_exprs, *total_exprs]))
        .selectExpr(
            "*",
            f"sum(change) {running_window} AS closing_amount",
            f"sum(customers) {running_window} AS customer_count",
        )
        .where("month_start > 0")
        .selectExpr(
            f"add_months(DATE '{first:%Y-%m}-01', month_start - 1) AS revenue_month",
            "closing_amount - change AS opening_amount",
            *(f"{name}_amount" for name in MOVEMENT_TYPES),
            "closing_amount",
            "customer_count",
        )
    )
