"""Sales cube with all subtotals, built from the published warehouse tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from nightload.defaults import RUN_TIME
from nightload.functions.dates import month_start
from nightload.operators.joins import lookup
from nightload.plans.customer.dimension import CUSTOMER_JOB
from nightload.plans.nightly import run_jobs
from nightload.plans.product.summary import PRODUCT_JOB
from nightload.plans.runs import Run
from nightload.plans.sales.fact import SALES_JOB
from nightload.plans.sales.lines import ITEM_KEY
from nightload.sources.scratch import materialize, releasing_scratch

CUBE_TABLE = "dwa_sales_cube"
DIMENSIONS = ["sale_month", "cust_tp", "product_category", "is_plan"]

# Columns that are constant across all fact rows of an item.
_ITEM_COLUMNS = [ITEM_KEY, "cust_id", "prod_id", "sale_month", "bs_prc_prd"]

# Measures that can be rolled up from a finer grain to a coarser one by summing.
_ADDITIVE_MEASURES = {
    "item_count": "count(*)",
    "ported_count": "count_if(is_ported)",
    "recurring_amount": "sum(bs_prc_prd)",
    "activation_amount": "sum(activation)",
}

_MEASURES = {
    "item_count": "sum(item_count)",
    "customer_count": "zeroifnull(sum(customer_count))",
    "ported_count": "sum(ported_count)",
    "recurring_amount": "CAST(zeroifnull(sum(recurring_amount)) AS decimal(38,4))",
    "activation_amount": "CAST(zeroifnull(sum(activation_amount)) AS decimal(38,4))",
}

_GROUPING_IDS = range(2 ** len(DIMENSIONS))
_GROUP_COLUMNS = ["total_level", *DIMENSIONS]


def build_sales_cube(
    sales_fact: DataFrame, customer_dim: DataFrame, product_summary: DataFrame
) -> DataFrame:
    """Aggregate item, customer and number port counts and amounts for every subset of ``DIMENSIONS``.

    The fact table has a row for each combination of an item's details, and the summary likewise repeats products.
    Both are deduplicated, so each item and each of its distinct prices counts once. ``total_level`` is a grouping
    ID with one bit per rolled-up dimension, which distinguishes a subtotal from a null dimension value.

    To avoid expanding every item for every grouping set, additive measures are rolled up from the finest grain,
    and each customer emits each of its grouping keys once.
    """
    items = (
        sales_fact.withColumn("sale_month", month_start("coi_cdate"))
        .groupBy(*_ITEM_COLUMNS, "prc_chrg_tp_name", "activation_prc")
        .agg(expr("bool_or(is_mnp = 1) AS is_ported"))
        .groupBy(*_ITEM_COLUMNS)
        .agg(
            expr("bool_or(is_ported) AS is_ported"),
            expr("sum(activation_prc) AS activation"),
        )
    )
    products = product_summary.select(
        "prod_id", "product_category", "is_plan"
    ).distinct()
    enriched_items = lookup(
        lookup(items, customer_dim.select("cust_id", "cust_tp"), "cust_id"),
        products,
        "prod_id",
    )
    purchases = materialize(
        enriched_items.groupBy("cust_id", *DIMENSIONS).agg(
            *_to_aliased_columns(_ADDITIVE_MEASURES)
        )
    )
    base_totals = purchases.groupBy(*DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES)
    )
    expanded_totals = base_totals.selectExpr(
        f"inline(array({', '.join(_grouping_key_sql(grouping_id) for grouping_id in _GROUPING_IDS)}))",
        *_ADDITIVE_MEASURES,
    )
    partial_aggregates = expanded_totals.unionByName(
        _count_distinct_customers(purchases), allowMissingColumns=True
    )
    return partial_aggregates.groupBy(*_GROUP_COLUMNS).agg(
        *_to_aliased_columns(_MEASURES)
    )


def _count_distinct_customers(purchases: DataFrame) -> DataFrame:
    """Count distinct customers per cube cell. Each collected list is bounded by the number of finest-grain cells."""
    by_customer = purchases.where("cust_id IS NOT NULL").groupBy("cust_id")
    customer_cells = by_customer.agg(collect_list(struct(*DIMENSIONS)).alias("cells"))
    keys_sql = ", ".join(
        f"array_distinct(transform(cells, cell -> {_grouping_key_sql(grouping_id, 'cell.')}))"
        for grouping_id in _GROUPING_IDS
    )
    return (
        customer_cells.selectExpr(f"inline(concat({keys_sql}))")
        .groupBy(*_GROUP_COLUMNS)
        .agg(expr("count(*) AS customer_count"))
    )


def _grouping_key_sql(grouping_id: int, prefix: str = "") -> str:
    """Return SQL for the grouping key struct of one ``total_level``, with rolled-up dimensions set to null."""
    rollup_bits = f"{grouping_id:0{len(DIMENSIONS)}b}"
    fields = (
        f"if({bit} = 1, NULL, {prefix}{name}) AS {name}"
        for bit, name in zip(rollup_bits, DIMENSIONS)
    )
    return f"struct({grouping_id} AS total_level, {', '.join(fields)})"


def _to_aliased_columns(expressions: dict[str, str]) -> list[Column]:
    return [expr(expression).alias(name) for name, expression in expressions.items()]


def warehouse_sales_cube(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the warehouse for ``run_time`` if needed, then build and publish the sales cube from that run's tables."""
    run = Run(spark, source, warehouse, run_time)
    run_jobs(run)
    tables = (
        run.published(job.current_table)
        for job in (SALES_JOB, CUSTOMER_JOB, PRODUCT_JOB)
    )
    with releasing_scratch():
        return run.warehouse.store(CUBE_TABLE, build_sales_cube(*tables))
