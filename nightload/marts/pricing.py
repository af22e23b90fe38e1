"""Pricing reports for the installed base: nested bundle rollups and price quantiles per offer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightload.functions.money import AMOUNT, total
from nightload.operators.hierarchy import aggregate_descendants
from nightload.operators.joins import lookup
from nightload.plans.sales.prices import get_activation_prices
from nightload.sources.scratch import materialize
from nightload.sources.staging import Staging

_QUANTILES = {"p50_prc": 0.5, "p90_prc": 0.9, "p99_prc": 0.99}

# A KLL sketch of this size has a rank error of at most about 0.1% of the group.
_QUANTILE_SKETCH_SIZE = 2048


def bundle_price_deep_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return each parent product's own activation price and its total including descendants at any depth."""
    staging = Staging(spark, source)
    prices = (
        get_activation_prices(staging)
        .groupBy("prod_id")
        .agg(total("own_prc").alias("amount"))
    )
    products = materialize(
        staging.extract("prod")
        .join(prices, "prod_id", "left")
        .selectExpr(
            "prod_id AS node",
            "prnt_prod_id AS parent",
            f"CAST(coalesce(amount, 0) AS {AMOUNT}) AS amount",
        )
    )
    return products.join(aggregate_descendants(products), "node").selectExpr(
        "node AS prod_id",
        "amount AS own_prc",
        f"CAST(amount + total AS {AMOUNT}) AS total_prc",
        "size AS descendant_count",
        "int(depth) AS depth",
    )


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail prices per offer and charge type, to detect mispriced products.

    Counts, minimums and maximums are exact. Prices are sketched as integers scaled by 10,000 rather than as floats,
    so every quantile is an observed price.
    """
    staging = Staging(spark, source)
    prices = (
        staging.source("prod_prc")
        .withColumnRenamed("calc_prod_ofr_prc_val", "price")
        .where("price IS NOT NULL")
    )
    grouped_prices = lookup(
        prices, staging.extract("prod"), "prod_id", "inner"
    ).groupBy("prod_ofr_id", "prc_chrg_tp_id")
    price_stats = grouped_prices.agg(
        expr("count(*) AS price_count"),
        expr("min(price) AS min_prc"),
        expr("max(price) AS max_prc"),
        expr(
            f"kll_sketch_agg_bigint(bigint(price * 10000), {_QUANTILE_SKETCH_SIZE}) AS summary"
        ),
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(summary, {rank}D) * 0.0001 AS decimal(18,4)) AS {name}"
        for name, rank in _QUANTILES.items()
    )
    return price_stats.selectExpr("*", *quantile_exprs).drop("summary")
