"""Pre-load checks on the extracts: referential integrity, join fan-out and key skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightload import codes
from nightload.operators.counts import count_per_key, find_duplicate_keys
from nightload.operators.sets import union_all
from nightload.operators.sketches import find_frequent_values
from nightload.plans.sales.attributes import get_item_attributes
from nightload.plans.sales.prices import get_activation_prices
from nightload.sources.schemas import SCHEMAS
from nightload.sources.staging import Staging

# Foreign keys that the loads join on, as extract.column, mapped to the extract or source they reference.
FOREIGN_KEYS = {
    "cust.party_id": "party",
    "cust_acct.cust_id": "cust",
    "prod.bill_acct_id": "cust_acct",
    "prod.prnt_prod_id": "prod",
    "prod.trans_prod_id": "prod",
    "prod.prod_ofr_id": "prod_ofr",
    "cust_ord_item.cust_ord_id": "cust_ord",
    "cust_ord_item.bsn_inter_id": "bsn_inter",
    "cust_ord_item.cust_id": "cust",
    "cust_ord_item.prod_id": "prod",
}

ITEM_JOIN_KEYS = [
    "cust_id",
    "cust_bill_acct_id",
    "cust_ord_id",
    "prod_id",
    "prod_ofr_id",
]


def staging_reference_check(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned references per foreign key. The loads drop such rows or fill them with nulls."""
    staging = Staging(spark, source)
    return union_all(
        _check_foreign_key(staging, foreign_key, parent)
        for foreign_key, parent in FOREIGN_KEYS.items()
    )


def _check_foreign_key(staging: Staging, foreign_key: str, parent: str) -> DataFrame:
    extract, column = foreign_key.split(".")
    parent_df = staging.extract(parent) if parent in SCHEMAS else staging.source(parent)
    child_keys = staging.extract(extract).selectExpr(
        f"{column} AS key", "true AS is_pointer"
    )
    all_keys = child_keys.union(parent_df.selectExpr(parent_df.columns[0], "false"))
    key_counts = count_per_key(
        all_keys, "key", "mentions", expr("count_if(is_pointer) AS pointers")
    )
    is_orphan = "key IS NOT NULL AND pointers = mentions"
    return key_counts.selectExpr(
        f"'{foreign_key}' AS link_name",
        "coalesce(sum(pointers), 0) AS row_count",
        "coalesce(sum(pointers) FILTER (WHERE key IS NULL), 0) AS null_count",
        f"coalesce(sum(pointers) FILTER (WHERE {is_orphan}), 0) AS orphan_count",
        f"count_if({is_orphan}) AS orphan_key_count",
    )


def join_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate join keys in sources that should have one row per key, as they can fan out warehouse rows."""
    staging = Staging(spark, source)
    checks = {
        "login": (staging.source("apl_user"), "party_id"),
        "loyalty": (staging.source("lylty_prg_memb"), "cust_id"),
        "price": (get_activation_prices(staging), "prod_id"),
        "number": (
            staging.source("msisdn_change_hstr").where("is_current_record = 1"),
            "prod_id",
        ),
        "relation": (staging.source("prod_rel"), "prod_id2"),
        "mobile_provider": (
            get_item_attributes(staging, codes.CARRIER_ATTRIBUTES["mobile_provider"]),
            "cust_ord_item_id",
        ),
        "service_link": (
            staging.source("prod_spec_srvc_spec").where("is_actv = 1"),
            "prod_spec_id",
        ),
    }
    keys = union_all(
        df.selectExpr(f"'{name}' AS check_name", f"{key} AS key_id")
        for name, (df, key) in checks.items()
    )
    return find_duplicate_keys(
        keys.where("key_id IS NOT NULL"), ["check_name", "key_id"], "row_count"
    )


def approx_dominant_keys(
    spark: SparkSession, source: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot join keys, which cover at least ``min_share`` of the order item extract and can skew its joins."""
    hot_keys = find_frequent_values(
        Staging(spark, source).extract("cust_ord_item"), ITEM_JOIN_KEYS, min_share
    )
    return hot_keys.withColumnRenamed("value", "key_id")
