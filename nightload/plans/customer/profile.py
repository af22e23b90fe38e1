"""Customer profiles: customer records joined to party data and reference code names."""

from pyspark.sql import DataFrame, SparkSession

from nightload.operators.joins import lookup
from nightload.operators.skew import find_hot_keys
from nightload.sources.staging import Staging

# Party columns that get the _party suffix because other entities have columns with the same name or meaning.
_SUFFIXED_COLUMNS = ("st_id", "sdate", "edate", "cdate", "cuser", "udate", "uuser")


def join_customers_to_parties(staging: Staging) -> DataFrame:
    """Inner join each customer to the latest record of its party. Multiple customers may share a party."""
    customers_df = staging.extract("cust").selectExpr(
        "cust_id",
        "party_id",
        "st_id AS st_id_cust",
        "cust_tp_id",
        "new_cust_id",
        "cust_since",
    )
    parties_df = (
        staging.latest("party")
        .drop("etl_date")
        .withColumnsRenamed({name: f"{name}_party" for name in _SUFFIXED_COLUMNS})
    )
    return lookup(
        customers_df,
        parties_df,
        "party_id",
        "inner",
        even=find_hot_keys("party_id", customers_df) is None,
    )


def build_customer_profiles(staging: Staging) -> DataFrame:
    """Return customers with their status, type and party type names, dropping those with an unknown code."""
    customers_df = join_customers_to_parties(staging)
    return (
        customers_df.transform(
            staging.look_up, "gnl_st", on="st_id_cust", how="inner", st="name"
        )
        .transform(staging.look_up, "cust_tp", how="inner", cust_tp="name")
        .transform(
            staging.look_up, "gnl_tp", on="party_tp_id", how="inner", party_tp="name"
        )
        .selectExpr(*customers_df.columns, "st", "cust_tp", "party_tp")
    )


def customer_profile_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return the profile of every customer that qualifies for the dimension."""
    return build_customer_profiles(Staging(spark, source))
