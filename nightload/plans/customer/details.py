"""Enrichment steps that add customer attributes beyond the profile.

Each step reduces its input to one row per customer before joining, so missing or duplicate detail rows
never drop or duplicate a customer.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightload import codes
from nightload.functions.flags import range_flag
from nightload.operators.counts import count_via_bridge
from nightload.operators.joins import lookup, with_exists_flags
from nightload.operators.pivot import pivot_aggregates, fill_defaults
from nightload.operators.ranking import first_per_key
from nightload.sources.staging import Staging

ADDRESS_COLUMNS = ["city_id", "city_name", "cntry_id", "cntry_name"]
ACQUISITION_COLUMNS = ["web_acq_source", "web_acq_medium", "web_acq_campaign"]
LANGUAGE_COLUMNS = ["pref_lang_id", "ntf_pref_lang_id", "pref_lang", "ntf_pref_lang"]


def with_account_counts(customers: DataFrame, staging: Staging) -> DataFrame:
    """Add the number of accounts and of credit cards on those accounts. Counts are null instead of zero."""
    cards_df = staging.source("credit_card_cust_acct")
    accounts_df = staging.extract("cust_acct")
    counts_df = count_via_bridge(
        cards_df, accounts_df, via="cust_acct_id", owner="cust_id"
    )
    renamed_df = counts_df.selectExpr(
        "cust_id", "bridge_count AS cust_acct_count", "child_count AS credit_card_count"
    )
    return customers.join(renamed_df, "cust_id", "left")


def with_address(customers: DataFrame, staging: Staging) -> DataFrame:
    """Add the city and country of the customer's latest address (highest ``addr_id``)."""
    latest_df = first_per_key(staging.extract("addr"), "row_id", "addr_id DESC")
    addresses_df = latest_df.selectExpr("row_id AS cust_id", *ADDRESS_COLUMNS)
    return customers.join(addresses_df, "cust_id", "left")


def with_acquisition(customers: DataFrame, staging: Staging) -> DataFrame:
    """Add the source, medium and campaign of the customer's latest web acquisition."""
    latest_df = first_per_key(staging.source("cust_acq"), "cust_id", "cust_acq_id DESC")
    return customers.join(
        latest_df.select("cust_id", *ACQUISITION_COLUMNS), "cust_id", "left"
    )


def with_activity_flags(customers: DataFrame, staging: Staging) -> DataFrame:
    """Flag loyalty members, gift senders, and customers whose invitation was accepted by someone else."""
    gifts_df = staging.source("gift_detail").where("trgt_cust_id IS NOT NULL")
    invitations_df = staging.source("refer_invit_hstr")
    referrals_df = invitations_df.where(
        f"st_id = {codes.INVITATION_ACCEPTED} AND src_alt_val <> trgt_alt_val"
    )
    return with_exists_flags(
        customers,
        "cust_id",
        even=True,
        is_prg_memb=staging.source("lylty_prg_memb"),
        is_gift=gifts_df.selectExpr("src_cust_id AS cust_id"),
        is_referral=referrals_df.selectExpr("src_cust_id AS cust_id"),
    )


def with_preferences(customers: DataFrame, staging: Staging) -> DataFrame:
    """Add one flag per notification topic.

    Customers with any active preference use only their own preferences. All others get the system defaults.
    """
    topics = list(codes.NOTIFICATION_TOPICS)
    flag_exprs = pivot_aggregates(
        "max(is_slct)", "ntf_topic_id", codes.NOTIFICATION_TOPICS
    )
    preferences_df = (
        staging.source("cust_cmmnc_pref")
        .where("is_actv = 1")
        .groupBy("cust_id")
        .agg(*flag_exprs)
    )
    defaults_df = (
        staging.source("syst_cmmnc_pref").where("is_actv = 1").agg(*flag_exprs)
    )
    return fill_defaults(
        customers.join(preferences_df.fillna(0, topics), "cust_id", "left"),
        defaults_df.fillna(0),
    )


def with_login(customers: DataFrame, staging: Staging) -> DataFrame:
    """Add the preferred and notification languages and the invalid-email flag from the party's latest login."""
    logins_df = (
        first_per_key(staging.source("apl_user"), "party_id", "apl_user_id DESC")
        .transform(staging.look_up, "lang", on="pref_lang_id", pref_lang="name")
        .transform(staging.look_up, "lang", on="ntf_pref_lang_id", ntf_pref_lang="name")
        .select("party_id", *LANGUAGE_COLUMNS, "st_id")
    )
    invalid_email = range_flag("st_id", *codes.BAD_EMAIL_STATUSES)
    return (
        lookup(customers, logins_df, "party_id")
        .withColumn("invalid_email", invalid_email)
        .drop("st_id")
    )


def _enrich_all_customers(
    spark: SparkSession, source: str, *steps: Callable[[DataFrame, Staging], DataFrame]
) -> DataFrame:
    staging = Staging(spark, source)
    customers = staging.extract("cust").select("cust_id", "party_id")
    for step in steps:
        customers = step(customers, staging)
    return customers.drop("party_id")


def customer_account_card_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the account and credit card counts for each customer."""
    return _enrich_all_customers(spark, source, with_account_counts)


def customer_latest_details(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest address and web acquisition for each customer."""
    return _enrich_all_customers(spark, source, with_address, with_acquisition)


def customer_activity_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return the loyalty, gift and referral flags for each customer."""
    return _enrich_all_customers(spark, source, with_activity_flags)


def customer_preference_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return the notification preference flags for each customer."""
    return _enrich_all_customers(spark, source, with_preferences)


def customer_user_languages(spark: SparkSession, source: str) -> DataFrame:
    """Return the language preferences and invalid-email flag for each customer."""
    return _enrich_all_customers(spark, source, with_login)
