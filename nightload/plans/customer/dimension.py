"""The customer job: builds one wide row per customer, merges it into the dimension and maintains an SCD2 history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightload import codes
from nightload.defaults import RUN_TIME
from nightload.operators.history import LOAD_DATE_COLUMN, VersionedEntity
from nightload.plans.customer import details
from nightload.plans.customer.profile import build_customer_profiles
from nightload.plans.runs import HistorySpec, Job, Run, replay_runs
from nightload.sources.staging import Staging

CUSTOMER_ENTITY = VersionedEntity(
    "cust_id", updated="udate_party", created="cdate_party"
)

# Columns that follow the profile columns in the dimension schema.
DETAIL_COLUMNS = [
    "cust_acct_count",
    "credit_card_count",
    *details.ADDRESS_COLUMNS,
    *details.ACQUISITION_COLUMNS,
    "is_prg_memb",
    "is_gift",
    "is_referral",
    *codes.NOTIFICATION_TOPICS,
    *details.LANGUAGE_COLUMNS,
    "invalid_email",
]

# Personal data columns that are stored in the tables but dropped from the results returned below.
_EXCLUDED_COLUMNS = """
    mname nick_name edu_id brth_plc gendr_id mrtl_st_id mthr_name fthr_name scl_secr_num occp_id
    incm_lvl_id nat_id org_tp_id tax_id tax_ofc cuser_party fax facebook_url linkedin_url wrk_phone
""".split()


def build_dimension_rows(staging: Staging) -> DataFrame:
    """Enrich each customer's profile with languages, flags, counts, address, acquisition and preferences.

    The details are joined to the key columns first, so the wide profile is shuffled only for the final join.
    """
    details_df = (
        staging.extract("cust")
        .select("cust_id", "party_id")
        .transform(details.with_login, staging)
        .transform(details.with_activity_flags, staging)
        .transform(details.with_account_counts, staging)
        .transform(details.with_address, staging)
        .transform(details.with_acquisition, staging)
        .transform(details.with_preferences, staging)
    )
    return build_customer_profiles(staging).join(
        details_df.selectExpr("cust_id", *DETAIL_COLUMNS), "cust_id"
    )


CUSTOMER_JOB = Job(
    name="customer",
    extracts=("cust", "party", "cust_acct", "addr", "cust_detail", "ref_data"),
    batch=lambda run: build_dimension_rows(run.staging),
    key=CUSTOMER_ENTITY.key,
    key_is_unique=True,
    landing_table="dwd_pre_customer",
    current_table="dwd_customer",
    history=HistorySpec("dwd_hstr_customer", CUSTOMER_ENTITY),
)


def customer_dimension_rows(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write one run's customer batch to the landing table and return it."""
    return (
        Run(spark, source, warehouse, run_time)
        .land(CUSTOMER_JOB)
        .drop(LOAD_DATE_COLUMN, *_EXCLUDED_COLUMNS)
    )


def customer_dimension_job(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Execute the customer job for the last two runs and return the resulting history table."""
    return (
        replay_runs(spark, source, warehouse, CUSTOMER_JOB)
        .published(CUSTOMER_JOB.history.table)
        .drop(*_EXCLUDED_COLUMNS)
    )
