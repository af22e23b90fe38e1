"""PII erasure for former customers. Publishes sanitized copies and leaves the source extracts unchanged."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from nightload import codes
from nightload.operators.counts import count_per_key
from nightload.operators.joins import lookup
from nightload.operators.sets import union_all
from nightload.plans.customer.contacts import HISTORY_TABLE
from nightload.session import run_concurrently
from nightload.sources.scratch import (
    materialize,
    materialize_concurrently,
    releasing_scratch,
)
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Table, Warehouse

ERASURE_LOG_TABLE = "dwa_erasure_log"

# History rows are retained so that past reports still reconcile, but these columns are set to null.
PII_COLUMNS = ["frst_name", "lst_name", "email", "mobile_phone"]

# For each extract, maps the columns that reference a customer, party or account to their ErasureTargets field.
_OWNER_KEYS = {
    "party": {"party_id": "parties"},
    "addr": {"row_id": "customers"},
    "cust_detail": {
        "cust_id": "customers",
        "src_cust_id": "customers",
        "party_id": "parties",
        "cust_acct_id": "accounts",
    },
    HISTORY_TABLE: {"cust_id": "customers"},
}


class IncompleteErasureError(RuntimeError):
    """Raised when data due for erasure is still stored, or when unrelated data would have been lost."""


class ErasureTargets(NamedTuple):
    """The distinct IDs whose data must be erased, as single-column DataFrames."""

    customers: DataFrame
    parties: DataFrame
    accounts: DataFrame


def find_erasure_targets(staging: Staging) -> ErasureTargets:
    """Find closed or history-only customers, their accounts, and the parties linked only to those customers."""
    staged_df = staging.extract("cust").selectExpr(
        "cust_id", "party_id", f"st_id <=> {codes.CLOSED_CUSTOMER} AS is_gone"
    )
    combined_df = staged_df.union(
        staging.extract(HISTORY_TABLE).selectExpr("cust_id", "party_id", "true")
    )
    eligibility_df = combined_df.groupBy("cust_id").agg(
        expr("bool_and(is_gone) AS is_due")
    )
    customers_df = materialize(eligibility_df.where("is_due"))
    grouped_by_party = lookup(
        combined_df.where("party_id IS NOT NULL"), customers_df, "cust_id"
    ).groupBy("party_id")
    parties_df = (
        grouped_by_party.agg(expr("count(is_due) = count(*) AS is_due"))
        .where("is_due")
        .select("party_id")
    )
    accounts_df = lookup(
        staging.extract("cust_acct"), customers_df, "cust_id", "semi"
    ).select("cust_acct_id")
    return ErasureTargets(
        customers_df.select("cust_id"),
        *materialize_concurrently(parties_df, accounts_df),
    )


def flag_erasure_targets(df: DataFrame, extract: str, due: ErasureTargets) -> DataFrame:
    """Add an ``is_due`` column that flags the extract rows that erasure would delete or redact."""
    flagged_df = df
    for column, target_field in _OWNER_KEYS[extract].items():
        flagged_df = lookup(
            flagged_df,
            getattr(due, target_field)
            .toDF(column)
            .withColumn(f"_due_{column}", lit(True)),
            column,
        )
    is_due = " OR ".join(
        f"_due_{column} IS NOT NULL" for column in _OWNER_KEYS[extract]
    )
    if extract == HISTORY_TABLE:
        is_due = f"({is_due}) AND coalesce({', '.join(PII_COLUMNS)}) IS NOT NULL"
    return flagged_df.selectExpr(*df.columns, f"{is_due} AS is_due")


def customer_erasure_job(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish ``erased_<extract>`` tables for parties, addresses, details and the history, plus an erasure log.

    The log holds the count of deleted or redacted rows per table and key, and contains no PII. Each table is
    validated after writing and before publishing. The job is idempotent, including after an interrupted run.

    This library never deletes data stored by an earlier run. If a superseded copy holds data that is now due for
    erasure, the job ends by raising an error with that copy's path, until external cleanup has removed it.
    """
    staging = Staging(spark, source)
    target = Warehouse(spark, warehouse)
    staging.verify("cust", "cust_acct", *_OWNER_KEYS)
    tables = {extract: target.table(f"erased_{extract}") for extract in _OWNER_KEYS}
    with releasing_scratch():
        due = find_erasure_targets(staging)
        log_dfs = run_concurrently(
            spark,
            (partial(_erase_extract, staging, *item, due) for item in tables.items()),
        )
        log_df = target.store(ERASURE_LOG_TABLE, union_all(log_dfs))
        if unerased_paths := [
            path
            for item in tables.items()
            for path in _find_unerased_copies(*item, due)
        ]:
            raise IncompleteErasureError(
                f"remove the replaced copies {', '.join(unerased_paths)}"
            )
    return log_df


def _erase_extract(
    staging: Staging, extract: str, table: Table, due: ErasureTargets
) -> DataFrame:
    extract_df = staging.extract(extract)
    flagged_df = flag_erasure_targets(extract_df, extract, due)
    key = extract_df.columns[0]
    log_df = materialize(count_per_key(flagged_df.where("is_due"), key, "row_count"))
    if extract == HISTORY_TABLE:
        sanitized_df = flagged_df.withColumns(
            {name: when(~col("is_due"), col(name)) for name in PII_COLUMNS}
        )
        removed_count = 0
    else:
        sanitized_df, removed_count = (
            flagged_df.where("NOT is_due"),
            log_df.selectExpr("zeroifnull(sum(row_count))").first()[0],
        )

    def validate_erasure(written_df: DataFrame) -> None:
        written_count, due_count = (
            flag_erasure_targets(written_df, extract, due)
            .selectExpr("count(*)", "count_if(is_due)")
            .first()
        )
        if due_count or written_count + removed_count != extract_df.count():
            raise IncompleteErasureError(
                f"{extract}: {written_count} rows written, {removed_count} removed and {due_count} still due"
            )

    table.replace(sanitized_df.drop("is_due"), inspect=validate_erasure)
    return log_df.selectExpr(
        f"'{extract}' AS table_name", f"{key} AS key_id", "row_count"
    )


def _find_unerased_copies(extract: str, table: Table, due: ErasureTargets) -> list[str]:
    reader = table.spark.read.schema(table.read().schema)
    data_dirs = [path for path in table.unused_paths() if not path.endswith(".json")]
    return [
        path
        for path in data_dirs
        if not flag_erasure_targets(reader.parquet(path), extract, due)
        .where("is_due")
        .isEmpty()
    ]
