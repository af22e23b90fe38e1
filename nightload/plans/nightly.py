"""Orchestration of the nightly run, which executes all three warehouse jobs with a shared run time."""

from collections.abc import Collection
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from nightload.defaults import PREVIOUS_RUN_TIME, RUN_TIME
from nightload.functions.dates import moment
from nightload.operators.history import LOAD_DATE_COLUMN
from nightload.operators.sets import union_all
from nightload.plans.customer.dimension import CUSTOMER_JOB
from nightload.plans.journal import Stopped, Timing
from nightload.plans.product.summary import PRODUCT_JOB
from nightload.plans.runs import Job, Run
from nightload.plans.sales.fact import SALES_JOB
from nightload.session import run_concurrently

JOBS = (PRODUCT_JOB, SALES_JOB, CUSTOMER_JOB)

# The sales job reads the product summary from the same run. The customer job is independent and runs in parallel.
_PARALLEL_JOB_CHAINS = ((PRODUCT_JOB, SALES_JOB), (CUSTOMER_JOB,))


def run_jobs(run: Run, jobs: Collection[Job] = JOBS) -> list[Timing]:
    """Execute the jobs in dependency order. Calling this again after an interruption resumes the run."""

    def execute_chain(chain: tuple[Job, ...]) -> list[Timing]:
        return [run.execute(job) for job in chain if job in jobs]

    timings = run_concurrently(
        run.staging.spark,
        (partial(execute_chain, chain) for chain in _PARALLEL_JOB_CHAINS),
    )
    return [timing for chain_timings in timings for timing in chain_timings]


def compute_table_counts(run: Run) -> DataFrame:
    """Return control totals for each current and history table: rows, distinct keys, and rows loaded by this run."""

    def count_table(table: str, key: str, timestamp_col: str) -> DataFrame:
        return run.published(table).select(
            lit(table).alias("table_name"),
            expr("count(*) AS row_count"),
            expr(f"count(DISTINCT {key}) AS key_count"),
            count_if(col(timestamp_col) == moment(run.run_time)).alias("last_run_rows"),
        )

    current_counts = [
        count_table(job.current_table, job.key, LOAD_DATE_COLUMN) for job in JOBS
    ]
    history_counts = [
        count_table(job.history.table, job.key, "sys_effective_from_date")
        for job in JOBS
        if job.history
    ]
    return union_all(current_counts + history_counts)


def warehouse_nightly_run(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Execute the last two runs with a simulated failure and recovery, and return the final control totals.

    The latest run is stopped after publishing the sales fact but before publishing its history, then resumed.
    """
    previous_run = Run(
        spark, source, warehouse, PREVIOUS_RUN_TIME, until=PREVIOUS_RUN_TIME
    )
    run_jobs(previous_run)
    with suppress(Stopped):
        run_jobs(
            Run(
                spark,
                source,
                previous_run.warehouse.path,
                RUN_TIME,
                stop_after=SALES_JOB.current_table,
            )
        )
    resumed_run = Run(spark, source, previous_run.warehouse.path, RUN_TIME)
    run_jobs(resumed_run)
    return compute_table_counts(resumed_run)
