"""Shared DuckDB SQL fragments for the reference queries that the tests compare Spark results against.

The reference queries live in ``sql`` modules next to the code they verify. They favour clarity over performance.
"""

from nightload.sources.schemas import EXTRACT_OF_SOURCE, SOURCE_EXTRACTS

PREVIOUS_RUN = "TIMESTAMP '2024-07-01'"
LATEST_RUN = "TIMESTAMP '2025-01-01'"

ITEMS = "(SELECT DISTINCT * FROM cust_ord_item QUALIFY etl_date = max(etl_date) OVER (PARTITION BY cust_ord_item_id))"
PARTIES = "(SELECT DISTINCT * FROM party QUALIFY etl_date = max(etl_date) OVER (PARTITION BY party_id))"


def source(name: str) -> str:
    """Build a subquery that selects one source table from a stacked extract."""
    return f"(SELECT * FROM {EXTRACT_OF_SOURCE[name]} WHERE src_table = '{name}')"


def normalize_text_sql(text_expr: str) -> str:
    """Build an expression that trims spaces and lowercases ASCII letters only."""
    return f"translate(trim({text_expr}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def amount(price_expr: str) -> str:
    """Build an expression for the exact decimal sum of a price, defaulting to zero."""
    return f"coalesce(sum({price_expr}), 0)::DECIMAL(28, 4)"


def at_previous_run(query: str) -> str:
    """Rewrite a query for the latest run to use the previous run's timestamp and the extracts as of that time."""
    as_of_ctes = ", ".join(
        f"{name} AS (SELECT * FROM main.{name} WHERE etl_date <= {PREVIOUS_RUN})"
        for name in SOURCE_EXTRACTS
        if name != "ref_data"
    )
    return (
        f"WITH {as_of_ctes} SELECT * FROM ({query.replace(LATEST_RUN, PREVIOUS_RUN)})"
    )


def table_after_two_runs(first_sql: str, second_sql: str, key: str) -> str:
    """Build a query for a current-state table after upserting the previous and latest runs' batches."""
    return f"""
    WITH second_batch AS MATERIALIZED ({second_sql})
    SELECT *, {LATEST_RUN} AS etl_date FROM second_batch
    UNION ALL
    SELECT *, {PREVIOUS_RUN} FROM ({first_sql}) ANTI JOIN second_batch USING ({key})"""


def history_after_two_runs(
    first_sql: str, second_sql: str, key: str, updated_col: str, created_col: str
) -> str:
    """Build a query for an SCD Type 2 history table after loading the previous and latest runs' batches."""
    return f"""
    WITH first_batch AS MATERIALIZED ({first_sql}), second_batch AS MATERIALIZED ({second_sql}),
    differing AS (
        (FROM second_batch EXCEPT ALL FROM first_batch) UNION ALL (FROM first_batch EXCEPT ALL FROM second_batch)),
    changed AS (FROM second_batch SEMI JOIN differing USING ({key}))
    SELECT f.*, coalesce(f.{updated_col}, f.{created_col}) AS effective_from_date, c.{updated_col} AS effective_to_date,
        (c.{key} IS NULL)::INT AS is_current_record, {PREVIOUS_RUN} AS sys_effective_from_date,
        CASE WHEN c.{key} IS NOT NULL THEN {LATEST_RUN} END AS sys_effective_to_date
    FROM first_batch f LEFT JOIN (SELECT DISTINCT {key}, {updated_col} FROM changed) c ON c.{key} = f.{key}
    UNION ALL
    SELECT *, coalesce({updated_col}, {created_col}), NULL, 1, {LATEST_RUN}, NULL FROM changed"""
