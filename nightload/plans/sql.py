"""DuckDB reference queries for the extract control totals, the ingest and the nightly run."""

from nightload.plans.customer.sql import CUSTOMER_DIMENSION, CUSTOMER_DIMENSION_JOB
from nightload.plans.product.sql import PRODUCT_SUMMARY_JOB
from nightload.plans.sales.sql import SALES_FACT, SALES_FACT_JOB
from nightload.sources.schemas import (
    LINK_SOURCES,
    SCHEMAS,
    SOURCE_EXTRACTS,
    STACKED_SOURCES,
)
from nightload.sources.sql import LATEST_RUN

STAGING_EXTRACT_INGEST = """
SELECT extract_name, source_name, count(*) AS read_rows, count(DISTINCT key) AS written_rows,
    max(etl_date) AS last_etl_date
FROM (
    SELECT 'party' AS extract_name, 'party' AS source_name, party_id AS key, etl_date FROM party
    UNION ALL SELECT 'cust', 'cust', cust_id, etl_date FROM cust
    UNION ALL SELECT 'cust_acct', 'cust_acct', cust_acct_id, etl_date FROM cust_acct
    UNION ALL SELECT 'addr', 'addr', addr_id, etl_date FROM addr
    UNION ALL SELECT 'prod', 'prod', prod_id, etl_date FROM prod
    UNION ALL SELECT 'cust_ord_item', 'cust_ord_item', cust_ord_item_id, etl_date FROM cust_ord_item
    UNION ALL SELECT 'cust_detail', src_table, rec_id, etl_date FROM cust_detail
    UNION ALL SELECT 'prod_detail', src_table, rec_id, etl_date FROM prod_detail
    UNION ALL SELECT 'ord_head', src_table, rec_id, etl_date FROM ord_head
    UNION ALL SELECT 'char_val', src_table, rec_id, etl_date FROM char_val
    UNION ALL SELECT 'ref_data', src_table, rec_id, NULL FROM ref_data)
GROUP BY ALL"""

WAREHOUSE_NIGHTLY_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count,
        count(*) FILTER ({timestamp_column} = {LATEST_RUN}) AS last_run_rows FROM ({query})"""
    for name, query, key, timestamp_column in [
        ("dwt_prod_summary", PRODUCT_SUMMARY_JOB, "prod_id", "etl_date"),
        ("dwf_sales", SALES_FACT, "cust_ord_item_id", "etl_date"),
        (
            "dwf_hstr_sales",
            SALES_FACT_JOB,
            "cust_ord_item_id",
            "sys_effective_from_date",
        ),
        ("dwd_customer", CUSTOMER_DIMENSION, "cust_id", "etl_date"),
        (
            "dwd_hstr_customer",
            CUSTOMER_DIMENSION_JOB,
            "cust_id",
            "sys_effective_from_date",
        ),
    ]
)


def _column_totals_sql(extract: str, column: str, data_type: str) -> str:
    value_expr = {
        "string": f"strlen({column})",
        "timestamp_ntz": f"epoch_us({column})",
    }.get(data_type, column)
    source, tables = f"'{extract}'", [extract]
    if extract in STACKED_SOURCES:
        declared = STACKED_SOURCES[extract].items()
        source = "src_table"
        tables = [
            name for name, cols in declared if column in ("rec_id", *cols, "etl_date")
        ]
    return f"""SELECT '{extract}' AS extract_name, {source} AS source_name, '{column}' AS column_name,
        count(*) AS row_count, count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        sum({value_expr})::DECIMAL(38, 4) AS value_total FROM {extract} WHERE {source} IN {tables} GROUP BY ALL"""


_COLUMN_TOTALS = " UNION ALL ".join(
    _column_totals_sql(extract, field.name, field.dataType.simpleString())
    for extract in SOURCE_EXTRACTS
    for field in SCHEMAS[extract]
    if field.name != "src_table"
)

CONTROL_TOTALS = f"""
SELECT * REPLACE (if(column_name = 'rec_id' AND source_name IN {LINK_SOURCES}, NULL, value_total) AS value_total)
FROM ({_COLUMN_TOTALS}) WHERE distinct_count > 0"""
