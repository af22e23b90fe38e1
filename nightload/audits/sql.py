"""DuckDB SQL reference queries for the audits."""

from nightload.plans.product.sql import PLANS
from nightload.plans.sales.sql import item_attribute_sql
from nightload.sources.schemas import SCHEMAS
from nightload.sources.sql import ITEMS, source

STAGING_REFERENCE_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS link_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
        count({column}) FILTER (known IS NULL) AS orphan_count,
        count(DISTINCT {column}) FILTER (known IS NULL) AS orphan_key_count
    FROM {table} LEFT JOIN (SELECT DISTINCT #1 AS known FROM {parent}) ON known = {column}"""
    for table, column, parent in [
        ("cust", "party_id", "party"),
        ("cust_acct", "cust_id", "cust"),
        ("prod", "bill_acct_id", "cust_acct"),
        ("prod", "prnt_prod_id", "prod"),
        ("prod", "trans_prod_id", "prod"),
        ("prod", "prod_ofr_id", source("prod_ofr")),
        ("cust_ord_item", "cust_ord_id", source("cust_ord")),
        ("cust_ord_item", "bsn_inter_id", source("bsn_inter")),
        ("cust_ord_item", "cust_id", "cust"),
        ("cust_ord_item", "prod_id", "prod"),
    ]
)

JOIN_FANOUT_AUDIT = f"""
SELECT check_name, key_id, count(*) AS row_count
FROM (
    SELECT 'login' AS check_name, party_id AS key_id FROM {source("apl_user")}
    UNION ALL SELECT 'loyalty', cust_id FROM {source("lylty_prg_memb")}
    UNION ALL SELECT 'price', prod_id FROM {source("prod_prc")} WHERE prc_chrg_tp_id IN (1, 2)
    UNION ALL SELECT 'number', prod_id FROM {source("msisdn_change_hstr")} WHERE is_current_record = 1
    UNION ALL SELECT 'relation', prod_id2 FROM {source("prod_rel")}
    UNION ALL SELECT 'mobile_provider', cust_ord_item_id FROM {item_attribute_sql(591)}
    UNION ALL SELECT 'service_link', prod_spec_id FROM {source("prod_spec_srvc_spec")} WHERE is_actv = 1)
WHERE key_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

ORDER_ITEM_RECONCILIATION = f"""
FROM (
    SELECT coalesce(o.rec_id, i.cust_ord_id) AS cust_ord_id, item_cnt, coalesce(found, 0) AS found_count,
        CASE WHEN o.rec_id IS NULL THEN 'no_head' WHEN found IS NULL THEN 'no_items'
             WHEN item_cnt IS NULL THEN 'undeclared' WHEN item_cnt <> found THEN 'count_differs' END AS finding
    FROM {source("cust_ord")} o
    FULL JOIN (SELECT cust_ord_id, count(*) AS found FROM {ITEMS} WHERE cust_ord_id IS NOT NULL GROUP BY ALL) i
        ON i.cust_ord_id = o.rec_id)
WHERE finding IS NOT NULL"""

ORDERED_INSTALLED_DIFFERENCE = f"""
WITH ordered AS (SELECT cust_bill_acct_id AS bill_acct_id, prod_ofr_id FROM {ITEMS}),
installed AS (SELECT bill_acct_id, prod_ofr_id FROM prod)
SELECT 'ordered' AS side, * FROM (FROM ordered EXCEPT ALL FROM installed)
UNION ALL
SELECT 'installed', * FROM (FROM installed EXCEPT ALL FROM ordered)"""

ACCOUNTS_WITHOUT_PLAN = f"""
(SELECT bill_acct_id FROM prod UNION SELECT cust_bill_acct_id FROM cust_ord_item)
EXCEPT SELECT bill_acct_id FROM {PLANS}"""

CUSTOMER_HISTORY_AUDIT = """
WITH periods AS (
    SELECT row_number() OVER () AS id, cust_id, effective_from_date AS since,
        coalesce(effective_to_date, 'infinity') AS until
    FROM dwd_hstr_customer WHERE since < until),
overlapping AS (
    FROM periods p WHERE EXISTS (
        FROM periods o WHERE o.cust_id = p.cust_id AND o.id <> p.id AND o.since < p.until AND p.since < o.until)),
counts AS (
    SELECT cust_id, count(*) AS version_count, count(*) FILTER (is_current_record = 1) AS current_rows,
        count(*) - count(DISTINCT h) AS copy_rows,
        count(*) FILTER (effective_from_date IS NULL OR (effective_to_date IS NULL AND is_current_record <> 1))
            AS undated_rows,
        count(*) FILTER (effective_to_date < effective_from_date) AS reversed_rows,
        (SELECT count(*) FROM overlapping o WHERE o.cust_id = h.cust_id) AS overlapping_rows
    FROM dwd_hstr_customer h GROUP BY cust_id)
FROM counts WHERE current_rows <> 1 OR greatest(copy_rows, undated_rows, reversed_rows, overlapping_rows) > 0"""

PARTY_COLUMN_CHANGES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name,
        count(*) FILTER (earlier IS NULL AND later IS NOT NULL) AS filled_count,
        count(*) FILTER (earlier IS NOT NULL AND later IS NULL) AS cleared_count,
        count(*) FILTER (earlier <> later) AS altered_count,
        count(DISTINCT party_id) FILTER (earlier IS DISTINCT FROM later) AS party_count
    FROM (SELECT party_id, lag({column}) OVER w AS earlier, {column} AS later FROM party
          WINDOW w AS (PARTITION BY party_id ORDER BY etl_date) QUALIFY row_number() OVER w > 1)"""
    for column in SCHEMAS["party"].names
    if column not in ("party_id", "etl_date")
)

ITEM_KEY_SHARES = """
SELECT column_name, key_id, count(*) AS row_count, row_count / (SELECT count(*) FROM cust_ord_item) AS share
FROM cust_ord_item UNPIVOT (key_id FOR column_name IN (cust_id, cust_bill_acct_id, cust_ord_id, prod_id, prod_ofr_id))
GROUP BY column_name, key_id"""
