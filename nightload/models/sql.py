"""DuckDB reference SQL for the models' training data."""

from nightload.sources.sql import ITEMS

CHURN_EXAMPLES = """
SELECT prod_id, p.prod_ofr_id, prod_actv_date,
    CASE WHEN prod_actv_date < '2024-01-01' THEN
        (coalesce(edate < prod_actv_date + INTERVAL 365 DAY, false)
         AND NOT EXISTS (FROM prod s WHERE s.trans_prod_id = p.prod_id))::INT END AS churned
FROM prod p JOIN ref_data ON src_table = 'prod_ofr' AND rec_id = p.prod_ofr_id AND is_quote_tmplt = 1
WHERE prod_actv_date IS NOT NULL"""

SHIPMENTS = f"""
SELECT cust_ord_item_id, prod_ofr_id, cdate,
    CASE WHEN actl_dlv_date >= cdate THEN (epoch_us(actl_dlv_date) - epoch_us(cdate)) / 86400e6 END AS actual_days
FROM {ITEMS} WHERE is_need_shpmt = 1 AND cdate IS NOT NULL"""

SPENDING = f"""
SELECT cust_id, count(*) AS item_count, coalesce(sum(bs_prc_prd), 0) AS recurring_amount,
    DATE '2025-01-01' - max(cdate)::DATE AS idle_days
FROM {ITEMS} JOIN cust USING (cust_id) WHERE cdate IS NOT NULL GROUP BY cust_id"""
