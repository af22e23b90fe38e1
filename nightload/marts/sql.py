"""DuckDB reference SQL for the marts, including exact values for those that use approximations."""

from nightload.plans.customer.sql import CUSTOMER_BATCH, CUSTOMER_LATEST_DETAILS
from nightload.plans.product.sql import LIVE_PRODUCTS, PLANS, PRODUCT_SUMMARY_ROWS
from nightload.plans.sales.sql import (
    SALE_INTERACTIONS,
    SALES_BATCH,
    item_attribute_sql,
    latest_order_attribute_sql,
)
from nightload.sources.sql import ITEMS, PARTIES, amount, normalize_text_sql, source

_SALES = (
    f"(FROM {ITEMS} WHERE bsn_inter_id IN (SELECT rec_id FROM {SALE_INTERACTIONS}))"
)

MONTHLY_SALES_BY_CHANNEL = f"""
SELECT date_trunc('month', cdate)::DATE AS sale_month, sale_cnl_id, prod_ofr_tp_id, count(*) AS item_count,
    count(DISTINCT cust_ord_id) AS order_count, count(DISTINCT cust_id) AS customer_count,
    {amount("bs_prc_init")} AS one_time_amount, {amount("bs_prc_prd")} AS recurring_amount
FROM {_SALES} s
JOIN {source("cust_ord")} o ON o.rec_id = s.cust_ord_id
LEFT JOIN {source("prod_ofr")} offer ON offer.rec_id = s.prod_ofr_id
GROUP BY ALL"""


def _carrier_sql(attribute_id: int, alias: str) -> str:
    return f"""(SELECT cust_ord_item_id, nullif(nullif({normalize_text_sql("val")}, ''), '""') AS {alias}
        FROM {item_attribute_sql(attribute_id)} QUALIFY rec_id = max(rec_id) OVER (PARTITION BY cust_ord_item_id))"""


PORTABILITY_FLOWS = f"""
SELECT date_trunc('month', cdate)::DATE AS port_month, from_provider, to_provider, count(*) AS item_count,
    count(DISTINCT cust_id) AS customer_count
FROM {ITEMS}
LEFT JOIN {_carrier_sql(527, "from_provider")} USING (cust_ord_item_id)
LEFT JOIN {_carrier_sql(63, "to_provider")} USING (cust_ord_item_id)
WHERE from_provider IS NOT NULL OR to_provider IS NOT NULL
GROUP BY ALL"""

CAMPAIGN_REVENUE = f"""
SELECT web_acq_source, web_acq_medium, web_acq_campaign, count(DISTINCT c.cust_id) AS customer_count,
    count(DISTINCT s.cust_id) AS buyer_count, count(s.cust_id) AS item_count, {amount("bs_prc_prd")} AS recurring_amount
FROM ({CUSTOMER_LATEST_DETAILS}) c LEFT JOIN {_SALES} s ON s.cust_id = c.cust_id
GROUP BY ALL"""

REFERRAL_CODE_ORDERS = f"""
SELECT party_id, refer_code, count(DISTINCT o.cust_ord_id) AS order_count, count(i.cust_ord_item_id) AS item_count,
    count(DISTINCT cust_id) AS customer_count, {amount("bs_prc_prd")} AS recurring_amount
FROM {PARTIES}
JOIN {latest_order_attribute_sql(420)} o ON o.val = refer_code AND o.val <> '' AND o.cust_ord_id IS NOT NULL
LEFT JOIN {ITEMS} i ON i.cust_ord_id = o.cust_ord_id
GROUP BY ALL"""

PLAN_MIGRATION_MATRIX = f"""
SELECT former.prod_ofr_id AS from_ofr_id, p.prod_ofr_id AS to_ofr_id, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY former.prod_ofr_id) AS move_share,
    avg(p.prod_actv_date::DATE - former.prod_actv_date::DATE) AS mean_days
FROM {PLANS} p JOIN prod former ON former.prod_id = p.trans_prod_id AND former.prod_id <> p.prod_id
GROUP BY 1, 2"""

ACTIVE_PLANS_BY_MONTH = f"""
SELECT snapshot::DATE AS snapshot_day, prod_ofr_id, count(*) AS plan_count,
    count(DISTINCT bill_acct_id) AS account_count,
    count(*) FILTER (prod_actv_date > snapshot - INTERVAL 1 MONTH) AS new_count
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) months (snapshot)
JOIN {PLANS} ON prod_actv_date <= snapshot AND snapshot < coalesce(edate, 'infinity')
GROUP BY 1, 2"""

OFFER_ATTACH_RULES = f"""
WITH plans AS {PLANS},
held AS (
    SELECT DISTINCT p.prod_id, p.prod_ofr_id AS plan_ofr_id, child.prod_ofr_id AS addon_ofr_id
    FROM plans p JOIN {LIVE_PRODUCTS} child ON child.prnt_prod_id = p.prod_id AND child.prod_id <> p.prod_id
    WHERE child.prod_ofr_id IS NOT NULL)
SELECT plan_ofr_id, addon_ofr_id, attach_count, attach_count / offer_plans AS attach_rate,
    attach_rate / (holders / (SELECT count(*) FROM plans)) AS lift
FROM (SELECT plan_ofr_id, addon_ofr_id, count(*) AS attach_count FROM held GROUP BY ALL)
JOIN (SELECT prod_ofr_id AS plan_ofr_id, count(*) AS offer_plans FROM plans GROUP BY ALL) USING (plan_ofr_id)
JOIN (SELECT addon_ofr_id, count(*) AS holders FROM held GROUP BY ALL) USING (addon_ofr_id)"""

PLAN_TRANSFER_LINEAGE = """
WITH RECURSIVE traced AS (
    SELECT prod_id, prod_id AS origin_prod_id, prod_ofr_id AS origin_ofr_id, frst_actv_date AS origin_actv_date,
        0 AS hops, if(trans_prod_id IS NULL, 'complete', 'broken') AS outcome
    FROM prod WHERE trans_prod_id IS NULL OR trans_prod_id NOT IN (SELECT prod_id FROM prod)
    UNION ALL
    SELECT p.prod_id, origin_prod_id, origin_ofr_id, origin_actv_date, hops + 1, outcome
    FROM traced t JOIN prod p ON p.trans_prod_id = t.prod_id)
SELECT prod_id, origin_prod_id, origin_ofr_id, origin_actv_date, hops, coalesce(outcome, 'loop') AS outcome
FROM prod LEFT JOIN traced USING (prod_id) WHERE trans_prod_id IS NOT NULL"""

PRODUCT_NEAREST_PLAN = f"""
WITH RECURSIVE links AS (
    SELECT prod_id AS child, prnt_prod_id AS parent FROM prod
    UNION SELECT prod_id2, prod_id1 FROM {source("prod_rel")} WHERE prod_id2 IN (SELECT prod_id FROM prod)),
reached (prod_id, plan_prod_id, hops) USING KEY (prod_id) AS (
    SELECT prod_id, prod_id, 0 FROM {PLANS}
    UNION ALL
    SELECT child, min(plan_prod_id), min(hops) + 1 FROM reached JOIN links ON parent = prod_id
    WHERE child NOT IN (SELECT prod_id FROM recurring.reached) GROUP BY child)
SELECT prod_id, plan_prod_id, hops FROM prod LEFT JOIN reached USING (prod_id)"""

BUNDLE_PRICE_DEEP_ROLLUP = f"""
WITH RECURSIVE priced AS (
    SELECT p.prod_id, p.prnt_prod_id, {amount("calc_prod_ofr_prc_val")} AS own_prc
    FROM prod p LEFT JOIN {source("prod_prc")} c ON c.prod_id = p.prod_id AND prc_chrg_tp_id IN (1, 2)
    GROUP BY ALL),
descendants AS (
    SELECT prod_id AS root, prod_id, own_prc, 0 AS depth FROM priced
    UNION ALL
    SELECT root, child.prod_id, child.own_prc, depth + 1
    FROM descendants d JOIN priced child ON child.prnt_prod_id = d.prod_id AND child.prod_id <> root)
SELECT root AS prod_id, arg_min(own_prc, depth) AS own_prc, {amount("own_prc")} AS total_prc,
    count(*) - 1 AS descendant_count, max(depth) AS depth
FROM descendants GROUP BY root HAVING count(*) > 1"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE customers AS (
    SELECT cust_id, new_cust_id, party_id, nullif({normalize_text_sql("email")}, '') AS email
    FROM cust LEFT JOIN {PARTIES} USING (party_id)),
links AS (
    SELECT a.cust_id, b.cust_id AS other FROM customers a JOIN customers b ON a.new_cust_id = b.cust_id
    UNION SELECT b.cust_id, a.cust_id FROM customers a JOIN customers b ON a.new_cust_id = b.cust_id
    UNION SELECT a.cust_id, b.cust_id FROM customers a JOIN customers b USING (party_id)
    UNION SELECT a.cust_id, b.cust_id FROM customers a JOIN customers b USING (email)),
connected AS (
    SELECT cust_id, cust_id AS member FROM cust
    UNION SELECT c.cust_id, other FROM connected c JOIN links ON links.cust_id = member)
SELECT cust_id, min(member) AS group_id, count(*) AS member_count FROM connected GROUP BY cust_id"""

CUSTOMER_HOLDINGS = f"""
SELECT c.cust_id,
    (SELECT count(*) FROM cust_acct a WHERE a.cust_id = c.cust_id) AS account_count,
    (SELECT count(*) FROM cust_acct a JOIN prod ON bill_acct_id = a.cust_acct_id WHERE a.cust_id = c.cust_id)
        AS product_count,
    count(i.cust_id) AS item_count, {amount("bs_prc_prd")} AS recurring_amount, max(cdate) AS last_order_date
FROM cust c LEFT JOIN {ITEMS} i ON i.cust_id = c.cust_id
GROUP BY c.cust_id"""

BUYERS_PER_MONTH = """
SELECT date_trunc('month', cdate)::DATE AS order_month, list(DISTINCT cust_id) AS buyers
FROM cust_ord_item WHERE cust_id IS NOT NULL AND cdate IS NOT NULL
GROUP BY order_month ORDER BY order_month"""

PRICES_PER_OFFER_AND_CHARGE = f"""
SELECT prod_ofr_id, prc_chrg_tp_id, list(calc_prod_ofr_prc_val) AS prices
FROM {source("prod_prc")} JOIN prod USING (prod_id) WHERE calc_prod_ofr_prc_val IS NOT NULL
GROUP BY ALL"""

WAREHOUSE_SALES_CUBE = f"""
WITH fact AS MATERIALIZED ({SALES_BATCH}),
prices AS (SELECT DISTINCT cust_ord_item_id, prc_chrg_tp_name, activation_prc FROM fact)
SELECT grouping(sale_month, cust_tp, product_category, is_plan)::INT AS total_level,
    sale_month, cust_tp, product_category, is_plan, count(*) AS item_count, count(DISTINCT cust_id) AS customer_count,
    count(*) FILTER (cust_ord_item_id IN (SELECT cust_ord_item_id FROM fact WHERE is_mnp = 1)) AS ported_count,
    coalesce(sum(bs_prc_prd), 0) AS recurring_amount, coalesce(sum(activation), 0) AS activation_amount
FROM (SELECT DISTINCT cust_ord_item_id, cust_id, prod_id, date_trunc('month', coi_cdate)::DATE AS sale_month, bs_prc_prd
    FROM fact)
JOIN (SELECT cust_ord_item_id, sum(activation_prc) AS activation FROM prices GROUP BY ALL) USING (cust_ord_item_id)
LEFT JOIN (SELECT cust_id, cust_tp FROM ({CUSTOMER_BATCH})) USING (cust_id)
LEFT JOIN (SELECT DISTINCT prod_id, product_category, is_plan FROM ({PRODUCT_SUMMARY_ROWS})) USING (prod_id)
GROUP BY CUBE (sale_month, cust_tp, product_category, is_plan) HAVING item_count > 0"""


def _revenue_at_sql(as_of: str) -> str:
    return f"coalesce(sum(fee) FILTER (prod_actv_date <= {as_of} AND coalesce({as_of} < edate, true)), 0)"


_MOVEMENT_AMOUNTS_SQL = ", ".join(
    f"coalesce(sum(b - a) FILTER (movement = '{movement}'), 0) AS {movement}_amount"
    for movement in ("new", "returned", "growth", "shrink", "lost")
)

RECURRING_REVENUE_BRIDGE = f"""
WITH months AS (SELECT range AS month FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)),
fees AS (
    SELECT cust_id, prod_actv_date, edate, calc_prod_ofr_prc_val AS fee
    FROM {LIVE_PRODUCTS} p JOIN cust_acct ON cust_acct_id = p.bill_acct_id JOIN {source("prod_prc")} USING (prod_id)
    WHERE prc_chrg_tp_id = 2 AND cust_id IS NOT NULL),
revenues AS (
    SELECT month, cust_id, {_revenue_at_sql("month")} AS a, {_revenue_at_sql("month + INTERVAL 1 MONTH")} AS b
    FROM months LEFT JOIN fees ON prod_actv_date <= month + INTERVAL 1 MONTH GROUP BY month, cust_id),
moves AS (
    SELECT *, CASE WHEN a = 0 AND bool_or(a <> 0) OVER (PARTITION BY cust_id ORDER BY month) THEN 'returned'
        WHEN a = 0 THEN 'new' WHEN b = 0 THEN 'lost' WHEN b > a THEN 'growth' ELSE 'shrink' END AS movement
    FROM revenues)
SELECT month::DATE AS revenue_month, sum(a) AS opening_amount, {_MOVEMENT_AMOUNTS_SQL}, sum(b) AS closing_amount,
    count(*) FILTER (b <> 0) AS customer_count
FROM moves GROUP BY month"""
