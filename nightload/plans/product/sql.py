"""DuckDB SQL equivalents of the product queries."""

from nightload.sources.sql import (
    LATEST_RUN,
    at_previous_run,
    source,
    table_after_two_runs,
)

LIVE_PRODUCTS = "(FROM prod WHERE st_id NOT IN (10600, 10601, 10604, 10605))"

_OFFERS = f"SELECT rec_id FROM {source('prod_ofr')}"
PLANS = (
    f"(FROM {LIVE_PRODUCTS} WHERE prod_ofr_id IN ({_OFFERS} WHERE is_quote_tmplt = 1))"
)
_SIM_CARDS = (
    f"(FROM {LIVE_PRODUCTS} WHERE prod_ofr_id IN ({_OFFERS} WHERE rec_id IN (9, 1381)))"
)
_ADD_ONS = f"""(FROM {LIVE_PRODUCTS}
    WHERE prod_ofr_id IN ({_OFFERS} WHERE coalesce(is_quote_tmplt, 0) = 0 AND rec_id NOT IN (9, 1381)))"""

MULTI_PLAN_ACCOUNTS = f"""
SELECT bill_acct_id, count(*) AS plan_count, count(*) - count(trans_prod_id) AS untransferred_count,
    (untransferred_count > 1)::INT AS is_duplicating
FROM {PLANS} GROUP BY bill_acct_id HAVING count(*) > 1"""

SINGLE_PLAN_ACCOUNTS = f"""
SELECT bill_acct_id, prod_id, prod_ofr_id FROM {PLANS}
WHERE bill_acct_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY bill_acct_id) = 1"""

ACCOUNT_PLAN_RESOLUTION = f"""
SELECT prod_id, bill_acct_id, prod_ofr_id, trans_prod_id, st_id,
    CASE st_id WHEN 10606 THEN 1 WHEN 10603 THEN 2 WHEN 10607 THEN 3 WHEN 10602 THEN 4 END AS decoded_st_id
FROM {PLANS}
WHERE bill_acct_id IS NOT NULL
QUALIFY trans_prod_id IS NOT NULL
    OR row_number() OVER (PARTITION BY bill_acct_id, trans_prod_id ORDER BY decoded_st_id NULLS LAST, prod_id) = 1"""


def _plan_spans_sql(order_by: str) -> str:
    return f"""
    SELECT prod_id, bill_acct_id, if(trans_prod_id IS NULL, frst_actv_date, prod_actv_date) AS start_date_plan,
        coalesce(lead(prod_actv_date) OVER (PARTITION BY bill_acct_id ORDER BY {order_by}), {LATEST_RUN})
            AS finish_date_plan
    FROM {PLANS}
    WHERE bill_acct_id IS NOT NULL
    QUALIFY count(*) FILTER (trans_prod_id IS NULL) OVER (PARTITION BY bill_acct_id) <= 1"""


PLAN_VALIDITY_SPANS = _plan_spans_sql("prod_id")

PLAN_SPANS_BY_ACTIVATION = _plan_spans_sql("prod_actv_date NULLS FIRST, prod_id")

PRODUCT_PLAN_INHERITANCE = f"""
SELECT DISTINCT a.prod_id, r.prod_id1 AS parent_prod_id, parent.prnt_prod_id AS plan_prod_id
FROM {_ADD_ONS} a
LEFT JOIN {source("prod_rel")} r ON r.prod_id2 = a.prod_id
LEFT JOIN {_ADD_ONS} parent ON parent.prod_id = r.prod_id1
WHERE a.prnt_prod_id IS NULL"""

PRODUCT_CANDIDATE_PLANS = f"""
SELECT a.prod_id, a.bill_acct_id, a.cdate, s.prod_id AS plan_prod_id
FROM {_ADD_ONS} a
LEFT JOIN ({PLAN_VALIDITY_SPANS}) s
    ON s.bill_acct_id = a.bill_acct_id AND s.start_date_plan <= a.cdate AND a.cdate < s.finish_date_plan
WHERE a.prnt_prod_id IS NULL"""

PRODUCT_PLAN_IN_FORCE = f"""{PRODUCT_CANDIDATE_PLANS}
QUALIFY row_number() OVER (PARTITION BY a.prod_id ORDER BY s.start_date_plan DESC, s.prod_id DESC) = 1"""

PRODUCT_PLAN_ASSIGNMENT = f"""
SELECT pairs.*, plan.prod_ofr_id AS plan_prod_ofr_id
FROM (
    SELECT prod_id, NULL::BIGINT AS plan_prod_id FROM ({ACCOUNT_PLAN_RESOLUTION})
    UNION SELECT prod_id, prnt_prod_id FROM {_SIM_CARDS}
    UNION SELECT prod_id, prnt_prod_id FROM {_ADD_ONS} WHERE prnt_prod_id IS NOT NULL
    UNION SELECT prod_id, coalesce(inherited.plan_prod_id, in_force.plan_prod_id)
        FROM ({PRODUCT_PLAN_INHERITANCE}) inherited JOIN ({PRODUCT_PLAN_IN_FORCE}) in_force USING (prod_id)
) pairs
LEFT JOIN {PLANS} plan ON plan.prod_id = pairs.plan_prod_id"""

PRODUCT_LABELS = f"""
SELECT p.prod_id,
    coalesce((SELECT max(n.name) FROM {source("prod_ofr_lang")} n
              WHERE n.prod_ofr_id = p.prod_ofr_id AND n.lang = 'en'), p.name) AS prod_name_en,
    coalesce((SELECT max(n.name) FROM {source("prod_ofr_lang")} n
              WHERE n.prod_ofr_id = p.prod_ofr_id AND n.lang = 'fr'), p.name) AS prod_name_fr,
    coalesce(offer.is_quote_tmplt, 0) AS is_plan, status.name AS prod_status, kind.shrt_code AS product_category
FROM prod p
LEFT JOIN {source("prod_ofr")} offer ON offer.rec_id = p.prod_ofr_id
LEFT JOIN {source("gnl_st")} status ON status.rec_id = p.st_id
LEFT JOIN cust_acct a ON a.cust_acct_id = p.bill_acct_id AND a.acct_tp_id = 224
LEFT JOIN {source("gnl_tp")} kind ON kind.rec_id = a.acct_sub_tp_id AND kind.ent_code_name = 'CUST_ACCT_SUB_TP'"""

PRODUCT_SERVICE_RESOURCE_SPECS = f"""
SELECT prod_id, srvc_spec_id, rsrc_spec_id
FROM (SELECT l.prod_id, s.srvc_spec_id FROM {source("prod_srvc")} l JOIN {source("srvc")} s ON s.rec_id = l.srvc_id)
FULL JOIN (
    SELECT l.prod_id, r.rsrc_spec_id FROM {source("prod_rsrc")} l JOIN {source("rsrc")} r ON r.rec_id = l.rsrc_id
) USING (prod_id)
WHERE prod_id IS NOT NULL"""

PRODUCT_SUMMARY_ROWS = f"""
SELECT prod_id, bill_acct_id, prod_ofr_id, trans_prod_id, st_id AS prod_st_id, cdate AS prod_cdate,
    udate AS prod_udate, frst_actv_date, prod_actv_date, edate, plan_prod_id, plan_prod_ofr_id,
    labels.* EXCLUDE (prod_id), srvc_spec_id, rsrc_spec_id
FROM ({PRODUCT_PLAN_ASSIGNMENT})
JOIN prod USING (prod_id)
JOIN ({PRODUCT_LABELS}) labels USING (prod_id)
LEFT JOIN ({PRODUCT_SERVICE_RESOURCE_SPECS}) USING (prod_id)"""

PRODUCT_SUMMARY_JOB = table_after_two_runs(
    at_previous_run(PRODUCT_SUMMARY_ROWS), PRODUCT_SUMMARY_ROWS, "prod_id"
)
