"""DuckDB reference queries for the sales and order item results."""

from nightload.plans.product.sql import (
    PRODUCT_LABELS,
    PRODUCT_SUMMARY_JOB,
    PRODUCT_SUMMARY_ROWS,
)
from nightload.sources.sql import (
    ITEMS,
    at_previous_run,
    history_after_two_runs,
    source,
    table_after_two_runs,
)

SALE_INTERACTIONS = (
    f"(FROM {source('bsn_inter')} WHERE bsn_inter_spec_id IN (2, 5150, 5230))"
)

_PRICES = f"""(
    SELECT p.prod_id, p.rec_id AS price_rec_id, p.calc_prod_ofr_prc_val AS own_prc, t.name AS prc_chrg_tp_name
    FROM {source("prod_prc")} p JOIN {source("prc_chrg_tp")} t ON t.rec_id = p.prc_chrg_tp_id
    WHERE p.prc_chrg_tp_id IN (1, 2))"""
_CURRENT_MSISDNS = f"(FROM {source('msisdn_change_hstr')} WHERE is_current_record = 1)"
_ITEMS_WITH_PARENT = (
    f"(SELECT i.*, p.prnt_prod_id FROM {ITEMS} i LEFT JOIN prod p USING (prod_id))"
)


def item_attribute_sql(attribute_id: int) -> str:
    """Build a subquery for the active rows of an item attribute."""
    return f"(FROM {source('cust_ord_item_char_val')} WHERE is_actv = 1 AND char_id = {attribute_id})"


def latest_order_attribute_sql(attribute_id: int) -> str:
    """Build a subquery for the latest active row of an attribute for each order."""
    return f"""(FROM {source("cust_ord_char_val")} WHERE is_actv = 1 AND char_id = {attribute_id}
        QUALIFY rec_id = max(rec_id) OVER (PARTITION BY cust_ord_id))"""


SALES_ORDER_LINES = f"""
SELECT cust_ord_item_id, cust_ord_id, bsn_inter_id, o.ord_st_id, o.bsn_flow_spec_id, o.sale_cnl_id, o.item_cnt,
    ord_item_st_id, new_cust_bill_acct_id, cust_bill_acct_id, cust_acct_id, new_cust_acct_id, prod_id,
    i.prod_ofr_id, cust_ord_item_tp_id, i.prod_spec_id AS coi_prod_spec_id, cust_id, new_cust_id, ord_trans_tp_id,
    ord_item_actn_tp_id, ofr_name, prod_num, cdate AS coi_cdate, cuser AS coi_cuser, udate AS coi_udate,
    uuser AS coi_uuser, actvt_date, inst_addr_id, new_inst_addr_id, bill_addr_id, new_bill_addr_id, qty,
    bs_prc_init, bs_prc_prd, bs_prc_usg, tax_bs_prc_init, tax_bs_prc_prd, tax_bs_prc_usg, req_dlv_date,
    actl_dlv_date, is_need_shpmt, coalesce(dlv_st, 'Order Creation') AS dlv_st, dlv_trk_link, dlv_trk_num,
    i.is_slct, prod_name, b.bsn_inter_spec_id, b.bsn_inter_st_id, b.bsn_inter_rsn_tp_id,
    b.sale_cnl_id AS bi_sale_cnl_id, act.name AS ord_item_actn_tp_name, act.shrt_code AS ord_item_actn_tp_shrt_code,
    flow.shrt_code AS bsn_flow_spec, kind.name AS bsn_inter_spec, b_status.name AS bsn_inter_st,
    i_status.name AS ord_item_st, o_status.name AS ord_st
FROM {ITEMS} i
JOIN {source("cust_ord")} o ON o.rec_id = i.cust_ord_id
JOIN {SALE_INTERACTIONS} b ON b.rec_id = i.bsn_inter_id
JOIN {source("ord_item_actn_tp")} act ON act.rec_id = i.ord_item_actn_tp_id
JOIN {source("ord_item_st")} i_status ON i_status.rec_id = i.ord_item_st_id
JOIN {source("bsn_flow_spec")} flow ON flow.rec_id = o.bsn_flow_spec_id
JOIN {source("ord_st")} o_status ON o_status.rec_id = o.ord_st_id
JOIN {source("bsn_inter_spec")} kind ON kind.rec_id = b.bsn_inter_spec_id
JOIN {source("bsn_inter_st")} b_status ON b_status.rec_id = b.bsn_inter_st_id"""

ITEM_CATALOG_ENRICHMENT = f"""
SELECT i.cust_ord_item_id, offer.prod_spec_id, offer.prod_ofr_tp_id, offer.is_bndl, offer.st_id AS prod_ofr_st_id,
    spec.is_bill, spec.is_chrg, spec.is_inst_rqrd, spec.is_shpmt_rqrd, spec.st_id AS prod_spec_st_id,
    link.srvc_spec_id, service.name AS srvc_spec_name, c.party_role_id, c.party_id, c.cust_tp_id
FROM {ITEMS} i
LEFT JOIN {source("prod_ofr")} offer ON offer.rec_id = i.prod_ofr_id
LEFT JOIN {source("prod_spec")} spec ON spec.rec_id = offer.prod_spec_id
LEFT JOIN {source("prod_spec_srvc_spec")} link ON link.prod_spec_id = offer.prod_spec_id AND link.is_actv = 1
LEFT JOIN {source("srvc_spec")} service ON service.rec_id = link.srvc_spec_id
LEFT JOIN cust c ON c.cust_id = i.cust_id"""

ORDER_LATEST_ATTRIBUTES = f"""
SELECT o.rec_id AS cust_ord_id, referral.char_id AS gnl_char_id, referral.val AS refer_val,
    code.shrt_code AS refer_shrt_code, porting.val AS mnp_val
FROM {source("cust_ord")} o
LEFT JOIN {latest_order_attribute_sql(420)} referral ON referral.cust_ord_id = o.rec_id
LEFT JOIN {source("gnl_char")} code ON code.rec_id = referral.char_id
LEFT JOIN {latest_order_attribute_sql(526)} porting ON porting.cust_ord_id = o.rec_id"""

ORDER_FIRST_BROADBAND_PROVIDER = f"""
SELECT rec_id, cust_ord_id, nullif(nullif(val, ''), '""') AS bb_provider
FROM {source("cust_ord_char_val")}
WHERE char_id = 10016 AND is_actv = 1
QUALIFY rank() OVER (PARTITION BY cust_ord_id ORDER BY coalesce(udate, cdate) NULLS LAST) = 1"""

ITEM_PORTING_ATTRIBUTES = f"""
SELECT cust_ord_item_id, origin.val AS mnp_provider, destination.val AS mnp_new_provider
FROM (SELECT DISTINCT cust_ord_item_id FROM cust_ord_item)
LEFT JOIN {item_attribute_sql(527)} origin USING (cust_ord_item_id)
LEFT JOIN {item_attribute_sql(63)} destination USING (cust_ord_item_id)"""

ITEM_ATTRIBUTE_PIVOT = f"""
SELECT cust_ord_item_id, max(val) FILTER (char_id = 527) AS mnp_provider,
    max(val) FILTER (char_id = 591) AS mobile_provider, max(val) FILTER (char_id = 63) AS mnp_new_provider,
    count(*) AS value_count
FROM {source("cust_ord_item_char_val")}
WHERE is_actv = 1 AND char_id IN (527, 591, 63) AND cust_ord_item_id IS NOT NULL
GROUP BY cust_ord_item_id"""


def _with_msisdn(items_sql: str) -> str:
    return f"""(
    SELECT i.*, coalesce(i.prnt_prod_id, i.prod_id) AS line_prod_id, n.msisdn_number
    FROM {items_sql} i
    LEFT JOIN {_CURRENT_MSISDNS} n
        ON n.bill_acct_id = i.cust_bill_acct_id AND n.prod_id = coalesce(i.prnt_prod_id, i.prod_id))"""


def _with_provider(items_sql: str) -> str:
    return f"""(
    SELECT i.*, if(mobile.val IS NULL AND product_category = 'BROADBAND', bb_provider, mobile.val) AS provider,
        CASE WHEN provider IS NOT NULL AND product_category = 'BROADBAND' THEN 1
             WHEN regexp_full_match(mark.val, ' *[+-]?[0-9]+ *') THEN try_cast(mark.val AS INT) END AS is_mnp
    FROM {items_sql} i
    LEFT JOIN {item_attribute_sql(591)} mobile ON mobile.cust_ord_item_id = i.cust_ord_item_id
    LEFT JOIN ({ORDER_FIRST_BROADBAND_PROVIDER}) broadband ON broadband.cust_ord_id = i.cust_ord_id
    LEFT JOIN {latest_order_attribute_sql(526)} mark ON mark.cust_ord_id = i.cust_ord_id)"""


def _with_price(items_sql: str) -> str:
    return f"""(
    WITH priced AS MATERIALIZED (FROM {items_sql} JOIN {_PRICES} USING (prod_id)),
    bundles AS (SELECT prnt_prod_id AS prod_id, sum(coalesce(own_prc, 0)) AS total FROM priced GROUP BY ALL)
    SELECT p.*, if(own_prc IS NULL AND offer.is_bndl = 1, total, own_prc)::DECIMAL(28, 4) AS activation_prc
    FROM priced p
    LEFT JOIN bundles ON bundles.prod_id = p.prod_id
    LEFT JOIN {source("prod_ofr")} offer ON offer.rec_id = p.prod_ofr_id)"""


ITEM_CURRENT_MSISDN = f"""
SELECT cust_ord_item_id, cust_bill_acct_id, line_prod_id, msisdn_number FROM {_with_msisdn(_ITEMS_WITH_PARENT)}"""

ITEM_PROVIDER_PORTABILITY = f"""
SELECT cust_ord_item_id, product_category, provider, is_mnp
FROM {_with_provider(f"(FROM {ITEMS} LEFT JOIN ({PRODUCT_LABELS}) USING (prod_id))")}"""

ITEM_ACTIVATION_PRICE = f"""
SELECT cust_ord_item_id, price_rec_id, prod_id, prnt_prod_id, prc_chrg_tp_name, activation_prc
FROM {_with_price(_ITEMS_WITH_PARENT)}"""

PRODUCT_CONDO_UNITS = """
SELECT DISTINCT p.prod_id, a.condo_unit_id, a.udate
FROM prod p
LEFT JOIN addr a ON a.row_id = p.prod_id AND addr_tp_id = 1 AND data_tp_id = 20 AND condo_unit_id IS NOT NULL"""

PRODUCT_LATEST_CONDO_UNIT = f"""{PRODUCT_CONDO_UNITS}
QUALIFY rank() OVER (PARTITION BY p.prod_id ORDER BY a.udate DESC NULLS LAST) = 1"""


def _sales_batch_sql(summary_sql: str) -> str:
    plans = f"(SELECT DISTINCT prod_id, plan_prod_id AS prnt_prod_id, product_category FROM ({summary_sql}))"
    lines = f"(FROM ({SALES_ORDER_LINES}) LEFT JOIN {plans} USING (prod_id))"
    return f"""
    SELECT * EXCLUDE (price_rec_id, own_prc, line_prod_id, mnp_val, udate)
    FROM {_with_provider(_with_msisdn(_with_price(lines)))}
    LEFT JOIN ({ITEM_CATALOG_ENRICHMENT}) USING (cust_ord_item_id)
    LEFT JOIN ({ITEM_PORTING_ATTRIBUTES}) USING (cust_ord_item_id)
    LEFT JOIN ({ORDER_LATEST_ATTRIBUTES}) USING (cust_ord_id)
    LEFT JOIN ({PRODUCT_LATEST_CONDO_UNIT}) USING (prod_id)"""


_OUTPUT_COLUMNS = """cust_ord_item_id, cust_ord_id, bsn_inter_id, sale_cnl_id, cust_bill_acct_id, prod_id, prod_ofr_id,
    cust_id, coi_cdate, coi_udate, qty, bs_prc_init, bs_prc_prd, bs_prc_usg, dlv_st, bi_sale_cnl_id,
    ord_item_actn_tp_name, ord_item_actn_tp_shrt_code, bsn_flow_spec, bsn_inter_spec, bsn_inter_st, ord_item_st,
    ord_st, prod_spec_id, prod_ofr_tp_id, is_bndl, prod_ofr_st_id, is_bill, is_chrg, is_inst_rqrd, is_shpmt_rqrd,
    prod_spec_st_id, srvc_spec_id, srvc_spec_name, party_role_id, party_id, cust_tp_id, gnl_char_id, refer_val,
    refer_shrt_code, mnp_provider, mnp_new_provider, product_category, prnt_prod_id, msisdn_number, provider,
    is_mnp, condo_unit_id, prc_chrg_tp_name, activation_prc"""

SALES_BATCH = _sales_batch_sql(PRODUCT_SUMMARY_ROWS)

_BATCHES = at_previous_run(SALES_BATCH), _sales_batch_sql(PRODUCT_SUMMARY_JOB)

SALES_FACT = table_after_two_runs(*_BATCHES, "cust_ord_item_id")

SALES_FACT_ROWS = f"SELECT {_OUTPUT_COLUMNS} FROM ({SALES_BATCH})"

SALES_FACT_JOB = f"""
SELECT {_OUTPUT_COLUMNS},
    effective_from_date, effective_to_date, is_current_record, sys_effective_from_date, sys_effective_to_date
FROM ({history_after_two_runs(*_BATCHES, "cust_ord_item_id", "coi_udate", "coi_cdate")})"""

SALES_REJECTED_ITEMS = f"""
FROM (SELECT cust_ord_item_id, cust_ord_id,
    CASE WHEN NOT EXISTS (FROM {source("cust_ord")} WHERE rec_id = i.cust_ord_id) THEN 'no_order'
         WHEN NOT EXISTS (FROM {source("bsn_inter")} WHERE rec_id = i.bsn_inter_id) THEN 'no_interaction'
         WHEN NOT EXISTS (FROM {SALE_INTERACTIONS} WHERE rec_id = i.bsn_inter_id) THEN 'not_a_sale'
         WHEN cust_ord_item_id NOT IN (SELECT cust_ord_item_id FROM ({SALES_ORDER_LINES})) THEN 'unknown_code'
         WHEN NOT EXISTS (FROM {_PRICES} p WHERE p.prod_id = i.prod_id) THEN 'no_price' END AS reason
    FROM {ITEMS} i)
WHERE reason IS NOT NULL"""

ITEM_FACT_RESTARTABLE_LOAD = f"""
SELECT cust_ord_item_id, cust_ord_id, cust_id, prod_id, ord_item_st_id, dlv_st, bs_prc_prd, udate, etl_date,
    first_batch, last_batch, load_count
FROM {ITEMS} JOIN (
    SELECT cust_ord_item_id, min(year(etl_date))::INT AS first_batch, max(year(etl_date))::INT AS last_batch,
        count(DISTINCT year(etl_date)) AS load_count
    FROM cust_ord_item GROUP BY ALL
) USING (cust_ord_item_id)"""


def history_sql(table: str, key: str, tracked: str, reported: str) -> str:
    """Build a query for the SCD Type 2 history of an extract that has multiple versions per key."""
    return f"""
    WITH states AS (SELECT DISTINCT *, row({tracked}) AS state FROM {table}),
    changes AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {key} ORDER BY etl_date))
    SELECT {key}, {reported}, coalesce(udate, cdate) AS effective_from_date, lead(udate) OVER w AS effective_to_date,
        (lead(etl_date) OVER w IS NULL)::INT AS is_current_record, etl_date AS sys_effective_from_date,
        lead(etl_date) OVER w AS sys_effective_to_date
    FROM changes WINDOW w AS (PARTITION BY {key} ORDER BY etl_date)"""


ITEM_HISTORY_BACKFILL = history_sql(
    "cust_ord_item",
    "cust_ord_item_id",
    tracked="*COLUMNS(* EXCLUDE (etl_date))",
    reported="cust_id, prod_id, ord_item_st_id, dlv_st, bs_prc_prd",
)

ITEM_CUSTOMER_POINT_IN_TIME = f"""
SELECT cust_ord_item_id, i.cust_id, cdate, st_id_cust, cust_tp_id, effective_from_date, sys_effective_from_date
FROM {ITEMS} i
LEFT JOIN dwd_hstr_customer h
    ON h.cust_id = i.cust_id AND effective_from_date <= cdate AND cdate < coalesce(effective_to_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY cust_ord_item_id
    ORDER BY sys_effective_from_date DESC, effective_from_date DESC, st_id_cust DESC NULLS LAST,
        cust_tp_id DESC NULLS LAST) = 1"""
