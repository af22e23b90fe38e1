"""DuckDB SQL reference queries for the customer outputs."""

from nightload.sources.sql import (
    LATEST_RUN,
    PARTIES,
    at_previous_run,
    history_after_two_runs,
    source,
    table_after_two_runs,
)

CUSTOMER_PROFILE_LOOKUP = f"""
SELECT c.cust_id, c.party_id, c.st_id AS st_id_cust, c.cust_tp_id, c.new_cust_id, c.cust_since,
    p.* EXCLUDE (party_id, etl_date) RENAME (st_id AS st_id_party, sdate AS sdate_party, edate AS edate_party,
        cdate AS cdate_party, cuser AS cuser_party, udate AS udate_party, uuser AS uuser_party),
    status.name AS st, kind.name AS cust_tp, party_kind.name AS party_tp
FROM cust c
JOIN {PARTIES} p ON p.party_id = c.party_id
JOIN {source("gnl_st")} status ON status.rec_id = c.st_id
JOIN {source("cust_tp")} kind ON kind.rec_id = c.cust_tp_id
JOIN {source("gnl_tp")} party_kind ON party_kind.rec_id = p.party_tp_id"""

CUSTOMER_ACCOUNT_CARD_COUNTS = f"""
SELECT cust_id,
    (SELECT nullif(count(*), 0) FROM cust_acct a WHERE a.cust_id = c.cust_id) AS cust_acct_count,
    (SELECT nullif(count(*), 0) FROM cust_acct a JOIN {source("credit_card_cust_acct")} USING (cust_acct_id)
     WHERE a.cust_id = c.cust_id) AS credit_card_count
FROM cust c"""

CUSTOMER_LATEST_DETAILS = f"""
SELECT c.cust_id, city_id, city_name, cntry_id, cntry_name, web_acq_source, web_acq_medium, web_acq_campaign
FROM cust c
LEFT JOIN (FROM addr QUALIFY addr_id = max(addr_id) OVER (PARTITION BY row_id)) a ON a.row_id = c.cust_id
LEFT JOIN (FROM {source("cust_acq")} QUALIFY rec_id = max(rec_id) OVER (PARTITION BY cust_id)) w
    ON w.cust_id = c.cust_id"""

CUSTOMER_ACTIVITY_FLAGS = f"""
SELECT cust_id,
    (EXISTS (FROM {source("lylty_prg_memb")} m WHERE m.cust_id = c.cust_id))::INT AS is_prg_memb,
    (EXISTS (FROM {source("gift_detail")} WHERE src_cust_id = c.cust_id AND trgt_cust_id IS NOT NULL))::INT AS is_gift,
    (EXISTS (FROM {source("refer_invit_hstr")} i
        WHERE src_cust_id = c.cust_id AND i.st_id = 10751 AND src_alt_val <> trgt_alt_val))::INT AS is_referral
FROM cust c"""

CUSTOMER_PREFERENCE_FLAGS = f"""
WITH own AS (SELECT cust_id, ntf_topic_id, is_slct FROM {source("cust_cmmnc_pref")} WHERE is_actv = 1),
defaults AS (SELECT list((ntf_topic_id, is_slct)) AS choices FROM {source("syst_cmmnc_pref")} WHERE is_actv = 1),
defaulted AS (SELECT cust_id, unnest((FROM defaults)) AS choice FROM cust ANTI JOIN own USING (cust_id)),
choices AS (FROM own UNION ALL SELECT cust_id, choice[1], choice[2] FROM defaulted)
SELECT cust_id,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 10000), 0) AS is_marketing,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 30000), 0) AS is_referral_t,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 70000), 0) AS is_cc_expire,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 110000), 0) AS is_usage_75,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 110001), 0) AS is_usage_90,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 110002), 0) AS is_usage_100,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 50000), 0) AS is_transaction_confirmation,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 90000), 0) AS is_roaming_zone_change,
    coalesce(max(is_slct) FILTER (ntf_topic_id = 40000), 0) AS is_fair_data
FROM cust LEFT JOIN choices USING (cust_id)
GROUP BY cust_id"""

CUSTOMER_USER_LANGUAGES = f"""
SELECT c.cust_id, u.pref_lang_id, u.ntf_pref_lang_id, spoken.name AS pref_lang, notified.name AS ntf_pref_lang,
    coalesce(u.st_id BETWEEN 174 AND 178, false)::INT AS invalid_email
FROM cust c
LEFT JOIN (FROM {source("apl_user")} QUALIFY rec_id = max(rec_id) OVER (PARTITION BY party_id)) u
    ON u.party_id = c.party_id
LEFT JOIN {source("lang")} spoken ON spoken.rec_id = u.pref_lang_id
LEFT JOIN {source("lang")} notified ON notified.rec_id = u.ntf_pref_lang_id"""

CUSTOMER_BATCH = f"""
FROM ({CUSTOMER_PROFILE_LOOKUP})
JOIN ({CUSTOMER_ACCOUNT_CARD_COUNTS}) USING (cust_id)
JOIN ({CUSTOMER_LATEST_DETAILS}) USING (cust_id)
JOIN ({CUSTOMER_ACTIVITY_FLAGS}) USING (cust_id)
JOIN ({CUSTOMER_PREFERENCE_FLAGS}) USING (cust_id)
JOIN ({CUSTOMER_USER_LANGUAGES}) USING (cust_id)"""

_BATCHES = at_previous_run(CUSTOMER_BATCH), CUSTOMER_BATCH
_EXCLUDED_COLUMNS = """mname, nick_name, edu_id, brth_plc, gendr_id, mrtl_st_id, mthr_name, fthr_name, scl_secr_num,
    occp_id, incm_lvl_id, nat_id, org_tp_id, tax_id, tax_ofc, cuser_party, fax, facebook_url, linkedin_url, wrk_phone"""
_VERSION_COLUMNS = "effective_from_date, effective_to_date, is_current_record, sys_effective_from_date, sys_effective_to_date"

CUSTOMER_DIMENSION = table_after_two_runs(*_BATCHES, "cust_id")

CUSTOMER_DIMENSION_ROWS = (
    f"SELECT * EXCLUDE ({_EXCLUDED_COLUMNS}) FROM ({CUSTOMER_BATCH})"
)

CUSTOMER_DIMENSION_JOB = f"""
SELECT * EXCLUDE ({_EXCLUDED_COLUMNS}, {_VERSION_COLUMNS}), sys_effective_from_date AS etl_date, {_VERSION_COLUMNS}
FROM ({history_after_two_runs(*_BATCHES, "cust_id", "udate_party", "cdate_party")})"""

_CONTACT_COLUMNS = """cust_id, party_id, st_id_cust, cust_tp_id, frst_name, lst_name, email, mobile_phone,
    cdate_party, udate_party"""
_CONTACT_CTES = f"""
WITH staged AS (
    SELECT cust_id, party_id, c.st_id AS st_id_cust, cust_tp_id, frst_name, lst_name, email, mobile_phone,
        cdate AS cdate_party, udate AS udate_party
    FROM cust c JOIN {PARTIES} USING (party_id)),
stamped AS (SELECT *, {LATEST_RUN} AS etl_date FROM staged),
stored AS (SELECT {_CONTACT_COLUMNS}, etl_date FROM dwd_hstr_customer WHERE is_current_record = 1),
changed AS (FROM staged EXCEPT SELECT {_CONTACT_COLUMNS} FROM stored)"""

CUSTOMER_CHANGED_ROWS = f"""{_CONTACT_CTES}
SELECT *, if(cust_id IN (SELECT cust_id FROM stored), 'changed', 'new') AS change_kind FROM changed"""

CUSTOMER_UPSERT = f"""{_CONTACT_CTES}
SELECT *, if(cust_id IN (SELECT cust_id FROM stored), 'updated', 'inserted') AS merge_action FROM stamped
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN staged USING (cust_id)"""

CUSTOMER_UPDATE_ONLY = f"""{_CONTACT_CTES}
FROM stamped SEMI JOIN stored USING (cust_id) UNION ALL FROM stored ANTI JOIN staged USING (cust_id)"""

CUSTOMER_INSERT_ONLY = f"""{_CONTACT_CTES}
FROM stored UNION ALL FROM stamped ANTI JOIN stored USING (cust_id)"""

CUSTOMER_HISTORY_APPLY = f"""{_CONTACT_CTES}
SELECT {_CONTACT_COLUMNS}, etl_date, {_VERSION_COLUMNS}, 'kept' AS row_action
FROM dwd_hstr_customer WHERE is_current_record <> 1 OR cust_id NOT IN (SELECT cust_id FROM changed)
UNION ALL
SELECT {_CONTACT_COLUMNS}, etl_date, effective_from_date, ending, 0, sys_effective_from_date, {LATEST_RUN}, 'closed'
FROM dwd_hstr_customer JOIN (SELECT cust_id, udate_party AS ending FROM changed) USING (cust_id)
WHERE is_current_record = 1
UNION ALL
SELECT *, {LATEST_RUN}, coalesce(udate_party, cdate_party), NULL, 1, {LATEST_RUN}, NULL, 'opened' FROM changed"""

CUSTOMER_HISTORY_COMPACTION = f"""
WITH periods AS (
    SELECT {_CONTACT_COLUMNS}, dense_rank() OVER (ORDER BY {_CONTACT_COLUMNS}) AS state, effective_from_date,
        sys_effective_from_date AS since, greatest(since, coalesce(sys_effective_to_date, 'infinity')) AS until
    FROM dwd_hstr_customer),
openings AS (
    SELECT DISTINCT state, since AS opening FROM periods p
    WHERE NOT EXISTS (FROM periods o WHERE o.state = p.state AND o.since < p.since AND o.until >= p.since))
SELECT {_CONTACT_COLUMNS}, min(effective_from_date) AS effective_from_date, opening AS sys_effective_from_date,
    nullif(max(until), 'infinity') AS sys_effective_to_date, count(*) AS merged_rows
FROM periods p ASOF JOIN openings o ON o.state = p.state AND o.opening <= p.since
GROUP BY ALL"""

CUSTOMER_AS_OF_SNAPSHOT = f"""
SELECT DISTINCT {_CONTACT_COLUMNS}, effective_from_date, sys_effective_from_date
FROM dwd_hstr_customer
WHERE sys_effective_from_date <= '2024-01-05' AND effective_from_date <= '2023-12-31'
    AND coalesce(CASE WHEN sys_effective_to_date <= '2024-01-05' THEN effective_to_date END > '2023-12-31', true)"""

CUSTOMER_HISTORY_REPAIR = f"""
WITH versions AS (
    SELECT *, coalesce(effective_from_date, udate_party, cdate_party, sys_effective_from_date) AS began
    FROM dwd_hstr_customer
    QUALIFY row_number() OVER (PARTITION BY cust_id, sys_effective_from_date
        ORDER BY began DESC, etl_date DESC, {_CONTACT_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1)
SELECT {_CONTACT_COLUMNS}, etl_date, began AS effective_from_date,
    CASE WHEN later_start IS NOT NULL THEN greatest(began, later_start) END AS effective_to_date,
    (later_load IS NULL)::INT AS is_current_record, sys_effective_from_date, later_load AS sys_effective_to_date
FROM versions v, LATERAL (
    SELECT min(l.began) AS later_start, min(l.sys_effective_from_date) AS later_load FROM versions l
    WHERE l.cust_id = v.cust_id AND l.sys_effective_from_date > v.sys_effective_from_date)"""

CUSTOMER_ERASURE_JOB = """
WITH customers AS (
    SELECT cust_id FROM cust WHERE st_id = 104
    UNION (SELECT cust_id FROM dwd_hstr_customer EXCEPT SELECT cust_id FROM cust)),
owners AS (SELECT party_id, cust_id FROM cust UNION SELECT party_id, cust_id FROM dwd_hstr_customer),
parties AS (SELECT party_id FROM owners EXCEPT SELECT party_id FROM owners WHERE cust_id NOT IN (FROM customers))
SELECT table_name, key_id, count(*) AS row_count FROM (
    SELECT 'party' AS table_name, party_id AS key_id FROM party WHERE party_id IN (FROM parties)
    UNION ALL SELECT 'addr', addr_id FROM addr WHERE row_id IN (FROM customers)
    UNION ALL SELECT 'cust_detail', rec_id FROM cust_detail
    WHERE cust_id IN (FROM customers) OR src_cust_id IN (FROM customers) OR party_id IN (FROM parties)
        OR cust_acct_id IN (SELECT cust_acct_id FROM cust_acct SEMI JOIN customers USING (cust_id))
    UNION ALL SELECT 'dwd_hstr_customer', cust_id FROM dwd_hstr_customer
    WHERE cust_id IN (FROM customers) AND coalesce(frst_name, lst_name, email, mobile_phone) IS NOT NULL)
GROUP BY ALL"""
