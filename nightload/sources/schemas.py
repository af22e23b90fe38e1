"""Schemas of the staging extracts and the source tables they contain."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_EXTRACT_COLUMNS = {
    "party": """
        party_id party_tp_id st_id frst_name mname lst_name nick_name edu_id brth_date brth_plc
        gendr_id mrtl_st_id mthr_name fthr_name scl_secr_num occp_id incm_lvl_id nat_id org_name
        org_tp_id tax_id tax_ofc sdate edate cdate cuser udate uuser email mobile_phone fax
        home_phone facebook_url linkedin_url wrk_phone refer_code etl_date""",
    "cust": "cust_id party_id st_id cust_tp_id new_cust_id cust_since party_role_id etl_date",
    "cust_acct": "cust_acct_id cust_id acct_tp_id acct_sub_tp_id etl_date",
    "addr": """
        addr_id row_id city_id city_name cntry_id cntry_name condo_unit_id addr_tp_id data_tp_id
        udate etl_date""",
    "cust_detail": """
        rec_id src_table cust_id web_acq_source web_acq_medium web_acq_campaign cdate ntf_topic_id
        is_slct is_actv src_cust_id trgt_cust_id st_id src_alt_val trgt_alt_val cust_acct_id
        party_id pref_lang_id ntf_pref_lang_id etl_date""",
    "prod": """
        prod_id prnt_prod_id trans_prod_id bill_acct_id prod_ofr_id st_id cdate udate name
        frst_actv_date prod_actv_date edate etl_date""",
    "prod_detail": """
        rec_id src_table prod_id calc_prod_ofr_prc_val prc_chrg_tp_id prod_id1 prod_id2 srvc_spec_id
        srvc_id rsrc_spec_id rsrc_id bill_acct_id msisdn_number is_current_record etl_date""",
    "ord_head": """
        rec_id src_table ord_st_id bsn_flow_spec_id sale_cnl_id item_cnt bsn_inter_spec_id
        bsn_inter_st_id bsn_inter_rsn_tp_id etl_date""",
    "cust_ord_item": """
        cust_ord_item_id cust_ord_id bsn_inter_id cust_id new_cust_id cust_bill_acct_id
        new_cust_bill_acct_id cust_acct_id new_cust_acct_id prod_id prod_ofr_id prod_spec_id
        cust_ord_item_tp_id ord_trans_tp_id ord_item_actn_tp_id ofr_name prod_name prod_num
        inst_addr_id new_inst_addr_id bill_addr_id new_bill_addr_id qty bs_prc_init bs_prc_prd
        bs_prc_usg tax_bs_prc_init tax_bs_prc_prd tax_bs_prc_usg is_slct is_need_shpmt req_dlv_date
        cdate cuser udate uuser ord_item_st_id actvt_date actl_dlv_date dlv_st dlv_trk_num
        dlv_trk_link etl_date""",
    "char_val": "rec_id src_table cust_ord_id cust_ord_item_id char_id val is_actv cdate udate etl_date",
    "ref_data": """
        rec_id src_table name shrt_code ent_code_name prod_spec_id prod_ofr_tp_id is_bndl st_id
        is_quote_tmplt is_bill is_chrg is_inst_rqrd is_shpmt_rqrd srvc_spec_id is_actv prod_ofr_id
        lang ntf_topic_id is_slct""",
    "dwd_hstr_customer": """
        cust_id party_id st_id_cust cust_tp_id frst_name lst_name email mobile_phone cdate_party
        udate_party cust_acq_id is_actv_cust_acq etl_date effective_from_date effective_to_date
        is_current_record sys_effective_from_date sys_effective_to_date""",
}

# Extracts from the source system: everything except the legacy warehouse history.
SOURCE_EXTRACTS = [
    extract for extract in _EXTRACT_COLUMNS if extract != "dwd_hstr_customer"
]

_CODE_COLUMNS = ["name", "shrt_code"]
_ATTRIBUTE_COLUMNS = ["char_id", "val", "is_actv", "cdate", "udate"]

# Extracts that union several narrow source tables, with each table's columns. src_table is the discriminator column.
STACKED_SOURCES = {
    "cust_detail": {
        "apl_user": ["party_id", "pref_lang_id", "ntf_pref_lang_id", "st_id"],
        "credit_card_cust_acct": ["cust_acct_id"],
        "cust_acq": [
            "cust_id",
            "web_acq_source",
            "web_acq_medium",
            "web_acq_campaign",
            "cdate",
        ],
        "cust_cmmnc_pref": ["cust_id", "ntf_topic_id", "is_slct", "is_actv"],
        "gift_detail": ["src_cust_id", "trgt_cust_id"],
        "lylty_prg_memb": ["cust_id"],
        "refer_invit_hstr": ["src_cust_id", "st_id", "src_alt_val", "trgt_alt_val"],
    },
    "prod_detail": {
        "msisdn_change_hstr": [
            "prod_id",
            "bill_acct_id",
            "msisdn_number",
            "is_current_record",
        ],
        "prod_prc": ["prod_id", "calc_prod_ofr_prc_val", "prc_chrg_tp_id"],
        "prod_rel": ["prod_id1", "prod_id2"],
        "prod_rsrc": ["prod_id", "rsrc_id"],
        "prod_srvc": ["prod_id", "srvc_id"],
        "rsrc": ["rsrc_spec_id"],
        "srvc": ["srvc_spec_id"],
    },
    "ord_head": {
        "bsn_inter": [
            "bsn_inter_spec_id",
            "bsn_inter_st_id",
            "bsn_inter_rsn_tp_id",
            "sale_cnl_id",
        ],
        "cust_ord": ["ord_st_id", "bsn_flow_spec_id", "sale_cnl_id", "item_cnt"],
    },
    "char_val": {
        "cust_ord_char_val": ["cust_ord_id", *_ATTRIBUTE_COLUMNS],
        "cust_ord_item_char_val": ["cust_ord_item_id", *_ATTRIBUTE_COLUMNS],
    },
    "ref_data": {
        "bsn_flow_spec": _CODE_COLUMNS,
        "bsn_inter_spec": _CODE_COLUMNS,
        "bsn_inter_st": _CODE_COLUMNS,
        "cust_tp": _CODE_COLUMNS,
        "gnl_char": _CODE_COLUMNS,
        "gnl_st": _CODE_COLUMNS,
        "gnl_tp": [*_CODE_COLUMNS, "ent_code_name"],
        "lang": _CODE_COLUMNS,
        "ord_item_actn_tp": _CODE_COLUMNS,
        "ord_item_st": _CODE_COLUMNS,
        "ord_st": _CODE_COLUMNS,
        "prc_chrg_tp": _CODE_COLUMNS,
        "prod_ofr": [
            "prod_spec_id",
            "prod_ofr_tp_id",
            "is_bndl",
            "st_id",
            "is_quote_tmplt",
        ],
        "prod_ofr_lang": ["prod_ofr_id", "lang", "name"],
        "prod_spec": ["is_bill", "is_chrg", "is_inst_rqrd", "is_shpmt_rqrd", "st_id"],
        "prod_spec_srvc_spec": ["prod_spec_id", "srvc_spec_id", "is_actv"],
        "srvc_spec": _CODE_COLUMNS,
        "syst_cmmnc_pref": ["ntf_topic_id", "is_slct", "is_actv"],
    },
}

EXTRACT_OF_SOURCE = {
    source: extract
    for extract, sources in STACKED_SOURCES.items()
    for source in sources
}

# Junction tables, which have no primary key of their own in the source system.
LINK_SOURCES = ("prod_rel", "prod_rsrc", "prod_spec_srvc_spec", "prod_srvc")

# Deduplication keys for extracts that deliver a new version of a record whenever it changes.
DEDUP_KEYS = {"party": "party_id", "cust_ord_item": "cust_ord_item_id"}

_TYPE_OVERRIDES = {
    "cust_since": TimestampNTZType(),
    "item_cnt": LongType(),
    "prod_id1": LongType(),
    "prod_id2": LongType(),
    "qty": LongType(),
    "st_id_cust": LongType(),
    "tax_id": StringType(),
}


def _infer_column_type(name: str) -> DataType:
    """Infer a column's data type from the source system's naming convention."""
    words = name.split("_")
    if name in _TYPE_OVERRIDES:
        return _TYPE_OVERRIDES[name]
    if words[-1] == "id":
        return LongType()
    if words[0] == "is":
        return IntegerType()
    if any(word.endswith("date") for word in words):
        return TimestampNTZType()
    return DecimalType(18, 4) if "prc" in words else StringType()


SCHEMAS = {
    extract: StructType(
        [StructField(name, _infer_column_type(name)) for name in columns.split()]
    )
    for extract, columns in _EXTRACT_COLUMNS.items()
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: StructType, name: str) -> None:
    """Raise ``SchemaMismatchError`` if a schema column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatchError(f"{name}: {'; '.join(errors)}")


def require_castable(df: DataFrame, schema: StructType, name: str) -> None:
    """Raise ``SchemaMismatchError`` if a schema column is missing or cannot be cast without changing its values."""

    def is_castable(actual: DataType | None, expected: DataType) -> bool:
        if isinstance(expected, NumericType):
            is_exact = isinstance(actual, IntegralType | DecimalType)
            return is_exact and getattr(actual, "scale", 0) <= getattr(
                expected, "scale", 0
            )
        return actual == expected or (actual, expected) == (
            DateType(),
            TimestampNTZType(),
        )

    types = {field.name: field.dataType for field in df.schema}
    incompatible = StructType(
        [
            field
            for field in schema
            if not is_castable(types.get(field.name), field.dataType)
        ]
    )
    require_columns(df, incompatible, name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform external data to a schema: drop extra columns, fill missing ones with null and cast types."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
    )
