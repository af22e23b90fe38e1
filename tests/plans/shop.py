"""Minimal synthetic staging data required to run the customer, product and sales loads."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from nightload.plans.sales.lines import REQUIRED_CODE_LOOKUPS
from tests.support import write_staging

PLAN, ADD_ON = 5, 6

# Rows with this extract date are visible only to the latest run.
REFERENCE_TIME = datetime(2024, 10, 1)

_BASE_TABLES = {
    **{table: [{"rec_id": 2}] for table in REQUIRED_CODE_LOOKUPS},
    "prod_ofr": [
        {"rec_id": PLAN, "is_quote_tmplt": 1, "prod_ofr_tp_id": 8},
        {"rec_id": ADD_ON},
    ],
    "cust_ord": [
        {"rec_id": 1, "ord_st_id": 2, "bsn_flow_spec_id": 2, "sale_cnl_id": 4}
    ],
    "bsn_inter": [{"rec_id": 2, "bsn_inter_spec_id": 2, "bsn_inter_st_id": 2}],
    "prc_chrg_tp": [{"rec_id": 2, "name": "Monthly"}],
    "gnl_st": [{"rec_id": 1}],
    "gnl_tp": [{"rec_id": 1}],
    "cust_tp": [{"rec_id": 1, "name": "Private", "shrt_code": "Private"}],
}


def write_shop_staging(folder: Path, **tables: list[dict]) -> str:
    return write_staging(folder, **_BASE_TABLES | tables)


def customer(key: int, **columns) -> dict:
    return {"cust_id": key, "party_id": key, "st_id": 1, "cust_tp_id": 1} | columns


def party(key: int, **columns) -> dict:
    return {"party_id": key, "party_tp_id": 1} | columns


def product(key: int, offer_id: int = PLAN, **columns) -> dict:
    return {
        "prod_id": key,
        "prod_ofr_id": offer_id,
        "bill_acct_id": key,
        "st_id": 10606,
    } | columns


def make_order_item(key: int, **columns) -> dict:
    foreign_keys = {
        "cust_ord_id": 1,
        "bsn_inter_id": 2,
        "ord_item_actn_tp_id": 2,
        "ord_item_st_id": 2,
        "prod_id": 1,
    }
    return {"cust_ord_item_id": key} | foreign_keys | columns


def price(product_id: int, amount: int, **columns) -> dict:
    return {
        "prod_id": product_id,
        "prc_chrg_tp_id": 2,
        "calc_prod_ofr_prc_val": Decimal(amount),
    } | columns
