"""Business rule tests on small datasets with hand-computed expected results. All test data is synthetic."""

from decimal import Decimal

from nightload.operators.history import LOAD_DATE_COLUMN
from nightload.plans.customer.contacts import customer_history_apply
from nightload.plans.customer.details import (
    customer_activity_flags,
    customer_preference_flags,
)
from nightload.plans.customer.dimension import customer_dimension_rows
from nightload.plans.customer.sql import CUSTOMER_BATCH
from nightload.plans.ingest import staging_extract_ingest
from nightload.plans.product.accounts import account_plan_resolution
from nightload.plans.product.assignment import (
    product_plan_assignment,
    product_plan_in_force,
)
from nightload.plans.sales.attributes import with_portability
from nightload.plans.sales.fact import sales_fact_rows
from nightload.plans.sales.lines import REQUIRED_CODE_LOOKUPS
from nightload.plans.sales.prices import item_activation_price
from nightload.plans.sales.quarantine import sales_rejected_items
from nightload.plans.sales.sql import SALES_BATCH
from nightload.sources.schemas import SCHEMAS
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, count_rows, day, frame, write_staging

PLAN, ADD_ON, SIM = 5, 6, 9
OFFERS = [
    {"rec_id": PLAN, "is_quote_tmplt": 1, "is_bndl": 1},
    {"rec_id": ADD_ON},
    {"rec_id": SIM},
]


def _make_product(
    key: int, offer_id: int, account: int | None = 1, status: int = 10606, **columns
) -> dict:
    return {
        "prod_id": key,
        "prod_ofr_id": offer_id,
        "bill_acct_id": account,
        "st_id": status,
        **columns,
    }


def test_defaults_apply_only_to_customers_without_active_preferences(spark, tmp_path):
    source = write_staging(
        tmp_path,
        cust=[{"cust_id": key} for key in (1, 2, 3)],
        cust_cmmnc_pref=[
            {"cust_id": 1, "ntf_topic_id": 10000, "is_slct": 0, "is_actv": 1},
            {"cust_id": 1, "ntf_topic_id": 10000, "is_slct": 1, "is_actv": 1},
            {"cust_id": 2, "is_actv": 1},
            {"cust_id": 3, "ntf_topic_id": 10000, "is_slct": 1, "is_actv": 0},
        ],
        syst_cmmnc_pref=[{"ntf_topic_id": 40000, "is_slct": 1, "is_actv": 1}],
    )
    flags_df = customer_preference_flags(spark, source)
    assert count_rows(
        flags_df, "cust_id", "is_marketing", "is_fair_data"
    ) == count_rows([(1, 1, 0), (2, 0, 0), (3, 0, 1)])


def test_self_invitation_does_not_count_as_referral(spark, tmp_path):
    invitee_emails = {1: "friend@example.org", 2: "me@example.org", 3: None}
    source = write_staging(
        tmp_path,
        cust=[{"cust_id": key} for key in invitee_emails],
        refer_invit_hstr=[
            {
                "src_cust_id": key,
                "st_id": 10751,
                "src_alt_val": "me@example.org",
                "trgt_alt_val": email,
            }
            for key, email in invitee_emails.items()
        ],
    )
    assert count_rows(
        customer_activity_flags(spark, source), "cust_id", "is_referral"
    ) == count_rows([(1, 1), (2, 0), (3, 0)])


def test_account_keeps_transferred_plans_and_top_ranked_original_plan(spark, tmp_path):
    products = [
        _make_product(1, PLAN, status=10699),
        _make_product(2, PLAN, status=10602),
        _make_product(3, PLAN, status=10603),
        _make_product(4, PLAN, status=10603),
        _make_product(5, PLAN, status=10699, trans_prod_id=1),
        _make_product(6, PLAN, status=10601, trans_prod_id=1),
        _make_product(7, PLAN, account=2, status=10699),
        _make_product(8, PLAN, account=None),
    ]
    source = write_staging(tmp_path, prod_ofr=OFFERS, prod=products)
    assert count_rows(account_plan_resolution(spark, source), "prod_id") == count_rows(
        zip([3, 5, 7])
    )


def test_plan_effective_period_includes_own_start_and_excludes_next_plan_start(
    spark, tmp_path
):
    plans = [
        _make_product(1, PLAN, frst_actv_date=day(10), prod_actv_date=day(12)),
        _make_product(
            2, PLAN, frst_actv_date=day(10), prod_actv_date=day(20), trans_prod_id=1
        ),
    ]
    expected_plan_by_date = {
        day(9): None,
        day(10): 1,
        day(19.999): 1,
        day(20): 2,
        day(366): None,
        None: None,
    }
    add_ons = [
        _make_product(100 + index, ADD_ON, cdate=created_at)
        for index, created_at in enumerate(expected_plan_by_date)
    ]
    source = write_staging(tmp_path, prod_ofr=OFFERS, prod=plans + add_ons)
    assert count_rows(
        product_plan_in_force(spark, source), "cdate", "plan_prod_id"
    ) == count_rows(expected_plan_by_date.items())


def test_plan_assignment_prefers_parent_then_relation_then_effective_plan(
    spark, tmp_path
):
    source = write_staging(
        tmp_path,
        prod_ofr=OFFERS,
        prod=[
            _make_product(1, PLAN, frst_actv_date=day(0)),
            _make_product(10, ADD_ON, cdate=day(5), prnt_prod_id=77),
            _make_product(11, ADD_ON, cdate=day(5)),
            _make_product(12, ADD_ON, cdate=day(5)),
            _make_product(13, SIM, cdate=day(5)),
        ],
        prod_rel=[{"prod_id1": 10, "prod_id2": 11}] * 2,
    )
    assert count_rows(product_plan_assignment(spark, source)) == count_rows(
        [
            (1, None, None),
            (10, 77, None),
            (11, 77, None),
            (12, 1, PLAN),
            (13, None, None),
        ]
    )


def test_unpriced_bundle_falls_back_to_sum_of_child_order_item_prices(spark, tmp_path):
    prices = [
        (1, None, 1),
        (2, Decimal("1.5"), 1),
        (2, Decimal(100), 3),
        (3, None, 1),
        (4, Decimal(50), 1),
    ]
    source = write_staging(
        tmp_path,
        prod_ofr=OFFERS,
        prc_chrg_tp=[{"rec_id": 1}, {"rec_id": 3}],
        prod=[
            _make_product(1, PLAN),
            *(_make_product(key, ADD_ON, prnt_prod_id=1) for key in (2, 3, 4)),
        ],
        prod_prc=[
            dict(zip(["prod_id", "calc_prod_ofr_prc_val", "prc_chrg_tp_id"], price))
            for price in prices
        ],
        cust_ord_item=[
            {
                "cust_ord_item_id": key,
                "prod_id": product_id,
                "prod_ofr_id": PLAN if product_id == 1 else ADD_ON,
            }
            for key, product_id in enumerate([1, 2, 2, 3, 5])
        ],
    )
    priced_df = item_activation_price(spark, source)
    assert count_rows(priced_df, "prod_id", "activation_prc") == count_rows(
        [(1, 3), (2, 1.5), (2, 1.5), (3, None)]
    )


def test_bundle_total_is_unaffected_by_join_fan_out_of_child_items(spark, tmp_path):
    code_ids = {f"{table}_id": 2 for table in REQUIRED_CODE_LOOKUPS}
    address_fields = {"row_id": 2, "addr_tp_id": 1, "data_tp_id": 20}
    source = write_staging(
        tmp_path,
        **{table: [{"rec_id": 2}] for table in [*REQUIRED_CODE_LOOKUPS, "prc_chrg_tp"]},
        prod_ofr=OFFERS,
        cust_ord=[{"rec_id": 7, **code_ids}],
        bsn_inter=[{"rec_id": 8, **code_ids}],
        prod=[_make_product(1, PLAN), _make_product(2, ADD_ON, prnt_prod_id=1)],
        prod_prc=[
            {"prod_id": 1, "prc_chrg_tp_id": 2},
            {"prod_id": 2, "prc_chrg_tp_id": 2, "calc_prod_ofr_prc_val": Decimal(10)},
        ],
        addr=[
            {"addr_id": unit_id, "condo_unit_id": unit_id, **address_fields}
            for unit_id in (31, 32)
        ],
        cust_ord_item_char_val=[{"cust_ord_item_id": 2, "char_id": 527, "is_actv": 1}]
        * 2,
        cust_ord_item=[
            {
                "cust_ord_item_id": key,
                "prod_id": key,
                "prod_ofr_id": offer_id,
                "cust_ord_id": 7,
                "bsn_inter_id": 8,
            }
            | code_ids
            for key, offer_id in [(1, PLAN), (2, ADD_ON)]
        ],
    )
    sales_counts = count_rows(
        sales_fact_rows(spark, source), "prod_id", "condo_unit_id", "activation_prc"
    )
    assert sales_counts == {(1, None, 10): 1, (2, 31, 10): 2, (2, 32, 10): 2}


def test_only_broadband_items_fall_back_to_broadband_provider(spark):
    cases = {
        ("BROADBAND", None, "Cable", "0"): ("Cable", 1),
        ("BROADBAND", "Cell", "Cable", None): ("Cell", 1),
        ("BROADBAND", None, None, " 0"): (None, 0),
        ("MOBILE", None, "Cable", "Y"): (None, None),
        (None, "Cell", "Cable", "01"): ("Cell", 1),
    }
    schema = "product_category string, mobile_provider string, bb_provider string, mnp_val string"
    items_df = frame(spark, schema, cases)
    assert count_rows(with_portability(items_df)) == count_rows(
        inputs + expected for inputs, expected in cases.items()
    )


def test_customer_landing_table_has_all_columns(spark, unruly, tmp_path):
    customer_dimension_rows(spark, unruly, tmp_path)
    landing_df = (
        Warehouse(spark, tmp_path)
        .table("dwd_pre_customer")
        .read()
        .drop(LOAD_DATE_COLUMN)
    )
    assert len(landing_df.columns) == 70
    assert_matches_sql(landing_df, CUSTOMER_BATCH, unruly)


def test_every_order_item_is_loaded_or_quarantined_with_all_columns(
    spark, unruly, tmp_path
):
    sales_counts = count_rows(
        sales_fact_rows(spark, unruly, tmp_path), "cust_ord_item_id"
    )
    rejected_counts = count_rows(
        sales_rejected_items(spark, unruly, tmp_path), "cust_ord_item_id"
    )
    assert count_rows(set(sales_counts)) + rejected_counts == count_rows(
        Staging(spark, unruly).latest("cust_ord_item"), "cust_ord_item_id"
    )

    warehouse = Warehouse(spark, tmp_path)
    landing_df = warehouse.table("dwf_pre_sales").read().drop(LOAD_DATE_COLUMN)
    assert len(landing_df.columns) == 84
    assert_matches_sql(
        landing_df,
        f"SELECT {', '.join(landing_df.columns)} FROM ({SALES_BATCH})",
        unruly,
    )
    assert warehouse.table("dwf_rejected_sales").read().columns == [
        *SCHEMAS["cust_ord_item"].names,
        "reason",
    ]


def test_history_delta_contains_only_closed_and_opened_rows(spark, unruly, tmp_path):
    history_rows = customer_history_apply(spark, unruly, tmp_path).collect()
    delta_df = Warehouse(spark, tmp_path).table("dwd_hstr_contact_delta").read()
    assert count_rows(delta_df) == count_rows(
        row for row in history_rows if row.row_action in ("closed", "opened")
    )


def test_ingest_applies_per_source_schema_and_stores_unknown_sources_separately(
    spark, unruly, tmp_path
):
    staging_extract_ingest(spark, unruly, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    details_df = Staging(spark, unruly).extract("cust_detail")
    invitations_df = warehouse.table("stg_refer_invit_hstr").read()
    assert invitations_df.columns == [
        "rec_id",
        "src_cust_id",
        "st_id",
        "src_alt_val",
        "trgt_alt_val",
        "etl_date",
    ]
    assert count_rows(invitations_df) == count_rows(
        details_df.where("src_table = 'refer_invit_hstr'"), *invitations_df.columns
    )
    assert count_rows(
        warehouse.table("stg_cust_detail_undocumented").read()
    ) == count_rows(details_df.where("rec_id < 0"))
