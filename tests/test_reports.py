"""Tests for marts and audits using small synthetic inputs and hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from nightload.audits.histories import customer_history_audit, party_column_changes
from nightload.audits.reconciliation import (
    accounts_without_plan,
    order_item_reconciliation,
    ordered_installed_difference,
)
from nightload.marts.cube import build_sales_cube
from nightload.marts.revenue import recurring_revenue_bridge
from nightload.marts.sales import (
    campaign_revenue,
    monthly_sales_by_channel,
    portability_flows,
    referral_code_orders,
)
from nightload.marts.subscriptions import offer_attach_rules, plan_migration_matrix
from tests.plans.shop import (
    ADD_ON,
    PLAN,
    customer,
    party,
    price,
    product,
    make_order_item,
    write_shop_staging,
)
from tests.support import count_rows, day, frame, get_shuffle_write_bytes

JANUARY = date(2024, 1, 1)


def _format_dtypes(df) -> str:
    return " ".join(dtype for _, dtype in df.dtypes)


def _make_purchase(
    item_id: int, customer_id: int | None, amount: int, **columns
) -> dict:
    return make_order_item(
        item_id,
        cust_id=customer_id,
        bs_prc_prd=Decimal(amount),
        cdate=day(item_id),
        prod_ofr_id=PLAN,
        **columns,
    )


def test_monthly_sales_use_latest_record_per_sold_item(spark, tmp_path):
    items = [
        _make_purchase(1, 7, 99),
        _make_purchase(1, 7, 10, etl_date=day(5)),
        _make_purchase(2, 7, -3),
        _make_purchase(3, None, 1, qty=5),
    ]
    items += [
        _make_purchase(4, 7, 50, bsn_inter_id=None),
        _make_purchase(5, 7, 50, cust_ord_id=9),
        make_order_item(6),
    ]
    sales_df = monthly_sales_by_channel(
        spark, write_shop_staging(tmp_path, cust_ord_item=items)
    )
    assert count_rows(sales_df) == count_rows(
        [(JANUARY, 4, 8, 3, 1, 1, 0, 8), (None, 4, None, 1, 1, 0, 0, 0)]
    )
    assert (
        _format_dtypes(sales_df)
        == "date bigint bigint bigint bigint bigint decimal(28,4) decimal(28,4)"
    )


def test_portability_flows_normalize_carrier_names(spark, tmp_path):
    values = [
        (1, 527, "older"),
        (1, 527, " ACME "),
        (2, 527, "acme"),
        (2, 63, '""'),
        (3, 527, " "),
        (4, 63, "ÉCHO"),
    ]
    attributes = [
        {"cust_ord_item_id": key, "char_id": char_id, "val": val, "is_actv": 1}
        for key, char_id, val in values
    ]
    items = [_make_purchase(key, 7, 0) for key in range(1, 5)]
    flows_df = portability_flows(
        spark,
        write_shop_staging(
            tmp_path, cust_ord_item=items, cust_ord_item_char_val=attributes
        ),
    )
    assert count_rows(flows_df) == count_rows(
        [(JANUARY, "acme", None, 2, 1), (JANUARY, None, "Écho", 1, 1)]
    )


def test_customer_sales_are_attributed_to_latest_campaign(spark, tmp_path):
    acquisitions = [
        {"cust_id": key, "web_acq_source": name}
        for key, name in [(1, "mail"), (1, "web"), (2, "web")]
    ]
    items = [_make_purchase(1, 1, 4), _make_purchase(2, 1, 5), _make_purchase(3, 99, 6)]
    source = write_shop_staging(
        tmp_path,
        cust=list(map(customer, (1, 2, 3))),
        cust_acq=acquisitions,
        cust_ord_item=items,
    )
    campaigns_df = campaign_revenue(spark, source)
    assert count_rows(campaigns_df) == count_rows(
        [("web", None, None, 2, 1, 2, 9), (None, None, None, 1, 0, 0, 0)]
    )


def test_order_is_attributed_to_every_party_with_matching_referral_code(
    spark, tmp_path
):
    code_by_order = {1: "A", 8: "A", 9: ""}
    items = [_make_purchase(1, 7, 4), _make_purchase(2, 7, 1)]
    codes = [
        {"cust_ord_id": key, "char_id": 420, "is_actv": 1, "val": val}
        for key, val in code_by_order.items()
    ]
    parties = [
        party(key, refer_code=code) for key, code in enumerate(["A", "A", "a", ""])
    ]
    source = write_shop_staging(
        tmp_path, party=parties, cust_ord_char_val=codes, cust_ord_item=items
    )
    assert count_rows(referral_code_orders(spark, source)) == count_rows(
        [(0, "A", 2, 2, 1, 5), (1, "A", 2, 2, 1, 5)]
    )


def test_plan_migration_durations_use_calendar_days(spark, tmp_path):
    products = [
        product(1, ADD_ON, st_id=10601, prod_actv_date=day(0.9)),
        product(2, trans_prod_id=1, prod_actv_date=day(1.1)),
        product(3, trans_prod_id=1, prod_actv_date=day(4)),
        product(4, trans_prod_id=1),
        product(5, trans_prod_id=5),
    ]
    assert count_rows(
        plan_migration_matrix(spark, write_shop_staging(tmp_path, prod=products))
    ) == count_rows([(ADD_ON, PLAN, 3, 1.0, 2.5)])


def test_lift_is_attach_rate_relative_to_all_plans(spark, tmp_path):
    offers = [{"rec_id": key, "is_quote_tmplt": 1} for key in (PLAN, 7)]
    products = [product(1), product(2), product(3, 7), product(4, 7)]
    products += [product(key, ADD_ON, prnt_prod_id=1) for key in (8, 9)]
    rules_df = offer_attach_rules(
        spark, write_shop_staging(tmp_path, prod=products, prod_ofr=offers)
    )
    assert count_rows(rules_df) == count_rows([(PLAN, ADD_ON, 1, 0.5, 2)])


def test_revenue_bridge_distinguishes_new_and_returning_customers(spark, tmp_path):
    subscriptions = {
        1: (1, -40, 31),
        2: (1, 60, None),
        3: (1, 70, None),
        4: (2, 1, None),
        5: (2, 40, None),
        6: (2, 3, 9),
    }
    source = write_shop_staging(
        tmp_path,
        cust_acct=[{"cust_acct_id": key, "cust_id": key} for key in (1, 2)],
        prod=[
            product(
                key,
                bill_acct_id=account,
                prod_actv_date=day(start),
                edate=end and day(end),
            )
            for key, (account, start, end) in subscriptions.items()
        ],
        prod_prc=[
            price(1, 6),
            price(1, 4),
            price(2, 7),
            price(3, 1),
            price(4, 20),
            price(5, -5),
            price(6, 99),
        ],
    )
    bridge_df = recurring_revenue_bridge(
        spark, source, first=day(0), end=datetime(2024, 5, 1)
    )
    assert count_rows(bridge_df) == count_rows(
        [
            (JANUARY, 10, 20, 0, 0, 0, -10, 20, 1),
            (date(2024, 2, 1), 20, 0, 7, 0, -5, 0, 22, 2),
            (date(2024, 3, 1), 22, 0, 0, 1, 0, 0, 23, 2),
            (date(2024, 4, 1), 23, 0, 0, 0, 0, 0, 23, 2),
        ]
    )
    assert _format_dtypes(bridge_df) == f"date {'decimal(38,4) ' * 7}bigint"


def test_cube_deduplicates_fanned_out_items(spark):
    item_schema = "cust_ord_item_id long, cust_id long, prod_id long, coi_cdate timestamp_ntz, is_mnp int"
    price_schema = "prc_chrg_tp_name string, bs_prc_prd decimal(18,4), activation_prc decimal(28,4)"
    rows = [
        (1, 7, 3, day(3), is_mnp, charge_type, 10, 4)
        for is_mnp in (0, 1)
        for charge_type in ("once", "monthly")
    ]
    fact_df = frame(
        spark,
        f"{item_schema}, {price_schema}",
        [*rows, (2, 7, None, day(9), None, None, None, 1)],
    )
    dimension_df = frame(spark, "cust_id long, cust_tp string", [(7, "Private")])
    summary_df = frame(
        spark,
        "prod_id long, product_category string, is_plan int",
        [(3, "MOBILE", 1)] * 2,
    )
    cube_df = build_sales_cube(fact_df, dimension_df, summary_df)
    assert count_rows(cube_df.where("total_level IN (0, 13, 15)")) == count_rows(
        [
            (0, JANUARY, "Private", "MOBILE", 1, 1, 1, 1, 10, 8),
            (0, JANUARY, "Private", None, None, 1, 1, 0, 0, 1),
            (13, None, None, "MOBILE", None, 1, 1, 1, 10, 8),
            (13, None, None, None, None, 1, 1, 0, 0, 1),
            (15, None, None, None, None, 2, 1, 1, 10, 9),
        ]
    )
    assert (
        _format_dtypes(cube_df)
        == "int date string string int bigint bigint bigint decimal(38,4) decimal(38,4)"
    )
    assert build_sales_cube(fact_df.where("false"), dimension_df, summary_df).isEmpty()


def test_cube_does_not_shuffle_buyers_per_grouping_set(spark):
    row_count = 20_000
    key_exprs = (
        "id AS cust_ord_item_id",
        "xxhash64(id DIV 2) AS cust_id",
        "id % 2 AS prod_id",
    )
    value_exprs = (
        "timestamp_ntz '2024-01-05' AS coi_cdate",
        "0 AS is_mnp",
        "'once' AS prc_chrg_tp_name",
    )
    fact_df = spark.range(row_count).selectExpr(
        *key_exprs, *value_exprs, "1.0 AS bs_prc_prd", "2.0 AS activation_prc"
    )
    summary_df = frame(
        spark,
        "prod_id long, product_category string, is_plan int",
        [(0, "MOBILE", 1), (1, "TV", 0)],
    )
    bytes_before = get_shuffle_write_bytes(spark)
    cube_rows = count_rows(
        build_sales_cube(
            fact_df, frame(spark, "cust_id long, cust_tp string"), summary_df
        )
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 150 * row_count
    assert (
        cube_rows[
            15,
            None,
            None,
            None,
            None,
            row_count,
            row_count // 2,
            0,
            row_count,
            2 * row_count,
        ]
        == 1
    )


def test_reconciliation_reports_first_failed_check_per_order(spark, tmp_path):
    orders = [
        {"rec_id": key, "item_cnt": count}
        for key, count in [(11, 1), (12, 2), (13, None), (14, None)]
    ]
    items = [make_order_item(key, cust_ord_id=key) for key in (11, 11, 12, 13, 15)]
    assert count_rows(
        order_item_reconciliation(
            spark, write_shop_staging(tmp_path, cust_ord=orders, cust_ord_item=items)
        )
    ) == count_rows(
        [
            (12, 2, 1, "count_differs"),
            (13, None, 1, "undeclared"),
            (14, None, 0, "no_items"),
            (15, None, 1, "no_head"),
        ]
    )


def test_ordered_and_installed_offers_are_compared_as_multisets(spark, tmp_path):
    items = [
        make_order_item(key, cust_bill_acct_id=1, prod_ofr_id=PLAN) for key in range(3)
    ] + [make_order_item(3)]
    products = [product(1), product(2, ADD_ON), product(3, None, bill_acct_id=None)]
    source = write_shop_staging(tmp_path, cust_ord_item=items, prod=products)
    assert count_rows(ordered_installed_difference(spark, source)) == {
        ("ordered", 1, PLAN): 2,
        ("installed", 2, ADD_ON): 1,
    }
    assert count_rows(accounts_without_plan(spark, source)) == count_rows(
        zip([2, None])
    )


def test_history_audit_allows_adjacent_versions_and_flags_overlaps(spark, tmp_path):
    periods = [
        (1, 1, 5),
        (1, 5, None),
        (2, 1, 6),
        (2, 5, None),
        (2, 9, 8),
        (3, None, None),
        (3, None, None),
    ]
    versions = [
        {
            "cust_id": key,
            "effective_from_date": start and day(start),
            "effective_to_date": end and day(end),
            "is_current_record": int(end is None),
        }
        for key, start, end in periods
    ]
    violations_df = customer_history_audit(
        spark, write_shop_staging(tmp_path, dwd_hstr_customer=versions)
    )
    assert count_rows(violations_df) == count_rows(
        [(2, 3, 1, 0, 0, 1, 2), (3, 2, 2, 1, 2, 0, 0)]
    )


def test_column_changes_count_populated_updated_and_cleared_values(spark, tmp_path):
    versions = [
        party(1, etl_date=day(etl_day), fax=fax)
        for etl_day, fax in enumerate([None, "", "a", "a", "A", None])
    ]
    changes_df = party_column_changes(
        spark, write_shop_staging(tmp_path, party=versions * 2)
    )
    assert (
        count_rows(changes_df.where("party_count > 0"))
        == count_rows([("fax", 1, 1, 2, 1)])
        and changes_df.count() == 35
    )
