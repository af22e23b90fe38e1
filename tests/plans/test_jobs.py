"""End-to-end job tests on small synthetic datasets with hand-computed expected results."""

import shutil
from decimal import Decimal

import pytest

from nightload.defaults import PREVIOUS_RUN_TIME, RUN_TIME
from nightload.operators.history import VERSION_COLUMNS
from nightload.plans.customer import repair
from nightload.plans.customer.contacts import (
    CONTACT_DELTA,
    CONTACTS,
    customer_history_apply,
    customer_upsert,
)
from nightload.plans.customer.dimension import customer_dimension_job
from nightload.plans.customer.erasure import (
    IncompleteErasureError,
    customer_erasure_job,
)
from nightload.plans.product.summary import product_summary_job
from nightload.plans.sales.fact import sales_fact_job, sales_fact_rows
from nightload.sources.warehouse import Warehouse
from tests.plans.shop import (
    REFERENCE_TIME,
    customer,
    party,
    price,
    product,
    make_order_item,
    write_shop_staging,
)
from tests.support import count_rows, day

VERSION_COLUMN_TYPES = dict.fromkeys(VERSION_COLUMNS, "timestamp_ntz") | {
    "is_current_record": "int"
}


def test_customer_job_versions_only_changed_customers(spark, tmp_path):
    parties = [party(key, cdate=day(-9), email="a") for key in (1, 2, 3, 4)]
    parties += [
        party(1, cdate=day(-9), email="a", etl_date=REFERENCE_TIME),
        party(2, udate=day(200), etl_date=REFERENCE_TIME),
    ]
    customers = [
        customer(1),
        customer(2),
        customer(3),
        customer(4, etl_date=REFERENCE_TIME),
        customer(5),
    ]
    accounts = [{"cust_acct_id": 9, "cust_id": 3, "etl_date": REFERENCE_TIME}]
    history_df = customer_dimension_job(
        spark,
        write_shop_staging(tmp_path, party=parties, cust=customers, cust_acct=accounts),
    )
    assert count_rows(
        history_df, "cust_id", "email", "cust_acct_count", *VERSION_COLUMNS
    ) == count_rows(
        [
            (1, "a", None, day(-9), None, 1, PREVIOUS_RUN_TIME, None),
            (2, "a", None, day(-9), day(200), 0, PREVIOUS_RUN_TIME, RUN_TIME),
            (2, None, None, day(200), None, 1, RUN_TIME, None),
            (3, "a", None, day(-9), None, 0, PREVIOUS_RUN_TIME, RUN_TIME),
            (3, "a", 1, day(-9), None, 1, RUN_TIME, None),
            (4, "a", None, day(-9), None, 1, RUN_TIME, None),
        ]
    )
    assert (
        set(history_df.dtypes)
        >= (
            VERSION_COLUMN_TYPES | {"cust_acct_count": "bigint", "is_marketing": "int"}
        ).items()
    )


def test_product_job_upserts_staged_products_and_keeps_others(spark, tmp_path):
    source = write_shop_staging(
        tmp_path,
        prod=[
            product(1),
            product(2, st_id=10602),
            product(3, bill_acct_id=2, etl_date=REFERENCE_TIME),
        ],
        srvc=[{"rec_id": 7, "srvc_spec_id": 70}],
        prod_srvc=[{"prod_id": 1, "srvc_id": 7, "etl_date": REFERENCE_TIME}] * 2,
    )
    summary_df = product_summary_job(spark, source)
    assert count_rows(
        summary_df, "prod_id", "srvc_spec_id", "is_plan", "etl_date"
    ) == count_rows(
        [
            (1, 70, 1, RUN_TIME),
            (1, 70, 1, RUN_TIME),
            (2, None, 1, PREVIOUS_RUN_TIME),
            (3, None, 1, RUN_TIME),
        ]
    )
    assert (
        set(summary_df.dtypes)
        >= {
            "is_plan": "int",
            "plan_prod_id": "bigint",
            "etl_date": "timestamp_ntz",
        }.items()
    )


def test_sales_job_compares_multisets_and_ignores_separately_landed_batch(
    spark, tmp_path
):
    items = [
        make_order_item(1, cdate=day(-1)),
        make_order_item(2, prod_id=2, cdate=day(-2)),
        make_order_item(3, cdate=day(-3)),
    ]
    items.append(
        make_order_item(
            3, cdate=day(-3), udate=day(250), dlv_st="sent", etl_date=REFERENCE_TIME
        )
    )
    prices = [price(1, 10), price(2, 20), price(2, 20, etl_date=REFERENCE_TIME)]
    sales_fact_rows(
        spark,
        write_shop_staging(
            tmp_path / "other", cust_ord_item=[make_order_item(9)], prod_prc=prices
        ),
        tmp_path / "dwh",
    )
    history_df = sales_fact_job(
        spark,
        write_shop_staging(tmp_path, cust_ord_item=items, prod_prc=prices),
        tmp_path / "dwh",
    )
    assert count_rows(
        history_df, "cust_ord_item_id", "dlv_st", "activation_prc", *VERSION_COLUMNS
    ) == count_rows(
        [
            (
                1,
                "Order Creation",
                Decimal(10),
                day(-1),
                None,
                1,
                PREVIOUS_RUN_TIME,
                None,
            ),
            (
                2,
                "Order Creation",
                Decimal(20),
                day(-2),
                None,
                0,
                PREVIOUS_RUN_TIME,
                RUN_TIME,
            ),
            *[(2, "Order Creation", Decimal(20), day(-2), None, 1, RUN_TIME, None)] * 2,
            (
                3,
                "Order Creation",
                Decimal(10),
                day(-3),
                day(250),
                0,
                PREVIOUS_RUN_TIME,
                RUN_TIME,
            ),
            (3, "sent", Decimal(10), day(250), None, 1, RUN_TIME, None),
        ]
    )
    assert (
        set(history_df.dtypes)
        >= (
            VERSION_COLUMN_TYPES | {"activation_prc": "decimal(28,4)", "is_mnp": "int"}
        ).items()
    )


def _write_nightly_staging(folder, **emails: str) -> str:
    ids_by_name = {"ash": 1, "elm": 2, "oak": 3}
    parties = [party(ids_by_name[name], email=email) for name, email in emails.items()]
    initial_history = [
        {
            "cust_id": 1,
            "email": "old",
            "is_current_record": 1,
            "sys_effective_from_date": day(0),
        }
    ]
    customers = [customer(ids_by_name[name]) for name in emails]
    return write_shop_staging(
        folder, cust=customers, party=parties, dwd_hstr_customer=initial_history
    )


def test_contact_history_loads_incrementally_from_stored_state(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "dwh")
    first_source = _write_nightly_staging(tmp_path / "1", ash="a", elm="e")
    customer_history_apply(spark, first_source, warehouse.path, day(1))
    customer_history_apply(spark, first_source, warehouse.path, day(2))
    assert warehouse.table(CONTACT_DELTA).read().isEmpty()
    history_df = customer_history_apply(
        spark, _write_nightly_staging(tmp_path / "3", ash="b"), warehouse.path, day(3)
    )
    assert count_rows(
        history_df,
        "email",
        "sys_effective_from_date",
        "sys_effective_to_date",
        "row_action",
    ) == count_rows(
        [
            ("old", day(0), day(1), "kept"),
            ("a", day(1), day(3), "closed"),
            ("b", day(3), None, "opened"),
            ("e", day(1), None, "kept"),
        ]
    )


def test_customer_upsert_keeps_contacts_missing_from_staging(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "dwh")
    second_source = _write_nightly_staging(tmp_path / "2", ash="b", oak="o")
    customer_upsert(
        spark,
        _write_nightly_staging(tmp_path / "1", ash="a", elm="e"),
        warehouse.path,
        day(1),
    )
    merged_df = customer_upsert(spark, second_source, warehouse.path, day(2))
    assert count_rows(merged_df, "email", "merge_action") == count_rows(
        [("b", "updated"), ("e", "kept"), ("o", "inserted")]
    )
    customer_upsert(spark, second_source, warehouse.path, day(2))
    assert count_rows(warehouse.table(CONTACTS).read()) == count_rows(
        merged_df.drop("merge_action")
    )


def _version(key: int, load_day: int, start_day: int | None, **columns) -> dict:
    dates = {
        "sys_effective_from_date": day(load_day),
        "effective_from_date": start_day and day(start_day),
    }
    return {"cust_id": key, "is_current_record": 1} | dates | columns


def test_history_repair_gives_later_loads_precedence(spark, tmp_path, both_paths):
    corrupt_history = [
        _version(1, 10, 2),
        _version(1, 20, 8, email="a"),
        _version(1, 20, 8),
        _version(1, 30, 5),
    ]
    corrupt_history += [_version(2, 10, 1)] * 2 + [
        _version(3, 10, None, is_current_record=0),
        _version(4, 10, 1),
    ]
    warehouse = Warehouse(spark, tmp_path / "dwh")
    repaired_df = repair.customer_history_repair(
        spark,
        write_shop_staging(tmp_path, dwd_hstr_customer=corrupt_history),
        warehouse.path,
    )
    assert count_rows(repaired_df, "cust_id", "email", *VERSION_COLUMNS) == count_rows(
        [
            (1, None, day(2), day(5), 0, day(10), day(20)),
            (1, "a", day(8), day(8), 0, day(20), day(30)),
            (1, None, day(5), None, 1, day(30), None),
            (2, None, day(1), None, 1, day(10), None),
            (3, None, day(10), None, 1, day(10), None),
            (4, None, day(1), None, 1, day(10), None),
        ]
    )
    assert count_rows(warehouse.table(repair.QUARANTINE).read(), "cust_id") == {
        (1,): 3,
        (2,): 1,
        (3,): 1,
    }
    stored_df = warehouse.table(repair.REPAIRED).read()
    assert count_rows(repair.repair_history(stored_df)) == count_rows(stored_df)


def test_erasure_keeps_shared_parties_and_fails_until_stale_copies_are_deleted(
    spark, tmp_path
):
    versions = [
        _version(4, 1, 1, party_id=4, email=""),
        _version(4, 2, 2),
        _version(3, 1, 1, email="c"),
    ]

    def write_source(name: str, *closed_customer_ids: int) -> str:
        return write_shop_staging(
            tmp_path / name,
            cust=[
                customer(
                    key,
                    party_id=min(key, 2),
                    st_id=104 if key in closed_customer_ids else 1,
                )
                for key in (1, 2, 3)
            ],
            party=[
                party(1),
                party(1, etl_date=REFERENCE_TIME),
                party(2),
                party(4),
                party(7),
            ],
            cust_acct=[{"cust_acct_id": 11, "cust_id": 1}],
            addr=[
                {"addr_id": 21, "row_id": 2},
                {"addr_id": 22, "row_id": 3},
                {"addr_id": 23},
            ],
            credit_card_cust_acct=[{"rec_id": 31, "cust_acct_id": 11}],
            gift_detail=[{"rec_id": 32, "src_cust_id": 3, "trgt_cust_id": 1}],
            dwd_hstr_customer=versions,
        )

    warehouse = Warehouse(spark, tmp_path / "dwh")
    first_source = write_source("tonight", 1, 2)
    expected = [
        ("party", 1, 2),
        ("party", 4, 1),
        ("addr", 21, 1),
        ("cust_detail", 31, 1),
        ("dwd_hstr_customer", 4, 1),
    ]
    for _ in range(2):
        assert count_rows(
            customer_erasure_job(spark, first_source, warehouse.path)
        ) == count_rows(expected)
    assert count_rows(warehouse.table("erased_party").read(), "party_id") == count_rows(
        zip([2, 7])
    )
    assert count_rows(
        warehouse.table("erased_dwd_hstr_customer").read(), "email"
    ) == count_rows(zip([None, None, "c"]))

    second_source = write_source("later", 1, 2, 3)
    with pytest.raises(IncompleteErasureError, match="erased_party"):
        customer_erasure_job(spark, second_source, warehouse.path)
    for table in warehouse.tables().values():
        for path in table.unused_paths():
            shutil.rmtree(path, ignore_errors=True)
    assert ("party", 2, 1) in count_rows(
        customer_erasure_job(spark, second_source, warehouse.path)
    )
