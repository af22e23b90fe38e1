"""Tests for skew handling under Spark's default settings, and for the shuffle and scan counts of the loads."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest

from nightload.defaults import RUN_TIME
from nightload.plans.product.assignment import (
    product_candidate_plans,
    product_plan_in_force,
)
from nightload.plans.product.labels import product_service_resource_specs
from nightload.plans.product.summary import build_summary_rows
from nightload.plans.sales.attributes import (
    item_porting_attributes,
    item_provider_portability,
)
from nightload.plans.sales.fact import build_fact_rows
from nightload.plans.sales.installation import item_current_msisdn
from nightload.plans.sales.prices import item_activation_price
from nightload.sources.scratch import Scratch
from nightload.sources.staging import Staging
from tests.plans.shop import ADD_ON, price, product, make_order_item, write_shop_staging
from tests.support import (
    count_rows,
    day,
    frame,
    get_max_task_share,
    settings,
    get_shuffle_write_bytes,
)

ROWS_PER_SIDE = 600
ROW_IDS = range(ROWS_PER_SIDE)
EMPTY_SUMMARY_SCHEMA = "prod_id bigint, plan_prod_id bigint, product_category string"

_ORDER_ITEM_TABLES = {
    "cust_ord_item": [make_order_item(key, cust_bill_acct_id=1) for key in ROW_IDS]
}
_PRICE_TABLES = {"prod_prc": [price(1, 5)] * ROWS_PER_SIDE}
_MSISDN_TABLES = {
    "msisdn_change_hstr": [{"prod_id": 1, "bill_acct_id": 1, "is_current_record": 1}]
    * ROWS_PER_SIDE
}
_PROVIDER_TABLES = {
    "cust_ord_char_val": [{"cust_ord_id": 1, "char_id": 10016, "is_actv": 1}]
    * ROWS_PER_SIDE
}
_CARRIER_TABLES = {
    "cust_ord_item": [make_order_item(1)],
    "cust_ord_item_char_val": [
        {"cust_ord_item_id": 1, "char_id": char_id, "is_actv": 1}
        for char_id in (527, 63)
    ]
    * ROWS_PER_SIDE,
}
_PRODUCT_LINK_TABLES = {
    "prod": [product(1)],
    "srvc": [{"rec_id": 7}],
    "rsrc": [{"rec_id": 8}],
    "prod_srvc": [{"prod_id": 1, "srvc_id": 7}] * ROWS_PER_SIDE,
    "prod_rsrc": [{"prod_id": 1, "rsrc_id": 8}] * ROWS_PER_SIDE,
}
# Every other plan starts early and stays active until its later successor starts, so half of the plans overlap.
_INTERVAL_TABLES = {
    "prod": [
        *(
            product(
                key, bill_acct_id=1, trans_prod_id=0, prod_actv_date=day(key % 2 * 9)
            )
            for key in range(2 * ROWS_PER_SIDE)
        ),
        *(
            product(
                -1 - key, ADD_ON, bill_acct_id=1, cdate=day(1 + key / ROWS_PER_SIDE)
            )
            for key in ROW_IDS
        ),
    ]
}


def _build_summary(spark, source):
    return build_summary_rows(Staging(spark, source), RUN_TIME)


@pytest.fixture
def stored(monkeypatch):
    """Record each ``Scratch.materialize`` call as an (input DataFrame, materialized DataFrame) pair."""
    calls = []
    original_materialize = Scratch.materialize

    def spy_materialize(scratch, df):
        materialized_df = original_materialize(scratch, df)
        calls.append((df, materialized_df))
        return materialized_df

    monkeypatch.setattr(Scratch, "materialize", spy_materialize)
    return calls


@pytest.mark.parametrize(
    ("compute", "tables"),
    [
        (product_service_resource_specs, _PRODUCT_LINK_TABLES),
        (_build_summary, _PRODUCT_LINK_TABLES),
        (product_candidate_plans, _INTERVAL_TABLES),
        (item_activation_price, _ORDER_ITEM_TABLES | _PRICE_TABLES),
        (item_current_msisdn, _ORDER_ITEM_TABLES | _MSISDN_TABLES),
        (item_provider_portability, _ORDER_ITEM_TABLES | _PROVIDER_TABLES),
        (item_porting_attributes, _CARRIER_TABLES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_join_fan_out_is_spread_across_tasks(spark, tmp_path, compute, tables):
    assert (
        get_max_task_share(
            compute(spark, write_shop_staging(tmp_path, **tables)),
            ROWS_PER_SIDE * ROWS_PER_SIDE,
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "tables", [_PRICE_TABLES, _MSISDN_TABLES], ids=["prices", "numbers"]
)
def test_sales_batch_avoids_task_skew_in_every_step(spark, tmp_path, stored, tables):
    source = write_shop_staging(
        tmp_path, **_ORDER_ITEM_TABLES | {"prod_prc": [price(1, 5)]} | tables
    )
    assert (
        get_max_task_share(
            build_fact_rows(Staging(spark, source), frame(spark, EMPTY_SUMMARY_SCHEMA)),
            ROWS_PER_SIDE * ROWS_PER_SIDE,
        )
        < 0.3
    )
    files = [
        file.removeprefix("file://")
        for _, materialized_df in stored
        for file in materialized_df.inputFiles()
    ]
    assert (
        ROWS_PER_SIDE
        < max(pq.read_metadata(file).num_rows for file in files)
        < 0.3 * ROWS_PER_SIDE * ROWS_PER_SIDE
    )


def test_account_with_many_plans_but_no_intervals_skips_timeline(
    spark, tmp_path, stored
):
    original_plans = [
        product(key, bill_acct_id=1, frst_actv_date=day(0)) for key in ROW_IDS
    ]
    source = write_shop_staging(
        tmp_path,
        prod=[*original_plans, product(-1, ADD_ON, bill_acct_id=1, cdate=day(1))],
    )
    assert [
        (row.prod_id, row.plan_prod_id)
        for row in product_plan_in_force(spark, source).collect()
    ] == [(-1, None)]
    assert not stored


def _get_physical_plan(df) -> str:
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def without_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield


def test_product_batch_scans_products_once(spark, sample, stored, without_broadcasts):
    physical_plans = _get_physical_plan(_build_summary(spark, sample)) + "".join(
        _get_physical_plan(df) for df, _ in stored
    )
    assert physical_plans.count("/prod.parquet") == 1
    assert physical_plans.count("Exchange hashpartitioning") <= 21


def test_sales_batch_shuffles_wide_item_rows_once(
    spark, sample, stored, without_broadcasts
):
    final_plan = _get_physical_plan(
        build_fact_rows(
            Staging(spark, sample), frame(spark, EMPTY_SUMMARY_SCHEMA, [(1, 2, "")])
        )
    )
    assert set(
        re.findall(r"Exchange hashpartitioning\((?:_detail_)?(\w+)", final_plan)
    ) == {"cust_ord_item_id"}
    # One shuffle each for the items, their sales columns, their details and three carrier attributes.
    assert final_plan.count("Exchange hashpartitioning") == 6
    assert _get_physical_plan(stored[-1][0]).count("Exchange hashpartitioning") <= 19


def test_sales_batch_filters_stale_and_unsold_wide_rows_before_shuffle(
    spark, tmp_path, without_broadcasts
):
    rng, name_bytes = Random(1), 8000
    items = [
        make_order_item(
            key,
            bsn_inter_id=2 if key < 20 else 9,
            etl_date=day(etl_day),
            ofr_name=rng.randbytes(name_bytes // 2).hex(),
        )
        for key in range(100)
        for etl_day in range(3)
    ]
    source = write_shop_staging(tmp_path, cust_ord_item=items, prod_prc=[price(1, 5)])
    bytes_before = get_shuffle_write_bytes(spark)
    name_counts = count_rows(
        build_fact_rows(Staging(spark, source), frame(spark, EMPTY_SUMMARY_SCHEMA)),
        "ofr_name",
    )
    assert name_counts == count_rows((item["ofr_name"],) for item in items[2:60:3])
    assert get_shuffle_write_bytes(spark) - bytes_before < 40 * name_bytes
