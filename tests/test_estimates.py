"""Tests that check approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from random import Random

import pytest

from nightload.audits.extracts import approx_dominant_keys
from nightload.audits.sql import ITEM_KEY_SHARES
from nightload.marts.pricing import approx_price_quantiles
from nightload.marts.sales import approx_monthly_buyers
from nightload.marts.sql import BUYERS_PER_MONTH, PRICES_PER_OFFER_AND_CHARGE
from tests.support import database, day, write_staging


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write high-cardinality staging data with more distinct values than the sketches can store exactly."""
    rng = Random(1)
    items = [
        {
            "cust_ord_item_id": key,
            "cust_id": key if key >= 600 else 0,
            "prod_id": (
                min(int(rng.paretovariate(0.3)), 2**62) if key < 40_000 else None
            ),
            "cust_ord_id": key // 290,
            "cdate": day(rng.randrange(60)),
        }
        for key in range(60_000)
    ]
    prices = [
        {"prod_id": 1, "calc_prod_ofr_prc_val": Decimal(10**17 + offset) / 10**4}
        for offset in range(30_000)
    ]
    staging_dir = tmp_path_factory.mktemp("crowded")
    return write_staging(
        staging_dir, cust_ord_item=items, prod=[{"prod_id": 1}], prod_prc=prices
    )


@pytest.fixture(params=["sample", "unruly", "crowded"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_dominant_keys_include_all_above_threshold_and_none_below_half_threshold(
    spark, source
):
    exact = {
        row[:2]: row[2:] for row in database(source).sql(ITEM_KEY_SHARES).fetchall()
    }
    estimates = {
        (column, key): estimate
        for column, key, estimate in approx_dominant_keys(spark, source).collect()
    }
    assert set(estimates) >= {
        pair for pair, (_, share) in exact.items() if share >= 0.01
    }
    for pair, estimate in estimates.items():
        count, share = exact[pair]
        assert share >= 0.005
        assert estimate / count * share == pytest.approx(share, abs=0.002)


def test_buyer_estimates_are_within_five_percent(spark, source):
    monthly_buyers = database(source).sql(BUYERS_PER_MONTH)
    estimates = sorted(approx_monthly_buyers(spark, source).collect())
    cumulative_buyers = set()
    for (month, buyers), row in zip(monthly_buyers.fetchall(), estimates, strict=True):
        cumulative_buyers.update(buyers)
        assert row.order_month == month
        assert row.buyer_estimate == pytest.approx(len(buyers), rel=0.05)
        assert row.cumulative_estimate == pytest.approx(
            len(cumulative_buyers), rel=0.05
        )


def test_price_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, source
):
    groups = database(source).sql(PRICES_PER_OFFER_AND_CHARGE)
    exact = {
        (offer, charge): sorted(prices) for offer, charge, prices in groups.fetchall()
    }
    estimates = approx_price_quantiles(spark, source).collect()
    assert len(estimates) == len(exact)
    for offer, charge, count, min_price, max_price, *quantiles in estimates:
        prices = exact[offer, charge]
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        assert quantiles == sorted(quantiles)
        for rank, price in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert price in prices
            assert bisect_left(prices, price) <= (rank + 0.005) * count + 1
            assert bisect_right(prices, price) >= (rank - 0.005) * count - 1
