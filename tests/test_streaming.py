"""Test the streaming jobs with late-arriving rows, duplicates, restarts and replayed batches. All data is synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from nightload.operators.history import VERSION_COLUMNS
from nightload.sources.warehouse import Table, Warehouse
from nightload.streaming import batches, items, parties
from nightload.streaming.batches import MicroBatch, read_extract_stream
from tests.support import count_rows, day, frame, settings, write_extract, write_staging


class StreamHarness:
    """Writes input files for a streaming job and restarts the job after each delivery."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.warehouse = Warehouse(spark, folder / "warehouse")
        self.deliveries = 0

    def deliver(
        self, job, *, failing_after: str | None = None, **extracts: list[dict]
    ) -> None:
        """Write the extracts and run the job to completion.

        With ``failing_after``, the job first crashes right after publishing that table and has to replay its batch.
        """
        self.deliveries += 1
        for name, rows in extracts.items():
            write_extract(self.folder / name / f"{self.deliveries}.parquet", name, rows)
        streams = [
            read_extract_stream(self.spark, self.folder / name, name)
            for name in extracts
        ]
        if failing_after:
            with self.monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(
                    Table, "_publish", _make_crashing_publisher(failing_after)
                )
                job(*streams, self.warehouse).awaitTermination()
        job(*streams, self.warehouse).awaitTermination()

    def read(self, table_name: str):
        return self.warehouse.table(table_name).read()


def _make_crashing_publisher(path_suffix: str):
    original_publish = Table._publish

    def publish_then_fail(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        if table.path.endswith(path_suffix):
            raise OSError("power cut")

    return publish_then_fail


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


def _make_order_item(key: int, etl_day: float, **columns) -> dict:
    return {"cust_ord_item_id": key, "etl_date": day(etl_day), **columns}


def test_late_item_row_does_not_overwrite_newer_row(feed):
    job = items.keep_items_current
    feed.deliver(
        job,
        cust_ord_item=[
            _make_order_item(1, 5, dlv_st="sent"),
            _make_order_item(2, 1, dlv_st="packed"),
        ]
        * 2,
    )
    late_rows = [
        _make_order_item(1, 2, dlv_st="packed", udate=day(9)),
        _make_order_item(2, 3),
    ]
    feed.deliver(job, cust_ord_item=late_rows, failing_after=items.CURRENT_ITEMS_TABLE)
    assert count_rows(
        feed.read(items.CURRENT_ITEMS_TABLE),
        "cust_ord_item_id",
        "dlv_st",
        "etl_date",
        "first_etl_date",
    ) == count_rows([(1, "sent", day(5), day(2)), (2, None, day(3), day(1))])


def test_single_row_upsert_into_large_table_pushes_down_key_filter_and_writes_one_row(
    spark, feed
):
    feed.deliver(
        items.keep_items_current,
        cust_ord_item=[_make_order_item(key, 1) for key in range(100_000)],
    )
    files_before = set(feed.read(items.CURRENT_ITEMS_TABLE).inputFiles())
    feed.deliver(items.keep_items_current, cust_ord_item=[_make_order_item(70_000, 2)])
    files_after = set(feed.read(items.CURRENT_ITEMS_TABLE).inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
    assert count_rows(
        feed.read(items.CURRENT_ITEMS_TABLE).groupBy("etl_date").count()
    ) == count_rows([(day(1), 99_999), (day(2), 1)])

    batch = MicroBatch(
        frame(spark, "cust_ord_item_id bigint", zip([5, 70_000, -(2**63)])),
        2,
        "cust_ord_item_id",
    )
    stored_df = batch.stored(feed.warehouse.table(items.CURRENT_ITEMS_TABLE))
    assert count_rows(stored_df, "cust_ord_item_id", "etl_date") == count_rows(
        [(5, day(1)), (70_000, day(2))]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert (
            "GreaterThanOrEqual(cust_ord_item_id,70000)"
            in stored_df._jdf.queryExecution().executedPlan().toString()
        )


def test_late_party_row_splits_existing_history_version(feed):
    def make_party(key, etl_day, last_name):
        return {
            "party_id": key,
            "etl_date": day(etl_day),
            "lst_name": last_name,
            "udate": day(etl_day - 0.5),
        }

    job = parties.keep_party_history
    feed.deliver(
        job,
        party=[
            make_party(1, 1, "Ash"),
            make_party(1, 5, "Ash"),
            make_party(1, 6, "Ash"),
            make_party(2, 1, "Elm"),
        ],
    )
    assert feed.read(parties.PARTY_HISTORY_TABLE).count() == 2
    feed.deliver(
        job,
        party=[make_party(1, 3, "Oak"), make_party(1, 5, "Ash")],
        failing_after="_states",
    )
    assert count_rows(
        feed.read(parties.PARTY_HISTORY_TABLE), "lst_name", *VERSION_COLUMNS
    ) == count_rows(
        [
            ("Ash", day(0.5), day(2.5), 0, day(1), day(3)),
            ("Oak", day(2.5), day(4.5), 0, day(3), day(5)),
            ("Ash", day(4.5), None, 1, day(5), None),
            ("Elm", day(0.5), None, 1, day(1), None),
        ]
    )


def test_each_sale_state_is_written_exactly_once(feed, tmp_path):
    source = write_staging(
        tmp_path / "staging",
        cust_ord=[{"rec_id": 1, "sale_cnl_id": 4}],
        bsn_inter=[
            {"rec_id": 2, "bsn_inter_spec_id": 5150, "sale_cnl_id": 9},
            {"rec_id": 3, "bsn_inter_spec_id": 7},
        ],
    )

    def job(stream, warehouse):
        return items.land_sale_states(stream, source, warehouse)

    sale = {"cust_ord_id": 1, "bsn_inter_id": 2}
    non_sale = {"cust_ord_id": 1, "bsn_inter_id": 3}
    feed.deliver(
        job,
        cust_ord_item=[
            _make_order_item(1, 1, **sale),
            _make_order_item(1, 1, **sale),
            _make_order_item(2, 1, **non_sale),
            _make_order_item(3, 1),
        ],
    )
    redelivered_rows = [
        _make_order_item(1, 1, **sale),
        _make_order_item(1, 400, dlv_st="", **sale),
    ]
    feed.deliver(
        job, cust_ord_item=redelivered_rows, failing_after=items.SALE_STATES_TABLE
    )
    assert count_rows(
        feed.read(items.SALE_STATES_TABLE), "etl_date", "dlv_st", "sale_cnl_id"
    ) == count_rows([(day(1), "Order Creation", 4), (day(400), "", 4)])


@pytest.mark.parametrize("failing_after", ["_seen", items.DAILY_CHANGES_TABLE])
def test_redelivered_change_is_counted_once(feed, failing_after):
    job = items.count_daily_changes
    feed.deliver(
        job,
        cust_ord_item=[_make_order_item(1, 1, cdate=day(0.5)), _make_order_item(2, 1)],
    )
    redelivered_rows = [
        _make_order_item(1, 90, cdate=day(0.5)),
        _make_order_item(3, 90, udate=day(0.25)),
    ]
    feed.deliver(job, cust_ord_item=redelivered_rows, failing_after=failing_after)
    assert count_rows(feed.read(items.DAILY_CHANGES_TABLE)) == count_rows(
        [(date(2024, 1, 1), None, 2, day(0.5))]
    )


def _make_carrier_row(key: int, etl_day: float) -> dict:
    return _make_order_item(
        1,
        etl_day,
        rec_id=key,
        src_table="cust_ord_item_char_val",
        char_id=527,
        is_actv=1,
    )


def test_items_join_carriers_regardless_of_arrival_order(feed):
    job = items.match_item_carriers
    feed.deliver(
        job,
        cust_ord_item=[_make_order_item(1, 60)],
        char_val=[_make_carrier_row(10, 130)],
    )
    late_carriers = [
        _make_carrier_row(11, 90),
        _make_carrier_row(12, 29.99),
        _make_carrier_row(10, 130),
    ]
    feed.deliver(
        job,
        cust_ord_item=[_make_order_item(1, 60), _make_order_item(1, 100)],
        char_val=late_carriers,
        failing_after="_states",
    )
    assert count_rows(
        feed.read(items.ITEM_CARRIERS_TABLE), "rec_id", "item_etl_date"
    ) == count_rows([(10, day(100)), (11, day(60)), (11, day(100))])


def test_small_file_compaction_preserves_results_when_batches_are_replayed(
    feed, monkeypatch
):
    monkeypatch.setattr(batches, "FOLDERS_PER_MERGE", 2)
    for batch_index in range(4):
        extracts = {
            "cust_ord_item": [_make_order_item(1, batch_index)],
            "char_val": [_make_carrier_row(batch_index, 0)],
        }
        feed.deliver(items.match_item_carriers, **extracts, failing_after="_states")
    item_carriers = feed.warehouse.table(items.ITEM_CARRIERS_TABLE)
    assert count_rows(item_carriers.read(), "rec_id", "item_etl_date") == count_rows(
        (key, day(etl_day)) for key in range(4) for etl_day in range(4)
    )
    assert (
        len({file.rpartition("/")[0] for file in item_carriers.read().inputFiles()}) < 4
    )
