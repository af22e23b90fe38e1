import json

import pytest

from nightload.cli import main
from nightload.marts.sql import CAMPAIGN_REVENUE
from nightload.sources.warehouse import Warehouse
from nightload.streaming.items import CURRENT_ITEMS_TABLE
from tests.support import assert_matches_sql, write_extract


def test_run_can_be_stopped_and_resumed(spark, unruly, tmp_path, caplog):
    command = f"run --source {unruly} --warehouse {tmp_path} --run-time 2025-01-01T00:00 --jobs customer"
    history_table = Warehouse(spark, tmp_path).table("dwd_hstr_customer")
    main(f"{command} --stop-after dwd_customer".split())
    assert history_table.loads() == []
    main(command.split())
    assert history_table.loads() == ["20250101T000000"]
    assert any(
        line.startswith("customer: started") and "elapsed" in line
        for line in caplog.messages
    )


def test_report_writes_full_result(spark, unruly, tmp_path):
    main(
        f"report marts.sales.campaign_revenue --source {unruly} --output {tmp_path}/revenue".split()
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/revenue"), CAMPAIGN_REVENUE, unruly
    )


def test_report_rejects_unsupported_option(spark, unruly):
    with pytest.raises(SystemExit, match="takes no run_time"):
        main(
            f"report marts.sales.campaign_revenue --source {unruly} --run-time 2024-01-01".split()
        )


def test_stream_processes_available_files(spark, tmp_path):
    for key in (1, 2):
        write_extract(
            tmp_path / "cust_ord_item" / f"{key}.parquet",
            "cust_ord_item",
            [{"cust_ord_item_id": key}],
        )
    path_args = f"--inbox {tmp_path} --warehouse {tmp_path}/warehouse"
    main(f"stream items {path_args} --files-per-batch 1".split())
    table = Warehouse(spark, tmp_path / "warehouse").table(CURRENT_ITEMS_TABLE)
    assert len(table.loads()) == table.read().count() == 2
    with pytest.raises(SystemExit, match="--source"):
        main(f"stream sales {path_args}".split())


def test_unused_paths_are_listed_but_not_removed(spark, tmp_path, capsys):
    snapshots = [
        Warehouse(spark, tmp_path).store("numbers", spark.range(count))
        for count in (1, 2, 3)
    ]
    main(f"unused --warehouse {tmp_path}".split())
    oldest_manifest, oldest_data_dir = capsys.readouterr().out.split()
    assert (
        oldest_manifest.endswith("1.json")
        and oldest_data_dir in snapshots[0].inputFiles()[0]
    )
    assert snapshots[0].count() == 1
