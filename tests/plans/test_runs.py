"""Tests for landing, merging, history and recovery, using a minimal job that is easy to verify by hand."""

import json
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from nightload.operators.history import VersionedEntity
from nightload.operators.merge import InvalidKeyError
from nightload.plans.journal import Stopped
from nightload.plans.runs import HistorySpec, Job, Run
from nightload.plans.sales.fact import SALES_JOB
from nightload.sources.schemas import SchemaMismatchError
from nightload.sources.warehouse import (
    NotPublishedError,
    OutOfOrderLoadError,
    Warehouse,
)
from tests.support import (
    count_rows,
    day,
    frame,
    settings,
    get_shuffle_write_bytes,
    write_staging,
)

JOB = Job(
    name="names",
    extracts=("party",),
    batch=lambda run: run.staging.latest("party")
    .where("lst_name <> 'gone'")
    .select("party_id", "lst_name", "udate"),
    key="party_id",
    key_is_unique=True,
    landing_table="landing",
    current_table="names",
    history=HistorySpec(
        "history", VersionedEntity("party_id", updated="udate", created="udate")
    ),
)
SOURCE_ROWS = [
    (1, "same", 1),
    (2, "before", 1),
    (2, "after", 2),
    (3, "leaving", 1),
    (3, "gone", 2),
    (4, "new", 2),
]


@pytest.fixture
def run_of(spark, tmp_path):
    parties = [
        {"party_id": key, "lst_name": name, "etl_date": day(extract_day)}
        for key, name, extract_day in SOURCE_ROWS
    ]
    source = write_staging(tmp_path / "staging", party=parties)
    return lambda run_day, **options: Run(
        spark,
        source,
        tmp_path / "warehouse",
        day(run_day),
        until=day(run_day),
        **options,
    )


def _assert_both_runs_are_loaded_once(warehouse: Warehouse) -> None:
    assert count_rows(warehouse.table("landing").read(), "etl_date") == {
        (day(1),): 3,
        (day(2),): 3,
    }
    assert count_rows(
        warehouse.table("names").read(), "lst_name", "etl_date"
    ) == count_rows(
        [("same", day(2)), ("after", day(2)), ("leaving", day(1)), ("new", day(2))]
    )
    history_df = warehouse.table("history").read()
    assert count_rows(
        history_df,
        "lst_name",
        "is_current_record",
        "sys_effective_from_date",
        "sys_effective_to_date",
    ) == count_rows(
        [
            ("same", 1, day(1), None),
            ("before", 0, day(1), day(2)),
            ("after", 1, day(2), None),
            ("leaving", 1, day(1), None),
            ("new", 1, day(2), None),
        ]
    )


def test_rerun_is_idempotent(run_of):
    for run_day in (1, 2, 2, 1):
        run_of(run_day).execute(JOB)
    _assert_both_runs_are_loaded_once(run_of(2).warehouse)


def test_run_without_changes_adds_no_versions_and_does_not_rewrite_closed_ones(run_of):
    history_table = run_of(1).warehouse.table("history")
    for run_day in (1, 2):
        run_of(run_day).execute(JOB)
    versions = count_rows(history_table.read())
    closed_files = history_table.read([0]).inputFiles()
    run_of(3).execute(JOB)
    assert count_rows(history_table.read()) == versions
    assert history_table.read([0]).inputFiles() == closed_files


@pytest.mark.parametrize("table", ["landing", "names", "history"])
def test_interrupted_run_resumes(run_of, table):
    run_of(1).execute(JOB)
    with pytest.raises(Stopped):
        run_of(2, stop_after=table).execute(JOB)
    resumed_run = run_of(2)
    assert table not in resumed_run.journal.finished()
    resumed_run.execute(JOB)
    assert resumed_run.journal.finished() == {"landing", "names", "history"}
    _assert_both_runs_are_loaded_once(resumed_run.warehouse)


def test_timings_are_returned_and_recorded_in_journal(run_of, tmp_path):
    timing = run_of(1).execute(JOB)
    journal_entry = json.loads(
        (
            tmp_path / "warehouse" / "_journal" / run_of(1).load / "landing.json"
        ).read_text()
    )
    assert (
        timing.started.isoformat()
        <= journal_entry["started"]
        < journal_entry["finished"]
        < timing.finished.isoformat()
    )
    assert 0 < journal_entry["elapsed_seconds"] < timing.elapsed.total_seconds()


def test_out_of_order_run_is_rejected(run_of):
    run_of(2).land(JOB)
    with pytest.raises(OutOfOrderLoadError):
        run_of(1).execute(JOB)


def test_duplicate_keys_are_rejected_before_loading_unique_key_table(run_of):
    run = run_of(2)
    with pytest.raises(InvalidKeyError):
        run.execute(replace(JOB, batch=lambda run: run.staging.extract("party")))
    assert not run.warehouse.table("names").loads()


def test_extract_schema_mismatch_fails_run_before_any_write(run_of, tmp_path):
    run = run_of(1)
    pq.write_table(pa.table({"party_id": [1]}), tmp_path / "staging" / "party.parquet")
    with pytest.raises(SchemaMismatchError):
        run.execute(JOB)
    assert not (tmp_path / "warehouse").exists()


def test_sales_job_requires_product_summary_from_same_run(spark, run_of):
    run = run_of(2)
    run.warehouse.table("dwt_prod_summary").replace(spark.range(1), run_of(1).load)
    with pytest.raises(NotPublishedError):
        run.execute(SALES_JOB)


def test_run_shuffles_wide_rows_only_for_versions_being_closed(spark, run_of):
    def build_wide_batch(run: Run):
        note_expr = "array_join(transform(sequence(1, 32), part -> sha2(concat(id, ' ', part), 256)), '') AS note"
        udate_expr = f"if(id % 50 = 0, timestamp_ntz '{run.run_time}', NULL) AS udate"
        return spark.range(2000).selectExpr("id AS party_id", note_expr, udate_expr)

    job = replace(JOB, batch=build_wide_batch)
    table_bytes = 2000 * 32 * 64
    run_of(1).execute(job)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        run_of(2).execute(job)
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < table_bytes / 4
    assert count_rows(
        run_of(2).published("history"),
        "is_current_record",
        "effective_from_date",
        "effective_to_date",
    ) == {
        (1, None, None): 1960,
        (0, day(1), day(2)): 40,
        (1, day(2), None): 40,
    }
