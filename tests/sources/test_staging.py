import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightload.sources import staging as staging_module
from nightload.sources.files import Location
from nightload.sources.schemas import SCHEMAS, SchemaMismatchError
from nightload.sources.scratch import (
    Scratch,
    materialize,
    materialize_and_count,
    materialize_concurrently,
    releasing_scratch,
)
from nightload.sources.staging import Staging
from tests.support import count_rows, day, frame, settings, write_staging


def test_sample_matches_declared_schemas(spark, sample):
    Staging(spark, sample).verify(*SCHEMAS)


def test_verify_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"cust_acct_id": ["1"], "cust_id": [1]}),
        tmp_path / "cust_acct.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="cust_acct_id is string, expected bigint; acct_tp_id is missing",
    ):
        Staging(spark, tmp_path).verify("cust_acct")


def test_latest_returns_most_recent_record_up_to_cutoff(spark, tmp_path):
    versions = [("first", 1), ("second", 2), ("second", 2), (None, 3)]
    records = [
        {"party_id": 1, "lst_name": name, "etl_date": day(etl_day)}
        for name, etl_day in versions
    ]
    source = write_staging(tmp_path, party=records)
    assert count_rows(Staging(spark, source).latest("party"), "lst_name") == count_rows(
        [(None,)]
    )
    assert count_rows(
        Staging(spark, source, until=day(2)).latest("party"), "lst_name"
    ) == count_rows([("second",)])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    Staging(spark, sample, until=day(0)).source("cust_acq").select("cust_id").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(src_table,cust_acq)" in plan
    assert (
        "ReadSchema: struct<src_table:string,cust_id:bigint,etl_date:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (0, False)])
def test_catalog_is_broadcast_only_within_size_limit(
    spark, tmp_path, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(staging_module, "_BROADCAST_CATALOG_BYTES", limit)
    source = write_staging(
        tmp_path,
        lang=[{"rec_id": 1, "name": "French"}],
        gnl_st=[{"rec_id": 2, "name": "Active"}],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        enriched_df = Staging(spark, source).look_up(
            frame(spark, "lang_id bigint", [(1,), (2,)]), "lang", language="name"
        )
        enriched_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
        assert count_rows(enriched_df) == count_rows([(1, "French"), (2, None)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    def exists(df):
        return Location(spark, df.inputFiles()[0]).exists()

    outer_df = materialize(spark.range(1))
    with Scratch() as scratch, releasing_scratch():
        released_df = scratch.materialize(outer_df)
        retained_df = scratch.materialize(outer_df)
        concurrent_dfs = materialize_concurrently(outer_df, outer_df)
        scratch.release(released_df)
        assert not exists(released_df) and all(
            map(exists, [retained_df, *concurrent_dfs])
        )
    assert exists(outer_df) and not any(map(exists, [retained_df, *concurrent_dfs]))


def test_materialize_and_count_returns_zero_for_empty_input(spark):
    df, counts = materialize_and_count(frame(spark, "id int"), rows="true")
    assert df.isEmpty()
    assert counts == {"rows": 0}
