import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from nightload.sources.files import Location
from nightload.sources.schemas import SchemaMismatchError
from nightload.sources.warehouse import (
    NotPublishedError,
    OutOfOrderLoadError,
    Warehouse,
)
from tests.support import count_rows


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house").table("numbers")


def _ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_read_before_first_load_raises_or_returns_empty(spark, table):
    assert table.read(or_empty=spark.range(3)).isEmpty()
    with pytest.raises(NotPublishedError):
        table.read()
    with pytest.raises(NotPublishedError):
        table.read_as_of("monday")


def test_append_is_idempotent_per_load_id(spark, table):
    for load_id, df in [
        ("monday", spark.range(2)),
        ("tuesday", spark.range(5, 6)),
        ("monday", spark.range(2)),
    ]:
        table.append(df, load_id)
    assert table.loads() == ["monday", "tuesday"]
    assert _ids(table.read()) == [0, 1, 5]
    assert _ids(table.read_as_of("monday")) == [0, 1]
    assert _ids(table.read_batch("tuesday")) == [5]


def test_replacing_table_from_itself_keeps_old_snapshot_readable(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert _ids(table.read()) == [10, 11]
    assert _ids(snapshot_df) == [0, 1]
    _, unused_dir = table.unused_paths()
    assert all(
        unused_dir.rpartition("/")[2] in file for file in snapshot_df.inputFiles()
    )


def test_table_remains_usable_after_deleting_unused_paths(spark, table):
    for night in range(1, 5):
        table.replace(spark.range(night), f"night-{night}")
    for path in map(Path, table.unused_paths(keep_lists=2)):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert table.loads() == ["night-3", "night-4"]
    assert _ids(table.read_as_of("night-3")) == [0, 1, 2]
    table.replace(spark.range(9), "night-4")
    table.append(spark.range(7, 8), "night-5")
    assert _ids(table.read()) == [0, 1, 2, 3, 7]
    with pytest.raises(OutOfOrderLoadError):
        table.append(spark.range(1), "night-1")


def test_upsert_overwrites_rows_and_compaction_bounds_manifest_size(spark, table):
    expected = {key: 0 for key in range(50_000)}
    table.upsert(
        spark.range(50_000, numPartitions=1).selectExpr("id", "0 AS turn"),
        "batch-00",
        "id",
    )
    (first_file,) = table.read().inputFiles()
    for batch in range(1, 13):
        table.compact(3, lambda df: df.coalesce(1))
        table.upsert(
            spark.range(batch - 3, batch, 1, 1).selectExpr("id", f"{batch} AS turn"),
            f"batch-{batch:02}",
            "id",
        )
        expected |= dict.fromkeys(range(batch - 3, batch), batch)
        assert (
            first_file in table.read().inputFiles()
            and len(table.read().inputFiles()) <= 5
        )
    assert count_rows(table.read()) == count_rows(expected.items())
    manifest_sizes = [
        file.stat().st_size
        for file in sorted(Path(table.path, "_published").glob("*.json"))
    ]
    assert max(manifest_sizes[6:]) <= 1.2 * max(manifest_sizes[:6])


def test_rows_failing_validation_are_not_published(spark, table):
    def fail_validation(written_df):
        raise ValueError(_ids(written_df))

    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="5, 6"):
        table.replace(spark.range(5, 7), inspect=fail_validation)
    assert _ids(table.read()) == [0]


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(spark.range(2), "monday")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id"),
            "tuesday",
        )
    assert _ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3), "tuesday")
    assert _ids(table.read()) == [0, 1, 2]


def test_partitions_can_be_read_and_replaced_individually(spark, table):
    partition_expr = expr("id div 10")
    table.append(spark.range(0, 30, 10), "monday", partition_expr)
    table.replace_partitions([1], spark.range(15, 30, 10), "tuesday", partition_expr)
    assert _ids(table.read()) == [0, 15, 20, 25]
    assert _ids(table.read([2])) == [20, 25]
    assert _ids(table.read([7])) == []


def test_append_allows_new_columns_but_rejects_missing_columns(spark, table):
    table.append(spark.range(1), "monday")
    table.append(spark.range(1, 2).withColumn("note", lit("new")), "tuesday")
    assert count_rows(table.read()) == count_rows([(0, None), (1, "new")])
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1), "wednesday")


def test_published_tables_can_be_queried_in_sql(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.store("numbers", spark.range(4))
    (tmp_path / "models").mkdir()
    warehouse.create_views()
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 6


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, tmp_path) / "state.json"
    file.create_json({"writer": "first"})
    with pytest.raises(FileExistsError):
        file.create_json({"writer": "second"})
    assert file.read_json() == {"writer": "first"}
