import pytest

from nightload.operators.history import (
    IS_CURRENT,
    VERSION_COLUMNS,
    VersionedEntity,
    apply_changes,
    as_of,
    find_changed_keys,
    open_versions,
    build_history_from_snapshots,
)
from nightload.operators.merge import (
    InvalidKeyError,
    insert_only,
    require_unique_key,
    update_only,
    upsert,
)
from nightload.sources.schemas import SchemaMismatchError
from tests.support import count_rows, day, frame

ENTITY = VersionedEntity("id", updated="updated", created="created")
STATE_SCHEMA = "id bigint, name string, updated timestamp_ntz, created timestamp_ntz"


@pytest.fixture
def target(spark):
    return frame(
        spark,
        "name string, id bigint, obsolete int",
        [("old", 1, 0), ("older", 1, 0), ("kept", 2, 0)],
    )


@pytest.fixture
def staged(spark):
    return frame(spark, "id bigint, name string", [(1, None), (3, "new"), (3, "new")])


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(target, staged):
    merged_df = upsert(target, staged, "id")
    assert count_rows(merged_df) == count_rows(
        [(1, None), (2, "kept"), (3, "new"), (3, "new")]
    )
    assert count_rows(upsert(merged_df, staged, "id")) == count_rows(merged_df)


def test_update_then_insert_equals_upsert(target, staged):
    updated_df = update_only(target, staged, "id")
    assert count_rows(updated_df) == count_rows([(1, None), (2, "kept")])
    assert count_rows(insert_only(target, staged, "id"), "name") == count_rows(
        [("old",), ("older",), ("kept",), ("new",), ("new",)]
    )
    assert count_rows(insert_only(updated_df, staged, "id")) == count_rows(
        upsert(target, staged, "id")
    )


@pytest.mark.parametrize("columns", ["id bigint", "id bigint, name int"])
def test_upsert_rejects_target_with_missing_or_mistyped_column(spark, staged, columns):
    with pytest.raises(SchemaMismatchError, match="name"):
        upsert(frame(spark, columns), staged, "id")


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_require_unique_key_rejects_duplicate_and_null_keys(spark, keys):
    with pytest.raises(InvalidKeyError):
        require_unique_key(frame(spark, "id bigint", zip(keys)), "id")


def test_change_detection_is_exact_but_ignores_load_timestamps(spark):
    schema = "id int, a string, b string, etl_date timestamp_ntz"
    stored_rows = [
        (1, "x", None),
        (2, "x", None),
        (3, None, None),
        (4, "x", "y"),
        (5, "x", "y"),
        (5, "x", "y"),
    ]
    incoming_rows = [
        (1, "x", None),
        (2, None, "x"),
        (3, "", None),
        (4, "X", "y"),
        (5, "x", "y"),
        (6, None, None),
    ]
    current_df = frame(spark, schema, [(*row, day(0)) for row in stored_rows])
    changed_keys_df = find_changed_keys(
        frame(spark, schema, [(*row, day(1)) for row in incoming_rows]),
        current_df,
        "id",
    )
    assert count_rows(changed_keys_df) == count_rows(zip([2, 3, 4, 5, 6]))


def test_change_detection_distinguishes_rows_with_similar_string_representations(spark):
    schema = (
        "id int, a string, b string, at timestamp_ntz, share double, tags array<string>"
    )
    stored_rows = [
        (1, "x,1:y", None, None, 0.0, []),
        (2, "", "", day(0), 0.0, []),
        (3, "", "", None, 0.0, ["a, b"]),
    ]
    incoming_rows = [
        (1, "x", "y,", None, 0.0, []),
        (2, "", "", day(1e-11), 0.0, []),
        (3, "", "", None, 0.0, ["a", "b"]),
    ]
    current_df = frame(spark, schema, [*stored_rows, (4, "", "", day(0), 0.0, None)])
    incoming_df = frame(
        spark, schema, [*incoming_rows, (4, "", "", day(0), -0.0, None)]
    )
    assert count_rows(find_changed_keys(incoming_df, current_df, "id")) == count_rows(
        zip([1, 2, 3])
    )


def test_apply_changes_closes_current_version_and_opens_new_one(spark):
    initial_df = frame(
        spark,
        STATE_SCHEMA,
        [(1, "a", None, day(0)), (2, "b", day(1), day(0)), (3, "c", day(1), day(0))],
    )
    changes_df = frame(
        spark,
        STATE_SCHEMA,
        [(1, "A", day(7), day(0)), (2, "B", None, day(0)), (4, "d", None, None)],
    )
    history_df = apply_changes(
        open_versions(initial_df, ENTITY, day(5)), changes_df, ENTITY, day(9)
    )
    assert count_rows(history_df, "name", *VERSION_COLUMNS, "row_action") == count_rows(
        [
            ("a", day(0), day(7), 0, day(5), day(9), "closed"),
            ("A", day(7), None, 1, day(9), None, "opened"),
            ("b", day(1), None, 0, day(5), day(9), "closed"),
            ("B", day(0), None, 1, day(9), None, "opened"),
            ("c", day(1), None, 1, day(5), None, "kept"),
            ("d", None, None, 1, day(9), None, "opened"),
        ]
    )
    assert find_changed_keys(
        upsert(initial_df, changes_df, "id"), history_df.where(IS_CURRENT), "id"
    ).isEmpty()

    key_history_df = history_df.where("id = 1")
    assert count_rows(
        as_of(key_history_df, business_time=day(8), system_time=day(8)), "name"
    ) == count_rows("a")
    assert count_rows(
        as_of(key_history_df, business_time=day(8), system_time=day(9)), "name"
    ) == count_rows("A")
    assert count_rows(
        as_of(key_history_df, business_time=day(6), system_time=day(9)), "name"
    ) == count_rows("a")


def test_history_skips_unchanged_snapshots_but_versions_reverted_values(
    spark, both_paths
):
    snapshots = [
        (None, 1),
        (None, 1),
        (None, 2),
        ("b", 3),
        ("b", 3),
        (None, 4),
        (None, 5),
    ]
    rows = [
        (1, name, day(load_day - 0.5), None, day(load_day))
        for name, load_day in snapshots
    ]
    snapshots_df = frame(spark, f"{STATE_SCHEMA}, etl_date timestamp_ntz", rows)
    assert count_rows(
        build_history_from_snapshots(snapshots_df, ENTITY, ["name"]),
        "name",
        *VERSION_COLUMNS,
    ) == count_rows(
        [
            (None, day(0.5), day(2.5), 0, day(1), day(3)),
            ("b", day(2.5), day(3.5), 0, day(3), day(4)),
            (None, day(3.5), None, 1, day(4), None),
        ]
    )
