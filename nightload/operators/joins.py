"""Skew-tolerant joins that stay parallel when one key dominates either side.

Handling skew in the fact table can cost an extra shuffle. Pass ``even=True`` if it has no hot keys,
for example when joining on its primary key, so the join can reuse the partitioning of its inputs.
"""

from collections.abc import Sequence
from functools import reduce
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from nightload.operators.sets import union_all, union_distinct
from nightload.operators.skew import Keys, has_fan_out, find_hot_keys, as_key_list
from nightload.session import get_shuffle_partitions
from nightload.sources.scratch import materialize

# Salt grid cells vary more in size than the splits of a single table, so use a finer granularity.
_CELLS_PER_SPLIT = 8


def lookup(
    facts: DataFrame,
    details: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    null_safe: bool = False,
    even: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a detail table. Fact columns come first, in their original order.

    ``how`` is left, inner, semi or anti. ``details`` may also be skewed, but only in an inner join.

    Adaptive query execution (AQE) splits a skewed join partition only if no upstream or downstream
    operator, such as an aggregation on the same key, shares the join's partitioning. Joining on
    ``greatest(key, key)``, which equals the key, gives the join its own partitioning.
    """
    keys = as_key_list(on)
    eq_operator = "<=>" if null_safe else "="
    details = details.withColumnsRenamed({key: f"_detail_{key}" for key in keys})
    if even:
        conditions = [f"{key} {eq_operator} _detail_{key}" for key in keys]
    else:
        facts = facts.selectExpr(
            "*", *(f"greatest({key}, {key}) AS _fact_{key}" for key in keys)
        )
        conditions = [
            f"_fact_{key} {eq_operator} greatest(_detail_{key}, _detail_{key})"
            for key in keys
        ]
    temp_cols = (f"_{side}_{key}" for side in ("fact", "detail") for key in keys)
    return facts.join(details, expr(" AND ".join(conditions)), how).drop(*temp_cols)


def lookup_all(
    facts: DataFrame,
    *details: DataFrame,
    on: Keys,
    how: str = "left",
    even: bool = False,
    sized_by: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join facts to detail tables that may have many rows per key, returning one row per combination.

    ``how`` is left or inner and applies to the first detail table; the rest are left joined. ``sized_by`` provides
    proxy tables that are cheaper to count than ``details`` and have at least as many rows per key.

    AQE detects skew from partition input size and cannot see join fan-out. If the details fan out, each key is
    therefore sized as fact rows times detail rows, and hot keys are salted with a hash of the row. Include a
    record ID if rows may be identical, so that duplicates are distributed too.
    """
    keys = as_key_list(on)
    dfs = [df.dropna(subset=keys) for df in details]
    if has_fan_out(keys, *(sized_by or details)):
        return _join_with_fan_out(facts, dfs, keys, how, even)
    if even:
        return _join_sequentially([facts, *dfs], keys, how)
    return lookup(
        facts,
        (
            _join_sequentially(dfs, keys, "left")
            if how == "inner"
            else _full_join(dfs, keys)
        ),
        keys,
        how,
    )


def full_outer_merge(
    *details: DataFrame, on: Keys, sized_by: Sequence[DataFrame] = ()
) -> DataFrame:
    """Full outer join the tables, coalescing the key columns and dropping rows with a null key.

    A skewed full join cannot be split, so on fan-out this runs as a ``lookup_all`` from the union of all keys.
    """
    keys = as_key_list(on)
    dfs = [df.dropna(subset=keys) for df in details]
    if has_fan_out(keys, *(sized_by or details)):
        return _join_with_fan_out(
            union_distinct(df.select(*keys) for df in dfs), dfs, keys, "left", True
        )
    return _full_join(dfs, keys)


def with_exists_flags(
    facts: DataFrame, on: str, *, even: bool = False, **members: DataFrame
) -> DataFrame:
    """Add a flag column per named table: 1 if it contains the row's key, else 0. Never duplicates fact rows."""
    tagged_df = union_all(
        df.selectExpr(on, *(f"{int(name == source)} AS {name}" for name in members))
        for source, df in members.items()
    )
    flags_df = tagged_df.groupBy(on).agg(
        *(expr(f"max({name}) AS {name}") for name in members)
    )
    return lookup(facts, flags_df, on, even=even).fillna(0, list(members))


def _full_join(dfs: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, keys, "full"), dfs)


def _join_sequentially(
    dfs: Sequence[DataFrame], keys: list[str], how: str
) -> DataFrame:
    joined_df = dfs[0]
    for index, detail_df in enumerate(dfs[1:]):
        joined_df = lookup(
            joined_df, detail_df, keys, "left" if index else how, even=True
        )
    return joined_df


def _join_with_fan_out(
    facts: DataFrame, details: list[DataFrame], keys: list[str], how: str, even: bool
) -> DataFrame:
    """Join facts to details, salting any hot keys.

    With ``even``, assume one fact row per key. Otherwise, count the facts, materializing them to avoid recomputation.
    """
    facts = facts if even else materialize(facts)
    if hot_keys_df := find_hot_keys(keys, facts.where(lit(not even)), *details):
        return _salted_join([facts, *details], keys, hot_keys_df, how)
    return _join_sequentially(
        [facts, *(_pin_partitioning(df, keys) for df in details)], keys, how
    )


def _salted_join(
    dfs: Sequence[DataFrame], keys: list[str], hot_keys_df: DataFrame, how: str
) -> DataFrame:
    """Salt each hot key over a grid with one dimension per table, then join on the key and grid cell.

    Each row is hashed to one bucket in its own table's dimension and replicated across the other dimensions.
    """
    grids_df = _compute_salt_grids(hot_keys_df)
    salted_dfs = []
    for index, df in enumerate(dfs):
        dim_sizes = [f"coalesce(_sides[{dim}], 1)" for dim in range(len(dfs))]
        stride, outer_size = (
            " * ".join(["1L", *sizes])
            for sizes in (dim_sizes[:index], dim_sizes[index + 1 :])
        )
        salt = f"pmod(xxhash64({', '.join(df.columns)}), {dim_sizes[index]})"
        cell_id = f"_copy % ({stride}) + {stride} * ({salt} + {dim_sizes[index]} * (_copy DIV ({stride})))"
        # Fact rows carry the grid shape; detail rows carry a match indicator.
        marker_expr = f"true AS _has_{index}" if index else "_sides"
        replicated_df = lookup(df, grids_df, keys, null_safe=True).selectExpr(
            "*", f"explode(sequence(0L, {stride} * {outer_size} - 1)) AS _copy"
        )
        salted_df = replicated_df.selectExpr(
            *df.columns, marker_expr, f"{cell_id} AS _cell"
        )
        salted_dfs.append(_pin_partitioning(salted_df, [*keys, "_cell"]))
    joined_df = _join_sequentially(salted_dfs, [*keys, "_cell"], how)
    for index in range(1, len(dfs)):
        # A dimension is split only if its table has rows for the key, so an empty cell is not a real non-match.
        joined_df = joined_df.where(
            f"_has_{index} OR coalesce(_sides[{index}], 1) = 1"
        ).drop(f"_has_{index}")
    return joined_df.drop("_sides", "_cell")


def _pin_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Prevent AQE from coalescing join partitions or switching to a broadcast join when the input is small."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).hint("merge")


def _compute_salt_grids(hot_keys_df: DataFrame) -> DataFrame:
    """Compute each hot key's salt grid shape as ``_sides``.

    Splitting the dimension with the most rows per bucket keeps replication low.
    """

    def compute_grid_shape(row_counts: list[int], num_splits: int) -> list[int]:
        shape = [1] * len(row_counts)
        while prod(shape) < _CELLS_PER_SPLIT * num_splits:
            densest_dim = max(
                range(len(row_counts)), key=lambda dim: row_counts[dim] / shape[dim]
            )
            if row_counts[densest_dim] <= shape[densest_dim]:
                break
            shape[densest_dim] = min(2 * shape[densest_dim], row_counts[densest_dim])
        return shape

    hot_keys = hot_keys_df.toArrow()
    schema = hot_keys_df.drop("_pieces").withColumnRenamed("_rows", "_sides").schema
    shapes = pa.array(
        map(
            compute_grid_shape,
            hot_keys["_rows"].to_pylist(),
            hot_keys["_pieces"].to_pylist(),
        )
    )
    grids = hot_keys.drop_columns(["_rows", "_pieces"]).append_column("_sides", shapes)
    return broadcast(hot_keys_df.sparkSession.createDataFrame(grids, schema))
