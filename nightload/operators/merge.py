"""Operators for merging a staged batch into a table that holds the current state of each key.

The result has the staged columns, which must also exist in the target with the same names and types.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from nightload.operators.counts import count_per_key
from nightload.operators.joins import lookup, with_exists_flags
from nightload.operators.positions import split_by_keys
from nightload.operators.sets import union_all
from nightload.sources.schemas import require_columns


class InvalidKeyError(ValueError):
    """Raised when a key column contains null or duplicate values."""


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``InvalidKeyError``, reporting one invalid value, if any key is null or duplicated."""
    violation = (
        count_per_key(df, key, "rows").where(f"{key} IS NULL OR rows > 1").first()
    )
    if violation:
        raise InvalidKeyError(
            f"{key} must be filled and unique, but {violation['rows']} row(s) have {violation[key]}"
        )


def upsert(
    target_df: DataFrame, staged_df: DataFrame, key: str, *, stored: bool = False
) -> DataFrame:
    """Replace all target rows for each staged key with the staged rows, insert new keys and keep the rest.

    Set ``stored`` if the target is a Parquet scan, so that only its keys are shuffled.
    """
    return staged_df.union(
        _get_unmatched_target_rows(target_df, staged_df, key, stored)
    )


def upsert_sequentially(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Upsert each table into the preceding ones. Only the keys of the later, usually small, tables are aggregated."""
    if len(dfs) == 1:
        return dfs[0]
    batches_df = union_all(
        df.withColumn("_turn", lit(index)) for index, df in enumerate(dfs)
    )
    latest_batch_df = (
        batches_df.where("_turn > 0").groupBy(key).agg(expr("max(_turn) AS _last_turn"))
    )
    return (
        lookup(batches_df, latest_batch_df, key)
        .where("_turn = coalesce(_last_turn, 0)")
        .drop("_turn", "_last_turn")
    )


def update_only(target_df: DataFrame, staged_df: DataFrame, key: str) -> DataFrame:
    """Like ``upsert``, but ignore staged keys that are not in the target."""
    return upsert(
        target_df, lookup(staged_df, target_df.select(key).distinct(), key, "semi"), key
    )


def insert_only(target_df: DataFrame, staged_df: DataFrame, key: str) -> DataFrame:
    """Like ``upsert``, but leave keys already in the target unchanged."""
    return upsert(staged_df, _align_columns(target_df, staged_df), key)


def upsert_with_actions(
    target_df: DataFrame, staged_df: DataFrame, key: str
) -> DataFrame:
    """Like ``upsert``, but add a ``merge_action`` column set to 'updated', 'inserted' or 'kept'."""
    flagged_df = with_exists_flags(staged_df, key, _known=target_df)
    upserted_df = flagged_df.selectExpr(
        *staged_df.columns, "if(_known = 1, 'updated', 'inserted') AS merge_action"
    )
    return upserted_df.union(
        _get_unmatched_target_rows(target_df, staged_df, key).selectExpr("*", "'kept'")
    )


def deduplicate_latest(
    df: DataFrame, key: str, order_col: str, **aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key, computing ``aggregates`` over all of the key's rows.

    Applied to the union of a table and a batch, this merges them in a single shuffle, regardless of
    the order in which batches arrive.
    """
    value_cols = [
        column for column in df.columns if column != key and column not in aggregates
    ]
    latest_row = expr(
        f"max_by(struct({', '.join(value_cols)}), {order_col}) AS _newest"
    )
    merged_df = df.groupBy(key).agg(
        latest_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return merged_df.selectExpr(key, "_newest.*", *aggregates)


def _align_columns(target_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    require_columns(target_df, staged_df.schema, "merge target")
    return target_df.selectExpr(*staged_df.columns)


def _get_unmatched_target_rows(
    target_df: DataFrame, staged_df: DataFrame, key: str, stored: bool = False
) -> DataFrame:
    if stored:
        require_columns(target_df, staged_df.schema, "merge target")
        unmatched_df, _ = split_by_keys(target_df, staged_df, key, "anti")
        return unmatched_df.selectExpr(*staged_df.columns)
    return lookup(
        _align_columns(target_df, staged_df),
        staged_df.select(key).distinct(),
        key,
        "anti",
    )
