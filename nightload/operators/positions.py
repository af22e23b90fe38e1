"""Operators for filtering a wide Parquet table without shuffling it.

Rows are selected using only a few columns and their position in the file. The selected positions are packed into
a bitmap with one bit per row, which is then used to filter a second scan of the same files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nightload.operators.joins import lookup
from nightload.sources.scratch import materialize

POSITION = ["_file", "_row"]

# Each bitmap block holds 64 words of 64 bits and takes less than a kilobyte.
_BLOCK = "_row DIV 4096 AS _block"
_WORD = "int(_row DIV 64 % 64)"
_BIT = "int(_row % 64)"
_BROADCAST_BLOCKS = 65_536


def with_position(stored: DataFrame) -> DataFrame:
    """Add the ``POSITION`` columns (file path hash and row index) to a Parquet scan, which may be filtered."""
    return stored.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )


def split_by_positions(
    stored: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a Parquet scan into the rows at the given positions and the remaining rows.

    If the bitmap is too large to broadcast, this falls back to a shuffle join on equal-sized blocks.
    """
    bits_df = positions.selectExpr(
        "_file", _BLOCK, f"{_WORD} AS _word", f"shiftleft(1L, {_BIT}) AS _bits"
    )
    words_df = bits_df.repartition("_file", "_block").groupBy(
        "_file", "_block", "_word"
    )
    words_df = words_df.agg(expr("bit_or(_bits) AS _bits"))
    word_map = expr("map_from_entries(collect_list(struct(_word, _bits))) AS _words")
    bitmap_df = materialize(words_df.groupBy("_file", "_block").agg(word_map))
    if bitmap_df.count() <= _BROADCAST_BLOCKS:
        bitmap_df = broadcast(bitmap_df)
    joined_df = (
        with_position(stored)
        .selectExpr("*", _BLOCK)
        .join(bitmap_df, ["_file", "_block"], "left")
    )
    is_selected = expr(f"getbit(try_element_at(_words, {_WORD}), {_BIT}) <=> 1")
    return joined_df.where(is_selected).selectExpr(*stored.columns), joined_df.where(
        ~is_selected
    ).selectExpr(*stored.columns)


def split_by_keys(
    stored: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> tuple[DataFrame, DataFrame]:
    """Split a Parquet scan into the rows a semi or anti join with ``keys_df`` would keep and those it would drop."""
    positions_df = with_position(stored).select(key, *POSITION)
    return split_by_positions(
        stored, lookup(positions_df, keys_df.select(key).distinct(), key, how)
    )
