"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    split,
    struct,
    transform,
)

from nightload.session import get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a corpus folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Replace each tab, line break and other ASCII whitespace character with a space."""
    return regexp_replace(text, r"[\t-\r]", " ")


def split_on_whitespace(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(normalize_whitespace(text), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``.

    Catalyst may inline a named column into a lambda, where it would be recomputed for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id, choosing the one whose text sorts last.

    The ids are checked first, so texts are shuffled only if there are duplicates.
    """
    documents = documents.where(col("doc_id").isNotNull())
    if documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        return documents
    rank_col = unique_column_name(documents, "rank")
    ranked = documents.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    )
    return ranked.where(col(rank_col) == 1).drop(rank_col)


def join_as_struct(documents: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``findings`` on ``doc_id`` as one nullable struct column. Return the result and that column's name."""
    struct_col = unique_column_name(documents, "findings")
    # A shuffle hash join built on the smaller side, the findings, avoids sorting the texts.
    packed = findings.select(struct("*").alias(struct_col)).hint("shuffle_hash")
    return (
        documents.join(packed, col("doc_id") == col(struct_col)["doc_id"], "left"),
        struct_col,
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def shard_count(documents: DataFrame, bytes_per_shard: int) -> int:
    """Return the shard count for at most ``bytes_per_shard`` of text each, with at least one per shuffle partition."""
    return max(
        get_shuffle_partitions(documents.sparkSession),
        -(-total_text_bytes(documents) // bytes_per_shard),
    )


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each action ends, so they don't accumulate across steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
