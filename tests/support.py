"""Helpers for building test data and comparing results."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightload.operators.skew import HOT_KEY_ROWS_CONF
from nightload.sources.schemas import EXTRACT_OF_SOURCE, SCHEMAS

# Lower the hot key threshold so that even a few rows trigger skew handling.
SKEW_SPLIT_CONF = {HOT_KEY_ROWS_CONF: 3}


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def frame(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """A DataFrame of the rows, with columns given as in ``id bigint, name string``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_rows(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count each distinct row for order-independent comparison, optionally selecting DataFrame columns first."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def write_extract(path: Path, extract: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with the extract's schema. Omitted columns are null, except ``etl_date``, which has a default."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [{"etl_date": day(0), **row} for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[extract])), path
    )


def write_staging(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a staging directory from rows keyed by extract or source table name; all other extracts are empty."""
    extracts = defaultdict(list)
    for name, rows in tables.items():
        extract_rows = extracts[EXTRACT_OF_SOURCE.get(name, name)]
        for row in rows:
            extract_rows.append(
                {"rec_id": 1_000_000 + len(extract_rows), "src_table": name, **row}
            )
    for extract in SCHEMAS:
        write_extract(folder / f"{extract}.parquet", extract, extracts[extract])
    return str(folder)


def database(source: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the source directory."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, query: str, source: str) -> None:
    """Assert that the DataFrame matches the result of a DuckDB query.

    Column names and type categories must match in order. Row order is ignored, but duplicate counts must match.
    Floats are compared to 12 significant digits.
    """
    expected = database(source).sql(query).to_arrow_table()
    actual = df.toArrow()
    assert expected.num_rows, "the input gives this comparison nothing to compare"
    assert actual.column_names == expected.column_names
    # Compare type categories because DuckDB widens integer sums to zero-scale decimals and uses different type widths.
    assert list(map(_get_type_category, actual.schema.types)) == list(
        map(_get_type_category, expected.schema.types)
    )

    def count_normalized_rows(table: pa.Table) -> Counter:
        records = zip(*(table[name].to_pylist() for name in actual.column_names))
        return count_rows(
            [f"{value:.12g}" if isinstance(value, float) else value for value in record]
            for record in records
        )

    actual_rows = count_normalized_rows(actual)
    expected_rows = count_normalized_rows(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def _get_type_category(type_: pa.DataType) -> str:
    is_exact = pa.types.is_integer(type_) or pa.types.is_decimal(type_)
    return f"exact to {getattr(type_, 'scale', 0)} places" if is_exact else str(type_)


def get_max_task_share(df: DataFrame, expected_rows: int) -> float:
    """Check the total row count and return the largest fraction of rows produced by a single task."""
    partition_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == expected_rows
    return max(partition_counts) / expected_rows


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
