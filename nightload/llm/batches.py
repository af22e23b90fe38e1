"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightload.llm.documents import unique_column_name
from nightload.sources.files import Location
from nightload.sources.scratch import create_scratch_folder

_MAX_SLICE_BYTES = 4 * 1024 * 1024

_contexts_with_package = WeakSet()

# Equal-length columns keyed by name, as NumPy arrays, Arrow arrays or lists.
Columns = Mapping[str, Sequence]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_col``. The other columns stay in the JVM.

    Each task gets its own copy of ``func``, so a callable object can cache state across batches.
    """
    schema, arrow_schema = _prepare_arrow_udf(df, output_ddl)

    def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(arrays):
            yield pa.RecordBatch.from_pydict(
                func(batch), arrow_schema
            ).to_struct_array()

    struct_col = unique_column_name(df, "computed")
    result_df = df.withColumn(struct_col, arrow_udf(evaluate, schema)(input_col))
    return result_df.withColumns(
        {name: col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Map each partition, passed to ``func`` as an iterator of size-bounded batches, to any number of rows."""
    schema, arrow_schema = _prepare_arrow_udf(df, output_ddl)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(_split_batches(batches)):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(evaluate, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    output_ddl: str,
) -> DataFrame:
    """Map each group to any number of rows. The caller is responsible for bounding the group size."""
    schema, arrow_schema = _prepare_arrow_udf(df, output_ddl)

    def evaluate(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(evaluate, schema)


def _split_batches[Data: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Data],
) -> Iterator[Data]:
    for batch in batches:
        if batch.nbytes > _MAX_SLICE_BYTES and len(batch) > 1:
            middle = len(batch) // 2
            yield from _split_batches(iter((batch[:middle], batch[middle:])))
        elif len(batch):
            yield batch


def _prepare_arrow_udf(df: DataFrame, output_ddl: str) -> tuple[StructType, pa.Schema]:
    _ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    return schema, to_arrow_schema(schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not have to be installed there."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = Location(spark, create_scratch_folder(spark))
    zip_file = scratch_dir / f"{Path(scratch_dir.path).name}.zip"
    zip_file.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_file.uri())
    _contexts_with_package.add(spark.sparkContext)
