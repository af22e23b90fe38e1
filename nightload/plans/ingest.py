"""Ingestion of the staging extracts into one cleaned table per source."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from nightload.operators.counts import count_per_key
from nightload.operators.sets import union_all
from nightload.session import run_concurrently
from nightload.sources.schemas import DEDUP_KEYS, SOURCE_EXTRACTS, STACKED_SOURCES
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse

_SOURCE_COLUMNS = ["extract_name", "source_name"]


def staging_extract_ingest(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish each source as table ``stg_<source>`` and return the read and written row counts per source.

    Extracts that resend keys are deduplicated to the latest row per key. Rows from undeclared sources are written,
    with all columns, to ``stg_<extract>_undocumented``. An existing table stays until its replacement is complete.
    """
    staging = Staging(spark, source)
    target = Warehouse(spark, warehouse)
    staging.verify(*SOURCE_EXTRACTS)

    def publish(extract: str, source_name: str, df: DataFrame) -> DataFrame:
        return _label_with_source(
            target.store(f"stg_{source_name}", df), extract, source_name
        )

    tables = [
        (extract, *table)
        for extract in SOURCE_EXTRACTS
        for table in _split_extract_by_source(extract, staging)
    ]
    written_df = union_all(
        run_concurrently(spark, (partial(publish, *table) for table in tables))
    )
    input_df = union_all(
        _label_with_source(staging.extract(extract), extract, extract)
        for extract in SOURCE_EXTRACTS
    )
    return (
        count_per_key(
            input_df,
            _SOURCE_COLUMNS,
            "read_rows",
            expr("max(etl_date) AS last_etl_date"),
        )
        .join(
            count_per_key(written_df, _SOURCE_COLUMNS, "written_rows"),
            _SOURCE_COLUMNS,
            "left",
        )
        .selectExpr(
            *_SOURCE_COLUMNS,
            "read_rows",
            "coalesce(written_rows, 0) AS written_rows",
            "last_etl_date",
        )
    )


def _split_extract_by_source(
    extract: str, staging: Staging
) -> Iterator[tuple[str, DataFrame]]:
    df = staging.latest(extract) if extract in DEDUP_KEYS else staging.extract(extract)
    if extract not in STACKED_SOURCES:
        yield extract, df
        return
    for source_name, source_columns in STACKED_SOURCES[extract].items():
        columns = [
            column
            for column in df.columns
            if column in ("rec_id", *source_columns, "etl_date")
        ]
        yield source_name, df.where(f"src_table = '{source_name}'").selectExpr(*columns)
    yield f"{extract}_undocumented", df.where(
        ~col("src_table").isin(*STACKED_SOURCES[extract])
    )


def _label_with_source(df: DataFrame, extract: str, default_source: str) -> DataFrame:
    """Select each row's extract, source and ETL date, using ``default_source`` if there is no ``src_table`` column."""
    return df.selectExpr(
        f"'{extract}' AS extract_name",
        (
            "src_table AS source_name"
            if "src_table" in df.columns
            else f"'{default_source}' AS source_name"
        ),
        (
            "etl_date"
            if "etl_date" in df.columns
            else "CAST(NULL AS timestamp_ntz) AS etl_date"
        ),
    )
