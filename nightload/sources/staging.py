"""Read the nightly extracts of the ordering and billing system from the staging area."""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from nightload.functions.dates import moment
from nightload.operators.joins import lookup
from nightload.operators.positions import with_position
from nightload.operators.ranking import first_per_key
from nightload.session import run_concurrently
from nightload.sources.files import Location
from nightload.sources.schemas import (
    EXTRACT_OF_SOURCE,
    DEDUP_KEYS,
    SCHEMAS,
    STACKED_SOURCES,
    require_columns,
)

_BROADCAST_CATALOG_BYTES = 8 * 1024 * 1024


class Staging:
    """Reader for a staging folder with one Parquet file or folder per extract, named ``<extract>.parquet``.

    If ``until`` is set, only rows extracted at or before that time are read, so that a past run can be
    reproduced. The catalog (``ref_data``) has no extract date and is always read in full.
    """

    def __init__(self, spark: SparkSession, folder: str, until: datetime | None = None):
        self.spark = spark
        self.folder = str(folder)
        self.until = until
        self._extracts: dict[str, DataFrame] = {}
        self._verified: set[str] = set()

    def path(self, extract: str) -> str:
        """Return the path of an extract."""
        return f"{self.folder}/{extract}.parquet"

    def verify(self, *extracts: str) -> None:
        """Raise if a declared column is missing or has the wrong type. Load jobs call this before writing."""

        def validate_schema(name: str) -> None:
            require_columns(
                self.spark.read.parquet(self.path(name)), SCHEMAS[name], name
            )

        run_concurrently(
            self.spark,
            (
                partial(validate_schema, name)
                for name in extracts
                if name not in self._verified
            ),
        )
        self._verified.update(extracts)

    def extract(self, name: str) -> DataFrame:
        """Read a raw extract with its declared schema."""
        if name not in self._extracts:
            rows = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
            if self.until and "etl_date" in SCHEMAS[name].names:
                rows = rows.where(col("etl_date") <= moment(self.until))
            self._extracts[name] = rows
        return self._extracts[name]

    def latest(self, name: str, *, positions: bool = False) -> DataFrame:
        """Deduplicate an extract to the latest record per key. With ``positions``, include each row's position."""
        rows = self.extract(name)
        return first_per_key(
            with_position(rows) if positions else rows,
            DEDUP_KEYS[name],
            "etl_date DESC",
        )

    def source(self, name: str) -> DataFrame:
        """Read one source table from a stacked extract, with its record ID aliased to ``<name>_id``."""
        extract = EXTRACT_OF_SOURCE[name]
        rows = self.extract(extract).where(f"src_table = '{name}'")
        return rows.selectExpr(f"rec_id AS {name}_id", *STACKED_SOURCES[extract][name])

    def join_catalog(
        self, rows: DataFrame, entries: DataFrame, on: str, how: str = "left"
    ) -> DataFrame:
        """Join to catalog entries, broadcasting them if the whole catalog is within the size threshold."""
        if self._catalog_is_small:
            return rows.join(broadcast(entries), on, how)
        return lookup(rows, entries, on, how)

    def look_up(
        self,
        rows: DataFrame,
        table: str,
        on: str | None = None,
        how: str = "left",
        **column_map: str,
    ) -> DataFrame:
        """Add columns from a catalog table using the join key ``on``, which defaults to ``<table>_id``.

        ``column_map`` maps output names to the table's columns or to SQL expressions over them, so the same
        table can be joined in several roles::

            logins.transform(staging.look_up, "lang", on="pref_lang_id", pref_lang="name")
        """
        on = on or f"{table}_id"
        columns = (f"{column} AS {name}" for name, column in column_map.items())
        return self.join_catalog(
            rows,
            self.source(table).selectExpr(f"{table}_id AS {on}", *columns),
            on,
            how,
        )

    @cached_property
    def _catalog_is_small(self) -> bool:
        return (
            Location(self.spark, self.path("ref_data")).size()
            <= _BROADCAST_CATALOG_BYTES
        )
