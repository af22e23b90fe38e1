"""History table audits: SCD Type 2 violations and the column changes that create new versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from nightload.operators.counts import count_per_key
from nightload.operators.history import IS_CURRENT, LOAD_DATE_COLUMN
from nightload.operators.periods import count_overlaps
from nightload.operators.sequences import Sequences, lag_scan
from nightload.sources.staging import Staging

_START = "effective_from_date"
_END = "effective_to_date"
_CHANGE_COUNT_COLUMNS = ["filled_count", "cleared_count", "altered_count"]


def customer_history_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find customers without exactly one current row, or with duplicate, undated, reversed or overlapping versions."""
    return find_scd2_violations(Staging(spark, source).extract("dwd_hstr_customer"))


def find_scd2_violations(history: DataFrame) -> DataFrame:
    """Return one row per customer whose history violates an SCD Type 2 rule, with a count per violation type."""
    is_undated = f"{_START} IS NULL OR ({_END} IS NULL AND NOT {IS_CURRENT})"
    counts = (
        count_per_key(history, history.columns, "copies")
        .groupBy("cust_id")
        .agg(
            expr("sum(copies) AS version_count"),
            expr(f"sum(if({IS_CURRENT}, copies, 0)) AS current_rows"),
            expr("sum(copies - 1) AS copy_rows"),
            expr(f"sum(if({is_undated}, copies, 0)) AS undated_rows"),
            expr(f"sum(if({_END} < {_START}, copies, 0)) AS reversed_rows"),
        )
    )
    return (
        counts.join(count_overlaps(history, "cust_id", _START, _END), "cust_id", "left")
        .fillna(0, "overlapping_rows")
        .where(
            "current_rows <> 1 OR copy_rows + undated_rows + reversed_rows + overlapping_rows > 0"
        )
    )


def party_column_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each party column was filled, cleared or altered between extracts, and for how many parties."""
    snapshots = Staging(spark, source).extract("party")
    columns = [
        name for name in snapshots.columns if name not in ("party_id", LOAD_DATE_COLUMN)
    ]
    lagged = (
        Sequences.of(snapshots, "party_id", LOAD_DATE_COLUMN, ignore_copies=True)
        .add(old=lag_scan(*columns))
        .rows()
    )
    comparisons = (
        f"'{name}', old.{name} <=> {name}, old.{name} IS NULL, {name} IS NULL"
        for name in columns
    )
    unpivot_expr = f"stack({len(columns)}, {', '.join(comparisons)}) AS (column_name, is_same, was_null, is_null)"
    changes_per_party = (
        lagged.where(f"old IS NOT NULL AND NOT (old <=> struct({', '.join(columns)}))")
        .selectExpr("party_id", unpivot_expr)
        .where("NOT is_same")
        .groupBy("party_id", "column_name")
        .agg(
            expr("count_if(was_null) AS filled_count"),
            expr("count_if(is_null) AS cleared_count"),
            expr("count_if(NOT (was_null OR is_null)) AS altered_count"),
        )
    )
    column_names_df = spark.tvf.explode(lit(columns)).toDF("column_name")
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _CHANGE_COUNT_COLUMNS
    )
    return (
        changes_per_party.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*totals, expr("count(party_id) AS party_count"))
    )
