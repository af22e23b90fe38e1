"""Deleting repeated runs of lines, found by winnowing, in DataFrame functions only.

Consecutive lines are hashed in small groups, and each run of ``min_run`` lines chooses its least group hash as
its fingerprint. Equal runs choose alike, so a run whose fingerprint occurs once is unique and is dropped early.
The other fingerprints are extended both ways, to the runs that chose them. Each of those is joined to the first
position of the same run only, so a notice that a million documents share costs a million rows, not their pairs.
Two runs count as the same if both their fingerprints and their own hashes agree, which are 64 bits each.
The two come from differently seeded hashes of the lines, so they are independent even for a run of one line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nightload.llm.documents import (
    join_as_struct,
    let,
    deduplicate_by_id,
    prompt_shuffle_cleanup,
    text_or_empty,
)
from nightload.operators.joins import lookup
from nightload.sources.scratch import Scratch, materialize

_RUN_KEY_COLUMNS = ["fingerprint", "run"]


def find_repeated_lines(
    documents: DataFrame, min_run: int = 3, group_lines: int = 2
) -> DataFrame:
    """``doc_id`` and the sorted, zero-based ``removed_lines`` of each document that repeats a run of lines.

    The documents must have one row per id.
    """
    if not 1 <= group_lines <= min_run:
        raise ValueError("group_lines must lie between 1 and min_run")
    with Scratch() as scratch, prompt_shuffle_cleanup(documents.sparkSession):
        chosen = let(
            _hash_lines(text_or_empty()),
            lambda lines: _winnow(lines, min_run, group_lines),
        )
        # Unlike inline, the outer form gets no filter before it that would compute the fingerprints again.
        fingerprints = scratch.materialize(
            documents.select("doc_id", inline_outer(chosen))
        ).dropna()
        shared = fingerprints.groupBy("fingerprint").count().where("count > 1")
        runs = lookup(fingerprints, shared, "fingerprint", "semi").select(
            "doc_id", "fingerprint", inline("runs")
        )
        runs = scratch.materialize(
            runs.withColumn("position", struct("doc_id", "first_line"))
        )
        firsts = runs.groupBy(*_RUN_KEY_COLUMNS).agg(
            F.min("position").alias("earliest")
        )
        later = lookup(runs, firsts, _RUN_KEY_COLUMNS, "inner").where(
            "position > earliest"
        )
        lines = later.select(
            "doc_id", explode(sequence("first_line", "last_line")).alias("line")
        )
        return materialize(
            lines.groupBy("doc_id").agg(
                sort_array(collect_set("line")).alias("removed_lines")
            )
        )


def deduplicate_lines(
    documents: DataFrame, min_run: int = 3, group_lines: int = 2
) -> DataFrame:
    """Delete from ``text`` every run of ``min_run`` or more lines that also starts earlier; add ``removed_lines``.

    Earlier means in a document with a smaller id, or higher up in the same one. Lines are compared without
    their outer white space. Blank lines don't count and don't break a run; those inside a deleted run go with it.
    A text without such a run, null included, stays as it is. Rows without an id are left out, and rows that
    share an id count as one.

    With ``min_run`` and ``group_lines`` of 1, every later copy of any line goes, and all blank lines stay.
    """
    documents = deduplicate_by_id(documents)
    joined, found = join_as_struct(
        documents, find_repeated_lines(documents, min_run, group_lines)
    )
    removed = col(found)["removed_lines"]
    changes = {
        "text": _remove_lines(removed),
        "removed_lines": coalesce(removed, array()),
    }
    return joined.withColumns(changes).drop(found)


def drop_repeated_lines(
    documents: DataFrame, min_run: int = 3, group_lines: int = 2
) -> DataFrame:
    """Like ``deduplicate_lines``, but adding no column and leaving out the documents that lose all their words."""
    documents = deduplicate_by_id(documents)
    joined, found = join_as_struct(
        documents, find_repeated_lines(documents, min_run, group_lines)
    )
    shortened = joined.withColumn("text", _remove_lines(col(found)["removed_lines"]))
    return shortened.where(col(found).isNull() | col("text").rlike(r"\S")).drop(found)


def _hash_lines(text: Column) -> Column:
    def hashed(line: Column, number: Column) -> Column:
        content = btrim(line, lit(" \t\v\f\r"))
        hashes = xxhash64(content).alias("for_group"), xxhash64(lit(1), content).alias(
            "for_run"
        )
        return when(line.rlike(r"\S"), struct(*hashes, number.alias("number")))

    return array_compact(transform(split(text, "\n"), hashed))


def _winnow(lines: Column, min_run: int, group_lines: int) -> Column:
    """A text's fingerprints, each with the ``runs`` around it whose minimum it is; the leftmost wins a tie."""
    window = min_run - group_lines + 1

    def starts(length: int) -> Column:
        return sequence(lit(0), size(lines) - length)

    def hash_of(start: Column, length: int, field: str) -> Column:
        return xxhash64(*(lines[start + step][field] for step in range(length)))

    def run(start: Column) -> Column:
        first = lines[start]["number"]
        last = lines[start + min_run - 1]["number"]
        own = hash_of(start, min_run, "for_run")
        return struct(
            own.alias("run"), first.alias("first_line"), last.alias("last_line")
        )

    def fingerprints(groups: Column) -> Column:
        def least_group(start: Column) -> Column:
            within = F.slice(groups, start + 1, window)
            return start + array_position(within, array_min(within)).cast("int") - 1

        def extended(choices: Column, group: Column) -> Column:
            choosers = F.filter(
                sequence(group - window + 1, group),
                lambda start: get(choices, start) == group,
            )
            return struct(
                groups[group].alias("fingerprint"),
                transform(choosers, run).alias("runs"),
            )

        return let(
            transform(starts(min_run), least_group),
            lambda choices: transform(
                array_distinct(choices), lambda group: extended(choices, group)
            ),
        )

    group_hashes = transform(
        starts(group_lines), lambda start: hash_of(start, group_lines, "for_group")
    )
    return when(size(lines) >= min_run, let(group_hashes, fingerprints))


def _remove_lines(removed: Column) -> Column:
    def rest(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    return when(removed.isNull(), col("text")).otherwise(let(split("text", "\n"), rest))
