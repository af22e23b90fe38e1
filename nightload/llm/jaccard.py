"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Prune documents that have too many corpus-unique shingles to be similar to any other document.
2. Collapse documents with identical shingle sets into one equivalence class, represented by its minimum id.
3. Sort shingles in one global order, rarest first. Sets of equal size that differ only in their unique shingles
   follow the same path through any prefix tree, so they are deduplicated and processed once.
4. Apply prefix filtering: similar sets must share one of their first few shingles, so each set is assigned to the
   group of each prefix shingle's leader, the minimum id containing it. Near-duplicates usually have a single leader.
5. Self-join each group with a prefix tree, splitting large groups into blocks. Tasks return link counts and a
   spanning forest, never the pairs themselves. The forests are merged into connected components.

No step introduces false negatives. Shingles are compared by hashes of at least 57 bits.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, first

from nightload.llm.batches import Columns, map_groups, map_slices
from nightload.llm.documents import (
    join_as_struct,
    deduplicate_by_id,
    prompt_shuffle_cleanup,
    shard_count,
)
from nightload.llm.prefix_tree import PrefixTree, PackedSets
from nightload.llm.shards import (
    PACKED,
    sum_by_key,
    sum_parts_by_key,
    map_shards,
    pack,
    run_start_mask,
    sum_shards,
)
from nightload.llm.words import (
    ASCII_LOWER,
    Words,
    offsets_from_counts,
    combine_hashes,
    split_words,
)
from nightload.operators.graph import connected_components
from nightload.operators.joins import lookup
from nightload.sources.scratch import Scratch, materialize

_TEXT_BYTES_PER_SHARD = 12 * 1024 * 1024

# The sampling rate in step 1 is this multiple of the fraction of shingles in which similar sets may differ.
_EVIDENCE = 2.5

_SETS_PER_BLOCK = 1024
_ELEMENTS_PER_BLOCK = 512 * 1024

_FOREST = "doc_id long, root long, links long"


def jaccard_join(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words`` forms a single
    shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``n_links`` counts the
    other documents linked to a document, including exact duplicates; ``component_id`` is the minimum id in its
    connected component. Null or blank texts have no shingles and are never linked, even to each other. Rows with a
    null id are dropped and the rest are deduplicated by id.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(documents).select(col("doc_id").cast("long"), "text")
    with Scratch() as scratch, prompt_shuffle_cleanup(texts.sparkSession):
        unique = scratch.materialize(
            _count_unique_shingles(texts, shingle_words, exact_threshold)
        )
        shingle_sets = scratch.materialize(
            _build_shingle_sets(texts, unique, shingle_words, exact_threshold)
        )
        by_digest = shingle_sets.where("digest IS NOT NULL").groupBy(
            "digest", "n_shingles"
        )
        classes = scratch.materialize(
            by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        representatives = shingle_sets.join(
            classes.hint("shuffle_hash"), "doc_id", "semi"
        )
        shingles = representatives.select(
            "doc_id", explode("shingles").alias("shingle")
        )
        shared_shingles = scratch.materialize(_find_shared_shingles(shingles))
        ordered_sets = scratch.materialize(
            _build_ordered_sets(shingles, shared_shingles, classes, exact_threshold)
        )
        scratch.release(shared_shingles)
        paths = scratch.materialize(_deduplicate_paths(ordered_sets))
        forests = map_groups(
            _explode_block_pairs(paths),
            ["leader", "low", "high"],
            partial(_join_blocks, exact_threshold),
            _FOREST,
        )
        class_components = _find_class_components(
            ordered_sets, paths, scratch.materialize(forests), exact_threshold
        )
        return materialize(
            _build_document_results(shingle_sets, classes, class_components)
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, preserving the input schema."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        jaccard_join(documents, shingle_words, threshold)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    joined, match_col = join_as_struct(documents, duplicate_ids)
    return joined.where(col(match_col).isNull()).drop(match_col)


def _build_shingles(texts: pa.Array, shingle_words: int) -> Words:
    words = split_words(texts, ASCII_LOWER)
    padding = np.where(
        words.counts() > 0, np.maximum(shingle_words - words.counts(), 0), 0
    )
    return words.padded(padding, 0).windows(shingle_words)


def _count_unique_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute ``n_unique``, a lower bound on the number of shingles that occur only in each document.

    All documents sample the same hash range, so a shingle sampled from only one document is unique in the corpus.
    """
    sample_rate = min(1.0, _EVIDENCE * max(1 - threshold, 0.01))
    n_shards = shard_count(texts, int(_TEXT_BYTES_PER_SHARD / sample_rate))
    max_hash = int(sample_rate * 2**64) - 2**63 - 1

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingles = _build_shingles(batch["text"], shingle_words)
            sampled = np.flatnonzero(shingles.hashes <= max_hash)
            doc_ids = batch["doc_id"].to_numpy()[shingles.owners()[sampled]]
            distinct_pairs = sum_by_key(
                np.stack([shingles.hashes[sampled], doc_ids]), 2
            )
            entries = sum_by_key(
                np.vstack([distinct_pairs, np.ones_like(distinct_pairs[0])]), 1
            )
            yield pack(entries, entries[0] % n_shards)

    def count_unique(shard: int, parts: Iterator[np.ndarray]) -> Iterator[Columns]:
        # For a shingle that occurs in exactly one document, the sum of document ids is that document's id.
        entries = sum_parts_by_key(parts, 1)
        counts = sum_by_key(entries[1:, entries[2] == 1], 1)
        yield pack(counts, combine_hashes(counts[:1]) % n_shards)

    counts = map_shards(
        map_slices(texts, sample_shingles, PACKED),
        range(n_shards),
        3,
        count_unique,
        PACKED,
    )
    return sum_shards(counts, n_shards, ["doc_id"], ["n_unique"])


def _build_shingle_sets(
    texts: DataFrame, unique: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute ``n_shingles`` per document, plus ``shingles`` and ``digest`` if it can still reach the threshold."""
    numerator, denominator = threshold.as_integer_ratio()

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingles = _build_shingles(batch["text"], shingle_words)
            sorted_hashes = (np.sort(shingles.of(i)) for i in range(len(batch)))
            shingle_sets = [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]
            sizes = np.array(list(map(len, shingle_sets)))
            candidate_mask = (sizes > 0) & (
                denominator * (sizes - batch["n_unique"].fill_null(0).to_numpy())
                >= numerator * sizes
            )
            candidate_sets = [
                hashes if is_candidate else None
                for hashes, is_candidate in zip(shingle_sets, candidate_mask)
            ]
            digests = [
                None if hashes is None else xxhash.xxh3_128_digest(hashes)
                for hashes in candidate_sets
            ]
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "shingles": candidate_sets,
            }

    joined = texts.join(unique.hint("shuffle_hash"), "doc_id", "left")
    return map_slices(
        joined,
        build_sets,
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def _find_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Return the ``leader`` and ``element`` sort key of each shingle that occurs in multiple sets.

    The sort key packs the shingle's log frequency into the high bits and its hash into the low bits.
    """
    frequencies = shingles.groupBy("shingle").agg(
        expr("count(*) AS sets"), expr("min(doc_id) AS leader")
    )
    element_expr = (
        "shiftleft(floor(log2(sets)), 57) | shiftrightunsigned(shingle, 7) AS element"
    )
    return frequencies.where("sets > 1").selectExpr("shingle", "leader", element_expr)


def _build_ordered_sets(
    shingles: DataFrame,
    shared_shingles: DataFrame,
    classes: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return each set's shared ``elements`` in global order, their ``path`` digest, and its prefix's ``leaders``.

    Shingles unique to one set sort first and match nothing, so they only shorten the prefix.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_length = f"size(ranked) - ({numerator} * n_shingles + {denominator - 1}) DIV {denominator} + 1"
    return (
        lookup(shingles, shared_shingles, "shingle", "inner")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(element, leader))) AS ranked"))
        .join(classes.hint("shuffle_hash"), "doc_id")
        .where(f"{prefix_length} > 0")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "copies",
            "ranked.element AS elements",
            "array(xxhash64(n_shingles, ranked.element), xxhash64(ranked.element, n_shingles)) AS path",
            f"sort_array(array_distinct(slice(ranked.leader, 1, {prefix_length}))) AS leaders",
        )
    )


def _deduplicate_paths(ordered_sets: DataFrame) -> DataFrame:
    """Keep one set per path, with the minimum ``doc_id`` and the total document count as ``copies``."""
    common_cols = (
        first(name).alias(name) for name in ("n_shingles", "elements", "leaders")
    )
    return ordered_sets.groupBy("path").agg(
        F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies"), *common_cols
    )


def _explode_block_pairs(paths: DataFrame) -> DataFrame:
    """Replicate each set once per leader group and per (``low``, ``high``) block pair that includes its block."""
    members = paths.drop("path").withColumn("leader", explode("leaders"))
    blocks_needed = f"greatest(count(*) / {_SETS_PER_BLOCK}, sum(size(elements)) / {_ELEMENTS_PER_BLOCK})"
    groups = members.groupBy("leader").agg(
        expr("count(*) AS sets"), expr(f"ceil({blocks_needed}) AS blocks")
    )
    return (
        lookup(members, groups.where("sets > 1"), "leader", "inner")
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )


def _join_blocks(threshold: Fraction, group: pa.Table) -> Columns:
    """Join a pair of blocks and return each linked set's spanning tree ``root`` and its count of linked documents.

    Two sets may appear together in several groups. Their link is counted only under their smallest common leader.
    """
    group = group.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    ids, sizes, copies, blocks = (
        group[name].to_numpy() for name in ("doc_id", "n_shingles", "copies", "block")
    )
    leader, low, high = (group[name][0].as_py() for name in ("leader", "low", "high"))
    build_end = np.searchsorted(blocks, low, side="right")
    probe_start = np.searchsorted(blocks, high)
    _, elements, offsets = _dictionary_encode_lists(group["elements"])
    distinct_leaders, leader_codes, leader_offsets = _dictionary_encode_lists(
        group["leaders"]
    )
    leaders = PackedSets(leader_codes, leader_offsets)
    group_leader_code = np.searchsorted(distinct_leaders, leader)

    tree = PrefixTree(PackedSets(elements, offsets[: build_end + 1]), sizes[:build_end])
    roots = ids.copy()
    links = np.zeros(len(ids), np.int64)
    for build_index, probe_indices in tree.join(
        PackedSets(elements, offsets[probe_start:]), sizes[probe_start:], threshold
    ):
        matches = probe_start + probe_indices[probe_start + probe_indices > build_index]
        matches = matches[
            leaders.overlaps(
                matches, leaders[build_index][leaders[build_index] < group_leader_code]
            )
            == 0
        ]
        links[build_index] += copies[matches].sum()
        links[matches] += copies[build_index]
        if (roots[matches] != roots[build_index]).any():
            roots_to_merge = roots[[build_index, *matches]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return {
        "doc_id": ids[links > 0],
        "root": roots[links > 0],
        "links": links[links > 0],
    }


def _dictionary_encode_lists(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted dictionary of distinct values, each value's index into it, and the list offsets."""
    dictionary, codes = np.unique(
        pc.list_flatten(lists).to_numpy(), return_inverse=True
    )
    return (
        dictionary,
        codes,
        offsets_from_counts(pc.list_value_length(lists).to_numpy()),
    )


def _find_class_components(
    ordered_sets: DataFrame, paths: DataFrame, forests: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each class linked to other classes, return its ``component`` and the number of documents in those classes."""
    numerator, denominator = threshold.as_integer_ratio()
    components = connected_components(
        forests.selectExpr("doc_id AS node", "root AS target")
    )
    is_clique_expr = f"{denominator + numerator}L * size(elements) >= {2 * numerator} * n_shingles AS is_clique"
    per_path = (
        paths.selectExpr("path", "doc_id", "copies", is_clique_expr)
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(
            forests.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .selectExpr(
            "path",
            "coalesce(component, doc_id) AS component",
            "links",
            "is_clique",
            "copies AS on_path",
        )
    )
    links_expr = "zeroifnull(links) + if(is_clique, on_path - copies, 0) AS links"
    per_class = lookup(
        ordered_sets.select("doc_id", "copies", "path"), per_path, "path", "inner"
    )
    return per_class.selectExpr("doc_id", "component", links_expr).where("links > 0")


def _build_document_results(
    shingle_sets: DataFrame, classes: DataFrame, class_components: DataFrame
) -> DataFrame:
    per_class = classes.join(class_components, "doc_id", "left").selectExpr(
        "digest",
        "coalesce(component, doc_id) AS component",
        "copies - 1 + zeroifnull(links) AS links",
    )
    doc_metadata = shingle_sets.drop("shingles")
    candidates = lookup(
        doc_metadata.where("digest IS NOT NULL"), per_class, "digest", "inner"
    )
    return candidates.unionByName(
        doc_metadata.where("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "zeroifnull(links) AS n_links",
    )
