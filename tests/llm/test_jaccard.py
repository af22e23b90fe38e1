from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from nightload.llm import jaccard
from nightload.llm.jaccard import drop_near_duplicates, jaccard_join
from nightload.llm.prefix_tree import PrefixTree, PackedSets
from nightload.llm.words import offsets_from_counts
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    make_dirty_documents,
)
from tests.support import count_rows

_RANDOM_SETS = st.sets(st.integers(0, 220))
_PERTURBED_RANGES = st.builds(
    lambda size, noise: set(range(size)) ^ noise, st.integers(0, 200), _RANDOM_SETS
)
SET_FAMILIES = st.lists(
    st.tuples(_PERTURBED_RANGES.filter(len), st.integers(0, 3)), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(
    SET_FAMILIES,
    SET_FAMILIES,
    st.sampled_from(["1/3", "4/5", "9/10", "1"]).map(Fraction),
)
@example(
    [(set(range(22)), 0), ({0}, 0), (set(range(65)), 0)], [({0}, 0)], Fraction(1, 3)
)
def test_prefix_tree_does_not_prune_similar_pairs(indexed_sets, probe_sets, threshold):
    def build_block(family):
        elements = np.array(
            [element for shared, _ in family for element in sorted(shared)]
        )
        sets = PackedSets(
            elements, offsets_from_counts([len(shared) for shared, _ in family])
        )
        return sets, np.array([len(shared) + n_unique for shared, n_unique in family])

    probe_sets = probe_sets + indexed_sets[:2]
    result = PrefixTree(*build_block(indexed_sets)).join(
        *build_block(probe_sets), threshold
    )
    assert sorted(
        (set_id, probe_id) for set_id, matches in result for probe_id in matches
    ) == [
        (set_id, probe_id)
        for (set_id, (left, n_left_unique)), (
            probe_id,
            (right, n_right_unique),
        ) in product(enumerate(indexed_sets), enumerate(probe_sets))
        if len(left & right)
        >= threshold * (len(left | right) + n_left_unique + n_right_unique)
    ]


def _build_corpus() -> brute_force.Texts:
    rng = Random(2)
    template = generate_words(rng, 120)
    long_doc = generate_words(rng, 5000)
    boilerplate = generate_words(rng, 40)
    window_source = generate_words(rng, 400)
    return assign_random_ids(
        [
            *(
                " ".join(apply_random_edits(rng, template, rng.randrange(5)))
                for _ in range(110)
            ),
            " ".join(template).upper(),
            *EDGE_CASE_TEXTS * 2,
            *(
                " ".join(apply_random_edits(rng, long_doc, n_edits))
                for n_edits in (0, 40, 90, 400)
            ),
            *(
                " ".join(boilerplate + generate_words(rng, n_extra))
                for n_extra in range(40)
            ),
            *(
                " ".join(boilerplate + generate_words(rng, n_extra))
                for n_extra in (3, 3, 6, 6)
            ),
            *(
                " ".join(window_source[start : start + 100])
                for start in range(0, 300, 4)
            ),
        ]
    )


@pytest.mark.parametrize(
    ("length", "threshold", "sets_per_block"), [(3, 0.9, 1024), (5, 0.8, 16)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, length, threshold, sets_per_block
):
    monkeypatch.setattr(jaccard, "_SETS_PER_BLOCK", sets_per_block)
    texts = _build_corpus()
    result_df = jaccard_join(make_dirty_documents(spark, texts), length, threshold)
    assert count_rows(result_df) == count_rows(
        brute_force.compute_jaccard_rows(texts, length, threshold)
    )


def test_templated_documents_skip_pairwise_join(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard, "_join_blocks", lambda threshold, group: pytest.fail("joined pairwise")
    )
    template = " ".join(generate_words(Random(3), 100))
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    assert count_rows(jaccard_join(docs_df), "component_id", "n_links") == {
        (0, 4999): 5000
    }


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    texts = {5: "a b c d e", 3: "a b c d", 4: "p q r s", 6: "p q r", 7: None, 8: None}
    docs_df = make_dirty_documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, threshold=0.8)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id") == count_rows(zip([3, 4, 6, 7, 8]))
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join(documents(spark, {})).isEmpty()
