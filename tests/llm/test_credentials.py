"""All passwords, keys and tokens in this module are synthetic test data."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from nightload.llm.guessing import PATTERN_TYPE_COST, GuessEstimator, brute_force_cost
from tests.llm.corpus import documents

GUESSER = GuessEstimator(["horse", "battery", "staple"])
PASSWORD_FRAGMENTS = [
    "horse",
    "P@ssw0rd",
    "1987",
    "12/31/99",
    "qwerty",
    "zaq1",
    "abab",
    "aaa",
    "x",
    "7",
    "#",
    "é",
    "İ",
]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=5).map("".join))
def test_finds_minimum_cost_segmentation(password):
    patterns = list(GUESSER.patterns(password))

    @cache
    def min_cost_from(start: int) -> float:
        brute_force_options = [
            (sum(map(brute_force_cost, password[start:end])), end)
            for end in range(start + 1, len(password) + 1)
        ]
        options = brute_force_options + [
            (pattern.cost, pattern.end)
            for pattern in patterns
            if pattern.start == start
        ]
        return min(
            (cost + PATTERN_TYPE_COST + min_cost_from(end) for cost, end in options),
            default=0,
        )

    cost, segments = GUESSER.cheapest(password)
    assert (
        cost
        == pytest.approx(min_cost_from(0))
        == sum(segment.cost + PATTERN_TYPE_COST for segment in segments)
    )
    assert (
        "".join(password[segment.start : segment.end] for segment in segments)
        == password
    )


def test_detects_each_pattern_type():
    _, segments = GUESSER.cheapest("B4ttery24.12.1987poiuytxk7xk7xk7xk7%Hm")
    assert [segment.kind for segment in segments] == [
        "word",
        "date",
        "keyboard_walk",
        "repeat",
        "brute_force",
    ]


@pytest.mark.parametrize(
    "parts",
    [
        {"qwerty": "keyboard_walk", "user": "word"},
        {"password": "word", "fghjk": "keyboard_walk", "login": "word"},
        {"zzzz": "repeat", "aaaaaa": "repeat", "admin": "word"},
        {"111111": "repeat", "1987-05-23": "date"},
    ],
    ids="".join,
)
def test_keyboard_walks_and_repeats_do_not_consume_adjacent_patterns(parts):
    password = "".join(parts)
    _, segments = GuessEstimator().cheapest(password)
    assert {
        password[segment.start : segment.end]: segment.kind for segment in segments
    } == parts
