"""Estimate password strength from the minimum-cost segmentation into patterns (based on zxcvbn; Wheeler, 2016).

Costs are base-10 logarithms of guess counts, so the costs of consecutive segments are additive.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, pairwise
from math import inf, log10
from typing import NamedTuple

# Common passwords and placeholder values from examples and templates, ranked ahead of all other dictionary words.
COMMON_PASSWORDS = """
    password secret token key admin root user test guest default example sample dummy placeholder redacted hidden
    change changeme your my here insert enter api none null true false todo required letmein welcome login master
    hello iloveyou dragon monkey football baseball sunshine princess shadow summer winter
""".split()

# US keyboard layout, one entry per row: unshifted keys, shifted keys and left offset in key widths.
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
_KEY_POSITIONS = {
    key: (row, offset + column)
    for row, (unshifted, shifted, offset) in enumerate(_KEYBOARD_ROWS)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
_KEYS = len(_KEY_POSITIONS) // 2
_WAYS_FROM_A_KEY = 5
_SHORTEST_WALK = 3

# Maps leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("4@3!1057$", "aaeiiosts")

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_YEAR_COUNT = 200
# Date formats, each paired with the number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), n_dates)
    for pattern, n_dates in (
        (_YEAR, _YEAR_COUNT),
        (rf"{_YEAR}([-/._]?){_MONTH}\2{_DAY}", 365 * _YEAR_COUNT),
        (rf"{_DAY}([-/._]?){_MONTH}\2(?:{_YEAR}|\d\d)", 365 * _YEAR_COUNT),
        (rf"{_MONTH}([-/._]?){_DAY}\2(?:{_YEAR}|\d\d)", 365 * _YEAR_COUNT),
    )
]

_REPEAT_PATTERNS = [
    re.compile(rf"(.{{{period}}})\1+", re.DOTALL) for period in range(1, 17)
]

# A word or date may overlap an adjacent keyboard walk or repeat. Up to this many keys or repeat units can be
# trimmed from each end to make room for it.
_MAX_OVERLAP = 24

# Per-segment cost of choosing the pattern type.
PATTERN_TYPE_COST = log10(5)


class Segment(NamedTuple):
    """A span of a value that can be guessed as a word, date, repeat, keyboard walk or by brute force."""

    kind: str
    start: int
    end: int
    cost: float


def brute_force_cost(character: str) -> float:
    """Return the cost of trying every character in this character's class."""
    return log10(
        100
        if not character.isascii()
        else 10 if character.isdigit() else 26 if character.isalpha() else 33
    )


class GuessEstimator:
    """Estimates guess costs using a ranked dictionary: ``COMMON_PASSWORDS``, then the given words in order."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(
                dict.fromkeys(chain(COMMON_PASSWORDS, words)), 1
            )
        }
        self._beginnings = {
            word[:length] for word in self._ranks for length in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the value's minimum cost and the segmentation that achieves it. Runs in linear time."""
        patterns_by_end = defaultdict(list)
        for pattern in self.patterns(value):
            patterns_by_end[pattern.end].append(pattern)
        costs, last_segments = [0.0], [None]
        brute_force = Segment("brute_force", 0, 0, inf)
        for end, character in enumerate(value, 1):
            if costs[end - 1] < costs[brute_force.start] + brute_force.cost:
                brute_force = brute_force._replace(start=end - 1, cost=0.0)
            brute_force = brute_force._replace(
                end=end, cost=brute_force.cost + brute_force_cost(character)
            )
            best = min(
                [brute_force, *patterns_by_end.pop(end, ())],
                key=lambda segment: costs[segment.start] + segment.cost,
            )
            costs.append(costs[best.start] + best.cost + PATTERN_TYPE_COST)
            last_segments.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = segments[-1].start
        return costs[-1], segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return every word, date, repeat and keyboard walk match in the value. Matches may overlap."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        lowercased = "".join(character.lower()[0] for character in value)
        for variant in dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_TRANSLATION)]
        ):
            for start in range(len(value)):
                end = start + 1
                while (
                    end <= len(value)
                    and (word := variant[start:end]) in self._beginnings
                ):
                    if word in self._ranks:
                        token = value[start:end]
                        substitutions = (
                            1
                            if token == word.upper()
                            else sum(
                                actual != expected
                                for actual, expected in zip(token, word)
                            )
                        )
                        yield Segment(
                            "word",
                            start,
                            end,
                            log10(self._ranks[word] * 2**substitutions),
                        )
                    end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for pattern in _REPEAT_PATTERNS[: len(value) // 2]:
            for match in pattern.finditer(value):
                unit_cost, _ = self.cheapest(match[1])
                boundaries = range(match.start(), match.end() + 1, len(match[1]))
                for first, last in _candidate_spans(len(boundaries) - 1, shortest=2):
                    yield Segment(
                        "repeat",
                        boundaries[first],
                        boundaries[last],
                        unit_cost + log10(last - first),
                    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, n_dates in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment("date", *match.span(1), log10(n_dates))


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks. The cost covers the starting key, the length, the initial direction and each turn."""
    start = 0
    for is_walk, run in groupby((_step(*keys) for keys in pairwise(value)), key=bool):
        steps = list(run)
        if is_walk:
            cumulative_turns = [
                0,
                *accumulate(
                    previous != current for previous, current in pairwise(steps)
                ),
            ]
            for first, last in _candidate_spans(len(steps) + 1, _SHORTEST_WALK):
                n_directions = 1 + cumulative_turns[last - 2] - cumulative_turns[first]
                cost = log10(_KEYS * (last - first - 1)) + n_directions * log10(
                    _WAYS_FROM_A_KEY
                )
                yield Segment("keyboard_walk", start + first, start + last, cost)
        start += len(steps)


def _candidate_spans(length: int, shortest: int) -> Iterator[tuple[int, int]]:
    """Yield a run's possible (start, end) spans after trimming up to ``_MAX_OVERLAP`` from each end."""
    for start in range(min(length - shortest, _MAX_OVERLAP) + 1):
        for end in range(max(start + shortest, length - _MAX_OVERLAP), length + 1):
            yield start, end


def _step(from_key: str, to_key: str) -> tuple[int, bool] | None:
    """Return the direction from one key to another, or None if they are not adjacent."""
    if from_key not in _KEY_POSITIONS or to_key not in _KEY_POSITIONS:
        return None
    row_delta, col_delta = (
        end - start
        for start, end in zip(_KEY_POSITIONS[from_key], _KEY_POSITIONS[to_key])
    )
    return (
        (row_delta, col_delta > 0)
        if abs(row_delta) <= 1 and 0 < abs(col_delta) <= 1
        else None
    )
