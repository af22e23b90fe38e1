"""Pure-Python reference implementations of the operators, for small inputs. Documents are dicts of ID to text."""

import base64
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import log10
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from nightload.llm.pieces import SPLIT_PATTERN, vocabulary_path

Texts = dict[int, str | None]


def words(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def runs(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def get_retained_words(texts: Texts, window_size: int) -> dict[int, list[bytes]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        doc_words, duplicate_positions = words(texts[doc_id]), set()
        for start, ngram in enumerate(runs(doc_words, window_size)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(doc_words)
            if position not in duplicate_positions
        ]
    return retained_words


def remove_repeated_lines(texts: Texts, min_run: int) -> Texts:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        lines, removed_indices = (texts[doc_id] or "").split("\n"), set()
        for indices in runs(
            [index for index, line in enumerate(lines) if words(line)], min_run
        ):
            content = tuple(lines[index].encode().strip() for index in indices)
            if content in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        result[doc_id] = deduplicated_text if removed_indices else texts[doc_id]
    return result


def compute_jaccard_rows(
    texts: Texts, shingle_size: int, threshold: float
) -> list[tuple[int, int, int, int]]:
    """Compare all pairs and return each document's ID, shingle count, connected component and degree."""
    words_by_doc = {doc_id: words(text, lower=True) for doc_id, text in texts.items()}
    shingles = {
        doc_id: (
            set(runs(doc_words, min(shingle_size, len(doc_words))))
            if doc_words
            else set()
        )
        for doc_id, doc_words in words_by_doc.items()
    }
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    components, degrees = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for left_id, right_id in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        overlap = len(shingles[left_id] & shingles[right_id])
        if denominator * overlap >= numerator * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            degrees.update((left_id, right_id))
            if right_id not in components[left_id]:
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    ]


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(runs(doc_words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(runs(doc_words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(doc_words),
        len(b"".join(doc_words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_fixed_format_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


class KneserNey:
    """Textbook interpolated modified Kneser-Ney language model, backed by dicts keyed by tuples."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        highest_order_ngrams = [ngram for text in texts for ngram in self._ngrams(text)]
        raw_counts = {
            length: Counter(ngram[-length:] for ngram in highest_order_ngrams)
            for length in range(1, order + 1)
        }
        self.vocabulary_size = len(raw_counts[1])
        self.after = defaultdict(dict)
        self.discounts = {}
        for length, counts in raw_counts.items():
            continuation_counts = Counter(
                ngram[1:] for ngram in raw_counts.get(length + 1, ())
            )
            adjusted_counts = {
                g: c if length == order or g[0] == "start" else continuation_counts[g]
                for g, c in counts.items()
            }
            self.discounts[length] = self._discounts(Counter(adjusted_counts.values()))
            for ngram, count in adjusted_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in word_counts.values()
                ),
            )
            for context, word_counts in self.after.items()
        }

    def log_probability(self, text: str | None) -> float:
        return sum(log10(self._probability(ngram)) for ngram in self._ngrams(text))

    def _ngrams(self, text: str | None) -> list[tuple]:
        return runs(
            [*["start"] * (self.order - 1), *words(text, lower=True), "end"], self.order
        )

    def _probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (self.vocabulary_size + 1)
        lower_order_prob = self._probability(ngram[1:])
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            estimated = [
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
            ]
            if min(estimated) > 0:
                return [0, *estimated]
        return [0, 0.5, 1, 1.5]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def get_reference_token_ids(
    name: str, texts: Texts, escape_special_tokens: bool = False
) -> dict[int, list[int]]:
    """Encode each full text with the ``tokenizers`` library, in document ID order."""
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = escape_special_tokens
    return {
        doc_id: tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        for doc_id in sorted(texts)
    }
