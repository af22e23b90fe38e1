"""Document quality filtering with a short-circuiting rule cascade, using only built-in DataFrame functions.

Rules compile to nested CASE expressions, so evaluation stops at the first rule that rejects a document, and
metrics shared by several rules are computed once. Rules are profiled on a sample and sorted by rejections per
nanosecond, highest first. The order affects only the cost of the cascade, never which documents are kept.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    java_method,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from nightload.llm.documents import (
    let,
    normalize_whitespace,
    text_or_empty,
    split_on_whitespace,
)

_PHRASE_WORDS = 3

# A document's text and metric columns keyed by name, and a function that builds an expression from them.
MetricColumns = Mapping[str, Column]
MetricExpression = Callable[[MetricColumns], Column]


class Rule(NamedTuple):
    """A named rejection predicate over a document's ``METRICS``. A null result does not reject the document."""

    name: str
    rejects: MetricExpression


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


TOO_SHORT = Rule("too_short", lambda cols: cols["n_words"] < 50)
REPETITIVE = Rule(
    "repetitive", lambda cols: 2 * cols["n_repeat_words"] > cols["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("many_symbols", lambda cols: 10 * cols["n_symbols"] > cols["n_words"]),
    Rule(
        "odd_word_length",
        lambda cols: ~cols["word_chars"].between(
            2 * cols["n_words"], 15 * cols["n_words"]
        ),
    ),
    Rule(
        "mostly_repeated_lines", lambda cols: 2 * cols["n_dup_lines"] > cols["n_lines"]
    ),
    Rule("shouting", lambda cols: 3 * cols["n_capitals"] > length(cols["text"])),
    Rule(
        "mostly_not_letters",
        lambda cols: 2 * cols["n_non_letters"] > length(cols["text"]),
    ),
)

# Metrics available to rules in addition to ``text``. Words are split on ASCII whitespace, and blank lines are
# ignored. ``word_chars`` counts code points in words, ``n_dup_lines`` counts lines that duplicate an earlier line,
# and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
METRICS: Mapping[str, MetricExpression] = {
    "words": lambda cols: split_on_whitespace(cols["text"]),
    "lines": lambda cols: F.filter(
        split(cols["text"], "\n"), lambda line: line.rlike(r"\S")
    ),
    "n_words": lambda cols: F.size(cols["words"]).cast("long"),
    "word_chars": lambda cols: length(
        replace(normalize_whitespace(cols["text"]), lit(" "))
    ).cast("long"),
    "n_symbols": lambda cols: _count_matching_chars(cols["text"], "[#*$%&|<>]"),
    "n_capitals": lambda cols: _count_matching_chars(cols["text"], r"\p{Lu}"),
    "n_non_letters": lambda cols: _count_matching_chars(
        cols["text"], r"[^\p{L}\s\p{M}]"
    ),
    "n_lines": lambda cols: F.size(cols["lines"]).cast("long"),
    "n_dup_lines": lambda cols: cols["n_lines"] - F.size(array_distinct(cols["lines"])),
    "n_repeat_words": lambda cols: _count_repeated_phrase_words(cols["words"]).cast(
        "long"
    ),
}


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Each n-gram's hash and start offset are packed into one integer key. The keys are sorted, and adjacent n-grams
    are then compared word by word.
    """
    size = F.size(words)

    def ngram_key(start: Column) -> Column:
        hashed = shiftrightunsigned(
            xxhash64(*(words[start + offset] for offset in range(_PHRASE_WORDS))), 2
        )
        return call_function("div", hashed, size) * size + start

    def word_positions(key: Column) -> Column:
        return sequence(key % size, key % size + _PHRASE_WORDS - 1)

    def count_covered_words(keys: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            current, previous = (
                F.slice(words, keys[i - lag] % size + 1, _PHRASE_WORDS)
                for lag in (0, 1)
            )
            return (keys[i] - keys[i - 1] < size) & (current == previous)

        repeat_indices = F.filter(sequence(lit(1), F.size(keys) - 1), equals_previous)
        positions = transform(
            repeat_indices,
            lambda i: concat(*(word_positions(keys[i - lag]) for lag in (0, 1))),
        )
        return F.size(array_distinct(flatten(positions)))

    sorted_keys = sort_array(
        transform(sequence(lit(0), size - _PHRASE_WORDS), ngram_key)
    )
    return when(size > _PHRASE_WORDS, let(sorted_keys, count_covered_words)).otherwise(
        0
    )


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 1000
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` documents and sort by rejection rate per unit cost, descending.

    Each evaluation is timed inside the task to exclude scheduling overhead. Metrics in ``report`` are precomputed
    and do not count toward a rule's cost. If the input is empty, the given rule order is preserved.
    """
    if not rules:
        raise ValueError("a cascade needs at least one rule")
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample_df, resolved = _with_metrics(
        documents.select("text").sample(fraction, seed=0), report
    )

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    outcomes = (
        when(col("rule") == i, _evaluate(rule.rejects, resolved))
        for i, rule in enumerate(rules)
    )
    timings_df = sample_df.withColumn(
        "rule", explode(lit(list(range(len(rules)))))
    ).select(
        "rule",
        nano_time().alias("started"),
        coalesce(*outcomes).alias("rejected"),
        nano_time().alias("ended"),
    )
    stats_df = timings_df.groupBy("rule").agg(
        expr("count_if(rejected) / count(*)"), expr("avg(ended - started)")
    )
    stats_by_rule = {i: (rate, max(cost, 1.0)) for i, rate, cost in stats_df.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 1.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection_rate / estimate.nanoseconds
    )


def apply_cascade(
    documents: DataFrame, rules: Sequence[Rule], *, report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in the given order, adding ``rejected_by``, ``kept`` and the metrics listed in ``report``."""
    documents, resolved = _with_metrics(documents, report)
    evaluated_df = documents.withColumn(
        "rejected_by", _first_rejection(rules, resolved)
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 1000
) -> DataFrame:
    """Order the rules by profiling a sample, then apply them to every row with ``apply_cascade``.

    If several rules would reject a document, ``rejected_by`` names the first one evaluated, which may vary between
    runs. Null or empty text has zero for every count and is rejected as too short. Document IDs are not used.
    """
    estimates = estimate_rules(documents, rules, report=report, sample_rows=sample_rows)
    return apply_cascade(
        documents, [estimate.rule for estimate in estimates], report=report
    )


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that ``evaluate_quality`` would keep, without adding any columns."""
    ordered_rules = [estimate.rule for estimate in estimate_rules(documents, rules)]
    return documents.where(
        _first_rejection(ordered_rules, {"text": text_or_empty()}).isNull()
    )


def _with_metrics(
    documents: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, MetricColumns]:
    resolved = {"text": text_or_empty()}
    metrics_df = documents.withColumns(
        {name: _evaluate(METRICS[name], resolved) for name in report}
    )
    return metrics_df, resolved | {name: col(name) for name in report}


def _first_rejection(rules: Sequence[Rule], resolved: MetricColumns) -> Column:
    """Return the name of the first rule that rejects, or null. Later rules reuse metrics computed for earlier ones."""
    if not rules:
        return lit(None).cast("string")
    rule, *remaining_rules = rules

    def apply_rule(cols: MetricColumns) -> Column:
        return when(rule.rejects(cols), rule.name).otherwise(
            _first_rejection(remaining_rules, cols)
        )

    return _resolve_metrics(_get_dependencies(rule.rejects), resolved, apply_rule)


def _evaluate(expression: MetricExpression, resolved: MetricColumns) -> Column:
    return _resolve_metrics(_get_dependencies(expression), resolved, expression)


def _resolve_metrics(
    names: Sequence[str], resolved: MetricColumns, continuation: MetricExpression
) -> Column:
    """Compute each unresolved metric once, in dependency order, then pass all metrics to ``continuation``."""
    name = next((name for name in names if name not in resolved), None)
    if name is None:
        return continuation(resolved)

    def bind(cols: MetricColumns) -> Column:
        return let(
            METRICS[name](cols),
            lambda value: _resolve_metrics(names, {**cols, name: value}, continuation),
        )

    return _resolve_metrics(_get_dependencies(METRICS[name]), resolved, bind)


def _get_dependencies(expression: MetricExpression) -> list[str]:
    """Return the names that an expression references directly."""
    accessed = defaultdict(lambda: lit(None))
    expression(accessed)
    return list(accessed)
