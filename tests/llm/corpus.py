"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Texts
from tests.support import count_rows, frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two",
    "one\ttwo\n",
    "no\u00a0break\u2003em\u3000wide \u0085 next\u2028 line \x1c \x00 end",
    "İstanbul ſtraße K 😀 e\u0301 漢字かな 12345 it's we'll  \n\n  x",
    "<|endoftext|> is only text here",
    "x" * 5000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "rank",
    "findings",
    "computed",
    "count",
    "shard",
    "digest",
    "label",
    "rule",
    "words",
    "Start",
    "a.b",
]

_SYLLABLES = (
    "ba be di do fa fu ga go ki ku la le mi mo na nu pa pe ri ro sa su ti to".split()
)


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate random words with a skewed frequency distribution, as in natural language."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        for _ in range(count)
    ]


def format_lines(words: list[str], words_per_line: int = 9) -> str:
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [generate_words(rng, 1), [], [*generate_words(rng, 1), words[index]]]
        )
    return words


def assign_random_ids(texts: Iterable[str | None], seed: int = 0) -> Texts:
    """Assign each text a random ID from the full signed 64-bit range."""
    rng = Random(seed)
    return {rng.randrange(-(2**63), 2**63): text for text in texts}


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    return frame(spark, "doc_id long, text string", texts.items()).repartition(3)


def make_dirty_documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create documents with conflicting column names, a duplicate row, a duplicate ID with null text, and a null ID."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    df = frame(
        spark,
        "doc_id long, text string",
        [*texts.items(), (doc_id, text), (doc_id, None), (None, text)],
    )
    return df.repartition(3).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert set(count_rows(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))) == {
        tuple(CONFLICTING_COLUMNS)
    }


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow"))


def write_corpus(folder: Path, texts: Texts, **tables: dict[str, list]) -> str:
    """Write the documents and any extra tables, given as dicts of columns, to Parquet and return the folder path."""
    columns = {
        "doc_id": pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
    }
    for name, table in {
        "documents": columns | {"lang": pa.nulls(len(texts), pa.string())},
        **tables,
    }.items():
        pq.write_table(pa.table(table), folder / f"{name}.parquet")
    return str(folder)


def read_texts(source: str) -> Texts:
    table = pq.read_table(f"{source}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
