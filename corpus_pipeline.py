"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last preserve the
input schema. The first stage drops null, empty and short texts; the second drops rows without an id and
deduplicates rows by id. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightload.llm import bpe
from nightload.llm.decontamination import drop_contaminated
from nightload.llm.documents import read_table, text_or_empty
from nightload.llm.jaccard import drop_near_duplicates
from nightload.llm.lines import drop_repeated_lines
from nightload.llm.pieces import vocabulary_path
from nightload.llm.quality import filter_by_quality
from nightload.llm.queries import RANK_FILE
from nightload.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become empty."""
    return drop_repeated_lines(docs, min_run=1, group_lines=1)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the corpus directory's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``ids`` and ``n_tokens``, and whether decoding the ids reproduces its text."""
    vocabulary = bpe.Vocabulary.from_rank_file(vocabulary_path(RANK_FILE))
    round_trips = (col("decoded") == text_or_empty().cast("binary")).alias(
        "round_trips"
    )
    return bpe.encode(docs, vocabulary, decoded=True).select(
        "doc_id", "ids", "n_tokens", round_trips
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is materialized, then released once the next one's is."""
    scratch = Scratch()
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs
