"""Queries that run each operator on a corpus folder and return a report with one row per document.

Large values are reported as hashes so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, lit, sha2, size

from nightload.llm import bpe, quality
from nightload.llm.decontamination import find_contamination
from nightload.llm.documents import (
    deduplicate_by_id,
    read_table,
    text_or_empty,
    split_on_whitespace,
)
from nightload.llm.jaccard import jaccard_join
from nightload.llm.language_model import train_language_model
from nightload.llm.lines import deduplicate_lines
from nightload.llm.pieces import vocabulary_path
from nightload.llm.substrings import deduplicate_substrings
from nightload.llm.token_files import read_token_files, write_token_files
from nightload.llm.toxicity import train_toxicity_model
from nightload.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
END_ID = 2


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate substrings of 20 or more words and report word counts and a hash of the remaining words."""
    deduplicated_df = deduplicate_substrings(
        read_table(spark, source, "documents"), min_words=20
    )
    digest = sha2(array_join(split_on_whitespace(text_or_empty()), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def ngram_jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's connected component and degree, linking pairs with trigram Jaccard similarity >= 0.9."""
    return jaccard_join(
        read_table(spark, source, "documents"), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, with one of five folds ``held_out`` from the training labels."""
    documents = read_table(spark, source, "documents")
    held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        documents, read_table(spark, source, "labels").where(~held_out)
    )
    predicted = (col("toxicity") >= 0.5).cast("int")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus and report the remaining text and the number removed."""
    deduplicated_df = deduplicate_lines(
        read_table(spark, source, "documents"), min_run=1, group_lines=1
    )
    return deduplicated_df.select(
        "doc_id", size("removed_lines").cast("long").alias("n_removed"), "text"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a trigram language model, with one of seven folds ``held_out`` from training."""
    documents = read_table(spark, source, "documents")
    held_out = _assign_fold(7) == 2
    model = train_language_model(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log_probability").alias("base_score"),
        col("log_probability").alias("score"),
        "perplexity",
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = quality.evaluate_quality(
        read_table(spark, source, "documents"), report=metric_names
    )
    metric_cols = {name: col(name) for name in metric_names}
    base_failed = quality.TOO_SHORT.rejects(metric_cols) | quality.REPETITIVE.rejects(
        metric_cols
    )
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def token_plane_files(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset, length and checksum."""
    folder = folder or create_scratch_folder(spark)
    documents = read_table(spark, source, "documents")
    write_token_files(
        documents, folder, vocabulary_path(TOKENIZER_FILE, tokenizers), END_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's token count and hashes of its token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.from_rank_file(vocabulary_path(RANK_FILE, tokenizers))
    encoded_df = bpe.encode(
        read_table(spark, source, "documents"), vocabulary, packed=True, decoded=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag ``contaminated`` documents and report the match count and the ``item_id`` with the largest overlap."""
    documents = deduplicate_by_id(read_table(spark, source, "documents"))
    matches_df = find_contamination(documents, read_table(spark, source, "benchmark"))
    match_stats_df = matches_df.groupBy("doc_id").agg(
        expr("count(*) AS n_items"),
        expr("min_by(item_id, struct(-overlap, item_id)) AS item_id"),
        expr("max(overlap) AS overlap"),
    )
    joined_df = (
        documents.select("doc_id")
        .join(match_stats_df, "doc_id", "left")
        .fillna(0, ["n_items", "overlap"])
    )
    return joined_df.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "overlap"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
