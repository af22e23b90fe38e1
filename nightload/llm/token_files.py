"""Write a corpus as token ids for training, in files of compressed byte or bit planes, and read it back.

Documents are range-partitioned by id, and each task tokenizes its partition directly into one file. A manifest,
written last, lists the files and their offsets in the global token sequence. Readers only open files listed in
the manifest, so they never see orphaned output from failed or duplicate task attempts.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from nightload.llm.batches import Columns, map_slices
from nightload.llm.documents import (
    deduplicate_by_id,
    prompt_shuffle_cleanup,
    total_text_bytes,
)
from nightload.llm.pieces import (
    EncodingCache,
    encode_by_piece,
    to_id_lists,
    pack_ids,
    find_safe_boundaries,
    strings_from_offsets,
)
from nightload.llm.plane_format import PlaneLayout, PlaneReader, write_planes
from nightload.llm.shards import group_by_shard
from nightload.llm.shared_files import create_file, open_file
from nightload.llm.words import offsets_from_counts, text_bytes
from nightload.sources.files import Location

_PIECES_PER_CALL = 256
_IDS_PER_READ = 1024 * 1024


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    escape_special_tokens: bool = False,
    plane_bits: int = 8,
    chunk_ids: int = 65536,
    text_bytes_per_file: int = 64 * 1024 * 1024,
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the token ids in ``doc_id`` order.

    No special tokens are added. With ``escape_special_tokens``, special token strings in a text are encoded as
    plain text. A null or empty text yields only ``end_id``. Rows with a null id are dropped, and the rest are
    deduplicated by id. ``plane_bits`` selects byte planes (8) or bit planes (1). The folder must be on shared
    storage and must not already contain a manifest.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and chunk_ids positive")
    spark = documents.sparkSession
    uri = Location(spark, folder).uri()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = PlaneLayout(
        chunk_ids, max(1, -(-max_token_id.bit_length() // 8)), plane_bits
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _Encoder(broadcast_tokenizer.value, end_id, escape_special_tokens)
        file_name = f"{uuid4().hex}.planes"
        encoded = (
            (batch["doc_id"].to_numpy(), encoder(batch["text"]))
            for batch in chain([first_batch], batches)
        )
        with create_file(f"{uri}/{file_name}") as stream:
            n_ids = write_planes(stream, layout, encoded)
        yield {
            "file": [file_name],
            "first_doc_id": first_batch["doc_id"][:1],
            "n_ids": [n_ids],
        }

    texts = deduplicate_by_id(documents).select(col("doc_id").cast("long"), "text")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        -(-total_text_bytes(texts) // text_bytes_per_file),
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    files = map_slices(
        sorted_texts, write_partition, "file string, first_doc_id long, n_ids long"
    )
    # An unpartitioned window is safe here: there is only one small row per file.
    start_offset = F.sum("n_ids").over(Window.orderBy("first_doc_id")) - col("n_ids")
    with prompt_shuffle_cleanup(spark):
        files.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, its global ``start`` offset, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers in one binary value, ready for ``numpy.frombuffer``.
    """
    uri = Location(spark, folder).uri()
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{uri}/{entry['file']}") as file:
                yield from _iter_document_batches(PlaneReader(file), entry["start"])

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return map_slices(
        partitioned_manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_id_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Return a slice of the global token sequence, such as one training example. Only overlapping chunks are read."""
    uri = Location(spark, folder).uri()
    manifest = spark.read.parquet(f"{folder}/manifest")
    parts = [np.empty(0, "<u4")]
    for entry in (
        manifest.where(f"start < {stop} AND start + n_ids > {start}")
        .orderBy("start")
        .collect()
    ):
        with open_file(f"{uri}/{entry.file}") as file:
            parts.append(PlaneReader(file).ids(start - entry.start, stop - entry.start))
    return np.concatenate(parts)


def _iter_document_batches(reader: PlaneReader, file_start: int) -> Iterator[Columns]:
    doc_ids, lengths = reader.documents()
    offsets = offsets_from_counts(lengths)
    for _, doc_indices in group_by_shard(offsets[:-1] // _IDS_PER_READ):
        batch_offsets = offsets[doc_indices[0] : doc_indices[-1] + 2]
        yield {
            "doc_id": doc_ids[doc_indices],
            "start": file_start + batch_offsets[:-1],
            "n_tokens": lengths[doc_indices],
            "ids": pack_ids(
                reader.ids(batch_offsets[0], batch_offsets[-1]),
                batch_offsets - batch_offsets[0],
            ),
        }


class _Encoder:
    """Per-task tokenizer. Plain byte-level BPE encodes each distinct piece once; other types encode whole texts."""

    def __init__(self, tokenizer_json: str, end_id: int, escape_special_tokens: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = escape_special_tokens
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._piece_ids = (
            EncodingCache(self._encode_pieces)
            if _is_plain_byte_level(json.loads(tokenizer_json))
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        id_lists = (
            encode_by_piece(texts, self._piece_ids)
            if self._piece_ids
            else self._encode(texts.fill_null(""))
        )
        offsets = id_lists.offsets.to_numpy()
        terminated_ids = np.insert(
            id_lists.values.to_numpy(), offsets[1:], self._end_id
        )
        return to_id_lists(terminated_ids, offsets + np.arange(len(offsets)))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        # Encode one text per call so that the tokenizers library doesn't parallelize beyond the task's core.
        encode = self._tokenizer.encode_batch_fast
        ids = (
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode adjacent pieces together where their tokens can't merge, then split the ids by byte offset."""
        data, offsets = text_bytes(pieces)
        is_split_point = ~find_safe_boundaries(data)[offsets]
        is_split_point[::_PIECES_PER_CALL] = True
        ids = self._encode(
            strings_from_offsets(data, offsets[is_split_point])
        ).values.to_numpy()
        return to_id_lists(
            ids, np.searchsorted(offsets_from_counts(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _is_plain_byte_level(config: dict) -> bool:
    def is_single_piece_token(token: dict) -> bool:
        return bool(re.fullmatch("[!-~]+", token["content"])) and not (
            token["lstrip"] or token["rstrip"]
        )

    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_single_piece_token, config["added_tokens"]))
    )
