"""A file format that stores token ids as compressed bit or byte planes.

The token ids of all documents are concatenated and split into fixed-size chunks. Each chunk is transposed so that
a plane holds the same byte or bit of every id. High-order planes are nearly constant and compress well separately.

    planes      one zstandard frame per plane per chunk
    documents   one zstandard frame: all document ids, followed by their token counts
    index       the start offset of every frame above, and the end offset of the last one
    footer      number of ids, ids per chunk, bytes per id, bits per plane, and magic bytes

Integers are little-endian; those in the documents and index sections are 64-bit.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from nightload.llm.words import offsets_from_counts

_FOOTER = struct.Struct("<QIBB8s")
_MAGIC_BYTES = b"IDPLANE1"


class PlaneLayout(NamedTuple):
    """The storage layout of token ids. ``plane_bits`` is 8 for byte planes and 1 for bit planes."""

    chunk_ids: int = 65536
    id_bytes: int = 4
    plane_bits: int = 8

    def plane_count(self) -> int:
        """Return the number of planes per chunk."""
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Split a chunk of ids into planes, one per row, least significant first."""
        if ids.min() < 0 or int(ids.max()) >> 8 * self.id_bytes:
            raise ValueError(f"an id doesn't fit into {self.id_bytes} bytes")
        byte_planes = (
            ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : self.id_bytes].T
        )
        return (
            np.packbits(np.unpackbits(byte_planes, axis=0, bitorder="little"), axis=1)
            if self.plane_bits == 1
            else byte_planes
        )

    def join(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes. This is the inverse of ``split``."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
            )
        return sum(
            plane.astype("<u4") << 8 * byte_index
            for byte_index, plane in enumerate(planes)
        )


def write_planes(
    stream: BinaryIO,
    layout: PlaneLayout,
    documents: Iterable[tuple[np.ndarray, pa.ListArray]],
) -> int:
    """Stream batches of (document ids, token id lists) to a file and return the number of token ids written."""
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    frame_sizes = []
    doc_entries = [np.empty((2, 0), np.int64)]
    pending_ids = np.empty(0, np.int32)

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), layout.chunk_ids):
            planes = layout.split(ids[start : start + layout.chunk_ids])
            frame_sizes.extend(
                stream.write(compress(plane.tobytes())) for plane in planes
            )

    for doc_ids, tokens in documents:
        doc_entries.append(np.stack([doc_ids, np.diff(tokens.offsets)]))
        pending_ids = np.concatenate([pending_ids, tokens.flatten()])
        full_chunks, pending_ids = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % layout.chunk_ids]
        )
        write_chunks(full_chunks)
    write_chunks(pending_ids)
    doc_table = np.hstack(doc_entries).astype("<i8")
    frame_sizes.append(stream.write(compress(doc_table.tobytes())))
    stream.write(offsets_from_counts(frame_sizes).astype("<i8").tobytes())
    n_ids = int(doc_table[1].sum())
    stream.write(_FOOTER.pack(n_ids, *layout, _MAGIC_BYTES))
    return n_ids


class PlaneReader:
    """A random-access reader that decompresses only the chunks covering the requested range of token ids."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        footer_start = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, footer_start) if footer_start >= 0 else b""
        if not footer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete file of token planes")
        self.n_ids, *layout, _ = _FOOTER.unpack(footer)
        self.layout = PlaneLayout(*layout)
        self._plane_frames = (
            -(-self.n_ids // self.layout.chunk_ids) * self.layout.plane_count()
        )
        index_size = 8 * (self._plane_frames + 2)
        self._offsets = np.frombuffer(
            file.read_at(index_size, footer_start - index_size), "<i8"
        ).tolist()

    def documents(self) -> np.ndarray:
        """Return a two-row array: the document ids in file order, and their token counts."""
        return np.frombuffer(self._frame(self._plane_frames), "<i8").reshape(2, -1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, clamped to the file's range."""
        chunk_size, start, stop = (
            self.layout.chunk_ids,
            max(start, 0),
            min(stop, self.n_ids),
        )
        if start >= stop:
            return np.empty(0, "<u4")
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, -(-stop // chunk_size))
        ]
        return np.concatenate(chunks)[start % chunk_size :][: stop - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        n_planes = self.layout.plane_count()
        chunk_size = self.layout.chunk_ids
        planes = [
            np.frombuffer(self._frame(chunk_index * n_planes + plane), np.uint8)
            for plane in range(n_planes)
        ]
        return self.layout.join(
            np.stack(planes), min(chunk_size, self.n_ids - chunk_index * chunk_size)
        )

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2]
        return self._decompress(self._file.read_at(end - start, start))
