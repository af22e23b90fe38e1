"""Randomised singular value decomposition of a tall, sparse matrix (Halko, Martinsson and Tropp, 2011)."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightload.llm.batches import Columns, map_slices

SPARSE_ROW_SCHEMA = "columns array<long>, values array<double>"
BAND_SCHEMA = "matrix long, start int, band binary"

_OVERSAMPLING = 16
_ROWS_PER_TILE = 128
_COLUMNS_PER_BAND = 1024


def right_singular_vectors(
    rows: DataFrame | pa.Table, num_cols: int, rank: int, power_iterations: int = 1
) -> np.ndarray:
    """Return the top right singular vectors, as columns, of a matrix whose rows follow ``SPARSE_ROW_SCHEMA``.

    The rows are never shuffled or collected. Only matrices of ``num_cols`` by ``rank`` plus oversampling are
    broadcast and collected. Fewer vectors are returned if the matrix's rank is below ``rank``. An Arrow table is
    decomposed locally, so this can also be called inside a task.
    """
    sketch = np.random.default_rng(0).standard_normal(
        (num_cols, min(rank + _OVERSAMPLING, num_cols))
    )
    gram_product = _gram_product if isinstance(rows, DataFrame) else _local_gram_product
    for _ in range(power_iterations + 2):
        basis = np.linalg.qr(sketch).Q
        sketch = gram_product(rows, basis.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1][:rank]
    return basis @ eigenvectors[:, top_indices]


def build_sketch_basis(rows: pa.Table, num_cols: int, rank: int) -> np.ndarray:
    """Build an oversampled orthonormal basis from the top singular vectors of ``rows``, padded with random vectors."""
    sketch_size = min(rank + _OVERSAMPLING, num_cols)
    top_vectors = right_singular_vectors(rows, num_cols, sketch_size)
    padding = np.random.default_rng(0).standard_normal(
        (num_cols, sketch_size - top_vectors.shape[1])
    )
    return np.linalg.qr(np.hstack([top_vectors, padding])).Q.astype(np.float32)


def nystrom_singular_vectors(
    sketch_basis: np.ndarray, product: np.ndarray, rank: int
) -> np.ndarray:
    """Approximate the top right singular vectors with the single-pass Nystrom method.

    ``product`` is the ``partial_gram_product`` with ``sketch_basis``, summed over all rows of the matrix.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(sketch_basis.T @ product)
    nonzero = eigenvalues > 1e-6 * eigenvalues.max()
    return np.linalg.svd(
        product @ (eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])),
        full_matrices=False,
    ).U[:, :rank]


def to_bands(partial_product: np.ndarray, matrix_id: int = 0) -> Iterator[Columns]:
    """Split one task's partial product into row blocks (bands) with ``BAND_SCHEMA``, tagged with ``matrix_id``."""
    for start in range(0, len(partial_product), _COLUMNS_PER_BAND):
        yield {
            "matrix": [matrix_id],
            "start": [start],
            "band": [partial_product[start : start + _COLUMNS_PER_BAND].tobytes()],
        }


def sum_bands(partials_df: DataFrame) -> DataFrame:
    """Sum the partial products from all tasks. Bands are streamed, so memory use is independent of the task count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bands = (row for batch in batches for row in batch.to_pylist())
        for (matrix_id, start), group in groupby(bands, itemgetter("matrix", "start")):
            total = sum(
                np.frombuffer(row["band"], np.float32).astype(np.float64)
                for row in group
            )
            yield {
                "matrix": [matrix_id],
                "start": [start],
                "band": [total.astype(np.float32).tobytes()],
            }

    return map_slices(
        partials_df.repartition("matrix", "start").sortWithinPartitions(
            "matrix", "start"
        ),
        sum_partition,
        BAND_SCHEMA,
    )


def from_bands(bands: pa.Table, shape: tuple[int, int]) -> np.ndarray:
    """Assemble a product matrix from its summed bands, filling missing or null bands with zeros."""
    product = np.zeros(shape)
    for row in bands.drop_null().to_pylist():
        band = np.frombuffer(row["band"], np.float32).reshape(-1, shape[1])
        product[row["start"] : row["start"] + len(band)] = band
    return product


def _gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis)
    partials_df = map_slices(
        rows,
        lambda batches: to_bands(partial_gram_product(batches, broadcast_basis.value)),
        BAND_SCHEMA,
    )
    product = from_bands(sum_bands(partials_df).toArrow(), basis.shape)
    broadcast_basis.destroy()
    return product


def _local_gram_product(rows: pa.Table, basis: np.ndarray) -> np.ndarray:
    return partial_gram_product(rows.to_batches(), basis).astype(np.float64)


def partial_gram_product(
    batches: Iterable[pa.RecordBatch], basis: np.ndarray
) -> np.ndarray:
    """Compute the contribution to ``A.T @ A @ basis`` from batches of rows of ``A`` with ``SPARSE_ROW_SCHEMA``."""
    partial_product = np.zeros_like(basis)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_TILE):
            tile = batch.slice(start, _ROWS_PER_TILE)
            active_cols, col_indices = np.unique(
                tile["columns"].flatten().to_numpy(), return_inverse=True
            )
            row_indices = np.repeat(
                np.arange(len(tile)), pc.list_value_length(tile["columns"])
            )
            dense = np.zeros((len(tile), len(active_cols)), np.float32)
            np.add.at(
                dense.ravel(),
                row_indices * len(active_cols) + col_indices,
                np.asarray(tile["values"].flatten(), np.float32),
            )
            partial_product[active_cols] += dense.T @ (dense @ basis[active_cols])
    return partial_product
