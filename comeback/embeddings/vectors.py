"""Tall matrices as DataFrames: one row per item, with ``array<double>`` columns.

Tasks process rows in batches as NumPy matrices. Only fixed-shape sums are collected to the driver.
A column that only NumPy reads can be *packed* as ``binary``, so that Spark copies each row's
doubles as one buffer instead of encoding them individually.
"""

import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batch = Mapping[str, np.ndarray]

_CHUNK_SCHEMA = "start bigint, total binary"
_CHUNK_SIZE = 2**15


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors, packed or not, to the rows of a matrix."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    row_bytes = len(column[0].as_py())
    fixed_width = column.cast(pa.binary(row_bytes))
    data = fixed_width.buffers()[1].slice(
        fixed_width.offset * row_bytes, len(fixed_width) * row_bytes
    )
    return np.frombuffer(data).reshape(len(fixed_width), -1)


def to_arrow(values: np.ndarray, packed: bool = False) -> pa.Array:
    """Convert a vector to a flat Arrow column, or a matrix to a list or packed binary column."""
    if values.ndim == 1:
        return pa.array(values)
    num_rows, width = values.shape
    if packed:
        data = pa.py_buffer(np.ascontiguousarray(values, np.float64))
        return pa.Array.from_buffers(pa.binary(8 * width), num_rows, [None, data]).cast(
            pa.binary()
        )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, values.ravel()
    )


def to_table(columns: Batch, schema: str) -> pa.Table:
    """Convert columns to an Arrow table, packing matrices that ``schema`` declares ``binary``."""
    packed_columns = re.findall(r"(\w+) binary", schema)
    return pa.table(
        {name: to_arrow(data, name in packed_columns) for name, data in columns.items()}
    )


def _iter_numpy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    for batch in batches:
        yield {
            name: (
                column.to_numpy()
                if pa.types.is_primitive(column.type)
                else to_matrix(column)
            )
            for name, column in zip(batch.column_names, batch.columns, strict=True)
        }


def map_batches(
    df: DataFrame, func: Callable[[Batch], Batch], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of rows and return its output columns as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_numpy_batches(batches):
            yield from to_table(func(batch), schema).to_batches()

    return df.mapInArrow(map_partition, schema)


def _pack_chunk(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "total": [values.tobytes()]})


def sum_batches(df: DataFrame, func: Callable[[Batch], np.ndarray]) -> np.ndarray:
    """Return the flattened sum of the fixed-shape arrays that ``func`` returns for each batch.

    Each task's partial sum is as large as the final result, so the partial sums are chunked and
    merged on the executors. The driver collects the result once, regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, _iter_numpy_batches(batches)))
        if isinstance(partial_sum, np.ndarray):
            values = partial_sum.ravel()
            for start in range(0, len(values), _CHUNK_SIZE):
                yield _pack_chunk(start, values[start : start + _CHUNK_SIZE])

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            np.frombuffer(cell.as_py()) for batch in batches for cell in batch["total"]
        )
        yield _pack_chunk(key[0].as_py(), sum(partial_sums))

    chunks = (
        df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
    )
    return np.frombuffer(
        bytearray().join(chunk.total for chunk in sorted(chunks.collect()))
    )


def compute_whitening_matrix(
    gram: np.ndarray, tolerance: float | None = None
) -> np.ndarray:
    """Return the matrix that orthonormalizes a set of columns, given their Gram matrix.

    Directions with an eigenvalue at or below ``tolerance`` are dropped as noise.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_tolerance = eigenvalues > (
        1e-12 * np.trace(gram) if tolerance is None else tolerance
    )
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def compute_top_eigenpairs(
    quadratic_form: np.ndarray, whitening_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues of a quadratic form and their eigenvector coefficients.

    The form is expressed in a set of columns, and ``whitening_matrix`` is the result of
    :func:`compute_whitening_matrix` for them. Fewer pairs are returned if their rank is below ``k``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening_matrix.T @ quadratic_form @ whitening_matrix
    )
    return eigenvalues[::-1][:k], whitening_matrix @ eigenvectors[:, ::-1][:, :k]


def item_random_expr(seed: int, index: str = "0") -> str:
    """Return SQL for a pseudorandom number from 0 to 1, determined by item, seed and index."""
    return f"(xxhash64(goods_id, {seed}, {index}) / pow(2, 64) + 0.5)"


def expand_vector_column(
    df: DataFrame, vector_col: str, prefix: str, num_columns: int
) -> DataFrame:
    """Expand each item's vector into columns ``prefix1``, ``prefix2``, ..., padding with zeros."""
    columns = (
        f"coalesce(get({vector_col}, {i}), 0D) AS {prefix}{i + 1}"
        for i in range(num_columns)
    )
    return df.selectExpr("goods_id", *columns)
