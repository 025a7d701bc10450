"""Helpers for applying NumPy code to text columns in blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lakegauge.llm.columns import null_to_empty

BLOCK_BYTES = 2**20
BLOCK_ROWS = 256


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def decode_utf8(texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 values. Spark allows invalid UTF-8 in string columns; such bytes are replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]


def map_blocks(
    func: Callable[..., Sequence], return_type: pa.DataType, *columns: Column
) -> Column:
    """Compute a column in blocks with ``func``, which takes one list per column and returns one value per row."""

    def apply_to_lists(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*(array.to_pylist() for array in arrays)), return_type)

    return map_arrow_blocks(apply_to_lists, return_type, *columns)


def map_arrow_blocks(
    func: Callable[..., pa.Array], return_type: pa.DataType, *columns: Column
) -> Column:
    """Compute a column like ``map_blocks``, using a function that takes and returns Arrow arrays.

    Each block has at most ``BLOCK_ROWS`` rows and ends once it reaches ``BLOCK_BYTES`` bytes or list elements, so memory
    use per call depends only on the longest text. The DataFrame's other columns never leave the JVM.
    """

    def apply_to_blocks(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[block] for array in arrays))
            for block in _iter_block_slices(arrays)
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply_to_blocks, from_arrow_type(return_type))(*columns)


def _iter_block_slices(arrays: Sequence[pa.Array]) -> Iterator[slice]:
    row_sizes = np.zeros(len(arrays[0]), np.int64)
    for array in arrays:
        length_func = (
            pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
        )
        row_sizes += length_func(array).fill_null(0).to_numpy()
    offsets = np.cumsum(row_sizes) - row_sizes
    start = 0
    while start < len(row_sizes):
        end = min(
            start + BLOCK_ROWS,
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES)),
        )
        yield slice(start, end)
        start = end
