"""Apply vectorized functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bidlens.llm.arrays import lengths_to_offsets
from bidlens.llm.shipping import ship_code

# Intermediate arrays use many times the memory of the input text, so Spark's batches are split further.
MAX_SLICE_BYTES = 512 * 1024
MAX_SLICE_ROWS = 2048


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Slice non-null texts by byte length using ``slice_by_size``."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def make_text_udf(
    batch_fn: Callable[[list[str]], pa.Array],
    return_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF for non-null text columns from a function that maps a list of texts to a result array."""
    ship_code()

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [
            batch_fn(texts[row_slice].to_pylist())
            for row_slice in slice_texts(texts, max_bytes)
        ]
        return pa.concat_arrays(results or [batch_fn([])])

    return apply_in_slices


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list of values per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
