"""Small Python functions as columns, evaluated on Arrow batches."""

from __future__ import annotations

import gc
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Spark accepts JSON that is nested a thousand levels deep, which is beyond Python's default.
_RECURSION_LIMIT = 4000
# As Python objects, values take many times their size in Arrow, and a worker keeps the memory that it once needed.
_SLICE_BYTES = 128 * 1024


def _split_batch(arrays: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """A batch in consecutive parts, each either small or a single row. Nothing is copied."""
    half = len(arrays[0]) // 2
    if half and sum(array.nbytes for array in arrays) > _SLICE_BYTES:
        yield from _split_batch([array[:half] for array in arrays])
        yield from _split_batch([array[half:] for array in arrays])
    else:
        yield arrays


def arrow_row_udf(
    return_type: str,
) -> Callable[[Callable[..., Any]], Callable[..., Column]]:
    """Make a column function from a function of one row's texts and arrays. Arrow is only the transport.

    The function is called once per row, except where its first argument is null, which gives null. It is marked
    nondeterministic, because Spark would otherwise copy it into every filter on its result.

    A batch is converted and answered slice by slice, so long texts never become Python objects all at once.
    """

    def decorate(function: Callable[..., Any]) -> Callable[..., Column]:
        @wraps(function)
        def column(*arguments: Column | str) -> Column:
            spark_type = DataType.fromDDL(return_type)
            arrow_type = to_arrow_type(spark_type)

            def on_slice(arrays: Sequence[pa.Array]) -> pa.Array:
                values = [array.to_numpy(zero_copy_only=False) for array in arrays]
                # A slice builds a great many containers and no cycles, so searching for cycles is wasted work.
                gc.disable()
                try:
                    return pa.array(
                        [
                            None if row[0] is None else function(*row)
                            for row in zip(*values)
                        ],
                        arrow_type,
                    )
                finally:
                    gc.enable()

            def on_batches(
                batches: Iterator[tuple[pa.Array, ...]],
            ) -> Iterator[pa.Array]:
                sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))
                for batch in batches:
                    yield from map(
                        on_slice,
                        _split_batch(batch if isinstance(batch, tuple) else [batch]),
                    )

            on_batches.__name__ = function.__name__
            return F.arrow_udf(on_batches, spark_type).asNondeterministic()(*arguments)

        return column

    return decorate
