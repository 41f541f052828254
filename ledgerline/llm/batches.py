"""Arrow batches of texts, cut so that memory follows bytes instead of rows, and tables with columns of any name."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text handled at once; a longer text is handled alone.
PART_BYTES = 4 << 20
#: Columns that operators on documents know by name.
OWN_COLUMNS = ("doc_id", "text", "n_chars")


def small_parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, about ``PART_BYTES`` of ``column`` at a time.

    Memory that the task's last batches leave unused goes back to the machine, since
    Spark keeps its Python workers for later tasks."""
    try:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    yield batch.slice(a, b - a)
    finally:
        batch = None
        pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 of each text; null counts as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For an ``operator(docs, ...)`` that returns rows of ``docs``: columns beside
    ``OWN_COLUMNS`` may have any name, since they are numbered for the operator's own work."""

    @wraps(operator)
    def call(docs: DataFrame, *args, **options) -> DataFrame:
        numbered = [c if c in OWN_COLUMNS else f"column_{k}" for k, c in enumerate(docs.columns)]
        return operator(docs.toDF(*numbered), *args, **options).toDF(*docs.columns)

    return call
