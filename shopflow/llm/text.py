"""Running a function over whole texts inside Spark tasks, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a piece holds about ``limit`` bytes of ``column``.

    A longer text makes a piece of its own; texts are never cut.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def annotate(docs: DataFrame, column: str, fields: StructType,
             prepare: Callable[[], Callable[[list[bytes | None]], list]],
             keep: list[str] | None = None) -> DataFrame:
    """Add ``fields``, computed from the UTF-8 bytes of each whole text in ``column``.

    ``prepare`` runs once per task and returns a function from a list of texts to one list (or
    array) per field. ``keep`` names the columns of ``docs`` to return (default: all); a column
    that has the name of a new field is replaced.
    """
    new = set(fields.names)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    schema = StructType([docs.schema[c] for c in kept] + fields.fields)
    arrow = to_arrow_schema(schema)
    types = [arrow.field(len(kept) + i).type for i in range(len(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for piece in slices(batches, column):
            texts = piece.column(column).cast(pa.binary()).to_pylist()
            results = [pa.array(v, type=t) for v, t in zip(work(texts), types)]
            yield pa.RecordBatch.from_arrays([piece.column(c) for c in kept] + results,
                                             names=schema.names)

    return docs.select(*dict.fromkeys([*kept, column])).mapInArrow(run, schema)
