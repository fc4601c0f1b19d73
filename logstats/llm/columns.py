"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_BYTES_AT_ONCE = 4 << 20


def slices(batch: pa.RecordBatch, max_bytes: int = _BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows of about ``max_bytes`` at most, one row at least."""
    step = max(1, int(batch.num_rows * max_bytes / max(1, batch.nbytes)))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def with_columns_from_python(df: DataFrame, source: str, new: dict[str, T.DataType],
                             function: Callable[[pa.Array], Iterator[pa.Array]]) -> DataFrame:
    """``df`` with columns ``new`` that ``function`` makes from column ``source``, a run of rows at a time.

    A column of ``df`` that has the name of a new one is replaced.
    """
    kept = [c for c in df.columns if c not in new]
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(c, t) for c, t in new.items())])
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                made = list(function(part.column(at)))
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(c)) for c in kept), *made], [*kept, *new])

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
