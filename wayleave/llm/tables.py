"""Helpers for checkpointing, size-aware joins and size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, transform

from wayleave.session import checkpoint_dataframe

MAX_BROADCAST_KEYS = 1_000_000
BYTES_PER_LOT = 1 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and hint a broadcast join if it has few rows, else sort-merge. Assumes narrow, fixed-width rows."""
    df = checkpoint_dataframe(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df.hint("merge")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of `texts` of about `BYTES_PER_LOT` bytes each. A single text is never split."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 1
    batch_ids = (np.cumsum(sizes) - sizes) // BYTES_PER_LOT
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split the batches so that each holds about `BYTES_PER_LOT` bytes of the given text column."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in iter_batch_slices(batch[column])
    )


def build_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build one list of structs per row from flat field arrays and row offsets."""
    structs = pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
