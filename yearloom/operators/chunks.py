"""Map-side reduction of rows within each partition, before a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def reduce_chunks(
    df: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], size: int
) -> DataFrame:
    """Apply ``reduce_fn`` to each partition in chunks of about ``size`` rows.

    Pass a nested function: it is pickled by value, so executors need pyarrow but not this package.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                chunk.append(batch.slice(start, size))
                row_count += chunk[-1].num_rows
                if row_count >= size:
                    yield from reduce_fn(pa.Table.from_batches(chunk)).to_batches()
                    chunk, row_count = [], 0
        if chunk:
            yield from reduce_fn(pa.Table.from_batches(chunk)).to_batches()

    return df.mapInArrow(reduce_partition, df.schema)


def deduplicate_within_chunks(df: DataFrame, size: int = 100_000) -> DataFrame:
    """Drop duplicate rows within each chunk.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so every duplicate
    of a frequent row would go to the same task. Call this first to avoid that skew.
    """

    def deduplicate(chunk: pa.Table) -> pa.Table:
        return chunk.group_by(chunk.column_names, use_threads=False).aggregate([])

    return reduce_chunks(df, deduplicate, size)
