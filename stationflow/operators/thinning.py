"""Incremental map-side deduplication, so that no task has to sort its entire input."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# A task compacts its buffer once it has doubled in size and grown by at least this many bytes.
_STEP_BYTES = 16 * 2**20

# A task flushes its buffer if it still exceeds this size after compaction.
_KEPT_BYTES = 96 * 2**20


def drop_superseded_in_partition(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Drop rows superseded by a later row with the same `key` in the task's buffer.

    This is a partial deduplication; `latest` completes it. `order_cols` must be timestamp or
    integer columns. Nulls sort first and all tied rows are kept. Task memory scales with the
    number of distinct keys, up to a fixed limit, rather than with the number of rows.
    """
    min_growth_bytes = _STEP_BYTES
    flush_threshold_bytes = _KEPT_BYTES

    def get_latest_rows(batches: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(batches)
        for name in order_cols:
            max_by_key = table.group_by(key, use_threads=False).aggregate(
                [(name, "max")]
            )
            key_max = max_by_key[f"{name}_max"].take(
                pc.index_in(table[key], max_by_key[key])
            )
            table = table.filter(
                pc.or_kleene(pc.is_null(key_max), pc.equal(table[name], key_max))
            )
        return table.combine_chunks()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, remaining_bytes = [], min_growth_bytes
        for batch in batches:
            buffer.append(batch)
            remaining_bytes -= batch.nbytes
            if remaining_bytes <= 0:
                latest = get_latest_rows(buffer)
                buffer = latest.to_batches()
                remaining_bytes = max(min_growth_bytes, latest.nbytes)
                if latest.nbytes > flush_threshold_bytes:
                    yield from buffer
                    buffer, remaining_bytes = [], min_growth_bytes
        if buffer:
            yield from get_latest_rows(buffer).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
