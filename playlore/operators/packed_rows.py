"""Pack narrow rows into compressed columns for shuffling. See ``joins.cogroup_by_block``."""

import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "block int, side string, columns binary"

_MAX_BUFFER_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray]


def pack(side: str, batches: Batches) -> Batches:
    """Pack rows by block id (the first column), sorted by the second column for compression."""
    for table in _coalesce_batches(batches):
        blocks = table[0].to_numpy()
        keys = table[1].to_numpy()
        order = np.argsort((blocks.astype(np.int64) << 40) + keys, kind="stable")
        table, sizes = table.remove_column(0).take(order), np.bincount(blocks)
        starts, [block_ids] = np.cumsum(sizes) - sizes, np.nonzero(sizes)
        payloads = [
            _compress_rows(table.slice(starts[block], sizes[block]))
            for block in block_ids
        ]
        columns = [
            block_ids.astype(np.int32),
            pa.repeat(side, len(block_ids)),
            payloads,
        ]
        yield pa.record_batch(columns, ["block", "side", "columns"])


def run(task: Callable[..., Columns | Iterator[Columns]], batches: Batches) -> Batches:
    """Unpack one block and pass each side to ``task`` by keyword, omitting empty sides."""
    batches_by_side = defaultdict(list)
    for batch in batches:
        for side, payload in zip(batch["side"].to_pylist(), batch["columns"]):
            batches_by_side[side].extend(pa.ipc.open_stream(payload.as_buffer()))
    sides = {
        side: _to_numpy_columns(pa.Table.from_batches(batches_by_side.pop(side)))
        for side in list(batches_by_side)
    }
    result = task(**sides)
    for columns in result if isinstance(result, Iterator) else [result]:
        yield from pa.table(columns).to_batches(max_chunksize=1 << 16)


def serialize_columns(columns: Columns, rising: Collection[str] = ()) -> bytes:
    """Serialize numeric columns to compressed Parquet, delta-encoding those in ``rising``."""
    int_columns = [name for name, column in columns.items() if column.dtype.kind == "i"]
    encodings = dict.fromkeys(int_columns, "BYTE_STREAM_SPLIT")
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=encodings | dict.fromkeys(rising, "DELTA_BINARY_PACKED"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def from_bytes(payload: pa.BinaryScalar) -> Columns:
    """Deserialize columns written by ``serialize_columns``."""
    return _to_numpy_columns(
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)
    )


def _to_numpy_columns(table: pa.Table) -> Columns:
    """Convert a table to NumPy columns, exploding the last column if it holds lists of structs."""
    columns = dict(zip(table.column_names, table.columns))
    if pa.types.is_list(table.schema[-1].type):
        lists = columns.pop(table.column_names[-1]).combine_chunks()
        parent_idx = lists.value_parent_indices()
        structs = lists.flatten()
        columns = {name: column.take(parent_idx) for name, column in columns.items()}
        columns |= zip(structs.type.names, structs.flatten())
    return {name: column.to_numpy() for name, column in columns.items()}


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
