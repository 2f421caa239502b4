"""Pack billions of tiny records into binary blocks for shuffling.

A Spark row costs several times the 4 to 16 bytes of a hash, so all records that one group sends to another
are packed into one row: ``sender``, ``receiver`` and the bytes of an array. With millions of groups there
are nearly as many blocks as records, so everything here is vectorized to avoid per-block Python overhead.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCHEMA = "sender int, receiver int, records binary"


def pack(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack ``records`` into one row per receiver. ``receivers`` holds the receiver of each record."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    _, offsets = pa.array(
        np.append(starts, len(records)) * records.itemsize, pa.int32()
    ).buffers()
    payloads = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, offsets, pa.py_buffer(records[order].tobytes())],
    )
    columns = [np.full(len(starts), sender, np.int32), receivers[starts], payloads]
    return pa.table(columns, ["sender", "receiver", "records"])


def unpack(blocks: pa.Table, record_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``blocks`` into parallel arrays of senders and records."""
    payloads = blocks["records"].cast(pa.binary()).combine_chunks()
    counts = pc.binary_length(payloads).to_numpy() // record_type.itemsize
    (buffer,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(payloads)], payloads), b""
    ).to_pylist()
    return np.repeat(blocks["sender"].to_numpy(), counts), np.frombuffer(
        buffer, record_type
    )
