import numpy as np
import pyarrow as pa
import pytest

from cinemetry.llm import parcels

RECORD_DTYPE = np.dtype([("hash", np.uint64), ("number", np.int32)])


@pytest.mark.parametrize(
    ("count", "receiver_count"), [(0, 1), (1, 1), (500, 7), (500, 16_000_000)]
)
def test_pack_partitions_by_receiver_and_preserves_order_and_senders(
    count, receiver_count
):
    receivers = (
        np.random.default_rng(0).integers(0, receiver_count, count).astype(np.uint64)
    )
    records = np.array([(2**64 - 1 - i, i) for i in range(count)], RECORD_DTYPE)
    packed = pa.concat_tables(
        [parcels.pack(sender, receivers, records) for sender in (3, 4)]
    )
    packed.validate(full=True)
    assert (
        len(packed) == 2 * len(set(receivers))
        and len(parcels.unpack(packed, RECORD_DTYPE)[1]) == 2 * count
    )
    for receiver in set(receivers):
        senders, unpacked = parcels.unpack(
            packed.filter(packed["receiver"].to_numpy() == receiver), RECORD_DTYPE
        )
        expected = records[receivers == receiver].tolist()
        assert (senders.tolist(), unpacked.tolist()) == (
            [3] * len(expected) + [4] * len(expected),
            expected * 2,
        )
