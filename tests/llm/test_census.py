from collections import defaultdict

import numpy as np

from firmatlas.llm.census import (
    FAN_OUT,
    RECORDS_AT_ONCE,
    TEXT_BYTES_PER_BUCKET,
    Network,
)

RECORD_DTYPE = np.dtype([("name", "<u8", (1,))])


def random_records(size: int, seed: int = 0) -> np.ndarray:
    return (
        np.random.default_rng(seed)
        .integers(0, 2**64, size, np.uint64)
        .view(RECORD_DTYPE)
    )


def test_fan_out_is_bounded_at_any_corpus_size():
    networks = [
        Network.of(corpus_bytes // TEXT_BYTES_PER_BUCKET)
        for corpus_bytes in (10**9, 10**12, 10**14, 10**15)
    ]
    assert [network.hops for network in networks] == [1, 2, 2, 3]
    for network in networks:
        blocks = network.blocks(
            random_records(RECORDS_AT_ONCE), here=network.base**network.hops - 1
        )
        assert (
            len(blocks) <= FAN_OUT
            and max(blocks["bucket"].to_pylist()) < network.base**network.hops
        )


def test_routes_records_to_their_key_bucket_without_skew_at_any_hop():
    network, records_by_bucket = Network(base=3, hops=3), {
        bucket: random_records(2_000, bucket) for bucket in range(27)
    }
    input_keys = np.sort(
        np.concatenate(list(records_by_bucket.values()))["name"], axis=None
    )
    for hop in range(network.hops):
        received = defaultdict(bytes)
        for source_bucket, records in records_by_bucket.items():
            for block in network.blocks(records, source_bucket, hop).to_pylist():
                received[block["bucket"]] += block["data"]
        records_by_bucket = {
            bucket: np.frombuffer(data, RECORD_DTYPE)
            for bucket, data in received.items()
        }
        assert len(records_by_bucket) == 27 and all(
            1_800 < len(records) < 2_200 for records in records_by_bucket.values()
        )
    for bucket, records in records_by_bucket.items():
        assert np.array_equal(
            np.sort(records["name"], axis=None), input_keys[input_keys % 27 == bucket]
        )
