"""Find the spans in each document whose hash also occurs in another document.

Each record holds the hash (``name``) of a short span of text and the sort key (``place``) of its document. There are
about as many records as words in the corpus, so they are shuffled as packed binary blocks, one per bucket, at a
fraction of the cost of one row each. When there are too many buckets for blocks to stay large, records are routed in
several shuffle hops through a butterfly network.

The matching rule is first applied map-side, like a combiner, which limits skew. A hash shared by a third of all
documents is resolved in the task that reads it, and only one or two representative records are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from firmatlas.llm.arrays import (
    pack_binary_array,
    changes,
    unpack_binary_array,
    merge_spans,
    mix64,
)
from firmatlas.llm.frames import (
    configure_arrow_batch_size,
    slice_batch,
    as_string_column,
)

# The number of records a task buffers before applying the rule, and the text size that yields about that many records.
RECORDS_AT_ONCE = 400_000
TEXT_BYTES_PER_BUCKET = 6 << 20

# The maximum number of blocks a buffer is split into. One hop therefore handles 25 GB of text, and two handle 100 TB.
FAN_OUT = 4096

_SPAN_DTYPE = np.dtype(
    [("place", "<i8"), ("version", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
_BLOCK_SCHEMA = "bucket int, settled boolean, data binary"
_SPANS_SCHEMA = (
    "key struct<place: bigint, version: bigint>, starts array<int>, stops array<int>"
)


class HashedSpans(NamedTuple):
    """Spans within the rows of a batch, each with a hash (``names``) made of one or more 64-bit values."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray | int
    names: tuple[np.ndarray, ...]


# Takes each record's ``place`` and the minimum and maximum ``place`` for its hash. Returns two masks: the records that
# match, and the records that must be forwarded for further comparison.
SpanRule = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def also_elsewhere(
    place: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match records whose hash occurs with more than one distinct ``place``."""
    return first != last, (place == first) | (place == last)


def also_earlier(
    place: np.ndarray, first: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match records whose hash also occurs in an earlier document (one with a smaller ``place``)."""
    return place > first, place == first


class Network(NamedTuple):
    """A butterfly shuffle network whose bucket IDs have ``hops`` digits in radix ``base``.

    Each hop sets one digit of a record's bucket ID to that of its destination. The other digits are inherited from the
    source bucket, which spreads the load of every hop across all buckets.
    """

    base: int
    hops: int

    @classmethod
    def of(cls, num_buckets: int) -> "Network":
        """Return the network with the fewest hops that has at least ``num_buckets`` buckets."""
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_buckets)
        return cls(next(base for base in count(1) if base**hops >= num_buckets), hops)

    def blocks(self, items: np.ndarray, here: int, hop: int = 0) -> pa.RecordBatch:
        """Pack items into blocks for one hop from the source bucket ``here``.

        Records are partitioned by hash, and already matched (``settled``) spans by document key.
        """
        is_settled = items.dtype == _SPAN_DTYPE
        stride = self.base**hop
        partition_keys = (
            _hash_document_keys(items) if is_settled else items["name"][:, 0]
        )
        digits = (partition_keys // np.uint64(stride) % np.uint64(self.base)).astype(
            np.min_scalar_type(self.base)
        )
        order = np.argsort(digits, kind="stable")
        starts = np.flatnonzero(changes(digits[order]))
        target_buckets = (
            here
            + (digits[order[starts]].astype(np.int32) - here // stride % self.base)
            * stride
        )
        data = pack_binary_array(items.take(order), np.append(starts, len(items)))
        return pa.record_batch(
            {
                "bucket": target_buckets,
                "settled": np.full(len(starts), is_settled),
                "data": data,
            }
        )

    def delivered(self, blocks: DataFrame, record: np.dtype) -> GroupedData:
        """Shuffle blocks packed for the first hop through the network and group them by destination bucket."""
        for hop in range(1, self.hops):
            blocks = blocks.groupBy("bucket").applyInArrow(
                self._relay(hop, record), _BLOCK_SCHEMA
            )
        return blocks.groupBy("bucket")

    def _relay(self, hop: int, record: np.dtype) -> Callable:
        """Build the function that repartitions blocks for an intermediate hop.

        It applies no rule, so a retried task routes every item identically even if blocks arrive in a different order.
        """

        def repack(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            is_settled = table["settled"].to_numpy()
            for mask, dtype in ((is_settled, _SPAN_DTYPE), (~is_settled, record)):
                yield self.blocks(
                    unpack_binary_array(table["data"].filter(mask), dtype)[0],
                    table["bucket"][0].as_py(),
                    hop,
                )

        def forward_blocks(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for batch in blocks:
                buffer.append(batch)
                buffered_bytes += batch.nbytes
                if buffered_bytes >= RECORDS_AT_ONCE * record.itemsize:
                    yield from repack(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield from repack(buffer)

        return forward_blocks


def estimate_bucket_count(docs_df: DataFrame) -> int:
    """Estimate the number of buckets needed to compare the documents' hashes in bounded memory."""
    total_bytes = docs_df.agg(F.sum(F.octet_length(as_string_column()))).first()[0] or 0
    return max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // TEXT_BYTES_PER_BUCKET,
    )


def census(
    df: DataFrame,
    name: Callable[[pa.RecordBatch], HashedSpans],
    rule: SpanRule,
    num_buckets: int,
    bits: int,
) -> DataFrame:
    """Return ``key`` and the merged spans (``starts``, ``stops``) matched by ``rule``, for each key with a match.

    ``df`` must have the text as its first column and a ``key`` struct of ``place`` and ``version``. ``name`` is the
    function that hashes the spans of a batch, and ``bits`` is the width of its hashes.
    """
    configure_arrow_batch_size(df.sparkSession)
    record = np.dtype([("name", "<u8", (bits // 64,)), ("span", _SPAN_DTYPE)])
    network = Network.of(num_buckets)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in slice_batch(batch))
        for records in _coalesce_chunks(
            map(partial(_build_records, name, record), chunks)
        ):
            matches, representatives = _apply_rule(rule, records)
            source_bucket = (
                int(_hash_document_keys(records["span"][:1])[0] ^ records["name"][0, 0])
                % network.base**network.hops
            )
            yield network.blocks(_merge_spans_by_key(matches), source_bucket)
            yield network.blocks(representatives, source_bucket)

    def reduce_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_pending = [], 0
        for batch in blocks:
            bucket = batch["bucket"][0].as_py()
            is_settled = batch["settled"].to_numpy(zero_copy_only=False)
            yield batch.filter(is_settled)
            buffer.append(
                unpack_binary_array(batch["data"].filter(~is_settled), record)[0]
            )
            num_pending += len(buffer[-1])
            if num_pending >= RECORDS_AT_ONCE:
                matches, representatives = _apply_rule(rule, _concat_records(buffer))
                buffer, num_pending = [representatives], 0
                yield network.blocks(_merge_spans_by_key(matches), bucket)
        if num_pending:
            yield network.blocks(
                _merge_spans_by_key(_apply_rule(rule, _concat_records(buffer))[0]),
                bucket,
            )

    matches_df = network.delivered(
        df.mapInArrow(map_partition, _BLOCK_SCHEMA), record
    ).applyInArrow(reduce_bucket, _BLOCK_SCHEMA)
    return network.delivered(matches_df, record).applyInArrow(
        _emit_span_batches, _SPANS_SCHEMA
    )


def _build_records(
    name: Callable[[pa.RecordBatch], HashedSpans],
    record: np.dtype,
    batch: pa.RecordBatch,
) -> np.ndarray:
    place, version = (column.to_numpy() for column in batch["key"].flatten())
    order = np.lexsort([version, place])
    distinct_indices = order[changes(place[order], version[order])]
    hashed_spans = name(batch.take(distinct_indices))
    records = np.empty(len(hashed_spans.rows), record)
    records["name"] = np.column_stack(hashed_spans.names)
    spans = records["span"]
    row_indices = distinct_indices[hashed_spans.rows]
    spans["place"], spans["version"] = place[row_indices], version[row_indices]
    spans["start"], spans["size"] = hashed_spans.starts, hashed_spans.sizes
    return records


def _concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def _coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= RECORDS_AT_ONCE:
            yield _concat_records(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _concat_records(buffer)


def _apply_rule(rule: SpanRule, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply the rule to these records only, returning the matched spans and the records to forward for comparison."""
    order = np.argsort(records["name"][:, -1])
    is_group_start = changes(*(column[order] for column in records["name"].T))
    place = records["span"]["place"][order]
    starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    first = np.minimum.reduceat(place, starts)[group_ids]
    last = np.maximum.reduceat(place, starts)[group_ids]
    is_match, should_forward = np.empty((2, len(records)), bool)
    is_match[order], should_forward[order] = rule(place, first, last)

    # Duplicate input rows produce identical records, so deduplicate them and forward only one copy.
    candidates = order[~(is_group_start & np.roll(is_group_start, -1))]
    candidates = candidates[should_forward[candidates]]
    spans = records.take(candidates)["span"]
    hashes = records["name"][candidates, 0]
    _, distinct_indices = np.unique(
        mix64(_hash_document_keys(spans) + spans["start"].astype(np.uint64)) ^ hashes,
        return_index=True,
    )
    should_forward[np.delete(candidates, distinct_indices)] = False
    return records.compress(is_match)["span"], records.compress(should_forward)


def _hash_document_keys(spans: np.ndarray) -> np.ndarray:
    return mix64(spans["place"].astype(np.uint64)) ^ spans["version"].astype(np.uint64)


def _merge_spans_by_key(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per key. The result is grouped by key and sorted by start within each key."""
    spans = spans.take(np.argsort(_hash_document_keys(spans)))
    is_key_start = changes(spans["place"], spans["version"])
    starts = (np.cumsum(is_key_start) - 1 << 32) + spans["start"]
    starts, stops = merge_spans(starts, starts + spans["size"])
    merged = spans.compress(is_key_start).take(starts >> 32)
    merged["start"], merged["size"] = starts & 0xFFFFFFFF, stops - starts
    return merged


def _emit_span_batches(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = np.empty(0, _SPAN_DTYPE)
    for chunk in _coalesce_chunks(
        unpack_binary_array(batch["data"], _SPAN_DTYPE)[0] for batch in blocks
    ):
        spans = _merge_spans_by_key(_concat_records([spans, chunk]))
    key_starts = np.flatnonzero(changes(spans["place"], spans["version"]))
    to_list_array = partial(
        pa.ListArray.from_arrays, np.append(key_starts, len(spans)).astype(np.int32)
    )
    key = pa.StructArray.from_arrays(
        [spans["place"][key_starts], spans["version"][key_starts]], ["place", "version"]
    )
    yield pa.record_batch(
        {
            "key": key,
            "starts": to_list_array(spans["start"]),
            "stops": to_list_array(spans["start"] + spans["size"]),
        }
    )
