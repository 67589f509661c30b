"""Two-hop shuffle of batched messages between n shards and n buckets, which keeps rows large.

In a direct shuffle, n senders emit up to n rows each. At scale, each row holds a single entry and
Spark's per-row overhead outweighs the payload. Instead, senders and receivers are split into groups
of sqrt(n), with one relay per pair of groups. A sender emits one compressed batch (a `parcel`) per
relay of its group, and a relay emits one per receiver. Relays hold as much data as senders do.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from recordflow.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    find_run_offsets,
    unpack,
)

ENVELOPE_SCHEMA = pa.schema({"address": pa.int64(), "parcel": pa.binary()})

_INT_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class RelayRouter:
    """Routes (shard, bucket, binary payloads) messages by the column named in `receiver`."""

    schema: pa.Schema
    receiver: str
    parties: int

    def post(self, messages: pa.Table) -> pa.Table:
        """Pack one sender's messages into one batch per relay."""
        group_size = math.isqrt(self.parties) + 1
        shard_groups, bucket_groups = (
            messages[name].to_numpy() // group_size for name in ("shard", "bucket")
        )
        return _pack_messages(messages, shard_groups * group_size + bucket_groups)

    def forward(self, batches: DataFrame) -> DataFrame:
        """Repack the batches from `post` by receiver, as rows of the receiver column and `parcel`."""

        def repack_by_receiver(relay_batches: pa.Table) -> pa.Table:
            messages = self.open(relay_batches)
            return _pack_messages(messages, messages[self.receiver].to_numpy())

        repacked = batches.groupBy("address").applyInArrow(
            repack_by_receiver, "address long, parcel binary"
        )
        return repacked.withColumnRenamed("address", self.receiver)

    def open(self, batches: pa.Table) -> pa.Table:
        """Deserialize the messages from all rows with a non-null `parcel`."""
        num_fields = len(self.schema)
        decompress = zstandard.ZstdDecompressor().decompress
        headers = [np.zeros((num_fields, 0), _INT_DTYPE)]
        payload_chunks = [[] for _ in range(num_fields - 2)]
        for batch in map(decompress, batches["parcel"].drop_null().to_pylist()):
            sizes = np.frombuffer(batch, _INT_DTYPE, num_fields - 1)
            header, *payloads = (
                batch[start:end]
                for start, end in pairwise(lengths_to_offsets(sizes) + sizes.nbytes)
            )
            headers.append(_delta_decode(header, num_fields))
            for chunks, payload in zip(payload_chunks, payloads):
                chunks.append(payload)
        shards, buckets, *payload_lengths = np.concatenate(headers, axis=1).astype(
            np.int64
        )
        columns = [shards, buckets]
        for lengths, chunks in zip(payload_lengths, payload_chunks):
            values = pack_binary(
                np.frombuffer(b"".join(chunks), np.uint8),
                lengths_to_offsets(lengths.clip(0)),
            )
            columns.append(pc.if_else(lengths < 0, None, values))
        return pa.table(columns, schema=self.schema)


def _pack_messages(messages: pa.Table, addresses: np.ndarray) -> pa.Table:
    """Serialize messages into one compressed batch per address.

    A batch holds the section sizes, a header of shards, buckets and payload lengths, then the payloads.
    """
    sort_order = np.argsort(addresses, kind="stable")
    shards, buckets, *payloads = messages.take(sort_order).columns
    run_offsets = find_run_offsets(addresses[sort_order])
    compress = zstandard.ZstdCompressor(1).compress
    payload_lengths = (pc.binary_length(payload).fill_null(-1) for payload in payloads)
    headers = np.array(
        [column.to_numpy() for column in (shards, buckets, *payload_lengths)],
        _INT_DTYPE,
    )
    payload_buffers = list(map(unpack, payloads))
    batches = []
    for start, end in pairwise(run_offsets):
        sections = [_delta_encode(headers[:, start:end])]
        sections += [
            buffer[offsets[start] : offsets[end]] for buffer, offsets in payload_buffers
        ]
        sizes = np.array([section.nbytes for section in sections], _INT_DTYPE)
        batches.append(compress(b"".join([sizes, *sections])))
    return pa.table(
        [addresses[sort_order][run_offsets[:-1]], batches], schema=ENVELOPE_SCHEMA
    )


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode each row and split the result into byte planes, which are mostly zeros."""
    deltas = np.diff(values, prepend=0).astype(_INT_DTYPE)
    return deltas.view(np.uint8).reshape(-1, _INT_DTYPE.itemsize).T.copy()


def _delta_decode(byte_planes: bytes, num_rows: int) -> np.ndarray:
    deltas = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(_INT_DTYPE.itemsize, -1)
        .T.copy()
        .view(_INT_DTYPE)
    )
    return deltas.reshape(num_rows, -1).cumsum(axis=1)
