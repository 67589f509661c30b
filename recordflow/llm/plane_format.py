"""File format that splits token ids into bit or byte planes and compresses each plane separately.

Frequent tokens have small ids, so the high bits of adjacent ids compress much better than the
full ids. The file layout is as follows (all numbers are little-endian):

    chunks     for each block of ids, one zstandard frame per plane, least significant first
    index      int64: the offset of every frame, followed by the end offset of the last frame
    documents  an Arrow IPC stream of `doc_id` and `n_tokens`, in file order
    trailer    int64: block size, bits per id, bits per plane, offsets of index and documents;
               followed by the eight `MAGIC` bytes

The index allows random access: reading a range of ids decompresses only the blocks it overlaps.
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
TOKEN_ID_DTYPE = np.dtype("<u4")
BLOCK_SIZE = 2**17
COMPRESSION_LEVEL = 3

_TRAILER_FORMAT = "<5q8s"
_TRAILER_SIZE = struct.calcsize(_TRAILER_FORMAT)
_DOCUMENT_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


@dataclass(frozen=True)
class Layout:
    """Storage layout: `block_size` ids per block, `id_bits` bits per id, 1 or 8 bits per plane."""

    block_size: int
    id_bits: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.block_size < 1
            or not 1 <= self.id_bits <= 32
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"Ids can't be stored as {self}.")

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def join(self, planes: list[np.ndarray]) -> np.ndarray:
        """Invert `split`. Bit planes are zero-padded to a multiple of eight ids."""
        planes = (
            planes
            if self.plane_bits == 8
            else [np.unpackbits(plane) for plane in planes]
        )
        ids = sum(
            plane.astype(TOKEN_ID_DTYPE) << shift
            for plane, shift in zip(planes, self.shifts)
        )
        return ids[: self.block_size]


class PlaneWriter:
    """Writes documents' token ids to a stream, buffering at most one partial block."""

    def __init__(self, stream: pa.NativeFile, layout: Layout):
        self.n_tokens = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_checksum=True
        )
        self._pending = np.zeros(0, TOKEN_ID_DTYPE)
        self._offsets = [0]
        self._documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray) -> None:
        self._documents.append(
            pa.record_batch([doc_ids, token_counts], _DOCUMENT_INDEX_SCHEMA)
        )
        self.n_tokens += len(ids)
        ids = np.concatenate([self._pending, ids])
        block_size = self._layout.block_size
        *blocks, self._pending = np.split(
            ids, range(block_size, len(ids) + 1, block_size)
        )
        for block in blocks:
            self._write_chunk(block)

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk(self._pending)
        index = np.array(self._offsets, "<i8")
        self._stream.write(index.tobytes())
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        docs_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            docs_buffer, _DOCUMENT_INDEX_SCHEMA, options=options
        ) as writer:
            writer.write_table(
                pa.Table.from_batches(
                    self._documents, _DOCUMENT_INDEX_SCHEMA
                ).combine_chunks()
            )
        self._stream.write(docs_buffer.getvalue())
        section_offsets = index[-1], index[-1] + index.nbytes
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, *astuple(self._layout), *section_offsets, MAGIC
            )
        )

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in self._layout.split(block):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Random-access reader for one token file. `documents` holds the file's document index."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER_SIZE
        if (
            trailer_offset < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("This is not a complete file of token planes.")
        trailer = file.read_at(_TRAILER_SIZE, trailer_offset)
        *layout_fields, index_offset, docs_offset, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self._layout = Layout(*layout_fields)
        self._index = np.frombuffer(
            file.read_at(docs_offset - index_offset, index_offset), "<i8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        docs_buffer = file.read_at(trailer_offset - docs_offset, docs_offset)
        self.documents = pa.ipc.open_stream(docs_buffer).read_all()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `start` to `end` (exclusive) of this file."""
        block_size = self._layout.block_size
        blocks = [
            self._read_chunk(block_idx)
            for block_idx in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *blocks])[
            start % block_size :
        ][: end - start]

    def _read_chunk(self, block_idx: int) -> np.ndarray:
        n_planes = len(self._layout.shifts)
        offsets = self._index[block_idx * n_planes : (block_idx + 1) * n_planes + 1]
        chunk = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (chunk[start:end] for start, end in pairwise(offsets - offsets[0]))
        planes = map(self._decompressor.decompress, frames)
        return self._layout.join([np.frombuffer(plane, np.uint8) for plane in planes])
