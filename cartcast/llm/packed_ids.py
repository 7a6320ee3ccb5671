"""A file format for token ids, bit-packed to the minimum width their vocabulary needs.

All numbers are little-endian. A file contains, in order:

- blocks of ``block_ids`` ids, least significant bit first; the last block may be shorter;
- for each block, its end offset in bytes (u64) and its CRC-32 (u32);
- for each document, its end offset in tokens (i64), its id (i64) and a non-null flag for the id (u8);
- a footer: ``MAGIC``, bits per id (u32), ``block_ids`` (u32), block and document counts (u64 each).
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from cartcast.llm.tokens import ID_TYPE

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16

_FOOTER_FORMAT = "<8sIIQQ"
_BLOCK = np.dtype([("end", "<u8"), ("crc", "<u4")])
_DOCUMENT = np.dtype([("end", "<i8"), ("doc_id", "<i8"), ("has_id", "u1")])


def bits_needed(max_id: int) -> int:
    """Return the bit width needed to store ids up to ``max_id``."""
    return max(max_id.bit_length(), 1)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into consecutive fields of 1 to 32 bits. Eight ids fill exactly ``bits`` bytes."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit in {bits} bits")
    lanes = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        field = lanes[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (field >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack_bits`."""
    num_groups = -(-count // 8)
    padded = packed + bytes(bits + 8)
    ids = np.empty((num_groups, 8), ID_TYPE)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(num_groups, "<u8", padded, byte_offset, bits) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()[:count]


class PackedWriter:
    """Streams documents into a file, buffering less than one block of ids between calls."""

    def __init__(self, sink: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self.n_ids = self.n_documents = self._written = 0
        self._sink = sink
        self._bits = bits
        self._block_ids = block_ids
        self._held = bytearray()
        self._blocks = bytearray()
        self._documents = bytearray()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document whose token ids are given as the bytes of an ``ID_TYPE`` array."""
        self.n_ids += len(ids) // ID_TYPE.itemsize
        self.n_documents += 1
        entry = np.array((self.n_ids, doc_id or 0, doc_id is not None), _DOCUMENT)
        self._documents += entry.tobytes()
        self._held += ids
        while len(self._held) >= self._block_ids * ID_TYPE.itemsize:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the indexes and the footer."""
        if self._held:
            self._write_block()
        counts = len(self._blocks) // _BLOCK.itemsize, self.n_documents
        footer = struct.pack(
            _FOOTER_FORMAT, MAGIC, self._bits, self._block_ids, *counts
        )
        self._sink.write(bytes(self._blocks + self._documents + footer))

    def _write_block(self) -> None:
        block_bytes = self._block_ids * ID_TYPE.itemsize
        packed = pack_bits(np.frombuffer(self._held[:block_bytes], ID_TYPE), self._bits)
        del self._held[:block_bytes]
        self._sink.write(packed)
        self._written += len(packed)
        self._blocks += np.array((self._written, zlib.crc32(packed)), _BLOCK).tobytes()


class PackedReader:
    """A random-access reader that reads and unpacks only the blocks a request needs."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_start = source.seek(0, 2) - footer_size
        footer = self._read(footer_start, footer_size) if footer_start >= 0 else b""
        if not footer.startswith(MAGIC):
            raise ValueError("Not a complete file of packed ids")
        _, self.bits, self._block_ids, num_blocks, num_docs = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_size = num_blocks * _BLOCK.itemsize + num_docs * _DOCUMENT.itemsize
        index_data = self._read(footer_start - index_size, index_size)
        self._blocks = np.frombuffer(index_data, _BLOCK, num_blocks)
        self._documents = np.frombuffer(
            index_data, _DOCUMENT, num_docs, self._blocks.nbytes
        )
        self._bounds = [0, *self._documents["end"].tolist()]
        self._last_block: tuple[int, np.ndarray | None] = (-1, None)

    def __len__(self) -> int:
        return len(self._documents)

    def __iter__(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        return map(self.document, range(len(self)))

    def document(self, doc_idx: int) -> tuple[int | None, int, np.ndarray]:
        """Return the id, starting token offset and token ids of the document at ``doc_idx``."""
        _, doc_id, has_id = self._documents[doc_idx].tolist()
        start, stop = self._bounds[doc_idx : doc_idx + 2]
        return doc_id if has_id else None, start, self.ids(start, stop)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``, which may span documents."""
        if not 0 <= start <= stop <= self._bounds[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        chunks = [np.empty(0, ID_TYPE)]
        for block_idx, block in enumerate(blocks, first_block):
            chunks.append(block[offset : stop - block_idx * self._block_ids])
            offset = 0
        return np.concatenate(chunks)

    def _block(self, block_idx: int) -> np.ndarray:
        if self._last_block[0] != block_idx:
            offset = int(self._blocks["end"][block_idx - 1]) if block_idx else 0
            end, crc = self._blocks[block_idx].tolist()
            packed = self._read(offset, end - offset)
            if zlib.crc32(packed) != crc:
                raise ValueError(f"Block {block_idx} is damaged")
            count = min(self._block_ids, self._bounds[-1] - block_idx * self._block_ids)
            self._last_block = block_idx, unpack_bits(packed, self.bits, count)
        return self._last_block[1]

    def _read(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)
