"""A bit-packed file format that stores token ids at the minimum width for their vocabulary.

All numbers are little-endian. File layout, in order:

    blocks         `block_tokens` ids each (the last may be shorter); `width` bits per id, LSB first
    block offsets  u64 start offset of each block, followed by the end offset of the last block
    documents      i64 doc_id, u8 non-null flag for doc_id, i64 end offset in tokens
    trailer        u64 token count, u64 document count, u32 `block_tokens`, u32 `width`,
                   magic bytes `CTOKENS1`
"""

import struct

import numpy as np
import pyarrow as pa

from cartilha.llm.tokenizing import ID_TYPE

BLOCK_TOKENS = 1 << 16

_MAGIC = b"CTOKENS1"
_TRAILER = struct.Struct("<QQII8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_OFFSET_DTYPE = np.dtype("<u8")
# Groups of eight ids are byte-aligned at any width, so each lane has a fixed bit offset.
_IDS_PER_GROUP = 8


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack `ids` into `width` bits each (at most 32), zero-padded to a multiple of eight ids."""
    if int(ids.max(initial=0)) >> width:
        raise ValueError(f"id {ids.max()} does not fit into {width} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((width, len(groups)), np.uint8)
    for lane in range(_IDS_PER_GROUP):
        first_byte, shift = divmod(lane * width, 8)
        bits = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[first_byte + byte] |= (bits >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()


def unpack_bits(packed: bytes, width: int) -> np.ndarray:
    """Unpack the output of `pack_bits`, including its zero padding."""
    ids = np.empty((len(packed) // width, _IDS_PER_GROUP), ID_TYPE)
    padded = packed + bytes(width + 8)
    for lane in range(_IDS_PER_GROUP):
        first_byte, shift = divmod(lane * width, 8)
        words = np.ndarray(len(ids), "<u8", padded, first_byte, strides=width)
        ids[:, lane] = words >> shift & 2**width - 1
    return ids.ravel()


class TokenFileWriter:
    """Writes documents to a stream, buffering less than one block of ids between appends."""

    def __init__(
        self, stream: pa.NativeFile, width: int, block_tokens: int = BLOCK_TOKENS
    ):
        if block_tokens <= 0 or block_tokens % _IDS_PER_GROUP:
            raise ValueError(f"a block must hold a multiple of {_IDS_PER_GROUP} ids")
        self._stream = stream
        self._width = width
        self._block_tokens = block_tokens
        self._waiting = np.empty(0, ID_TYPE)
        self._offsets = [0]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self.tokens = 0

    def append(
        self, doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        """Append documents given as concatenated token `ids` delimited by `doc_offsets`."""
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            has_id,
            self.tokens + doc_offsets[1:],
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        self.tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_tokens:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the block offsets, document table and trailer."""
        if len(self._waiting):
            self._write_block()
        documents = np.concatenate(self._documents)
        self._stream.write(
            np.array(self._offsets, _OFFSET_DTYPE).tobytes() + documents.tobytes()
        )
        self._stream.write(
            _TRAILER.pack(
                self.tokens, len(documents), self._block_tokens, self._width, _MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_tokens])
        self._offsets.append(
            self._offsets[-1] + self._stream.write(pack_bits(block, self._width))
        )


class TokenFile:
    """Random-access token file reader. Exposes `doc_ids` and their token offsets as `bounds`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.tokens, doc_count, self._block_tokens, self.width, _ = _TRAILER.unpack(
            trailer
        )
        offset_count = self._blocks_up_to(self.tokens) + 1
        index_size = (
            offset_count * _OFFSET_DTYPE.itemsize + doc_count * _DOCUMENT_DTYPE.itemsize
        )
        index = file.read_at(index_size, trailer_offset - index_size)
        self._offsets = np.frombuffer(index, _OFFSET_DTYPE, offset_count).tolist()
        documents = np.frombuffer(
            index[offset_count * _OFFSET_DTYPE.itemsize :], _DOCUMENT_DTYPE
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.append(0, documents["end"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in [`start`, `end`), fetching only the blocks that contain them."""
        if not 0 <= start <= end <= self.tokens:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self.tokens}"
            )
        first_block, offset_in_block = divmod(start, self._block_tokens)
        start_byte = self._offsets[first_block]
        end_byte = self._offsets[self._blocks_up_to(end)]
        ids = unpack_bits(
            self._file.read_at(end_byte - start_byte, start_byte), self.width
        )
        return ids[offset_in_block : offset_in_block + end - start]

    def _blocks_up_to(self, token_count: int) -> int:
        return -(-token_count // self._block_tokens)
