"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartilha.llm.batches import sizes_to_offsets
from cartilha.sources.shipping import ship_package

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20

_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120
_CHUNKS_PER_CALL = 512
# This byte never occurs in UTF-8, so it is a safe end-of-text sentinel.
_END_MARKER = b"\xff"
_PROBE_TEXT = (
    "It's 12.5% off, isn't it?\nYes:  two\t spaces!\n\nÉcole  \n naïve.\n日本語 x, y. "
)


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_class(bytes(byte for byte in range(128) if chr(byte).isalpha()))
_PUNCTUATION = _byte_class(b".,;:!?")
_PRINTABLE = _byte_class(bytes(range(33, 127)))
# In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
_DEFINITE_NON_SPACE = ~_byte_class(bytes(range(33)) + b"\xc2\xe1\xe2\xe3" + _END_MARKER)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of `ids` split at `offsets`."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )


class Encoder:
    """A caching tokenizer wrapper that encodes without special tokens and appends `end_id`.

    Tokenizers that pre-tokenize into words never emit a token that crosses the start of a word.
    Texts are therefore split at those boundaries, and each distinct chunk is encoded once and
    cached, which is several times faster. If a probe text shows that splitting is unsafe for the
    tokenizer, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self.end_id = end_id
        self._known = {_END_MARKER: np.array([end_id], ID_TYPE).tobytes()}
        self._known_bytes = 0

    @classmethod
    def shared(cls, spark: SparkSession, path: str, end_id: int) -> Broadcast:
        """Broadcast an encoder for the vocabulary at `path`, so executors do not need the file."""
        ship_package(spark)
        return spark.sparkContext.broadcast(
            cls(Path(path).read_text(encoding="utf-8"), end_id)
        )

    @property
    def highest_id(self) -> int:
        """The highest token id that `encode` can return."""
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        return self._encode(texts, self._is_separable)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_separable(self) -> bool:
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        chunked_ids, _ = self._encode([_PROBE_TEXT], cut_words=True)
        return (
            self._tokenizer.pre_tokenizer is not None
            and chunked_ids[:-1].tolist() == expected_ids
        )

    def _encode(
        self, texts: list[str], cut_words: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(_END_MARKER.join([*map(str.encode, texts), b""]), np.uint8)
        text_ends = np.flatnonzero(data == _END_MARKER[0])
        is_boundary = np.append(_word_starts(data) & cut_words, True)
        is_boundary[0] = is_boundary[text_ends] = is_boundary[text_ends + 1] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        chunks = chunks.dictionary_encode()

        encoded_chunks = self._ids_of(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, byte_offsets, ids = (
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices).buffers()
        )
        text_starts = np.searchsorted(chunk_offsets, np.append(0, text_ends + 1))
        text_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(chunk_offsets))[text_starts]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, text_offsets[-1]), text_offsets

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        for misses in batched(
            [chunk for chunk in chunks if chunk not in cache], _CHUNKS_PER_CALL
        ):
            words = [chunk.decode() for chunk in misses]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            token_counts = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(misses)
            )
            offsets = sizes_to_offsets(token_counts * ID_TYPE.itemsize).tolist()
            cache.update(
                (chunk, ids[offsets[i] : offsets[i + 1]])
                for i, chunk in enumerate(misses)
            )
            self._known_bytes += (
                sum(map(len, misses)) + len(ids) + _BYTES_PER_ENTRY * len(misses)
            )
        encoded_chunks = [cache[chunk] for chunk in chunks]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        while self._known_bytes > _CACHE_BYTES:
            self._known_bytes -= sum(map(len, cache.popitem())) + _BYTES_PER_ENTRY
        return encoded_chunks


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag safe chunk starts: spaces before a word, punctuation after a word, and line starts."""
    is_boundary = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces] = _DEFINITE_NON_SPACE[data[spaces + 1]]
    punctuation = np.flatnonzero(_PUNCTUATION.take(data))
    is_boundary[punctuation] = _LETTER[data[punctuation - 1]]
    newlines = np.flatnonzero(data == ord("\n"))
    is_boundary[newlines + 1] |= (
        _PRINTABLE[data[newlines - 1]] & _DEFINITE_NON_SPACE[data[newlines + 1]]
    )
    return is_boundary
