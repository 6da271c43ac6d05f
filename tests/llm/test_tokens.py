"""Round-trip tests for chunked tokenization, bit packing and token files."""

import random
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartilha.llm.bit_packing import TokenFile, TokenFileWriter, pack_bits, unpack_bits
from cartilha.llm.tokenizing import Encoder, resolve_vocabulary_path


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def reference_token_ids(name, text):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_texts(definition, texts):
    ids, bounds = Encoder(definition, end_id=0).encode(texts)
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(width):
    ids = np.append(
        np.random.default_rng(width).integers(2**width, size=36), 2**width - 1
    )
    packed = pack_bits(ids.astype("<u4"), width)
    assert len(packed) == 5 * width
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << i * width for i, token_id in enumerate(ids)
    )
    assert unpack_bits(packed, width).tolist() == [*ids, 0, 0, 0]


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], "<u4"), 3)


def test_token_file_reads_any_range_and_rejects_truncated_input():
    ids = np.arange(100, 140, dtype="<u4")
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, width=11, block_tokens=16)
    writer.append(pa.array([None, 7]), ids[:21], np.array([0, 1, 21]))
    writer.append(pa.array([9]), ids[21:], np.array([0, 19]))
    writer.finish()
    content = stream.getvalue()
    file = TokenFile(pa.BufferReader(content))
    assert (file.doc_ids.to_pylist(), file.bounds.tolist()) == (
        [None, 7, 9],
        [0, 1, 21, 40],
    )
    for end in range(41):
        assert all(
            file.read(start, end).tolist() == ids[start:end].tolist()
            for start in range(end + 1)
        )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))
