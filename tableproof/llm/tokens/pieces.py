"""Pre-tokenize texts into pieces and encode each distinct piece once.

Byte-level BPE first splits text on `SPLIT_PATTERN`, and tokens never cross those boundaries. Some
boundaries can be detected from the adjacent bytes without running the regex. Splitting there
yields short pieces, mostly single words, that encode to the same tokens as the full text.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tableproof.llm.support.arrays import binary_array, flatten_bytes, iter_python_rows
from tableproof.llm.support.words import WordCache

# The pre-tokenization regex used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OTHER, _BLANK, _LETTER, _PUNCTUATION = range(4)


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return _BLANK
    if byte.isalpha():
        return _LETTER
    return _PUNCTUATION if b"!" <= byte <= b"~" and not byte.isdigit() else _OTHER


_BYTE_CLASSES = bytes(_classify_byte(bytes([code])) for code in range(256))

# Whether a byte pair can end a non-ASCII whitespace character, the highest of which is U+3000.
_IS_MULTIBYTE_SPACE_END = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _IS_MULTIBYTE_SPACE_END[tuple(_space.encode()[-2:])] = True


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened pieces of all texts and the offset of each text's first piece.

    Texts are split where whitespace begins and where punctuation follows a letter.
    """
    data, text_starts = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (next_class == _BLANK) & (prev_class != _BLANK)
    ambiguous = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80)) + 2
    is_boundary[ambiguous] = ~_IS_MULTIBYTE_SPACE_END[
        data[ambiguous - 2], data[ambiguous - 1]
    ]
    is_boundary[1:-1] |= (next_class == _PUNCTUATION) & (prev_class == _LETTER)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_starts)


class PieceEncoder:
    """A caching batch encoder built on a function that maps pieces to packed int32 ids."""

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], Iterable[bytes]],
        precomputed: pa.Table | None = None,
    ) -> None:
        initial_entries = (
            () if precomputed is None else iter_python_rows(precomputed.to_batches())
        )
        self._cache = WordCache(encode_pieces, pa.large_binary(), initial_entries)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offset of each text's first id."""
        pieces, piece_offsets = pretokenize(texts)
        packed, byte_offsets = flatten_bytes(self._cache.values_of(pieces))
        ids = packed.view(np.int32)
        return ids, byte_offsets[piece_offsets] // ids.itemsize
