"""Encode batches of texts with the Hugging Face `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tableproof.llm.support.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    python_values,
)
from tableproof.llm.tokens.pieces import PieceEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to `filename` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise LookupError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(folder, filename)


class TokensWithSpans(NamedTuple):
    """Token ids for a batch of texts, with their code point spans in the concatenated texts."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text `i` starts at `text_starts[i]`, and its tokens are `ids[offsets[i]:offsets[i + 1]]`.
    offsets: np.ndarray
    text_starts: np.ndarray


class BatchTokenizer:
    """A tokenizer that can be broadcast, so executors do not need a copy of the tokenizer file.

    It never adds special tokens, truncates or pads. Special-token strings in the input are
    encoded as ordinary text.
    """

    def __init__(self, config_json: str) -> None:
        self._definition = config_json
        self._is_plain_byte_level = _is_plain_byte_level(json.loads(config_json))
        self.largest_id = max(Tokenizer.from_str(config_json).get_vocab().values())

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a `tokenizer.json` file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offset of each text's first id."""
        if self._is_plain_byte_level:
            return self._pieces.encode(texts)
        ids = [encoding.ids for encoding in self._encode_whole(texts)]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            map(len, ids)
        )

    def encode_placed(self, texts: pa.Array) -> TokensWithSpans:
        """Encode texts like `encode`, also returning each token's character span.

        If a character is split across tokens, each of their spans includes the whole character.
        """
        data, text_byte_offsets = flatten_bytes(texts)
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        text_starts = char_offsets[text_byte_offsets]
        if self._is_plain_byte_level:
            ids, offsets = self.encode(texts)
            byte_bounds = lengths_to_offsets(self._token_bytes[ids])
            starts = char_offsets[byte_bounds[:-1] + 1] - 1
            ends = char_offsets[byte_bounds[1:]]
            return TokensWithSpans(ids, starts, ends, offsets, text_starts)
        encodings = self._encode_whole(texts)
        offsets = lengths_to_offsets(map(len, encodings))
        tokens = [
            (token, *span)
            for enc in encodings
            for token, span in zip(enc.ids, enc.offsets)
        ]
        ids, starts, ends = np.array(tokens, np.int32).reshape(-1, 3).T
        shift = np.repeat(text_starts[:-1], np.diff(offsets))
        return TokensWithSpans(ids, starts + shift, ends + shift, offsets, text_starts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _pieces(self) -> PieceEncoder:
        return PieceEncoder(self._encode_pieces)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token; byte-level vocabularies use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(self.largest_id + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _encode_whole(self, texts: pa.Array) -> list[Encoding]:
        strings = python_values(texts.cast(pa.large_string()))
        return self._tokenizer.encode_batch(strings, add_special_tokens=False)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [list(map(bytes.decode, pieces))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(map(len, pieces)),
        )
        return python_values(binary_array(ids, offsets * ids.itemsize))


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only applies the standard split pattern and byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in config.get("added_tokens", ()))
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
