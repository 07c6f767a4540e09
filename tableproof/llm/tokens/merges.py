"""Apply byte-level BPE merges to a batch of words.

A conventional encoder repeatedly scans each word for its best merge. This one concatenates the
words once and builds an inverted index from each token pair to its positions. Merges are then
applied in rank order, as in training, and each merge only inspects the two neighbours of the
positions it changes.
"""

import base64
from array import array
from functools import cached_property
from heapq import heappop, heappush
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tableproof.llm.support.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    python_values,
)
from tableproof.llm.tokens.pieces import SPLIT_PATTERN, PieceEncoder

_NO_RANK = -1


class RankedVocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority.

    `precomputed` is an optional lookup table of text pieces and their `encode_pieces` output.
    """

    def __init__(
        self, ranks: dict[bytes, int], precomputed: pa.Table | None = None
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._encoded = precomputed

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a `.tiktoken` file: one base64 token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return list_array(*self._pieces.encode(texts))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each piece as packed int32 ids, with one merge pass over the distinct words.

        A word is a match of the split pattern. Words already in the vocabulary skip merging.
        """
        # Unlike the `regex` package, this engine classifies letters the same way as tiktoken.
        split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        matches = [[word for word, _ in split(piece.decode())] for piece in pieces]
        ids_by_word, to_merge = {}, []
        for word in set(chain.from_iterable(matches)):
            if (rank := self.ranks.get(word.encode())) is None:
                to_merge.append(word)
            else:
                ids_by_word[word] = array("i", [rank]).tobytes()
        ids_by_word.update(
            zip(to_merge, apply_merges(list(map(str.encode, to_merge)), self))
        )
        return [b"".join(map(ids_by_word.get, words)) for words in matches]

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null or unknown ids decode to U+FFFD."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        ids = np.where((0 <= ids) & (ids < unknown_id), ids, unknown_id)
        data, byte_offsets = flatten_bytes(self._tokens.take(ids))
        token_offsets = lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        return binary_array(data, byte_offsets[token_offsets])

    @cached_property
    def byte_ranks(self) -> np.ndarray:
        """The rank of each single-byte token."""
        return np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)

    @cached_property
    def byte_pair_ranks(self) -> np.ndarray:
        """The rank of each byte pair, or `_NO_RANK` if the pair is not a token."""
        table = np.full((256, 256), _NO_RANK, np.int32)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                table[tuple(token)] = rank
        return table

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens = ["\ufffd".encode()] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _pieces(self) -> PieceEncoder:
        return PieceEncoder(self.encode_pieces, self._encoded)


def apply_merges(words: list[bytes], vocabulary: RankedVocabulary) -> list[bytes]:
    """Apply BPE merges to all words and return each word's packed int32 ids.

    Tokens are indexed by the position of their first byte, and pairs by the rank of the token
    they would form. The lowest-ranked pair is always merged first, even if an earlier merge just
    created it. Ties go to the leftmost position.
    """
    text = b"".join(words)
    word_starts = lengths_to_offsets(map(len, words))
    data = np.frombuffer(text, np.uint8)
    start_mask = np.zeros(len(text) + 1, bool)
    start_mask[word_starts] = True
    initial_pair_ranks = vocabulary.byte_pair_ranks[data, np.roll(data, -1)]
    initial_pair_ranks[start_mask[1:]] = _NO_RANK

    positions_by_rank = _build_pair_index(initial_pair_ranks)
    rank_heap = sorted(positions_by_rank)
    token_ranks = array("i", vocabulary.byte_ranks[data].tobytes())
    pair_ranks = array("i", initial_pair_ranks.tobytes())
    prev_pos = array("i", range(-1, len(text)))
    next_pos = array("i", range(1, len(text) + 1))
    is_word_start = start_mask.tobytes()
    get_rank = vocabulary.ranks.get

    def index_pair(start: int, end: int) -> None:
        pair_ranks[start] = rank = get_rank(text[start:end], _NO_RANK)
        if rank in positions_by_rank:
            heappush(positions_by_rank[rank], start)
        elif rank != _NO_RANK:
            positions_by_rank[rank] = [start]
            heappush(rank_heap, rank)

    while rank_heap:
        merge_rank = rank_heap[0]
        positions = positions_by_rank[merge_rank]
        left = heappop(positions)
        if not positions:
            del positions_by_rank[heappop(rank_heap)]
        if pair_ranks[left] != merge_rank:
            continue
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end], token_ranks[left] = left, merge_rank
        token_ranks[right] = pair_ranks[right] = pair_ranks[left] = _NO_RANK
        if not is_word_start[left]:
            index_pair(prev_pos[left], end)
        if not is_word_start[end]:
            index_pair(left, next_pos[end])

    tokens = np.frombuffer(token_ranks, np.int32)
    is_token_start = tokens != _NO_RANK
    offsets = lengths_to_offsets(is_token_start)[word_starts] * tokens.itemsize
    return python_values(binary_array(tokens[is_token_start], offsets))


def _build_pair_index(pair_ranks: np.ndarray) -> dict[int, list[int]]:
    """Map each pair rank to its positions, sorted ascending so each list is a valid min-heap."""
    valid_positions = np.flatnonzero(pair_ranks != _NO_RANK)
    order = valid_positions[np.argsort(pair_ranks[valid_positions], kind="stable")]
    ranks, group_starts = np.unique(pair_ranks[order], return_index=True)
    positions = order.tolist()
    bounds = pairwise([*group_starts.tolist(), len(order)])
    return {
        rank: positions[start:end] for rank, (start, end) in zip(ranks.tolist(), bounds)
    }
