"""Match document words against benchmark items using a suffix automaton."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableproof.llm.decontamination.automaton import SuffixAutomaton
from tableproof.llm.support.spans import Span
from tableproof.llm.support.words import NOT_ALPHANUMERIC, WordBatch, split_words


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match length: `min_words` or `min_item_share` of the item, whichever is smaller."""

    min_words: int = 10
    min_item_share: Fraction = Fraction(1)

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_item_share <= 1:
            raise ValueError(
                "a match needs at least one word, and a share above 0 and up to 1"
            )

    def width(self, item_word_count: int) -> int:
        """Return the minimum match length for an item with the given word count."""
        return min(self.min_words, ceil(self.min_item_share * item_word_count))


@dataclass
class MatchResult:
    """Matches found in one document. Spans are word offsets relative to the whole batch."""

    spans: list[Span] = field(default_factory=list)
    item_sets: set[frozenset[str]] = field(default_factory=set)
    longest: int = 0


def split_normalised_words(texts: pa.Array) -> WordBatch:
    """Split texts into runs of alphanumeric or non-ASCII characters, lowercasing A-Z."""
    return split_words(texts, NOT_ALPHANUMERIC)


class ItemMatcher:
    """Finds benchmark item matches of any length in a single pass over a document's words."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, thresholds: MatchThresholds
    ) -> None:
        words = split_normalised_words(texts)
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy().tolist()
        items = [
            (item_id, tokens[start:end], thresholds.width(end - start))
            for item_id, (start, end) in zip(item_ids, pairwise(words.offsets.tolist()))
            if end > start
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequence for _, sequence, _ in items)
        self._narrowest = min((width for _, _, width in items), default=1)
        self._windows = self._windows_by_state(items)

    def find(self, words: WordBatch) -> dict[int, MatchResult]:
        """Return the match results for a batch, keyed by document index."""
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        results: dict[int, MatchResult] = defaultdict(MatchResult)
        for doc_index, start, stop in self._known_stretches(tokens, words.offsets):
            matches = self._automaton.longest_matches(tokens[start:stop].tolist())
            for end, (state, match_length) in enumerate(matches, start + 1):
                for width, item_ids in self._windows[state]:
                    if width <= match_length:
                        result = results[doc_index]
                        result.spans.append((end - width, end))
                        result.item_sets.add(item_ids)
                        result.longest = max(result.longest, match_length)
        return results

    def _known_stretches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Return (document index, start, stop) for each in-vocabulary run long enough to match.

        Out-of-vocabulary words reset the automaton, so only these runs need to be scanned.
        """
        in_vocabulary = tokens >= 0
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[1:-1] = in_vocabulary[:-1] & in_vocabulary[1:]
        continues_run[offsets] = False
        starts = np.flatnonzero(in_vocabulary & ~continues_run[:-1])
        stops = np.flatnonzero(in_vocabulary & ~continues_run[1:]) + 1
        is_candidate = stops - starts >= self._narrowest
        doc_indices = np.searchsorted(offsets, starts[is_candidate], "right") - 1
        return zip(
            doc_indices.tolist(),
            starts[is_candidate].tolist(),
            stops[is_candidate].tolist(),
        )

    def _windows_by_state(self, items: list[tuple]) -> list[tuple]:
        """Return, per state, the width and item IDs of each window its substrings may end with."""
        automaton = self._automaton
        ids_by_state: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, tokens, width in items:
            for state in automaton.window_states(tokens, width):
                ids_by_state[state][width].add(item_id)
        windows: list[tuple] = [()] * len(automaton.length)
        interned: dict[tuple, tuple] = {}
        for state in np.argsort(automaton.length)[1:].tolist():
            direct_windows = [
                (width, frozenset(ids - {None}))
                for width, ids in ids_by_state.pop(state, {}).items()
            ]
            suffix_windows = (*windows[automaton.link[state]], *direct_windows)
            windows[state] = interned.setdefault(suffix_windows, suffix_windows)
        return windows
