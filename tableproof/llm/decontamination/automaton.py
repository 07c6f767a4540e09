"""Generalised suffix automaton over multiple token sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Accepts every substring of the token sequences, using fewer than two states per token.

    Each state represents the substrings that share the same end positions. These are the suffixes
    of its longest substring (`length[state]` tokens) that are longer than any substring of its
    suffix link, `link[state]`.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.length = [0]
        self.link: list[int | None] = [None]
        self._edges: list[dict[int, int]] = [{}]
        for tokens in sequences:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        edges = self._edges
        link = self.link
        length = self.length
        state, match_length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in edges[state]:
                state = link[state]
                match_length = length[state]
            if token in edges[state]:
                state = edges[state][token]
                match_length = match_length + 1
            yield state, match_length

    def window_states(self, tokens: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state of each sliding window of `width` tokens in an indexed sequence."""
        state = _ROOT
        for count, token in enumerate(tokens, 1):
            state = self._edges[state][token]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if count >= width:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self._edges[last]:
            return self._exact_successor(last, token)
        new_state = self._add(self.length[last] + 1, _ROOT, {})
        state = last
        while state is not None and token not in self._edges[state]:
            self._edges[state][token] = new_state
            state = self.link[state]
        if state is not None:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on `token` with length `length[state] + 1`, cloning if needed."""
        target = self._edges[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, self.link[target], dict(self._edges[target])
        )
        self.link[target] = clone
        while state is not None and self._edges[state].get(token) == target:
            self._edges[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self._edges.append(edges)
        return len(self._edges) - 1
