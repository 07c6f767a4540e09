"""Build a shard's suffix array and longest common prefix (LCP) array in external memory.

This is a batched version of eSAIS induced sorting (Bingmann, Fischer and Osipov, ALENEX 2013).
A suffix is L-type if it is larger than the next suffix in the text, and S-type otherwise. An S*
(star, or LMS) suffix is an S-type suffix preceded by an L-type one. Given the sorted S* suffixes,
an ascending priority queue scan induces the order of all L-type suffixes, and a descending scan
induces the order of all S-type suffixes: popping a suffix pushes the one that starts one symbol
earlier. The S* suffixes are sorted by assigning lexicographic names to the substrings between
them and recursively sorting the resulting reduced text.

The queues hold `(key, position, lcp)` tuples. The key is twice the suffix's first symbol, plus
one for a scan's seeds so that they sort after the induced suffixes. `lcp` is the LCP with the
previous tuple; `~n` encodes a lower bound of n, which is resolved when the tuple is popped.

Arrays and queues spill when they exceed their buffers. A spilled text is read in one ascending
pass per batch, which is cheap on a mounted filesystem but slow on an object store.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from tableproof.llm.repeats.external import (
    ExternalPriorityQueue,
    PagedArray,
    SpillWorkspace,
    stable_argsort,
)

_KEY, _POSITION, _LCP = range(3)
_UNKNOWN = ~0

# A batch of sorted suffixes: their positions and each one's LCP with the previous suffix.
Suffixes = tuple[np.ndarray, np.ndarray]


def sort_suffixes(
    text: PagedArray, depth: int, workspace: SpillWorkspace
) -> Iterator[Suffixes]:
    """Return all suffixes of a byte array in ascending order, with LCPs capped at `depth`."""
    if not len(text):
        return iter(())
    cumulative_counts = np.cumsum(
        sum(np.bincount(batch, minlength=256) for batch in text.batches())
    )
    quantiles = np.searchsorted(
        cumulative_counts,
        np.arange(0, len(text), _band_size(len(text), workspace)),
        "right",
    )
    return _Level(text, 256, quantiles, workspace).sorted_suffixes(depth)


def _band_size(length: int, workspace: SpillWorkspace) -> int:
    """Return the target number of suffixes per queue bucket.

    Smaller buckets have fewer suffixes that induce each other, but each adds a batch to pop.
    """
    return min(workspace.batch_size, max(length // 16, 4096))


class _Level:
    """One recursion level. `quantiles` are evenly spaced samples of the text's sorted symbols."""

    def __init__(
        self,
        text: PagedArray,
        alphabet_size: int,
        quantiles: np.ndarray,
        workspace: SpillWorkspace,
    ):
        self._text = text
        self._length = len(text)
        self._space = workspace
        self._top = 2 * alphabet_size
        self._type = np.int32 if self._length < 2**30 else np.int64
        hot_keys = 2 * quantiles[1:][quantiles[1:] == quantiles[:-1]]
        self._bounds = np.unique(
            np.r_[0, 2 * quantiles, hot_keys + 1, hot_keys + 2, self._top]
        )

    def sorted_suffixes(self, depth: int) -> Iterator[Suffixes]:
        induced_batches = self._induce(self._sorted_stars(depth), depth)
        descending = PagedArray(
            (tuples[_POSITION:].copy() for tuples, _ in induced_batches), self._space
        )
        return _reverse_tuples(descending)

    def _sorted_stars(self, depth: int) -> Iterator[Suffixes]:
        star_positions, star_counts = self._find_stars()
        num_stars = len(star_positions) - 1
        seeds = (
            (batch[batch < self._length], _UNKNOWN)
            for batch in star_positions.batches()
        )
        stars_by_substring = PagedArray(
            (
                positions[(keys & 1 == 0) & ~induces & (positions > 0)]
                for (keys, positions, _), induces in self._induce(seeds, depth=0)
            ),
            self._space,
        )
        reduced_level = (
            self._named(stars_by_substring, star_positions, star_counts)
            if num_stars > 1
            else None
        )
        if reduced_level is None:
            yield from (
                (batch, _UNKNOWN)
                for batch in stars_by_substring.batches(backwards=True)
            )
            return
        del star_counts, stars_by_substring
        # Each name covers at least two symbols, so the next level needs only half the depth.
        for star_indices, reduced_lcps in reduced_level.sorted_suffixes(
            (depth + 1) // 2
        ):
            positions = star_positions.take(star_indices)
            yield positions, ~(
                star_positions.take(star_indices + reduced_lcps) - positions
            )

    def _find_stars(self) -> tuple[PagedArray, PagedArray]:
        """Return the S* positions plus an end-of-text sentinel, and the cumulative S* counts."""
        star_mask = PagedArray(
            _precedes_star_suffix(self._text.batches(backwards=True)), self._space
        )

        def iter_positions() -> Iterator[np.ndarray]:
            start = 1
            for batch in star_mask.batches(backwards=True):
                yield (start + np.flatnonzero(batch)).astype(self._type)
                start += len(batch)
            yield np.array([self._length], self._type)

        def iter_cumulative_counts() -> Iterator[np.ndarray]:
            running_counts = [0]
            for batch in star_mask.batches(backwards=True):
                yield (
                    running_counts := running_counts[-1]
                    + np.cumsum(batch, dtype=self._type)
                )

        return PagedArray(iter_positions(), self._space), PagedArray(
            iter_cumulative_counts(), self._space
        )

    def _named(
        self,
        stars_by_substring: PagedArray,
        star_positions: PagedArray,
        star_counts: PagedArray,
    ) -> "_Level | None":
        """Build the next level from the S* substring names, or return None if all are unique."""
        num_stars = len(stars_by_substring)
        batch_size = self._space.batch_size
        position_queue = ExternalPriorityQueue(
            np.arange(0, num_stars + batch_size, batch_size), self._space
        )
        positions = [0]
        lengths = [0]
        names = [-1]
        quantiles = []
        for batch in stars_by_substring.batches(backwards=True):
            prev_positions = _shift_right(positions[-1], batch)
            positions = batch
            star_indices = star_counts.take(positions - 1) - 1
            last_length = lengths[-1]
            lengths = star_positions.take(star_indices + 1) - positions + 1
            limits = np.where(lengths == _shift_right(last_length, lengths), lengths, 0)
            lcps = self._common_prefix(
                prev_positions, positions, np.zeros_like(limits), limits
            )
            names = names[-1] + np.cumsum(lcps < lengths, dtype=self._type)
            position_queue.push(np.stack([star_indices, names]))
            quantiles += names[:: _band_size(num_stars, self._space)].tolist()
        if names[-1] + 1 == num_stars:
            return None
        reduced_text = PagedArray(
            (tuples[1].copy() for tuples in position_queue.drain()), self._space
        )
        return _Level(
            reduced_text, int(names[-1]) + 1, np.array(quantiles), self._space
        )

    def _induce(self, star_suffixes: Iterable[Suffixes], depth: int) -> Iterator[tuple]:
        """Run the L-type and S-type induction scans and return the suffixes in descending order.

        With `depth=0`, only sort the S* substrings and skip suffixes that cannot affect their order.
        """
        ascending_queue = ExternalPriorityQueue(self._bounds, self._space)
        last_position = np.array([self._length - 1])
        ascending_queue.push(
            self._tuples(self._keys(last_position), last_position, _UNKNOWN)
        )
        for positions, lcps in star_suffixes:
            ascending_queue.push(
                self._tuples(self._keys(positions) + 1, positions, lcps)
            )
        l_suffixes = PagedArray(
            (
                tuples.compress(
                    (tuples[_KEY] & 1 == 0) & (depth > 0 or ~induces), axis=1
                )
                for tuples, induces in self._scan(ascending_queue, self._keys, depth)
            ),
            self._space,
        )
        # Run the descending scan as an ascending scan over the reversed alphabet.
        descending_queue = ExternalPriorityQueue(
            self._top - self._bounds[::-1], self._space
        )
        for keys, positions, lcps in _reverse_tuples(l_suffixes):
            descending_queue.push(self._tuples(self._top - 1 - keys, positions, lcps))
        return self._scan(
            descending_queue,
            lambda positions: self._top - 2 - self._keys(positions),
            depth,
        )

    def _scan(
        self, queue: ExternalPriorityQueue, get_keys: Callable, depth: int
    ) -> Iterator[tuple]:
        """Pop all suffixes in order, with a mask of those that induce their predecessor."""

        def get_predecessor_keys(positions: np.ndarray) -> np.ndarray:
            return np.where(positions > 0, get_keys(np.maximum(positions - 1, 0)), -1)

        last_suffix = (-2, self._length)
        for tuples in queue.drain():
            tuples, target_keys = _induce_within_band(
                tuples, get_predecessor_keys, queue.floor
            )
            keys, positions, lcps = tuples
            if depth:
                self._settle_prefixes(tuples, last_suffix, depth)
                last_suffix = (keys[-1], positions[-1])
            induces = target_keys >= keys
            sources = np.flatnonzero(induces & (target_keys >= queue.floor))
            if len(sources):
                sources = sources[stable_argsort(target_keys[sources])]
                target_keys = target_keys[sources]
                induced_lcps = (
                    _induce_lcps(lcps, sources, target_keys, depth)
                    if depth
                    else _UNKNOWN
                )
                queue.push(
                    self._tuples(target_keys, positions[sources] - 1, induced_lcps)
                )
            yield tuples, induces

    def _settle_prefixes(
        self, tuples: np.ndarray, last_suffix: tuple[int, int], depth: int
    ) -> None:
        """Resolve LCP values in place.

        A stored LCP is valid only if the previous tuple has the same key. Invalid values and
        lower bounds are resolved against the text.
        """
        (keys, positions, lcps), (last_key, last_position) = tuples, last_suffix
        changed_bits = keys ^ _shift_right(last_key, keys)
        lcps[changed_bits == 1] = _UNKNOWN
        lcps[changed_bits >> 1 != 0] = 0
        unresolved = np.flatnonzero(lcps < 0)
        prev_positions = _shift_right(last_position, positions)[unresolved]
        lcps[unresolved] = self._common_prefix(
            prev_positions, positions[unresolved], ~lcps[unresolved], depth
        )

    def _common_prefix(
        self,
        left: np.ndarray,
        right: np.ndarray,
        lower_bounds: np.ndarray,
        limit: np.ndarray | int,
    ) -> np.ndarray:
        """Extend LCP lower bounds by comparing symbols, increasing the step as pairs are resolved."""
        limit = np.minimum(limit, self._length - np.maximum(left, right))
        lcps = np.minimum(lower_bounds, limit)
        active, step = np.flatnonzero(lcps < limit), 1
        while len(active):
            step = min(4 * step, max(1, 4 * self._space.batch_size // len(active)))
            active_lcps = lcps[active]
            max_lcps = limit[active]
            lookahead = np.arange(step, dtype=self._type)
            offsets = np.minimum(active_lcps + lookahead[:, None], max_lcps - 1)
            is_match = self._text.take(left[active] + offsets) == self._text.take(
                right[active] + offsets
            )
            match_lengths = np.where(
                is_match, self._type(step), lookahead[:, None]
            ).min(axis=0)
            lcps[active] = np.minimum(active_lcps + match_lengths, max_lcps)
            active = active[(match_lengths == step) & (active_lcps + step < max_lcps)]
        return lcps

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return 2 * self._text.take(positions).astype(self._type, copy=False)

    def _tuples(self, keys: np.ndarray, positions: np.ndarray, lcps: np.ndarray | int):
        tuples = np.empty((3, len(keys)), self._type)
        tuples[_KEY], tuples[_POSITION], tuples[_LCP] = keys, positions, lcps
        return tuples


def _shift_right(fill_value: int, values: np.ndarray) -> np.ndarray:
    """Shift `values` right by one position, inserting `fill_value` at the start."""
    shifted = np.empty(len(values), values.dtype)
    shifted[0], shifted[1:] = fill_value, values[:-1]
    return shifted


def _reverse_tuples(tuples: PagedArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Reverse tuples, shifting the LCPs in the last row so each still refers to the previous tuple."""
    last_lcp = 0
    for *rows, lcps in tuples.batches(backwards=True):
        yield *rows, _shift_right(last_lcp, lcps)
        last_lcp = lcps[-1]


def _precedes_star_suffix(
    reversed_batches: Iterator[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield masks of the positions that directly precede an S* suffix, for a text read in reverse."""
    last_symbol, is_s_type = None, False
    for batch in reversed_batches:
        next_symbols = _shift_right(
            batch[0] if last_symbol is None else last_symbol, batch
        )
        # All suffixes in a run of identical symbols have the same type.
        run_ends = np.maximum.accumulate(
            (batch != next_symbols) * np.arange(1, len(batch) + 1)
        )
        s_type_mask = np.append(is_s_type, batch < next_symbols)[run_ends]
        yield (batch > next_symbols) & _shift_right(is_s_type, s_type_mask)
        last_symbol = batch[-1]
        is_s_type = s_type_mask[-1]


def _induce_lcps(
    lcps: np.ndarray, sources: np.ndarray, keys: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the LCPs of induced suffixes from the LCPs of their source suffixes.

    For adjacent suffixes with the same first symbol, this is one plus the minimum LCP between
    their sources. A sparse table answers the range minimum queries.
    """
    same_key = keys[1:] == keys[:-1]
    gaps = np.where(same_key, sources[1:] - sources[:-1], 1)
    min_lcps = lcps[sources[1:]]
    if len(nonadjacent := np.flatnonzero(gaps > 1)):
        levels = np.log2(gaps[nonadjacent]).astype(np.int64)
        sparse_table = np.empty(
            (levels.max() + 1, len(lcps)), np.min_scalar_type(depth)
        )
        sparse_table[0] = lcps
        for level, (prev_row, row) in enumerate(zip(sparse_table, sparse_table[1:])):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )
        row_offsets = levels * len(lcps) + 1
        left = row_offsets + sources[nonadjacent]
        right = row_offsets + sources[nonadjacent + 1] - (1 << levels)
        min_lcps[nonadjacent] = np.minimum(
            sparse_table.take(left), sparse_table.take(right)
        )
    return np.append(
        _UNKNOWN, np.where(same_key, np.minimum(min_lcps + 1, depth), _UNKNOWN)
    )


def _induce_within_band(
    tuples: np.ndarray, get_predecessor_keys: Callable, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in suffixes induced within a popped bucket; return all tuples and predecessor keys.

    These suffixes cannot be enqueued because their keys are below `floor`. Each sorts after the
    popped tuples with the same key. Ties between induced suffixes are broken by source order,
    which is resolved with pointer doubling.
    """
    num_popped = tuples.shape[1]
    target_keys = get_predecessor_keys(tuples[_POSITION])
    induced_batches, base_index, (keys, positions, _), predecessor_keys = (
        [],
        0,
        tuples,
        target_keys,
    )
    while len(
        in_bucket := np.flatnonzero(
            (keys <= predecessor_keys) & (predecessor_keys < floor)
        )
    ):
        sources = base_index + in_bucket
        base_index = base_index + len(keys)
        keys = predecessor_keys[in_bucket]
        positions = positions[in_bucket] - 1
        predecessor_keys = get_predecessor_keys(positions)
        induced_batches.append((keys, positions, predecessor_keys, sources))
    if not induced_batches:
        return tuples, target_keys
    keys, positions, predecessor_keys, sources = map(
        np.concatenate, zip(*induced_batches)
    )
    insertion_points = np.searchsorted(tuples[_KEY], keys, "right")
    ancestors = np.where(
        sources < num_popped, np.arange(len(keys)), sources - num_popped
    )
    source_ranks = np.where(
        sources < num_popped, 2 * sources + 1, 2 * insertion_points[ancestors]
    )
    ranks = _dense_ranks(keys, source_ranks)
    while ranks.max() < len(ranks) - 1:
        ranks = _dense_ranks(ranks, ranks[ancestors])
        ancestors = ancestors[ancestors]
    output_indices = insertion_points + ranks
    is_popped = np.ones(num_popped + len(keys), bool)
    is_popped[output_indices] = False
    order = np.empty(len(is_popped), np.int64)
    order[is_popped], order[output_indices] = np.arange(num_popped), np.arange(
        num_popped, len(order)
    )
    induced_tuples = np.stack([keys, positions, np.full_like(keys, _UNKNOWN)])
    return (
        np.hstack([tuples, induced_tuples]).take(order, axis=1),
        np.append(target_keys, predecessor_keys)[order],
    )


def _dense_ranks(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return np.unique(
        major.astype(np.int64) * (minor.max() + 1) + minor, return_inverse=True
    )[1]
