"""Set comparison within a tile: size filter, then bitmap filter, then exact verification.

Each shingle flips one bit of its set's bitmap. Shared shingles cancel out, so every bit that
differs between two bitmaps implies a shingle that the sets do not share. This gives an upper bound
on their overlap (Sandes, Teodoro and Melo, "Bitmap filter", Information Systems 2020).
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tableproof.llm.jaccard.shingles import JaccardSimilarity
from tableproof.llm.support.arrays import python_values
from tableproof.llm.support.frames import Columns, iter_batch_slices

_BITMAP_BITS_PER_SHINGLE = 2
_PAIRS_PER_BATCH = 10_000


def find_pairs_in_tiles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity, spanning: bool
) -> Iterator[Columns]:
    """Yield similar pairs `(a, b, overlap)` from `(text, tile, number, side)` rows sorted by tile."""
    members = (
        member
        for texts, *columns in iter_batch_slices(batches)
        for member in zip(*map(python_values, columns), similarity.shingle_sets(texts))
    )
    pairs = []
    for _, tile in groupby(members, itemgetter(0)):
        _, set_ids, sides, sets = zip(*sorted(tile, key=lambda member: len(member[-1])))
        for a, b, overlap in find_similar_set_pairs(
            sets, np.array(sides), similarity, spanning
        ):
            pairs.append((set_ids[a], set_ids[b], overlap))
            if len(pairs) == _PAIRS_PER_BATCH:
                yield list(zip(*pairs))
                pairs = []
    if pairs:
        yield list(zip(*pairs))


def find_similar_set_pairs(
    sets: list[np.ndarray],
    sides: np.ndarray,
    similarity: JaccardSimilarity,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of similar pairs. `sets` must be sorted by ascending size.

    Pairs on the same side (-1 or 1) are handled by another tile. If `spanning`, pairs that are
    already connected are skipped, so a near-duplicate cluster costs one intersection per member.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = build_bitmaps(sets)
    components = np.arange(len(sets))
    first_candidate = np.searchsorted(sizes, similarity.least_overlap(sizes))
    for current in np.flatnonzero(first_candidate < components).tolist():
        band = slice(first_candidate[current], current)
        is_comparable = sides[band] * sides[current] <= 0
        total_sizes = sizes[band] + sizes[current]
        bounds = overlap_upper_bounds(bitmaps[band], bitmaps[current], total_sizes)
        offsets = np.flatnonzero(is_comparable & similarity.links(bounds, total_sizes))
        candidates = (
            band.start + offsets[np.argsort(-bounds[offsets] / total_sizes[offsets])]
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = _intersection_size(sets[candidate], sets[current])
            if similarity.links(overlap, sizes[candidate] + sizes[current]):
                yield candidate, current, overlap
                if spanning:
                    components[components == components[current]] = components[
                        candidate
                    ]
                    candidates = candidates[
                        components[candidates] != components[current]
                    ]


def build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, sized for the largest set."""
    n_bits = max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * max(map(len, sets))).bit_length())
    flip_counts = (
        np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
        for shingles in sets
    )
    return np.stack([np.packbits(counts & 1 == 1) for counts in flip_counts]).view(
        np.uint64
    )


def overlap_upper_bounds(
    bitmaps: np.ndarray, bitmap: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the set overlap between `bitmap` and each of `bitmaps`."""
    return (
        total_sizes - np.bitwise_count(bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def _intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    indices = np.searchsorted(larger, smaller)
    return int(np.count_nonzero(larger.take(indices, mode="clip") == smaller))
