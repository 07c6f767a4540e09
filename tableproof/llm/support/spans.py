"""Utilities for half-open `[start, end)` spans within a text."""

from collections.abc import Iterable

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged_spans: list[Span] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(merged_spans[-1][1], end))
        else:
            merged_spans.append((start, end))
    return merged_spans


def slices_outside_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    """Return the slices of `text` before, between and after the sorted, disjoint `spans`."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]
