"""Count a document's tokens by field or section.

Tokens can cross section boundaries, so encoding each section separately would produce tokens
that the model never sees. Instead, the whole document is encoded once, token spans are
range-joined to section spans, and a policy assigns tokens that overlap multiple sections.
"""

import re
from collections.abc import Sequence
from enum import Enum
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tableproof.functions.expressions import literal, quoted, named_struct
from tableproof.llm.support.arrays import (
    list_array,
    lengths_to_offsets,
    python_values,
    offsets_to_row_indices,
)
from tableproof.llm.support.frames import Columns, add_columns, text_bytes
from tableproof.llm.tokens.tokenizer import BatchTokenizer

# Matches sentences, including trailing spaces, and the line breaks between them.
SENTENCE_PATTERN = re.compile(
    r"(?P<line_break>\n+)|(?P<sentence>[^\n.!?]+[.!?]* *|[.!?]+ *)"
)

_SECTION_TYPE = pa.struct(
    [("name", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_COUNTS_SCHEMA = """
    n_tokens bigint, n_crossing bigint, n_unattributed bigint,
    section_tokens array<struct<name: string, start: int, end: int, n_tokens: int>>
"""


class BoundaryPolicy(Enum):
    """How to assign a token that overlaps multiple sections."""

    FIRST = "first"
    LAST = "last"
    # The section containing the most characters of the token; ties go to the first.
    LARGEST_OVERLAP = "largest_overlap"


class _Intervals(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray


def concatenate_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into a `text` column and record each field's span in `sections`.

    Null fields are treated as empty strings. Separators are not part of any section.
    """
    values = [f"coalesce(string({quoted(field)}), '')" for field in fields]
    sections, start = [], "0"
    for field, value in zip(fields, values):
        end = f"{start} + length({value})"
        sections.append(named_struct(name=literal(field), start=start, end=end))
        start = f"{end} + {len(separator)}"
    return df.withColumns(
        {
            "text": expr(f"concat_ws({literal(separator)}, {', '.join(values)})"),
            "sections": expr(f"array({', '.join(sections)})"),
        }
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: BatchTokenizer,
    sections: Column | re.Pattern,
    boundary_policy: BoundaryPolicy = BoundaryPolicy.LARGEST_OVERLAP,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens`, `n_crossing`, `n_unattributed` and `section_tokens` to each document.

    `sections` is either an array of `(name, start, end)` structs with zero-based code point
    offsets, or a regex whose matches become sections named after the matching group. Each token
    is counted exactly once: in one section, or as unattributed if it overlaps none.
    `n_crossing` is the number of tokens that overlap multiple sections.

    Sections are returned sorted by start, clipped to the text and trimmed so they do not overlap
    earlier ones. A section with a null bound is empty. A null text has no tokens, and a null
    array has no sections. Rows, including duplicates, are counted independently with no shuffle.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    pattern = sections if isinstance(sections, re.Pattern) else None

    def compute_counts(
        texts: pa.Array, explicit_sections: pa.Array | None = None
    ) -> Columns:
        strings = texts.cast(pa.large_string())
        batch_sections = (
            _find_regex_sections(strings, pattern) if pattern else explicit_sections
        )
        return _count_batch(
            tokenizer_bc.value, strings, batch_sections, boundary_policy
        )

    inputs = [text_bytes(text_col)]
    if not pattern:
        inputs.append(
            sections.cast("array<struct<name: string, start: bigint, end: bigint>>")
        )
    return add_columns(documents, inputs, compute_counts, _COUNTS_SCHEMA)


def _find_regex_sections(texts: pa.Array, pattern: re.Pattern) -> pa.Array:
    matches = [
        [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
        for text in python_values(texts)
    ]
    sections = pa.array(list(chain.from_iterable(matches)), _SECTION_TYPE)
    return list_array(sections, lengths_to_offsets(map(len, matches)))


def _count_batch(
    tokenizer: BatchTokenizer,
    texts: pa.Array,
    sections: pa.Array,
    policy: BoundaryPolicy,
) -> Columns:
    """Count tokens by section, using batch-wide offsets so one range join covers all texts."""
    _, *spans, token_offsets, text_starts = tokenizer.encode_placed(texts)
    section_offsets = lengths_to_offsets(
        sections.value_lengths().fill_null(0).to_numpy()
    )
    row_indices = offsets_to_row_indices(section_offsets)
    base_offsets = text_starts[row_indices]
    names, bounds = _make_sections_disjoint(
        sections.flatten(), _Intervals(base_offsets, text_starts[row_indices + 1])
    )
    non_empty = np.flatnonzero(bounds.ends > bounds.starts)
    assignments, overlap_counts = _assign_tokens_to_sections(
        _Intervals(*spans),
        _Intervals(bounds.starts[non_empty], bounds.ends[non_empty]),
        policy,
    )
    counts = np.bincount(
        non_empty[assignments[overlap_counts > 0]], minlength=len(names)
    )
    section_tokens = pa.StructArray.from_arrays(
        [names, bounds.starts - base_offsets, bounds.ends - base_offsets, counts],
        ["name", "start", "end", "n_tokens"],
    )
    return [
        np.diff(token_offsets),
        np.diff(np.searchsorted(np.flatnonzero(overlap_counts > 1), token_offsets)),
        np.diff(np.searchsorted(np.flatnonzero(overlap_counts < 1), token_offsets)),
        list_array(section_tokens, section_offsets),
    ]


def _make_sections_disjoint(
    sections: pa.StructArray, texts: _Intervals
) -> tuple[pa.Array, _Intervals]:
    """Clip each section to its text's interval in `texts`, then sort and trim overlaps."""
    names, starts, ends = sections.flatten()
    has_bounds = pc.and_(starts.is_valid(), ends.is_valid())
    starts, ends = (
        texts.starts
        + pc.if_else(has_bounds, bound, 0).to_numpy().clip(0, texts.ends - texts.starts)
        for bound in (starts, ends)
    )
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    return names.take(order), _Intervals(starts, ends)


def _assign_tokens_to_sections(
    tokens: _Intervals, sections: _Intervals, policy: BoundaryPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned section index and the number of sections it overlaps."""
    assignments = np.searchsorted(sections.ends, tokens.starts, "right")
    overlap_counts = np.searchsorted(sections.starts, tokens.ends, "left") - assignments
    if policy is BoundaryPolicy.FIRST:
        return assignments, overlap_counts
    if policy is BoundaryPolicy.LAST:
        return assignments + overlap_counts - 1, overlap_counts
    crossing_tokens = np.flatnonzero(overlap_counts > 1)
    offsets = lengths_to_offsets(overlap_counts[crossing_tokens])
    crossing_idx = offsets_to_row_indices(offsets)
    token_idx = crossing_tokens[crossing_idx]
    section_idx = (
        assignments[token_idx] + np.arange(len(token_idx)) - offsets[crossing_idx]
    )
    overlap = np.minimum(
        tokens.ends[token_idx], sections.ends[section_idx]
    ) - np.maximum(tokens.starts[token_idx], sections.starts[section_idx])
    assignments[crossing_tokens] = section_idx[
        np.lexsort((-overlap, token_idx))[offsets[:-1]]
    ]
    return assignments, overlap_counts
