"""Extract a page's main text by finding the contiguous tokens with the highest total score.

Words have positive scores and tags have negative scores, so the best region has high text density
and ends where markup dominates (Pasternack and Roth, "Extracting article text from the web with
maximum subsequence segmentation", WWW 2009).
"""

from collections.abc import Callable, Iterable
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tableproof.llm.html.markup import INLINE_TAGS, ElementContext, Token, tokenize
from tableproof.llm.html.weights import FeatureWeights
from tableproof.llm.support.arrays import python_values
from tableproof.llm.support.frames import Columns, add_columns, text_bytes


def extract_main_text(
    pages_df: DataFrame, weights: FeatureWeights, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's main content, without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. Boilerplate inside the region, such as an advert between two paragraphs, is removed.
    Null, empty and boilerplate-only pages yield an empty string. Ties go to the first region,
    and duplicate rows are processed independently.
    """
    broadcast_weights = pages_df.sparkSession.sparkContext.broadcast(weights)

    def extract_batch(pages: pa.Array) -> Columns:
        score_fn = cache(broadcast_weights.value.score)
        decoded_pages = (page.decode("utf-8-sig") for page in python_values(pages))
        return [[extract_page_text(page, score_fn) for page in decoded_pages]]

    return add_columns(
        pages_df, [text_bytes(html_column)], extract_batch, "text string"
    )


def extract_page_text(
    html: str, score_fn: Callable[[str, ElementContext], float]
) -> str:
    """Return the text of a page's highest-scoring region."""
    tokens = list(tokenize(html))
    # Words in a text token share the same positive score, so the best region never splits one.
    region = find_best_region(
        score_fn(tag, context) * (1 if tag else len(text.split()))
        for _, tag, text, context in tokens
    )
    return " ".join("".join(map(_get_visible_text, tokens[region])).split())


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice using Kadane's algorithm; empty if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
    return best_region


def _get_visible_text(token: Token) -> str:
    if token.tag:
        return "" if token.tag.removeprefix("/") in INLINE_TAGS else " "
    return " " if token.setting.furniture else unescape(token.text)
