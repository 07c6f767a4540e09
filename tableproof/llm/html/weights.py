"""Tag and word weights for scoring page regions, learned from labelled pages."""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, length, size, split

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.llm.html.markup import (
    ARTICLE_TAGS,
    INLINE_TAGS,
    ElementContext,
    tokenize,
)
from tableproof.llm.support.arrays import python_values
from tableproof.llm.support.frames import Columns, iter_batch_slices, map_partitions

# Block elements that typically make up body text.
_PROSE_TAGS = frozenset(
    "blockquote br dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table td th tr ul".split()
)
_PROSE_PRIOR = 0.95

# The prior's pseudo-count, and the margin that keeps probabilities away from 0 and 1.
_PRIOR_WEIGHT = 5
_PROBABILITY_EPSILON = 1e-4
_MAX_NAME_LENGTH = 40


@dataclass(frozen=True)
class FeatureWeights:
    """Occurrence counts for each token feature, within the main content and in total.

    Without counts, scoring falls back to the priors for tags and boilerplate.
    """

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def score(self, tag: str, context: ElementContext) -> float:
        """Return the probability of being content for a word, or the log probability for a tag.

        Words score positive and tags negative. The penalty is near zero for tags that structure
        prose, and offsets several words for tags seen only outside it. Penalties within an
        article are capped so that an embedded advert does not split the article.
        """
        probability = _prior_probability(tag, context)
        for feature in _extract_features(tag, context):
            content_count, total_count = self.counts.get(feature, (0, 0))
            probability = (content_count + _PRIOR_WEIGHT * probability) / (
                total_count + _PRIOR_WEIGHT
            )
        if tag and context.in_article and tag.removeprefix("/") not in ARTICLE_TAGS:
            probability = max(probability, _PROSE_PRIOR)
        probability = min(
            max(probability, _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON
        )
        return log(probability) if tag else probability


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Select pages with exactly one `<article>` element and label it as the main content.

    Adds the `content_start` and `content_end` offsets of the article's contents. Features do not
    encode whether a word is inside an article, so the weights generalize to pages without one.
    """
    start_tag_parts, end_tag_parts = (
        split(quoted(html), rf"(?i)<{slash}article[\s>]") for slash in ("", "/")
    )
    article_pages = pages.filter(
        (size(start_tag_parts) == 2) & (size(end_tag_parts) == 2)
    )
    return article_pages.withColumns(
        {
            "content_start": length(start_tag_parts[0]) + 1,
            "content_end": length(end_tag_parts[0]),
        }
    )


def learn_weights(
    labelled_pages: DataFrame, html: str = "html", max_features: int = 100_000
) -> FeatureWeights:
    """Learn weights by counting tokens in pages that have a `content_start` and `content_end`.

    These are zero-based code point offsets of the main content; boilerplate words in that range
    do not count as content. The model keeps the `max_features` most frequent features and backs
    off to a more general feature for the rest.
    """
    pages = labelled_pages.select(
        *alias_columns(html=f"string({quoted(html)})"), "content_start", "content_end"
    ).dropna()
    counts = (
        map_partitions(
            pages, _count_tokens, "feature string, content bigint, total bigint"
        )
        .groupBy("feature")
        .agg(*alias_columns(content="sum(content)", total="sum(total)"))
        .orderBy(desc("total"), "feature")
        .take(max_features)
    )
    return FeatureWeights(
        {feature: (content, total) for feature, content, total in counts}
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for columns in iter_batch_slices(batches):
        token_counts: Counter[tuple[str, ElementContext, bool]] = Counter()
        for html, start, end in zip(*map(python_values, columns)):
            for position, tag, text, context in tokenize(html):
                token_counts[tag, context, start <= position < end] += (
                    1 if tag else len(text.split())
                )
        content_counts = Counter()
        total_counts = Counter()
        for (tag, context, in_content), count in token_counts.items():
            for feature in _extract_features(tag, context):
                total_counts[feature] += count
                content_counts[feature] += (
                    count if in_content and (tag or not context.furniture) else 0
                )
        yield list(total_counts), list(content_counts.values()), list(
            total_counts.values()
        )


def _extract_features(tag: str, context: ElementContext) -> list[str]:
    """Return a token's features, ordered from general to specific."""
    token_type = (
        f"<{tag}>"
        if tag
        else f"{'link' if context.in_link else 'word'} in {context.block}"
    )
    base_feature = f"{token_type[:_MAX_NAME_LENGTH]} {context.furniture}"
    return [base_feature, f"{base_feature} .{context.style[:_MAX_NAME_LENGTH]}"]


def _prior_probability(tag: str, context: ElementContext) -> float:
    if context.furniture:
        return 0.001
    if not tag:
        return 0.1 if context.in_link else 0.8
    name = tag.removeprefix("/")
    return _PROSE_PRIOR if name in _PROSE_TAGS or name in INLINE_TAGS else 0.1
