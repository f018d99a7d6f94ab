"""Main text extraction from HTML by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores, and a linear scan finds the token span
with the highest sum. Scores are learned: the more often a token kind is labelled as content, the
higher the reward for a word and the lower the penalty for a tag. A token's kind combines its tag
or block with its *zone* in the page.

Pages that mark their article with ``<article>`` or ``<main>`` supply the training labels. Each is
used twice: once as is, and once as if it had no semantic markup or informative class names. The
second set of examples trains the weights for pages that lack these hints.

Null pages are treated as empty, and pages without content yield an empty string. Rows are processed
independently, regardless of id. Without labelled pages, the weights fall back to their priors.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.batches import (
    apply_to_texts,
    map_batches,
    iter_text_slices,
    encode_utf8,
)
from hearthline.llm.html_tokens import BLOCK_TAGS, TokenContext, Token, tokenize

# Prior content probability per zone ("furniture" is boilerplate). Labelled pages split into
# "article" and "margin"; others into "wordiest" (the container with the most words) and "plain".
_ZONE_PRIORS = {
    "article": 0.99,
    "margin": 0.01,
    "wordiest": 0.95,
    "plain": 0.1,
    "furniture": 0.01,
}
_HEADLINE_PRIOR = 0.95
# Word count multiplier for a container that follows a headline, so it can outrank long comments.
_HEADLINE_BONUS = 4
_PRIOR_TOKENS = 20
_MIN_PROBABILITY = 0.002

TokenKind = tuple[str, str]


def _get_token_name(token: Token) -> str:
    return (
        f"<{token.tag}>"
        if token.tag
        else "link" if token.place.in_link else token.place.block
    )


def _find_part_with_most_words(
    prose: Sequence[Token], key_fn: Callable[[TokenContext], Hashable]
) -> Hashable:
    """Group by ``key_fn`` and return the key with the top weighted word count, or None if empty."""
    boosted = {
        key_fn(token.place)
        for prev, token in pairwise(prose)
        if prev.place.block == "h1"
    }
    word_counts = Counter()
    for context, _, _, size in prose:
        word_counts[key_fn(context)] += size * (
            _HEADLINE_BONUS if key_fn(context) in boosted else 1
        )
    return max(word_counts, key=word_counts.get, default=None)


def _get_article_mask(tokens: Sequence[Token]) -> list[bool] | None:
    """Return a mask of the tokens marked up as the page's article, or None if no words are marked.

    Teasers and comments often use ``<article>`` too, so only one article is selected, preferably
    one with a headline. If there are several and none has a headline, the selected article must
    outweigh the text outside the articles.
    """
    prose = [token for token in tokens if token.is_prose and not token.place.furniture]
    candidates = [token for token in prose if "article" in token.place.marks]
    if not candidates:
        has_main = any(token.place.marks for token in prose)
        return ["main" in token.place.marks for token in tokens] if has_main else None
    if titled := {
        token.place.articles[0] for token in candidates if token.place.block == "h1"
    }:
        candidates = [
            token for token in candidates if token.place.articles[0] in titled
        ]
    elif len({token.place.articles for token in candidates}) > 1:
        candidates = prose
    outer, inner = _find_part_with_most_words(candidates, attrgetter("articles"))
    return (
        [token.place.articles[1] in (outer, inner) for token in tokens]
        if inner
        else None
    )


def _infer_unmarked_zones(tokens: Sequence[Token], trust_names: bool) -> list[str]:
    prose = [
        t for t in tokens if t.is_prose and not (trust_names and t.place.furniture)
    ]
    largest_container = _find_part_with_most_words(prose, attrgetter("container"))
    indices = [
        i
        for i, token in enumerate(tokens)
        if token.place.container == largest_container
    ]
    return [
        "wordiest" if indices and indices[0] <= i <= indices[-1] else "plain"
        for i in range(len(tokens))
    ]


def _extract_training_examples(html: str) -> Iterator[tuple[TokenKind, int, bool]]:
    """Yield ``(kind, size, is_content)`` examples for the tokens of a labelled page."""
    tokens = tokenize(html)
    if article_mask := _get_article_mask(tokens):
        inferred_zones = _infer_unmarked_zones(tokens, trust_names=False)
        for token, in_article, inferred_zone in zip(
            tokens, article_mask, inferred_zones
        ):
            zone = (
                "furniture"
                if token.place.furniture
                else "article" if in_article else "margin"
            )
            for example_zone in (zone, inferred_zone):
                yield (
                    example_zone,
                    _get_token_name(token),
                ), token.size, zone == "article"


@dataclass(frozen=True)
class TokenWeights:
    """Content and total counts of labelled tokens, keyed by token kind."""

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)

    def score(self, zone: str, name: str) -> float:
        """Return log(p) for a tag or -log(1 - p) for a word, where p is its content probability."""
        content_count, total_count = self.counts.get((zone, name), (0, 0))
        prior = (
            _HEADLINE_PRIOR
            if zone == "plain" and name in ("h1", "<h1>")
            else _ZONE_PRIORS[zone]
        )
        probability = (content_count + _PRIOR_TOKENS * prior) / (
            total_count + _PRIOR_TOKENS
        )
        probability = min(max(probability, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
        return (
            math.log(probability) if name.startswith("<") else -math.log1p(-probability)
        )


def learn_token_weights(pages: DataFrame) -> TokenWeights:
    """Aggregate token counts from labelled pages in ``html`` into a few hundred token kinds."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = Counter()
        for _, page_batch in iter_text_slices(batches):
            for page in page_batch:
                for kind, size, is_content in _extract_training_examples(
                    page.decode(errors="replace")
                ):
                    counts[*kind, is_content] += size
        if counts:
            yield [*map(list, zip(*counts)), list(counts.values())]

    texts_df = pages.select(encode_utf8("html").alias("text"))
    counts_df = map_batches(
        texts_df, count_tokens, "zone string, name string, is_content boolean, n bigint"
    )
    totals_df = counts_df.groupBy("zone", "name").agg(
        F.expr("sum(if(is_content, n, 0))"), F.sum("n")
    )
    return TokenWeights(
        {(zone, name): tuple(counts) for zone, name, *counts in totals_df.collect()}
    )


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = current_sum
    return best_region


def _render_text(tokens: Iterable[Token]) -> str:
    blocks, after_break = [[]], False
    for context, tag, text, _ in tokens:
        if tag in BLOCK_TAGS or (tag == "br" and after_break):
            blocks.append([])
        elif not context.furniture:
            blocks[-1].append(" " if tag == "br" else text)
        after_break = tag == "br" or (after_break and not text.strip())
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract(html: str, weights: TokenWeights) -> str:
    """Return a page's main text, with whitespace collapsed and a blank line between blocks."""
    tokens = tokenize(html)
    if article_mask := _get_article_mask(tokens):
        zones = ["article" if in_article else "margin" for in_article in article_mask]
    else:
        zones = _infer_unmarked_zones(tokens, trust_names=True)

    def score_token(token: Token, zone: str) -> float:
        if not token.place.furniture:
            return token.size * weights.score(zone, _get_token_name(token))
        # Embedded boilerplate, such as an advert, must not split the content region.
        is_embedded = zone in ("article", "wordiest")
        return (
            0.0
            if is_embedded
            else token.size * weights.score("furniture", _get_token_name(token))
        )

    return _render_text(tokens[find_best_region(map(score_token, tokens, zones))])


def main_text(weights: TokenWeights, html: Column | str = "html") -> Column:
    """Return a column expression that applies :func:`extract` to each page."""

    def extract_batch(pages: list[bytes]) -> list[str]:
        return [extract(page.decode(errors="replace"), weights) for page in pages]

    return apply_to_texts(extract_batch, html, "string")


def extract_page_texts(
    pages: DataFrame, weights: TokenWeights | None = None
) -> DataFrame:
    """Return ``pages`` with the ``html`` column replaced by the extracted main ``text``.

    Any existing ``text`` column is overwritten. If omitted, ``weights`` are learned from ``pages``.
    """
    text = main_text(weights or learn_token_weights(pages))
    return pages.withColumn("text", text).drop("html")
