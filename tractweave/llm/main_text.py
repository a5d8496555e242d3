"""Extract the main text of web pages as the maximum-scoring token span (Pasternack and Roth, 2009).

A word's score is the probability that words of its kind are content, which is positive. A tag's score is
the log probability that the content continues across it, which is negative. Both are estimated from
labelled pages. A single linear scan then finds the contiguous span with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import evaluate_once
from tractweave.llm.columns import text_or_empty
from tractweave.llm.markup import (
    ARTICLE,
    FURNITURE,
    LINK_WORDS,
    OUTSIDE,
    WORDS,
    Token,
    extract_text_blocks,
    tokenize,
)

# Prior probability that a token is content, looked up by zone with a fallback to token kind.
_ZONE_PRIORS = {ARTICLE: 0.999, OUTSIDE: 0.001}
_KIND_PRIORS = {
    **{f"<{name}>": 0.9 for name in "p h1 h2 h3 h4 h5 h6 blockquote pre".split()},
    **{
        f"<{name}>": 0.9
        for name in "abbr b br cite code em font i img mark q s small span strong sub sup u".split()
    },
    **{
        f"<{name}>": 0.5
        for name in "a ul ol li dl dt dd table tbody tr td th figure figcaption hr".split()
    },
    **{
        f"<{name}>": 0.05
        for name in "div section article main header footer nav aside form".split()
    },
    **{WORDS: 0.9, LINK_WORDS: 0.1, FURNITURE: 0.5},
}
_OTHER_TAG = "<other>"
_OTHER_PRIOR = 0.5
_PRIOR_TOKENS = 20
# A span scoring below this threshold does not contain even one likely content word.
_MIN_SCORE = 0.5


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts, keyed by zone and token kind."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        n_content, n_seen = self.counts.get(_token_feature(token), (0, 0))
        prior = _ZONE_PRIORS.get(token.zone) or _KIND_PRIORS.get(
            token.kind, _OTHER_PRIOR
        )
        probability = (n_content + _PRIOR_TOKENS * prior) / (n_seen + _PRIOR_TOKENS)
        return (
            token.count * probability
            if token.kind in (WORDS, LINK_WORDS)
            else math.log(probability)
        )


def label_by_markup(
    pages: DataFrame, max_pages: int = 2000, html_column: str = "html"
) -> DataFrame:
    """Derive training labels for an unlabelled crawl from article markup.

    Samples about ``max_pages`` pages by hash and returns ``html`` and ``main_text`` for those with a marked article.
    """

    def extract_article_text(page: str) -> str:
        return "\n\n".join(
            extract_text_blocks(
                [token for token in tokenize(page) if token.zone == ARTICLE]
            ).values()
        )

    pages = pages.select(text_or_empty(html_column).alias("html"))
    sample_df = pages.filter(
        F.pmod(F.xxhash64("html"), F.lit(pages.count() // max_pages + 1)) == 0
    ).distinct()
    return evaluate_once(
        sample_df, main_text=_apply_page_udf(extract_article_text, F.col("html"))
    ).filter("main_text != ''")


def fit_weights(labelled: DataFrame) -> TokenWeights:
    """Fit token weights on pages with ``html`` and ``main_text`` columns. Rows with a null in either are ignored.

    Each page is counted once with markup hints and once without, so the weights also apply to pages that lack them.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for batch in batches:
            for page, main_text in zip(batch["html"], batch["main_text"]):
                for use_hints in (True, False):
                    for token, is_content in _label_tokens(
                        tokenize(page.as_py(), use_hints), main_text.as_py()
                    ):
                        total_counts[_token_feature(token)] += token.count
                        content_counts[_token_feature(token)] += (
                            token.count * is_content
                        )
        if rows := [
            (*feature, content_counts[feature], total)
            for feature, total in total_counts.items()
        ]:
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["zone", "kind", "n_content", "n_seen"]
            )

    texts_df = labelled.select(
        *(text_or_empty(name).alias(name) for name in ("html", "main_text"))
    )
    counts_df = texts_df.mapInArrow(
        count_tokens, "zone string, kind string, n_content long, n_seen long"
    )
    totals = counts_df.groupBy("zone", "kind").sum("n_content", "n_seen").collect()
    return TokenWeights(
        {(zone, kind): (n_content, n_seen) for zone, kind, n_content, n_seen in totals}
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights(), html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the blocks that overlap the top-scoring span, in page order.

    Blocks are separated by a blank line. Character references are decoded, and whitespace within a block is
    collapsed to single spaces. Menus, ads and other marked boilerplate are excluded, even inside the span.
    Ties go to the earliest span. A null or empty page, or one without content, yields an empty string.
    Pages are read in full, rows are processed independently, and other columns are preserved.
    """
    return pages.withColumn(
        "text",
        _apply_page_udf(
            lambda page: _extract_page_text(page, weights), text_or_empty(html_column)
        ),
    )


def max_sum_subarray(scores: Sequence[float]) -> tuple[float, int, int]:
    """Return the sum, start and exclusive stop of the maximum-sum subarray (Kadane's algorithm)."""
    best, total, start = (0.0, 0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best[0]:
            best = total, start, i + 1
    return best


def _extract_page_text(page: str, weights: TokenWeights) -> str:
    tokens = tokenize(page)
    total, start, stop = max_sum_subarray([weights.score(token) for token in tokens])
    if total < _MIN_SCORE:
        return ""
    first = tokens[start].block
    last = tokens[stop - 1].block
    return "\n\n".join(
        extract_text_blocks(
            [token for token in tokens if first <= token.block <= last]
        ).values()
    )


def _apply_page_udf(function: Callable[[str], str], page: Column) -> Column:
    @F.arrow_udf("string")
    def page_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (function(page.as_py()) for page in pages), pa.string(), size=len(pages)
        )

    return page_text(page)


def _token_feature(token: Token) -> tuple[str, str]:
    return token.zone, token.kind if token.kind in _KIND_PRIORS else _OTHER_TAG


def _label_tokens(tokens: list[Token], main_text: str) -> Iterator[tuple[Token, bool]]:
    """Yield ``(token, is_content)`` from a page's first word to its last.

    A token is content if it lies in the span that best matches ``main_text``.
    """
    target_blocks = set(main_text.split("\n\n"))
    blocks = extract_text_blocks(tokens)
    match_scores = [
        t.count
        * (1 if blocks.get(t.block) in target_blocks else -0.5)
        * bool(t.text.strip())
        for t in tokens
    ]
    _, start, stop = max_sum_subarray(match_scores)
    if stop:
        word_indices = [i for i, score in enumerate(match_scores) if score]
        yield from (
            (tokens[i], start <= i < stop)
            for i in range(word_indices[0], word_indices[-1] + 1)
        )
