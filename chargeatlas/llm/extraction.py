"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Each word is scored by its content probability (positive) and each tag by the log of its content
probability (negative). The probabilities are learned from labelled pages, and the contiguous
region with the highest total score is extracted as the article.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline
from pyspark.sql.pandas.types import from_arrow_type

from chargeatlas.llm.batches import apply_text_udf
from chargeatlas.llm.documents import bounded_sample
from chargeatlas.llm.markup import (
    BLOCK,
    INLINE,
    LAYOUT,
    LINK,
    PROSE,
    Token,
    read_tokens,
)

# Maps a token's (kind, name, in_article) to the probability that the token is part of the main
# content.
Weights = Mapping[tuple[str, str, bool], float]

# Priors for names not seen in training. When fitting, the prior counts as one labelled page.
_DEFAULT_WEIGHTS = {PROSE: 0.95, LINK: 0.1, INLINE: 0.9, BLOCK: 0.8, LAYOUT: 0.05}
_DEFAULT_ARTICLE_WEIGHT = 0.95

_SHARES_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "name": "string", "in_article": "bool", "share": "double"}
    )
)

MAX_TRAINING_PAGES = 2_000


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice with the largest positive sum. Ties go to the first, then the shortest."""
    best_slice = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_slice = slice(start, index + 1)
            best_total = total
    return best_slice


def _default_weight(kind: str, in_article: bool) -> float:
    return _DEFAULT_ARTICLE_WEIGHT if in_article else _DEFAULT_WEIGHTS[kind]


def _score_token(token: Token, weights: Weights) -> float:
    learned_weight = weights.get((token.kind, token.name, token.in_article))
    probability = learned_weight or _default_weight(token.kind, token.in_article)
    if token.kind in (PROSE, LINK):
        return probability * len(token.text.split())
    return math.log(probability)


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring region, with whitespace collapsed."""

    def extract_best_region(tokens: list[Token]) -> str:
        region = find_max_subarray(_score_token(token, weights) for token in tokens)
        return " ".join("".join(token.text for token in tokens[region]).split())

    # Retry if empty: a wrapper class such as "sidebar-left" can mark a whole page as boilerplate.
    return extract_best_region([*read_tokens(html)]) or extract_best_region(
        [*read_tokens(html, trust_headline=True)]
    )


def _find_content_span(html: str) -> tuple[int, int] | None:
    """Return the span of the article or main element with the most prose words.

    Returns None if there is no such element, or if more prose lies outside these elements.
    """
    word_counts, section_ends = Counter(), {}
    for token in read_tokens(html):
        word_counts[token.section] += (
            len(token.text.split()) if token.kind == PROSE else 0
        )
        section_ends[token.section] = token.start + 1
    section = max(word_counts, key=word_counts.get, default=None)
    return None if section is None else (section + 1, section_ends[section])


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Sample up to ``max_pages`` pages and label those whose markup identifies the article.

    Returns ``html``, ``content_start`` and ``content_end``. Content tokens are those that start
    between the two offsets, which are measured in code points.
    """
    span = apply_text_udf(
        _find_content_span, "content_start long, content_end long", "html"
    )
    sample = bounded_sample(pages.select("html"), max_pages).select(
        "html", span.alias("span")
    )
    return sample.where("span IS NOT NULL").select("html", "span.*")


def _content_shares(html: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Compute the fraction of tokens in the content span, per page and (kind, name, in_article).

    Tokens in an article are also counted under ``in_article=False``, so the weights carry over
    to pages without article markup.
    """

    def compute_shares(
        page: str, start: int, end: int
    ) -> list[tuple[str, str, bool, float]]:
        content_flags = defaultdict(list)
        for token in read_tokens(page):
            if token.kind not in (PROSE, LINK) or token.text.strip():
                for in_article in {False, token.in_article}:
                    content_flags[token.kind, token.name, in_article].append(
                        start <= token.start < end
                    )
        return [(*key, fmean(flags)) for key, flags in content_flags.items()]

    columns = (column.to_pylist() for column in (html, starts, ends))
    return pa.array(list(map(compute_shares, *columns)), _SHARES_TYPE)


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit token weights on pages labelled manually or by ``label_by_markup``.

    Rows with a null are ignored. Pages are weighted equally for each name, so long pages do not
    dominate. The result grows with the number of distinct class names, so pass a bounded sample.
    """
    columns = ["html", "content_start", "content_end"]
    shares_udf = arrow_udf(_content_shares, from_arrow_type(_SHARES_TYPE))
    share_totals = (
        labelled_pages.select(columns)
        .dropna()
        .select(inline(shares_udf(*columns)))
        .groupBy("kind", "name", "in_article")
        .agg(F.sum(col("share").cast("decimal(10, 9)")).cast("double"), count("*"))
    )
    return {
        (kind, name, in_article): (share_sum + _default_weight(kind, in_article))
        / (page_count + 1)
        for kind, name, in_article, share_sum, page_count in share_totals.collect()
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from the full ``html``.

    Block order is preserved and whitespace is collapsed to single spaces. Null, empty and
    boilerplate-only pages yield an empty string. Ties between regions go to the first. Duplicate
    rows and other columns are preserved, and no shuffle is required.
    """
    text = apply_text_udf(
        lambda html: extract_page_text(html, weights), "string", "html"
    )
    return pages.withColumn("text", text)
