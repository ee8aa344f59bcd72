"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation"
(WWW 2009). The content rate of a token kind is the fraction of its occurrences that fall inside the
content of labelled pages. Words score their content rate; tags are penalized in proportion to 1 - rate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import (
    bounded_sample,
    map_batches,
    sanitize_text,
    with_batch_results,
)
from playledger.llm.html_tokens import (
    FURNITURE,
    INLINE_ELEMENTS,
    LANDMARK_ELEMENTS,
    LINK_TEXT,
    TEXT,
    Token,
    tokenize,
)

# Penalty, in words, for a tag that never occurs in content. Content rarely crosses a landmark tag.
TAG_COST, LANDMARK_COST = 3.25, 10_000.0
# Prose tags structure running text; layout tags structure the page.
PROSE_TAGS = INLINE_ELEMENTS | set(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr li ol p pre table tbody td tfoot"
    " th thead tr ul".split()
)
LAYOUT_TAGS = frozenset("address center details div section summary".split())
OTHER_TAG = "#tag"
# Prior content rate for each token kind, weighted by a pseudocount of PRIOR_TOKENS.
PRIOR_TOKENS = 10
PRIOR_CONTENT_RATES = {
    **{
        slash + name: rate
        for names, rate in (
            (PROSE_TAGS, 0.95),
            (LAYOUT_TAGS, 0.3),
            (LANDMARK_ELEMENTS, 0.0),
            (["a"], 0.7),
        )
        for name in names
        for slash in ("", "/")
    },
    TEXT: 0.95,
    LINK_TEXT: 0.3,
    FURNITURE: 0.3,
    OTHER_TAG: 0.5,
}


def compute_token_weights(counts: Mapping[str, tuple[int, int]]) -> dict[str, float]:
    """Compute the weight of each token kind from its (in-content, total) counts in labelled pages."""
    weights = {}
    for kind, prior in PRIOR_CONTENT_RATES.items():
        content_count, total_count = counts.get(kind, (0, 0))
        content_rate = (content_count + PRIOR_TOKENS * prior) / (
            total_count + PRIOR_TOKENS
        )
        cost = LANDMARK_COST if kind.lstrip("/") in LANDMARK_ELEMENTS else TAG_COST
        weights[kind] = (
            content_rate if kind in (TEXT, LINK_TEXT) else -cost * (1 - content_rate)
        )
    return weights


def fit_token_weights(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = 2000,
    id_col: str = "page_id",
    html_col: str = "html",
) -> dict[str, float]:
    """Fit token weights on at most ``max_pages`` pages, sampled by id hash.

    ``label_col`` holds a page's main text, or null. If it is omitted, labels are inferred from pages that
    mark their content with an ``article`` or ``main`` element. With no labels, only the priors are used.
    """
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    labels = pages.groupBy(F.col(id_col).alias("id")).agg(F.min(label).alias("label"))
    labels = labels.dropna(subset="label") if label_col else labels
    pages = pages.select(
        F.col(id_col).alias("id"), sanitize_text(html_col).alias("text")
    )
    sample = bounded_sample(pages, labels, max_pages)
    counts = map_batches(sample, _count_tokens, "kind string, inside long, total long")
    return compute_token_weights(
        {
            kind: (inside, total)
            for kind, inside, total in counts.groupBy("kind").sum().collect()
        }
    )


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float], html_col: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks in each page's highest-scoring region, minus boilerplate. Requires no shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Ties go to
    the first region. Null, empty and boilerplate-only pages yield an empty string. Pages are processed
    independently and never truncated, so duplicate rows get identical results. An existing ``text`` column
    is replaced; other columns are preserved, including nulls. Empty input returns no rows.
    """
    return with_batch_results(
        pages,
        partial(_extract_batch, weights=weights),
        [sanitize_text(html_col)],
        {"text": "string"},
    )


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open range with the maximum sum (Kadane's algorithm); empty if no score is positive."""
    best_sum = 0.0
    region = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, region = running_sum, (start, end)
    return region


def _extract_batch(pages: pa.Array, weights: Mapping[str, float]) -> list[pa.Array]:
    texts = []
    for page in pages.to_pylist():
        tokens = tokenize(page)
        start, end = find_best_region(
            weights[_token_kind(token)] * _token_size(token) for token in tokens
        )
        texts.append(
            " ".join(
                text
                for first, last, text in _iter_text_blocks(tokens)
                if first < end and last > start
            )
        )
    return [pa.array(texts, pa.string())]


def _token_kind(token: Token) -> str:
    return token.kind if token.kind in PRIOR_CONTENT_RATES else OTHER_TAG


def _token_size(token: Token) -> int:
    """Return 1 for a tag or the word count for text. Languages without spaces count one word per 12 bytes."""
    if not token.text:
        return 1
    words = token.text.encode().split()
    return max(len(words), sum(map(len, words)) // 12)


def _normalize_whitespace(text: str) -> str:
    return b" ".join(text.encode().split()).decode()


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the half-open token range and the text of each non-empty block."""
    boundaries = [i for i, token in enumerate(tokens) if token.ends_block]
    for prev_end, end in zip([-1, *boundaries], [*boundaries, len(tokens)]):
        if text := _normalize_whitespace(
            "".join(token.text for token in tokens[prev_end + 1 : end])
        ):
            yield prev_end + 1, end, text


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for page, label in zip(batch["text"], batch["label"]):
            tokens = tokenize(page.as_py())
            start, end = _find_labelled_region(tokens, label.as_py())
            for i, token in enumerate(tokens if end else ()):
                total_counts[_token_kind(token)] += _token_size(token)
                content_counts[_token_kind(token)] += _token_size(token) * (
                    start <= i < end
                )
    if total_counts:
        rows = [
            {"kind": kind, "inside": content_counts[kind], "total": total_counts[kind]}
            for kind in total_counts
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _find_labelled_region(
    tokens: Sequence[Token], label: str | None
) -> tuple[int, int]:
    """Return the token range spanning the labelled content, extended over the surrounding prose tags."""
    if label is None:
        regions = (
            find_best_region(_landmark_scores(tokens, landmark))
            for landmark in ("article", "main")
        )
        start, end = next((region for region in regions if region[1]), (0, 0))
    else:
        blocks = list(_iter_text_blocks(tokens))
        content = f" {_normalize_whitespace(label)} "
        first, last = find_best_region(
            len(text) if f" {text} " in content else -len(text) for *_, text in blocks
        )
        start, end = (blocks[first][0], blocks[last - 1][1]) if last else (0, 0)
    while start > 0 and tokens[start - 1].kind in PROSE_TAGS:
        start -= 1
    while 0 < end < len(tokens) and (
        tokens[end].kind == "br" or tokens[end].kind.partition("/")[2] in PROSE_TAGS
    ):
        end += 1
    return start, end


def _landmark_scores(tokens: Sequence[Token], landmark: str) -> Iterator[float]:
    """Score tokens so that the highest-scoring region is the text of the largest ``landmark`` element."""
    in_landmark = False
    for token in tokens:
        in_landmark = (
            token.kind == landmark or in_landmark and token.kind != f"/{landmark}"
        )
        yield _token_size(token) * bool(token.text) if in_landmark else float("-inf")
