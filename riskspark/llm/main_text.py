"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier gives each block log-odds of being content, which become its source or sink
capacity. Adjacent and sibling blocks are connected by edges that penalize differing labels. As a
result, an ambiguous block, such as a paragraph containing only a link, takes the label of its
neighbours, while a whole list of links does not.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.batches import (
    Batches,
    map_batches,
    sanitize_text,
    with_computed_columns,
)
from riskspark.llm.html_blocks import TEXT_TAGS, Block, Element, parse_blocks
from riskspark.llm.min_cut import solve_min_cut
from riskspark.llm.page_layout import Layout
from riskspark.llm.tables import stored
from riskspark.operators.classifiers import LOGISTIC, Classifier, FitLimits

_SENTENCE_END = re.compile(r"[.!?:;…。！？][\"'”’»)\]]*$")
_NOTICE = re.compile(
    r"©|\b(?:cookies|all rights reserved|subscribe|sign (?:in|up)|log in)\b", re.I
)
_ADVERT_LABEL = re.compile(
    r"\W*(?:advertisement|sponsored(?: content| links)?|anzeige)\W*", re.I
)
_LONG_BLOCK = 400
# Scale factor for rounding capacities to integers, which keeps the flow computation exact.
_RESOLUTION = 100


class Features(NamedTuple):
    """A block's feature values (each from 0 to 1), or the classifier's weight for each feature."""

    bias: float
    in_furniture: float
    in_article: float
    is_headline: float
    has_text_tag: float
    link_share: float
    log_length: float
    ends_sentence: float
    reads_like_notice: float
    is_advert_label: float


# Hand-tuned, site-agnostic defaults. Use `fit_weights` to learn weights from labelled pages.
WEIGHTS = Features(
    bias=-3.5,
    in_furniture=-12.0,
    in_article=5.0,
    is_headline=4.0,
    has_text_tag=1.0,
    link_share=-5.0,
    log_length=1.5,
    ends_sentence=0.3,
    reads_like_notice=-6.0,
    is_advert_label=-10.0,
)


class SmoothnessPenalty(NamedTuple):
    """Penalties, in log-odds, for assigning different labels to two blocks.

    The `neighbours` penalty halves with each step of tree distance beyond that of siblings.
    Penalties between blocks in different layout regions are scaled by `across_border`.
    """

    neighbours: float = 1.2
    siblings: float = 0.8
    across_border: float = 0.05


def extract_main_text(
    pages: DataFrame,
    weights: Features = WEIGHTS,
    smoothness: SmoothnessPenalty = SmoothnessPenalty(),
) -> DataFrame:
    """Extract the article from `html` into `text`, and add `n_blocks` and `n_content_blocks`.

    Content blocks are joined with a single space, in page order. Null, empty and boilerplate-only
    pages produce an empty string. Malformed HTML is parsed on a best-effort basis, and tied blocks
    are excluded. Pages are processed independently and never truncated, so duplicate rows get
    identical results and empty input produces empty output. Existing output columns are replaced.
    """
    extract_fn = partial(_extract_batch, weights, smoothness)
    schema = "text string, n_blocks long, n_content_blocks long"
    return with_computed_columns(pages, sanitize_text("html"), extract_fn, schema)


def fit_weights(pages: DataFrame, limits: FitLimits = FitLimits()) -> Features:
    """Fit classifier weights by logistic regression on `html` and its ground-truth main `text`.

    A block counts as content if it occurs in that text. At most `limits.max_rows` blocks are used.
    """
    feature_names = Features._fields[1:]
    schema = ", ".join(f"{name} double" for name in (*feature_names, "is_content"))
    training_pages = pages.select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    )
    blocks = map_batches(training_pages, _build_training_batches, schema)
    blocks = stored(blocks.withColumn("id", F.monotonically_increasing_id()), "blocks")
    model = (
        Classifier(LOGISTIC, feature_names, "is_content", key="id", limits=limits)
        .fit(blocks)
        .predictor
    )
    return Features(model.intercept, **model.weights)


def label_blocks(
    html: str,
    weights: Features = WEIGHTS,
    smoothness: SmoothnessPenalty = SmoothnessPenalty(),
) -> list[tuple[str, bool]]:
    """Return (text, is_content) for each block of a page."""
    blocks, elements = parse_blocks(html)
    layout = Layout(blocks, elements)
    features = [_extract_block_features(block, layout) for block in blocks]
    gains = [round(_RESOLUTION * math.sumprod(weights, row)) for row in features]
    edges = [
        (first, second, round(_RESOLUTION * cost))
        for first, second, cost in _edges(blocks, features, smoothness)
    ]
    return [
        (block.text, label) for block, label in zip(blocks, solve_min_cut(gains, edges))
    ]


def _extract_block_features(block: Block, layout: Layout) -> Features:
    text, element = block.text, block.element
    is_short = len(text) < _LONG_BLOCK
    is_standalone = is_short and not layout.is_running_text(element)
    return Features(
        bias=1,
        in_furniture=element in layout.furniture,
        in_article=element in layout.article,
        is_headline=element is layout.headline,
        has_text_tag=element.tag in TEXT_TAGS,
        link_share=block.link_share,
        log_length=math.log(len(text), _LONG_BLOCK) if is_short else 1,
        ends_sentence=bool(_SENTENCE_END.search(text[-8:])),
        reads_like_notice=is_standalone and bool(_NOTICE.search(text)),
        is_advert_label=is_short and bool(_ADVERT_LABEL.fullmatch(text)),
    )


def _edges(
    blocks: list[Block], features: list[Features], smoothness: SmoothnessPenalty
) -> Iterator[tuple[int, int, float]]:
    regions = [(row.in_furniture, row.in_article) for row in features]

    def make_edge(first: int, second: int, cost: float) -> tuple[int, int, float]:
        scale = 1 if regions[first] == regions[second] else smoothness.across_border
        return first, second, cost * scale

    last_sibling = {}
    for i, block in enumerate(blocks):
        if i:
            distance = _tree_distance(blocks[i - 1].element, block.element)
            yield make_edge(i - 1, i, smoothness.neighbours / 2 ** max(distance - 2, 0))
        sibling_key = (block.element.parent, regions[i])
        if sibling_key in last_sibling:
            yield make_edge(last_sibling[sibling_key], i, smoothness.siblings)
        last_sibling[sibling_key] = i


def _tree_distance(first: Element, second: Element, max_distance: int = 10) -> int:
    distance = 0
    while first is not second and distance < max_distance:
        if first.depth < second.depth:
            first, second = second, first
        first, distance = first.parent, distance + 1
    return distance


def _extract_batch(
    weights: Features, smoothness: SmoothnessPenalty, pages: pa.Array
) -> dict:
    labelled = [label_blocks(html, weights, smoothness) for html in pages.to_pylist()]
    content = [
        [text for text, is_content in blocks if is_content] for blocks in labelled
    ]
    return {
        "text": [" ".join(texts) for texts in content],
        "n_blocks": list(map(len, labelled)),
        "n_content_blocks": list(map(len, content)),
    }


def _build_training_batches(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            blocks, elements = parse_blocks(page["html"])
            layout, ground_truth = (
                Layout(blocks, elements),
                f" {' '.join(page['text'].split())} ",
            )
            rows += [
                (
                    *_extract_block_features(block, layout),
                    f" {block.text} " in ground_truth,
                )
                for block in blocks
            ]
        columns = (*Features._fields, "is_content")
        yield dict(zip(columns, np.array(rows, float).reshape(-1, len(columns)).T))
