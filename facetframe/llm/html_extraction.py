"""Extract the main text of web pages using a minimum cut.

A logistic classifier scores each block with its log-odds of being content, which become the capacity of its edge to the
source or the sink. Smoothness edges connect consecutive blocks and blocks that are close in the DOM tree. The minimum
cut then labels all blocks jointly, so a short line between paragraphs is kept and a long one among menus is dropped.
Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby
from operator import attrgetter, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from facetframe.llm.columns import bytes_of, text_of
from facetframe.llm.html_blocks import Block, join_blocks, parse_blocks
from facetframe.llm.label_model import sigmoid
from facetframe.llm.min_cut import solve_min_cut
from facetframe.llm.page_layout import NAME_FEATURES, Features, PageLayout

# Quantize log-odds to integer hundredths so that the max-flow computation is exact.
_QUANTIZATION_SCALE = 100
_NEWTON_STEPS = 25
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class ContentModel:
    """Classifier weights and the penalties for labelling two related blocks differently, all in log-odds."""

    weights: Features
    adjacent: float = 0.3
    same_container: float = 1.0
    sibling_containers: float = 0.2


def train_content_model(
    examples: DataFrame, *, max_examples: int = 1_000
) -> ContentModel:
    """Train the classifier on pages with ``html`` and ground-truth ``text``, whose lines are the content blocks.

    Each block is fitted conditional on its neighbours' labels, so the weights do not relearn what the smoothness edges
    already capture.

    At most ``max_examples`` pages are sampled by hash. Nulls are treated as empty strings. A model trained on an empty
    DataFrame extracts no text.
    """
    pages = examples.select(
        text_of("html").alias("html"), text_of("text").alias("text")
    )
    initial_model = ContentModel(Features(*[0.0] * len(Features._fields)))
    feature_rows = []
    labels = []
    offsets = []
    for html, text in (
        pages.orderBy(xxhash64("html", "text")).limit(max_examples).collect()
    ):
        blocks, elements = parse_blocks(html)
        layout = PageLayout(blocks, elements)
        page_labels = _label_blocks(blocks, set(text.split("\n")))
        feature_rows += map(layout.features, blocks)
        labels += page_labels
        offsets += _compute_neighbour_offsets(
            page_labels, _build_smoothness_edges(blocks, layout, initial_model)
        )

    features = np.array(feature_rows, float).reshape(-1, len(Features._fields))
    weights = _fit_logistic(features, labels, offsets)
    is_name_feature = np.isin(Features._fields, NAME_FEATURES)
    while (has_wrong_sign := is_name_feature & (weights > 0)).any():
        features[:, has_wrong_sign] = 0
        weights = _fit_logistic(features, labels, offsets)
        is_name_feature = is_name_feature & ~has_wrong_sign
    return ContentModel(Features(*weights.round(3).tolist()))


def extract_main_text(
    pages: DataFrame, model: ContentModel, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks joined by newlines, with boilerplate removed.

    Character references are decoded and whitespace within a block is collapsed to single spaces.

    Null pages and pages without content produce an empty string. There is no limit on page length or nesting depth,
    and malformed markup is repaired. Rows are processed independently, so duplicates are preserved and empty input
    produces empty output. Other columns pass through, but an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(documents: pa.Array) -> pa.Array:
        decoded = (page.as_py().decode("utf-8-sig", "replace") for page in documents)
        return pa.array(
            [extract_page_text(page, model) for page in decoded], pa.string()
        )

    return pages.withColumn("text", extract_text_udf(bytes_of(html)))


def extract_page_text(html: str, model: ContentModel) -> str:
    """Return the main text of a single page."""
    blocks, elements = parse_blocks(html)
    layout = PageLayout(blocks, elements)
    scores = [
        round(
            _QUANTIZATION_SCALE * sum(map(mul, layout.features(block), model.weights))
        )
        for block in blocks
    ]
    return join_blocks(
        compress(
            blocks,
            solve_min_cut(scores, _build_smoothness_edges(blocks, layout, model)),
        )
    )


def _label_blocks(blocks: list[Block], content_lines: set[str]) -> list[bool]:
    labels = []
    for line_blocks in (
        list(group) for _, group in groupby(blocks, attrgetter("line"))
    ):
        is_content_line = join_blocks(line_blocks) in content_lines
        labels += [
            is_content_line or block.text in content_lines for block in line_blocks
        ]
    return labels


def _compute_neighbour_offsets(
    labels: list[bool], edges: Iterator[tuple[int, int, int]]
) -> list[float]:
    """Return the log-odds offset each block receives from its edges, given its neighbours' true labels."""
    offsets = [0.0] * len(labels)
    for u, v, cost in edges:
        for node, neighbour in ((u, v), (v, u)):
            offsets[node] += (
                cost if labels[neighbour] else -cost
            ) / _QUANTIZATION_SCALE
    return offsets


def _fit_logistic(
    features: np.ndarray, labels: list[bool], offsets: list[float]
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights + offsets)
        hessian = (features.T * probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - _L2_PENALTY * weights
        )
    return weights


def _build_smoothness_edges(
    blocks: list[Block], layout: PageLayout, model: ContentModel
) -> Iterator[tuple[int, int, int]]:
    """Connect each block to its predecessor, and to the last block in its container or else in a sibling container."""
    adjacent_cost, same_container_cost, sibling_cost = (
        round(_QUANTIZATION_SCALE * cost)
        for cost in (model.adjacent, model.same_container, model.sibling_containers)
    )
    last_by_container, last_by_parent = {}, {}
    for index, container in enumerate(map(layout.container, blocks)):
        if index:
            yield index - 1, index, adjacent_cost
        if container in last_by_container:
            yield last_by_container[container], index, same_container_cost
        elif container.parent in last_by_parent:
            yield last_by_parent[container.parent], index, sibling_cost
        last_by_container[container] = last_by_parent[container.parent] = index
