"""Extract the main text of web pages with a minimum cut.

A logistic classifier gives each block the log odds of being content, which become its capacity
from the source or to the sink. Edges between adjacent blocks and between DOM siblings penalise
labelling them differently. The blocks on the source side of the minimum cut are the content.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.llm.block_evidence import PRIOR_WEIGHTS, Region, extract_block_features
from watchmill.llm.flows import FlowNetwork
from watchmill.llm.html_blocks import Block, Page
from watchmill.llm.network import sigmoid
from watchmill.llm.tables import sample_ids
from watchmill.toolkit.ranking import first_per_key

# Penalties, in log odds, for giving different labels to adjacent and non-adjacent siblings.
NEIGHBOUR_COST = 1.5
SIBLING_COST = 0.75
CAPACITY_SCALE = 1000
PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class BlockClassifier:
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def main_text(self, html: Column | str) -> Column:
        """Return a page's content blocks, one per line, with entities decoded and spaces collapsed.

        A page that is null, empty or all boilerplate yields an empty string.
        """
        weights = np.array(self.weights)

        @F.arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(
                [_extract_page_text(page.as_py() or "", weights) for page in pages],
                "string",
            )

        return extract(html)


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, blocks_per_page: int = 100
) -> BlockClassifier:
    """Fit the classifier on pages whose markup distinguishes articles from boilerplate.

    The learned weights help on pages without such markup. Training uses up to ``blocks_per_page``
    evenly spaced blocks from each page in a hash sample of ``max_pages``, with L2 regularisation
    towards ``PRIOR_WEIGHTS``.
    """

    @F.arrow_udf("array<double>")
    def extract_examples(htmls: pa.Array) -> pa.Array:
        rows = [
            _extract_labelled_blocks(html.as_py() or "", blocks_per_page).ravel()
            for html in htmls
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    sampled_pages = pages.join(sample_ids(pages, "page_id", max_pages), "page_id")
    sampled_pages = sampled_pages.select(
        "page_id", extract_examples("html").alias("blocks")
    )
    sample = (
        first_per_key(sampled_pages, ["page_id"], "blocks").toArrow().sort_by("page_id")
    )
    rows = sample["blocks"].combine_chunks().flatten().to_numpy()
    rows = rows.reshape(-1, 1 + len(PRIOR_WEIGHTS))
    labels, features = rows[:, 0], rows[:, 1:]

    weights = prior = np.array(BlockClassifier().weights)
    penalty = PRIOR_STRENGTH * max(len(labels), 1)
    # This is an upper bound on the Hessian of the loss, so the Newton steps can't overshoot.
    hessian_bound = features.T @ features / 4 + penalty * np.eye(len(prior))
    for _ in range(50):
        gradient = features.T @ (sigmoid(features @ weights) - labels) + penalty * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Return page_id, url, ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    If no ``classifier`` is given, one is fitted on ``pages``. The pages are never shuffled.
    """
    classifier = classifier or fit_block_classifier(pages)
    texts = pages.select("page_id", "url", classifier.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def build_smoothness_edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Return pairs of block indices with the cost of labelling them differently."""
    edges, last_child = [], {}
    for index, block in enumerate(blocks):
        if index:
            edges.append(
                (index - 1, index, NEIGHBOUR_COST / max(block.distance - 1, 1) ** 2)
            )
        sibling = last_child.get(block.element.parent, index - 1)
        if sibling < index - 1:
            edges.append((sibling, index, SIBLING_COST))
        last_child[block.element.parent] = index
    return edges


def select_content_blocks(
    log_odds: list[float], edges: list[tuple[int, int, float]]
) -> list[int]:
    """Return the content block indices of the minimum-cost labelling; ties favour fewer blocks."""
    source, sink = len(log_odds), len(log_odds) + 1
    network = FlowNetwork(len(log_odds) + 2)
    for block, logit in enumerate(log_odds):
        endpoints = (source, block) if logit > 0 else (block, sink)
        network.connect(*endpoints, round(abs(logit) * CAPACITY_SCALE))
    for first, second, cost in edges:
        capacity = round(cost * CAPACITY_SCALE)
        network.connect(first, second, capacity, back=capacity)
    return sorted(network.minimum_cut(source, sink) - {source})


def _extract_page_text(html: str, weights: np.ndarray) -> str:
    page = Page(html)
    regions, features = extract_block_features(page)
    content = select_content_blocks(
        (regions + features @ weights).tolist(), build_smoothness_edges(page.blocks)
    )
    return "\n".join(page.blocks[index].text for index in content)


def _extract_labelled_blocks(html: str, limit: int) -> np.ndarray:
    """Return up to ``limit`` rows of label and features for article and marked boilerplate blocks."""
    regions, features = extract_block_features(Page(html))
    is_content = regions == Region.ARTICLE.value
    rows = np.column_stack([is_content, features])[
        is_content | (regions == Region.BOILERPLATE.value)
    ]
    return rows[:: len(rows) // limit + 1]
