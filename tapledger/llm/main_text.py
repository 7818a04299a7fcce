"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node is classified as content or boilerplate, with a unary potential from its features and a pairwise
potential linking it to its parent. One upward and one downward pass of sum-product belief propagation give exact
marginals, so a short line inside an article is kept while a long advert is dropped based on its position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tapledger.llm.arrays import prefix_sums
from tapledger.llm.frames import bounded_sample, map_text_chunks, with_struct_fields
from tapledger.llm.page_tree import MARKUP_FEATURES, PRIOR_WEIGHTS, PageTree

# Prior log potentials, indexed by parent state and then child state.
_PRIOR_PAIRWISE_POTENTIALS = ((0.0, -1.0), (-1.5, 0.0))
_LEARNING_RATE = 0.3
_TRAINING_STEPS = 40


class _Forest:
    """A batch of page trees flattened into arrays, so that message passing is vectorized per depth level."""

    def __init__(self, pages: Sequence[PageTree]) -> None:
        self.bounds = prefix_sums(np.array([len(page.nodes) for page in pages]))
        self.features = np.array(
            [row for page in pages for row in page.features()], float
        )
        parents, depths = [], []
        for offset, page in zip(self.bounds.tolist(), pages):
            for node in page.nodes:
                parents.append(offset + node.parent)
                depths.append(depths[parents[-1]] + 1 if node.parent >= 0 else 0)
        self.parents = np.array(parents)
        self.children = np.flatnonzero(depths)
        self._levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )[1:-1]

    def sum_product(
        self, unary: np.ndarray, pairwise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's content probability and the expected count of each parent-child state pair.

        ``unary`` holds each node's own log odds. Messages are also log odds.
        """
        inside = unary.copy()
        upward = np.zeros(len(unary))
        outside = np.zeros(len(unary))
        for level in reversed(self._levels):
            upward[level] = _compute_message(inside[level], pairwise)
            np.add.at(inside, self.parents[level], upward[level])
        beliefs = inside.copy()
        for level in self._levels:
            outside[level] = beliefs[self.parents[level]] - upward[level]
            beliefs[level] += _compute_message(outside[level], pairwise.T)
        parent_probs = _sigmoid(beliefs[self.parents[self.children]])
        child_given_parent = _sigmoid(
            inside[self.children] + pairwise[:, 1:] - pairwise[:, :1]
        )
        content_counts = (
            np.array([1 - parent_probs, parent_probs]) * child_given_parent
        ).sum(1)
        return (
            _sigmoid(beliefs),
            np.array(
                [
                    [(1 - parent_probs).sum(), parent_probs.sum()] - content_counts,
                    content_counts,
                ]
            ).T,
        )


class ContentModel:
    """CRF feature weights and pairwise potentials, initialized to their priors."""

    def __init__(self) -> None:
        self.weights = np.array(list(PRIOR_WEIGHTS.values()))
        self.pairs = np.array(_PRIOR_PAIRWISE_POTENTIALS)

    def extract(self, htmls: list[str]) -> tuple[list[str], np.ndarray]:
        """Return each page's main text and the mean probability of its predicted node labels."""
        pages = [PageTree(html) for html in htmls]
        forest = _Forest(pages)
        marginals, _ = forest.sum_product(forest.features @ self.weights, self.pairs)
        content_masks = np.split(marginals > 0.5, forest.bounds[1:-1])
        confidence = np.add.reduceat(
            np.maximum(marginals, 1 - marginals), forest.bounds[:-1]
        ) / np.diff(forest.bounds)
        return [
            "\n".join(page.lines(mask).values())
            for page, mask in zip(pages, content_masks)
        ], confidence.round(9)


def fit_content_model(
    pages: DataFrame,
    *,
    labels: str | None = None,
    sample_pages: int = 500,
    prior_strength: float = 1.0,
) -> ContentModel:
    """Train on the ``html`` of at most ``sample_pages`` sampled pages, with a Gaussian prior on the weights.

    ``labels`` names the column of ground-truth main text, one block per line. If omitted, labels are derived from
    each page's article markup. Every page is used with and without its markup features, so that the model also
    handles pages that lack them. Pages with no label or no main text are ignored; if none remain, returns the prior.
    """
    label_col = col(labels) if labels else lit("")
    training_df = pages.select(
        "html", label_col.alias("known"), when(label_col.isNotNull(), 1).alias("usable")
    )
    sample = bounded_sample(training_df, "usable", "html", sample_pages).collect()
    trees = [
        (PageTree(row.html or ""), row.known if labels else None) for row in sample
    ]
    examples = [
        (page, targets)
        for page, text in trees
        if any(targets := _label_content_nodes(page, text))
    ]
    model, prior = ContentModel(), ContentModel()
    if not examples:
        return model
    forest = _Forest([page for page, _ in examples])
    targets = np.concatenate([targets for _, targets in examples]).astype(int)
    observed = np.bincount(
        2 * targets[forest.parents[forest.children]] + targets[forest.children],
        minlength=4,
    )
    feature_views = forest.features, forest.features * [
        name not in MARKUP_FEATURES for name in PRIOR_WEIGHTS
    ]
    parameters = (model.weights, model.pairs)
    prior_means = (prior.weights, prior.pairs)
    grad_sq_sums = [np.ones_like(param) for param in parameters]
    for features in feature_views * _TRAINING_STEPS:
        marginals, expected = forest.sum_product(features @ model.weights, model.pairs)
        gradients = (targets - marginals) @ features, observed.reshape(2, 2) - expected
        for param, prior_mean, grad_sq_sum, gradient in zip(
            parameters, prior_means, grad_sq_sums, gradients
        ):
            regularized_grad = gradient / len(examples) - prior_strength * (
                param - prior_mean
            )
            grad_sq_sum += regularized_grad**2
            param += _LEARNING_RATE * regularized_grad / np.sqrt(grad_sq_sum)
    return model


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and the model's ``confidence`` in it.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. Nodes with a content probability of exactly 0.5 are excluded. Null, empty or boilerplate-only
    HTML produces an empty string. All rows are preserved, including duplicates, and existing columns with these
    two names are overwritten. Does not shuffle.
    """
    return with_struct_fields(
        pages, map_text_chunks(model.extract, "text string, confidence double", "html")
    )


def _label_content_nodes(page: PageTree, main_text: str | None) -> list[bool]:
    """Label the main text nodes as content, along with their ancestors up to the lowest common ancestor."""
    if main_text is None:
        content_counts = list(map(int, page.marked_runs()))
    else:
        target_lines = set(main_text.split("\n"))
        lines = page.lines([True] * len(page.nodes))
        content_counts = [
            int(lines.get(node.block) in target_lines) for node in page.nodes
        ]
    total = sum(content_counts)
    is_above_lca = [False] * len(content_counts)
    for idx in range(len(content_counts) - 1, 0, -1):
        content_counts[page.nodes[idx].parent] += content_counts[idx]
        is_above_lca[page.nodes[idx].parent] |= (
            content_counts[idx] == total and not page.nodes[idx].text
        )
    return [
        count > 0 and not above_lca
        for count, above_lca in zip(content_counts, is_above_lca)
    ]


def _compute_message(log_odds: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute a node's log-odds message to a neighbour. ``pairwise`` is indexed by neighbour state, then node state."""
    return np.logaddexp(pairwise[1, 0], pairwise[1, 1] + log_odds) - np.logaddexp(
        pairwise[0, 0], pairwise[0, 1] + log_odds
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
