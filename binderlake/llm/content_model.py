"""A conditional random field (CRF) over the DOM tree that labels each node as main content or boilerplate.

Each edge has a pairwise potential for every combination of parent and child states, computed from the
child's features. Each node also has a unary potential, scaled by its share of the page's text so that
the evidence at each depth stays bounded regardless of node count. Upward and downward sum-product passes
give exact marginals, which are used for extraction and as expected counts during training.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

import numpy as np

from binderlake.llm.dom import Forest, Hint, Kind, Naming
from binderlake.llm.fitting import minimize

_LENGTH_BINS = (1, 12, 30, 80, 200, 600)
_LINK_SHARE_BINS = (0.01, 0.2, 0.5, 0.8)
_LEAF_BINS = (1, 2, 3, 6)
_CONTAINERS = (Kind.BOX, Kind.SECTION, Kind.CELL, Kind.FORM)


class Features(NamedTuple):
    """Each node's active feature indices (one per group) and share of the page's text, plus the feature count."""

    active: np.ndarray
    count: int
    share: np.ndarray


class Beliefs(NamedTuple):
    """Per-node marginals, probabilities conditioned on each parent state, and the log partition function."""

    content: np.ndarray
    given_parent: np.ndarray
    log_partition: float


def sum_product(forest: Forest, pairwise: np.ndarray, unary: np.ndarray) -> Beliefs:
    """Run exact inference on the log potentials ``pairwise[parent state, state, node]`` and ``unary[node]``.

    Unary potentials apply to the content state. Each root has a virtual parent fixed to that state.
    """
    subtree_scores = np.stack([np.zeros_like(unary), unary])
    messages = np.zeros_like(subtree_scores)
    roots = np.flatnonzero(forest.depth == 0)
    for level in [*reversed(forest.levels), roots]:
        messages[:, level] = np.logaddexp(
            *(
                pairwise[:, state, level] + subtree_scores[state, level]
                for state in (0, 1)
            )
        )
        if level is not roots:
            for state in (0, 1):
                np.add.at(
                    subtree_scores[state], forest.parent[level], messages[state, level]
                )

    given_parent = np.exp(pairwise[:, 1] + subtree_scores[1] - messages)
    marginals = given_parent[1].copy()
    for level in forest.levels:
        parent_marginals = marginals[forest.parent[level]]
        marginals[level] = (1 - parent_marginals) * given_parent[
            0, level
        ] + parent_marginals * given_parent[1, level]
    return Beliefs(marginals, given_parent, messages[1, roots].sum())


def predict_content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the probability that each node contains main content."""
    return sum_product(
        forest, *_compute_log_potentials(extract_node_features(forest), weights)
    ).content


def fit_weights(forest: Forest, is_content_leaf: np.ndarray) -> np.ndarray:
    """Fit weights by regularized maximum likelihood. An element is content if any descendant text node is."""
    features = extract_node_features(forest)
    nodes = np.arange(len(forest.kind))
    states = np.zeros(len(nodes), int)
    states[forest.kind == Kind.TEXT] = is_content_leaf
    states = (forest.subtree_sums(states) > 0).astype(int)
    is_root = forest.depth == 0
    parent_states = np.where(is_root, 1, states[forest.parent])

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        pairwise, unary = _compute_log_potentials(features, weights)
        beliefs = sum_product(forest, pairwise, unary)
        prior = np.exp(pairwise[:, 1])
        parent_marginals = np.where(is_root, 1, beliefs.content[forest.parent])
        expected = np.stack([1 - parent_marginals, parent_marginals]) * (
            beliefs.given_parent - prior
        )
        observed = np.stack([1 - parent_states, parent_states]) * (states - prior)
        node_grads = [
            *(expected - observed),
            (beliefs.content - states) * features.share,
        ]
        gradient = [
            sum(np.bincount(group, grad, features.count) for group in features.active)
            for grad in node_grads
        ]
        return beliefs.log_partition - pairwise[
            parent_states, states, nodes
        ].sum() - unary @ states, np.ravel(gradient)

    return minimize(
        compute_loss_and_gradient, 3 * features.count, penalty=0.2, steps=80
    )


def extract_node_features(forest: Forest) -> Features:
    """Extract markup, text length, link density and position features per node. The text's words are not used."""
    letters = forest.subtree_sums(forest.letters)
    leaves = forest.subtree_sums(forest.kind == Kind.TEXT)
    text_share = letters / np.maximum(letters[forest.depth == 0][forest.page], 1)
    # Some sites wrap the entire page in a form, in which case the tag carries no signal.
    wraps_page = (forest.kind == Kind.FORM) & (text_share > 0.9) & (leaves > 3)
    # An id or class that may name a topic is not used as a layout hint. It gets a separate, learned feature.
    is_topical = _may_name_topic(forest)
    topic = (forest.hint * is_topical, len(Hint))
    naming = (forest.naming * is_topical, len(Naming))
    forest = replace(
        forest,
        kind=np.where(wraps_page, Kind.BOX, forest.kind),
        hint=forest.hint * ~is_topical,
    )
    kind = forest.kind
    hint = forest.hint
    parent = forest.parent
    link_density = forest.subtree_sums(forest.link_letters) / np.maximum(letters, 1)
    in_article = forest.path_sums((kind == Kind.ARTICLE) | (hint == Hint.CONTENT)) > 0
    is_header = (kind == Kind.HEADER) | (hint == Hint.HEADER)
    boilerplate_depth = forest.path_sums(
        (kind > Kind.HEADER) | (hint > Hint.HEADER) | is_header & ~in_article
    )
    is_container = (
        np.isin(kind, _CONTAINERS)
        & ((leaves > 1) | (hint == Hint.CONTENT))
        & ~is_header
    )
    core, title = _find_core_and_title(
        forest, is_container, boilerplate_depth, in_article
    )
    zone, contains_core = _assign_zones(forest, core, title)
    # When an article is split across sibling containers, they share the style of the one containing the core.
    core_style = np.full(len(kind), -1)
    core_style[parent[contains_core & (forest.depth > 0)]] = forest.style[
        contains_core & (forest.depth > 0)
    ]
    _, sibling_group = np.unique(parent << 32 | forest.style, return_inverse=True)
    sibling_share = np.bincount(sibling_group, letters)[sibling_group] / np.maximum(
        letters[parent], 1
    )

    def bucketize(values: np.ndarray, bins: tuple) -> tuple[np.ndarray, int]:
        return np.digitize(values, bins), len(bins) + 1

    tag = (kind, len(Kind))
    layout_hint = (hint, len(Hint))
    in_boilerplate = (boilerplate_depth > boilerplate_depth[core], 2)
    link_bin = bucketize(link_density, _LINK_SHARE_BINS)
    length_bin = bucketize(letters, _LENGTH_BINS)
    leaf_bin = bucketize(leaves, _LEAF_BINS)
    sibling_share_bin = bucketize(sibling_share, (0.2, 0.5))
    has_control = forest.subtree_sums(kind == Kind.CONTROL) > 0, 2
    has_core_style = forest.style == core_style[parent], 2
    parent_in_article = (in_article[parent], 2)
    has_paragraph = (np.bincount(parent, kind == Kind.PARAGRAPH, len(kind)) > 0, 2)
    feature_groups = [
        [],
        *(
            [feature]
            for feature in (
                tag,
                layout_hint,
                in_boilerplate,
                zone,
                link_bin,
                length_bin,
            )
        ),
        *(
            [zone, feature]
            for feature in (
                tag,
                layout_hint,
                in_boilerplate,
                link_bin,
                leaf_bin,
                has_control,
                has_core_style,
            )
        ),
        *(
            [tag, feature]
            for feature in (link_bin, sibling_share_bin, (kind[parent], len(Kind)))
        ),
        *([zone, feature, parent_in_article] for feature in (tag, has_core_style)),
        *(
            [naming, feature, parent_in_article]
            for feature in (tag, link_bin, has_paragraph)
        ),
        [topic],
    ]
    active_indices, num_features = [], 0
    for group in feature_groups:
        cross_index = np.zeros(len(kind), int)
        cross_cardinality = 1
        for values, cardinality in group:
            cross_index = cross_index * cardinality + values
            cross_cardinality = cross_cardinality * cardinality
        active_indices.append(num_features + cross_index)
        num_features += cross_cardinality
    return Features(np.array(active_indices), num_features, text_share)


def _may_name_topic(forest: Forest) -> np.ndarray:
    """Flag nodes whose hint comes from an id or class that may name a topic, such as an id derived from a heading."""
    in_article = (
        forest.path_sums((forest.kind == Kind.ARTICLE) | (forest.hint == Hint.CONTENT))
        > 0
    )
    is_anchor = (forest.naming == Naming.ID) & np.isin(
        forest.kind, (Kind.SECTION, Kind.HEADING, Kind.TITLE)
    )
    topical_if_in_article = (forest.naming == Naming.MIXED_CLASS) | is_anchor & (
        forest.hint != Hint.COMMENTS
    )
    return (forest.hint > Hint.CONTENT) & (
        (forest.naming == Naming.MIXED_ID) | in_article & topical_if_in_article
    )


def _compute_log_potentials(
    features: Features, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    *scores_by_parent_state, unary = (
        row.take(features.active).sum(axis=0) for row in weights.reshape(3, -1)
    )
    log_odds = np.array(scores_by_parent_state)
    log_prob_boilerplate = -np.logaddexp(0, log_odds)
    return (
        np.stack([log_prob_boilerplate, log_prob_boilerplate + log_odds], axis=1),
        unary * features.share,
    )


def _find_core_and_title(
    forest: Forest,
    is_container: np.ndarray,
    boilerplate_depth: np.ndarray,
    in_article: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each node, its page's core (the container with the highest prose score) and the core's title."""
    kind = forest.kind
    page = forest.page
    nodes = np.arange(len(forest.kind))
    container = forest.path_sums(
        nodes * (is_container | (kind == Kind.ARTICLE) | (kind == Kind.ROOT)),
        np.maximum,
    )
    prose_score = np.bincount(
        container,
        (forest.letters - forest.link_letters) * 0.001**boilerplate_depth,
        len(nodes),
    )
    has_title = (
        np.bincount(
            container,
            (kind == Kind.TITLE) & (boilerplate_depth == boilerplate_depth[container]),
            len(nodes),
        )
        > 0
    )
    core = _argmax_per_page(
        prose_score
        * np.where(in_article, 8, 1)
        * np.where(has_title, 8, 1 + 2 * has_title[forest.parent]),
        page,
    )

    in_core = forest.path_sums(nodes == core) > 0
    is_title = (
        (kind == Kind.TITLE)
        & (boilerplate_depth <= boilerplate_depth[core])
        & (in_core | (nodes < core))
    )
    title = _argmax_per_page(is_title * (in_core + 1 / (1 + abs(nodes - core))), page)
    return core, np.where(is_title[title], title, core)


def _assign_zones(
    forest: Forest, core: np.ndarray, title: np.ndarray
) -> tuple[tuple[np.ndarray, int], np.ndarray]:
    """Return each node's zone relative to the core and title, the zone count, and whether it contains the core."""
    page = forest.page
    nodes = np.arange(len(forest.kind))
    in_core, contains_core = (
        sum_fn(nodes == core) > 0 for sum_fn in (forest.path_sums, forest.subtree_sums)
    )
    in_title, contains_title = (
        sum_fn(nodes == title) > 0 for sum_fn in (forest.path_sums, forest.subtree_sums)
    )
    in_common_ancestor = (
        forest.path_sums(
            nodes
            == _argmax_per_page(forest.depth * (contains_core & contains_title), page)
        )
        > 0
    )
    zone_masks = [
        contains_core,
        in_title | contains_title,
        nodes < title,
        in_core,
        nodes < core,
        in_common_ancestor,
    ]
    zone_masks.append(forest.parent == forest.parent[core])
    return (
        np.select(zone_masks, range(len(zone_masks)), len(zone_masks)),
        len(zone_masks) + 1,
    ), contains_core


def _argmax_per_page(scores: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Return, for each node, the index of the highest-scoring node on its page. Ties go to the first node."""
    return np.lexsort((-scores, page))[np.searchsorted(page, page)]
