"""Vectorized feature extraction and score decoding for the DOM nodes of a batch of pages."""

from collections.abc import Sequence

import numpy as np

from peakrisk.llm.batches import lengths_to_offsets
from peakrisk.llm.dom import NODE_FIELDS, NODE_FLAGS, Dom

# Parent features appended to each node's feature vector.
_PARENT_FEATURES = (
    "page_share",
    "link_density",
    "paragraph_share",
    "is_core",
    "holds_core",
    "holds_headline",
    "holds_article",
    "holds_content",
    "header_tag",
    "list_tag",
    "table_tag",
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class NodeBatch:
    """The nodes of several pages, indexed consecutively across the batch. A root is its own parent.

    Only roots and nodes with a sibling are scored (``choices``); a node without siblings inherits its parent's
    prediction. Nodes without text are not counted as children.
    """

    def __init__(self, pages: Sequence[Dom]):
        node_counts = [len(page.nodes) for page in pages]
        self.bounds = lengths_to_offsets(node_counts)
        self._own = dict(
            zip(
                NODE_FIELDS, np.array([node for page in pages for node in page.nodes]).T
            )
        )
        self._number, self._root = np.arange(self.bounds[-1]), np.repeat(
            self.bounds[:-1], node_counts
        )
        self._parent, self._end = (
            self._own["parent"] + self._root,
            self._own["end"] + self._root,
        )
        self._chars = self.below(self._own["chars"])
        self._is_child = (self._chars > 0) & (self._number != self._root)
        self._siblings = self._of_children(1)[self._parent]
        self.choices = np.flatnonzero(
            (self._chars > 0) & (~self._is_child | (self._siblings > 1))
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self._end] - prefix_sums[:-1]

    def _above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes on the path from the root to each node, inclusive."""
        return np.cumsum(
            flags - np.bincount(self._end[flags], minlength=len(flags) + 1)[:-1]
        )

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that start before each node on the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self._root]

    def _of_children(self, values: np.ndarray | int) -> np.ndarray:
        return np.bincount(self._parent, values * self._is_child, len(self._parent))

    def _is_greatest(self, values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Flag the first node with the maximum value in each group."""
        order = np.lexsort((-values, groups))
        flags = np.zeros(len(values), bool)
        flags[order[np.diff(groups[order], prepend=-1) != 0]] = True
        return flags

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node in ``choices``."""
        features = {
            name: self._own["marks"] & bit != 0 for name, bit in NODE_FLAGS.items()
        }
        features |= self._densities(features)
        features |= self._landmarks(features)
        features |= self._among_siblings(features)
        parent_features = [features[name][self._parent] for name in _PARENT_FEATURES]
        return np.column_stack(
            [values[self.choices] for values in (*features.values(), *parent_features)]
        ).astype(np.float32)

    def _densities(self, flags: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        own_prose_chars = self._own["chars"] - self._own["link_chars"]
        prose_chars = self.below(own_prose_chars)
        num_blocks = self.below(flags["text"])
        # A paragraph is a child with one text block. A page's core is the element with the most, weighted by length.
        paragraph_chars = self._of_children(prose_chars * (num_blocks == 1))
        core_score = self._of_children(np.sqrt(prose_chars) * (num_blocks == 1)) * (
            num_blocks > 1
        )
        return {
            "depth": self._own["depth"],
            "prose": prose_chars,
            "blocks": num_blocks,
            "page_share": _safe_ratio(prose_chars, prose_chars[self._root]),
            "share_before": _safe_ratio(
                self._before(own_prose_chars), prose_chars[self._root]
            ),
            "share_after": _safe_ratio(
                prose_chars[self._root] - self._before(own_prose_chars) - prose_chars,
                prose_chars[self._root],
            ),
            "link_density": 1 - _safe_ratio(prose_chars, self._chars),
            "linked_blocks": _safe_ratio(
                self.below(self._own["link_chars"] > 0), num_blocks
            ),
            "text_density": _safe_ratio(prose_chars, self._end - self._number),
            "block_length": _safe_ratio(self._chars, num_blocks),
            "short_blocks": _safe_ratio(
                self.below(flags["text"] & (self._own["chars"] < 40)), num_blocks
            ),
            "stop_density": _safe_ratio(self.below(self._own["stops"]), self._chars),
            "nesting": _safe_ratio(
                self.below(self._own["depth"] * flags["text"]), num_blocks
            )
            - self._own["depth"],
            "controls": self.below(self._own["controls"]),
            "headings": self.below(flags["heading_tag"]),
            "paragraph_share": _safe_ratio(paragraph_chars, prose_chars),
            "tagged_share": _safe_ratio(
                self.below(own_prose_chars * flags["paragraph_tag"][self._parent]),
                prose_chars,
            ),
            "is_core": self._is_greatest(core_score, self._root),
        }

    def _landmarks(self, base_features: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Compute each node's position relative to page landmarks such as the headline and the article."""
        boilerplate_flags = (
            "furniture_tag",
            "form_tag",
            "header_tag",
            "furniture_name",
            "comment_name",
            "header_name",
        )
        is_boilerplate = np.any(
            [base_features[flag] for flag in boilerplate_flags], axis=0
        )
        in_boilerplate = (
            self._above(
                is_boilerplate & (self.below(base_features["headline_tag"]) == 0)
            )
            > 0
        )
        landmarks = {
            "core": base_features["is_core"],
            "headline": base_features["headline_tag"]
            & (base_features["link_density"] < 1),
            "article": (base_features["article_tag"] | base_features["main_tag"])
            & ~in_boilerplate,
            "content": base_features["content_name"] & ~in_boilerplate,
        }
        features = {
            "apart_share": _safe_ratio(
                self.below(self._own["chars"] * in_boilerplate), self._chars
            )
        }
        for name, flags in landmarks.items():
            subtree_count = self.below(flags)
            ancestor_count = self._above(flags) - flags
            prior_count = self._before(flags)
            features |= {
                f"holds_{name}": subtree_count,
                f"inside_{name}": ancestor_count,
                f"after_{name}": prior_count - ancestor_count,
                f"before_{name}": subtree_count[self._root]
                - prior_count
                - subtree_count,
            }
        return features

    def _among_siblings(
        self, base_features: dict[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        prose_chars = base_features["prose"]
        parent = self._parent
        _, group_ids = np.unique(
            parent * (self._own["signature"].max() + 1) + self._own["signature"],
            return_inverse=True,
        )
        max_child_chars = np.zeros_like(prose_chars)
        np.maximum.at(max_child_chars, parent, prose_chars * self._is_child)
        features = {
            "siblings": self._siblings * self._is_child,
            "parent_share": _safe_ratio(prose_chars, prose_chars[parent]),
            "largest_share": _safe_ratio(prose_chars, max_child_chars[parent]),
            "alike": np.bincount(group_ids, self._is_child)[group_ids],
            "alike_share": _safe_ratio(
                np.bincount(group_ids, prose_chars * self._is_child)[group_ids],
                prose_chars[parent],
            ),
        }
        # Comments and teasers appear as siblings that share a signature and each have several blocks.
        is_card = (features["alike"] > 1) & (base_features["blocks"] > 1)
        features["card_share"] = _safe_ratio(
            self._of_children(prose_chars * is_card), prose_chars
        )

        children = np.flatnonzero(self._is_child)
        children = children[np.argsort(parent[children], kind="stable")]
        same_parent = parent[children[:-1]] == parent[children[1:]]
        left_nodes = children[:-1][same_parent]
        right_nodes = children[1:][same_parent]
        for side, nodes, neighbours in (
            ("previous", right_nodes, left_nodes),
            ("next", left_nodes, right_nodes),
        ):
            for name in ("prose", "link_density", "paragraph_tag", "holds_headline"):
                features[f"{side}_{name}"] = np.full(len(parent), -1.0)
                features[f"{side}_{name}"][nodes] = base_features[name][neighbours]
        return features

    def examples(self, is_main: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return training features and labels for the classifier behind :meth:`decode`, given the main text nodes."""
        has_main_text = self.below(is_main) > 0
        train_mask = (has_main_text[self._parent] | ~self._is_child)[self.choices]
        return self.features()[train_mask], has_main_text[self.choices][train_mask]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes to keep.

        ``margins`` are the log-odds that each node in ``choices`` contains main text, given that its parent does.
        The result is consistent with the tree: dropping a node prunes its subtree. Since a kept element's main text is
        in its children, their probabilities are conditioned on at least one containing some, and the highest-scoring
        child is always kept.
        """
        log_odds = np.full(len(self._parent), -np.inf)
        log_odds[self._is_child] = 0
        log_odds[self.choices] = margins
        log_prob_empty = -np.logaddexp(0, log_odds)
        prob_any_sibling = np.where(
            self._is_child,
            -np.expm1(self._of_children(log_prob_empty))[self._parent],
            1,
        )
        is_best_child = (
            self._is_greatest(np.where(self._is_child, log_odds, -np.inf), self._parent)
            & self._is_child
        )
        is_selected = is_best_child | (
            -np.expm1(log_prob_empty) >= 0.5 * prob_any_sibling
        )
        return self._above(~is_selected) == 0
