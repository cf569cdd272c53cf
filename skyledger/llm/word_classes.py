"""Word classes for hierarchical softmax, which factors a large softmax into a few small ones."""

from collections.abc import Iterator

import numpy as np


class ClassTree:
    """A Huffman tree over hashed words. Each internal node is a class with ``arity`` children.

    Words are hashed into a power-of-two number of buckets. Frequent words are near the root, so the
    average path length per token stays short regardless of vocabulary size.
    """

    def __init__(self, weights: np.ndarray, arity: int):
        """Build the tree from ``weights``, which holds a positive weight for each hash bucket."""
        self._shift = 65 - len(weights).bit_length()
        weights = np.append(
            weights, np.zeros((1 - len(weights)) % (arity - 1), weights.dtype)
        )
        self._first_class = len(weights)
        num_classes = (len(weights) - 1) // (arity - 1)
        self._seats = np.full(len(weights) + num_classes, -1, np.int32)
        self.log_priors = np.zeros((num_classes, arity), np.float32)
        nodes = np.arange(len(weights), dtype=np.int32)
        num_built = 0
        while num_built < num_classes:
            order = np.argsort(weights, stable=True)
            weights, nodes = weights[order], nodes[order]
            # Nodes no heavier than the first new class are merged ahead of it, so batch them.
            num_new = np.searchsorted(weights, weights[:arity].sum(), "right") // arity
            new_classes = np.arange(num_built, num_built + num_new, dtype=np.int32)
            num_merged = num_new * arity
            child_weights = weights[:num_merged].reshape(num_new, arity)
            class_weights = child_weights.sum(axis=1, keepdims=True)
            self._seats[nodes[:num_merged]] = num_built * arity + np.arange(num_merged)
            self.log_priors[new_classes] = np.log(
                np.maximum(child_weights / class_weights, 1e-30)
            )
            weights = np.append(weights[num_merged:], class_weights)
            nodes = np.append(nodes[num_merged:], self._first_class + new_classes)
            num_built += num_new

    def choices(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (active token indices, class ids, child indices) at each step from leaf to root."""
        token_indices = np.arange(len(hashes))
        slots = self._seats[(hashes >> self._shift).view(np.int64)]
        while len(token_indices):
            class_ids, child_indices = np.divmod(slots, self.log_priors.shape[1])
            yield token_indices, class_ids, child_indices
            slots = self._seats[self._first_class + class_ids]
            token_indices = token_indices[slots >= 0]
            slots = slots[slots >= 0]
