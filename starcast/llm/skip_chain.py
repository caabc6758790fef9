"""A skip-chain conditional random field, decoded by loopy belief propagation.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information Extraction" (2004).
Arrays have one row per label and one column per token or feature. Label 0 is the non-entity ("outside") label.
"""

from dataclasses import dataclass, replace

import numpy as np

from starcast.llm.token_graph import FEATURE_BITS, LATER_MENTION, NEXT, TokenGraph

MAX_ROUNDS = 30
TOLERANCE = 0.05
MAX_SCORE = 20
# Prior log potential for matching labels on a skip edge.
PRIOR_AGREEMENT = 2.0
TRAINING_STEPS = 50
LEARNING_RATE = 0.4
REGULARIZATION = 0.1


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log potentials: unary label-feature ``weights``, and pairwise scores for ``chain`` and ``skip`` edges."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls, graph: TokenGraph, labels: np.ndarray, n_labels: int
    ) -> "SkipChainCrf":
        """Maximize the regularized likelihood of ``labels`` with AdaGrad, approximating marginals with beliefs."""
        used_features, feature_indices = np.unique(graph.features, return_inverse=True)
        graph = replace(graph.linking(labels > 0), features=list(feature_indices))
        shapes = (n_labels, len(used_features)), (n_labels, n_labels)
        priors = [
            *(np.zeros(shape, np.float32) for shape in shapes),
            PRIOR_AGREEMENT * np.eye(n_labels, dtype="f"),
        ]
        params = [prior.copy() for prior in priors]
        grad_sq_sums = [np.full_like(prior, 1e-2) for prior in priors]
        for _ in range(TRAINING_STEPS):
            grads = cls(*params)._slopes(graph, labels)
            for param, prior, grad_sq_sum, grad in zip(
                params, priors, grad_sq_sums, grads, strict=True
            ):
                grad = grad - REGULARIZATION * (param - prior)
                grad_sq_sum += grad**2
                param += LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
        weights = np.zeros((n_labels, 1 << FEATURE_BITS), np.float32)
        weights[:, used_features] = params[0]
        return cls(weights, *params[1:])

    def beliefs(self, graph: TokenGraph) -> np.ndarray:
        """Return the approximate marginal probability of each label for each token.

        When a token is predicted to be an entity, skip edges are added to its other mentions, including lowercase
        ones, and its text is decoded again. Entities found so far are clamped, so that mentions with no contextual
        cue cannot override the mention that has one.
        """
        clamped_labels = np.zeros(len(graph.text), np.intp)
        while True:
            beliefs = self._propagate(graph, clamped_labels)[0]
            linked_graph = graph.linking(beliefs[0] < beliefs.max(axis=0))
            if linked_graph is graph:
                return beliefs
            in_changed_text = np.isin(
                graph.text,
                graph.text[(linked_graph.neighbours != graph.neighbours).any(axis=0)],
            )
            graph, clamped_labels[in_changed_text] = linked_graph, beliefs[
                :, in_changed_text
            ].argmax(axis=0)

    def _propagate(
        self, graph: TokenGraph, clamped_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation and return the beliefs and each token's incoming messages by direction.

        Messages are initialized as if every neighbour had the non-entity label. All tokens send in the first round,
        and afterwards only those whose incoming messages changed, so a text's result is independent of the other
        texts in the batch. Tokens with a nonzero entry in ``clamped_labels`` are fixed to that label.
        """
        n_tokens = len(graph.text)
        scores = sum(self.weights.take(feature, axis=1) for feature in graph.features)
        unary = np.exp(np.maximum(scores - scores.max(axis=0), -MAX_SCORE))
        if clamped_labels is not None:
            unary[:, clamped_labels > 0] = np.eye(len(unary))[
                :, clamped_labels[clamped_labels > 0]
            ]
        edge_potentials = np.exp([self.chain.T, self.chain, self.skip.T, self.skip])
        incoming = np.empty((4, *unary.shape), np.float32)
        for direction, potential in enumerate(edge_potentials):
            has_sender = graph.neighbours[direction ^ 1] < n_tokens
            incoming[direction ^ 1] = np.where(
                has_sender, potential[:, :1] / potential[:, 0].sum(), 1
            )

        beliefs = unary * incoming.prod(axis=0)
        is_active = np.ones(n_tokens, bool)
        for _ in range(MAX_ROUNDS):
            was_active = is_active
            is_active = np.zeros(n_tokens, bool)
            for direction, potential in enumerate(edge_potentials):
                senders = np.flatnonzero(
                    was_active & (graph.neighbours[direction] < n_tokens)
                )
                receivers = graph.neighbours[direction].take(senders)
                messages = potential @ (
                    beliefs.take(senders, axis=1)
                    / incoming[direction].take(senders, axis=1)
                )
                messages /= messages.sum(axis=0)
                ratio = messages / incoming[direction ^ 1].take(receivers, axis=1)
                changed = np.flatnonzero(np.abs(ratio - 1).max(axis=0) > TOLERANCE)
                updated = receivers[changed]
                incoming[direction ^ 1][:, updated] = messages.take(changed, axis=1)
                beliefs[:, updated] = unary.take(updated, axis=1) * incoming.take(
                    updated, axis=2
                ).prod(axis=0)
                is_active[updated] = True
            if not is_active.any():
                break
        return beliefs / beliefs.sum(axis=0), incoming

    def _slopes(self, graph: TokenGraph, labels: np.ndarray) -> list[np.ndarray]:
        """Return the log-likelihood gradient (observed minus expected counts) for each of the three potentials."""
        beliefs, incoming = self._propagate(graph)
        observed = np.eye(len(beliefs))[:, labels]
        features = np.concatenate(graph.features)
        n_features = self.weights.shape[1]
        errors = np.tile(observed - beliefs, len(graph.features))
        grads = [np.array([np.bincount(features, row, n_features) for row in errors])]
        for direction, potential in (
            (NEXT, np.exp(self.chain)),
            (LATER_MENTION, np.exp(self.skip)),
        ):
            src, dst = graph.edges(direction)
            left = beliefs[:, src] / incoming[direction][:, src]
            right = beliefs[:, dst] / incoming[direction ^ 1][:, dst]
            normalizer = (left * (potential @ right)).sum(axis=0)
            grads.append(
                observed[:, src] @ observed[:, dst].T
                - potential * (left / normalizer @ right.T)
            )
        return grads
