"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each state is a history seen in training, with an arc for every token observed after it. Its failure
arc backs off to the history without its oldest token, weighted by the probability mass reserved for
other tokens. See Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical
Language Models" (ACL 2003).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillhouse.llm.ngram_blocks import END, Block

# The token stream is split into lanes of this length so that NumPy can vectorize across them.
_LANE_TOKENS = 128


@dataclass(frozen=True)
class WittenBellSmoothing:
    """Parameters for Witten-Bell interpolation, with add-one smoothing for unigrams.

    ``P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a)``, where ``a`` is the number of distinct
    tokens following ``h``, estimated by Heaps' law as ``novelty * c(h) ** growth``. The estimate
    needs only counts, so a frequent history's successors are never collected in one task.
    """

    order: int = 3
    novelty: float = 4.0
    growth: float = 0.8


class NgramAutomaton:
    """The model's states and arcs that are reachable from one block of documents.

    ``counts`` holds the corpus-wide count of each distinct n-gram in the block, sorted by key.
    An n-gram's index in that order is its state ID, and the empty history is the last state.
    """

    def __init__(
        self,
        block: Block,
        counts: np.ndarray,
        add_one_total: int,
        smoothing: WittenBellSmoothing,
    ):
        self._order = smoothing.order
        self._n_words = len(block.word_hashes)
        self._root = root = len(counts)
        length, last_token, history, suffix = _build_ngram_structure(
            block, smoothing.order, root
        )

        prior = smoothing.novelty * np.maximum(counts, 1) ** smoothing.growth
        probability = (counts + 1) / add_one_total
        for n in range(2, smoothing.order + 1):
            ngram_ids = np.flatnonzero(length == n)
            history_ids = history[ngram_ids]
            pseudo_counts = prior[history_ids] * probability[suffix[ngram_ids]]
            probability[ngram_ids] = (counts[ngram_ids] + pseudo_counts) / (
                counts[history_ids] + prior[history_ids]
            )
        self._failure_targets = suffix
        self._failure_weights = np.log10(prior / (counts + prior))

        unigram_ids = np.flatnonzero(length == 1)
        unigram_ids = unigram_ids[np.argsort(last_token[unigram_ids])]
        self.word_counts = counts[unigram_ids]
        targets = np.where(length < smoothing.order, np.arange(root), suffix)
        targets[last_token == END] = targets[unigram_ids[END]]
        targets[counts == 0] = root
        # The empty history has an arc for every token, even unseen ones, so backoff terminates.
        arcs = np.flatnonzero((counts > 0) | (length == 1))
        self._arcs = pd.Index(
            history[arcs].astype(np.int64) * self._n_words + last_token[arcs]
        )
        self._targets = targets[arcs]
        self._weights = np.log10(probability[arcs])

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so starting each lane that many
        tokens early reproduces the final state of the previous lane.
        """
        log_probs = np.zeros(len(tokens))
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), self._root)
        for offset in range(1 - self._order, _LANE_TOKENS):
            active_lanes = np.flatnonzero(
                (lane_starts + offset >= 0) & (lane_starts + offset < len(tokens))
            )
            positions = lane_starts[active_lanes] + offset
            states[active_lanes], weights = self._advance(
                states[active_lanes], tokens[positions]
            )
            if offset >= 0:
                log_probs[positions] = weights
        return log_probs

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until an arc matches the token, then take that arc."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._n_words + tokens[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, weights


def _build_ngram_structure(block: Block, order: int, root: int) -> np.ndarray:
    """Return each distinct n-gram's length, last token, and (n-1)-gram prefix and suffix IDs."""
    ngrams = block.ngrams(order)
    _, remaining_ids = np.unique(
        np.concatenate([keys for _, keys in ngrams]), return_inverse=True
    )
    length, last_token, history, suffix = table = np.empty((4, root), np.int32)
    id_ending_at = np.full(len(block.tokens), root)
    for n, (end_positions, _) in enumerate(ngrams, 1):
        ngram_ids = remaining_ids[: len(end_positions)]
        remaining_ids = remaining_ids[len(end_positions) :]
        length[ngram_ids], last_token[ngram_ids] = n, block.tokens[end_positions]
        history[ngram_ids], suffix[ngram_ids] = (
            id_ending_at[end_positions - 1],
            id_ending_at[end_positions],
        )
        id_ending_at[end_positions] = ngram_ids
    return table
