"""Word segmentation lattices over a byte-level vocabulary, with forward-backward inference."""

import base64
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.runs import run_offsets, positions_in_runs


class Vocabulary:
    """A token trie. Transitions are encoded as ``256 * node + byte``, and ``steps[i]`` leads to node ``i + 1``."""

    def __init__(self, pieces: list[bytes]):
        # Include every single byte as a token so that any text can be segmented.
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        nodes, transitions = {b"": 0}, []
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    transitions.append(256 * nodes[piece[: end - 1]] + piece[end - 1])
                    nodes[piece[:end]] = len(transitions)
        self.steps = pa.array(transitions, pa.int32())
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` rank file, which has one base64-encoded token per line."""
    with open(path, "rb") as lines:
        return Vocabulary(
            [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
        )


class Lattice:
    """A graph of all token matches in a batch of words, each prefixed with a space.

    A word has a state before each byte and a final state. Each edge goes from ``source`` to ``target``
    and is labeled with a ``piece``. Edges are sorted into wavefronts by end position within the word and
    by length, so the edges of one wavefront share no states and can be processed in one vectorized step.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        state_counts = pc.binary_length(words).to_numpy().astype(np.int64) + 2
        content = np.frombuffer(b" " + b"\0 ".join(word_bytes) + b"\0", np.uint8)
        offsets = run_offsets(state_counts)
        positions = positions_in_runs(state_counts)
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        self.word = np.repeat(np.arange(len(words)), state_counts)
        is_final = np.zeros(len(positions), bool)
        is_final[self.last] = True

        start = np.flatnonzero(~is_final)
        node = np.zeros(len(start), np.int32)
        length = 0
        edges = [np.zeros((3, 0), np.int64)]
        while len(start):
            transition = pa.array(256 * node + content[start + length])
            node = (
                pc.index_in(transition, vocabulary.steps).fill_null(-1).to_numpy() + 1
            )
            length = length + 1
            piece = vocabulary.piece_at[node]
            edges.append(np.stack([start, start + length, piece])[:, piece >= 0])
            can_extend = (node > 0) & ~is_final[start + length]
            start, node = start[can_extend], node[can_extend]
        source, target, piece = np.concatenate(edges, axis=1)
        wavefront_keys = positions[target] * (length + 1) + target - source
        order = np.argsort(wavefront_keys)
        self.source = source[order]
        self.target = target[order]
        self.piece = piece[order]
        split_points = np.flatnonzero(np.diff(wavefront_keys[order])) + 1
        self._waves = [
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(order)])
        ]

    def _sweep(
        self,
        weights: np.ndarray,
        initial_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        wavefronts,
    ):
        log_sums = np.full((len(self.word), *weights.shape[1:]), -np.inf)
        log_sums[initial_states] = 0
        for wavefront in wavefronts:
            path_scores = log_sums.take(sources[wavefront], axis=0) + weights[wavefront]
            log_sums[targets[wavefront]] = np.logaddexp(
                log_sums.take(targets[wavefront], axis=0), path_scores
            )
        return log_sums

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's marginal log-likelihoods from a token-by-language matrix using the forward algorithm."""
        return self._sweep(
            log_probabilities[self.piece],
            self.first,
            self.source,
            self.target,
            self._waves,
        )[self.last]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability from per-edge log probabilities using forward-backward."""
        forward = self._sweep(
            weights, self.first, self.source, self.target, self._waves
        )
        backward = self._sweep(
            weights, self.last, self.target, self.source, reversed(self._waves)
        )
        log_normalizer = forward[self.last][self.word[self.source]]
        return np.exp(
            forward[self.source] + weights + backward[self.target] - log_normalizer
        )
