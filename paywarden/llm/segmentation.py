"""Subword segmentation lattices and marginal probabilities over all segmentations of a text.

Texts are split into spans, mostly words, at byte pairs that occur in no vocabulary piece. Since no piece can cross
these boundaries, a text's likelihood is the product of its spans' likelihoods. Each distinct span is computed once.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Vectorize across spans while at least this many have bytes left. Below that, processing edges sequentially is faster.
MIN_VECTORIZED_SPANS = 32

_END_OF_SPAN = 256

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of spans. Nodes are byte boundaries, from `firsts` to `lasts` for each span.

    `edges` holds batches of (source, target, piece ID) in topological order: a node's incoming edges precede its
    outgoing edges. `tail` holds the remaining edges of the longest spans, sorted by source node.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    edges: Sequence[Edges]
    tail: Edges

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each span's log-likelihood, marginalized over all its segmentations."""
        return self._forward(log_probs)[self.lasts]

    def expected_counts(
        self, log_probs: np.ndarray, span_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by `span_counts`."""
        forward = self._forward(log_probs)
        backward = self._backward(log_probs)
        backward += np.repeat(
            np.log(span_counts) - forward[self.lasts], self.lasts - self.firsts + 1
        )
        src, dst, piece_ids = map(np.concatenate, zip(*self.edges, self.tail))
        edge_counts = np.exp(forward[src] + log_probs[piece_ids] + backward[dst])
        return np.bincount(piece_ids, edge_counts, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, returning the total log probability of paths from the span start to each node."""
        log_sums = self._starting_at(self.firsts)
        for src, dst, piece_ids in self.edges:
            _accumulate_vectorized(log_sums, src, dst, log_probs.take(piece_ids))
        src, dst, piece_ids = self.tail
        _accumulate_sequential(log_sums, src, dst, log_probs.take(piece_ids))
        return log_sums

    def _backward(self, log_probs: np.ndarray) -> np.ndarray:
        log_sums = self._starting_at(self.lasts)
        src, dst, piece_ids = (column[::-1] for column in self.tail)
        _accumulate_sequential(log_sums, dst, src, log_probs.take(piece_ids))
        for src, dst, piece_ids in reversed(self.edges):
            _accumulate_vectorized(log_sums, dst, src, log_probs.take(piece_ids))
        return log_sums

    def _starting_at(self, start_nodes: np.ndarray) -> np.ndarray:
        log_sums = np.full(self.lasts[-1] + 1, -np.inf)
        log_sums[start_nodes] = 0
        return log_sums


def _accumulate_vectorized(
    log_sums: np.ndarray, src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> None:
    log_sums[dst] = np.logaddexp(log_sums.take(dst), log_sums.take(src) + weights)


def _accumulate_sequential(
    log_sums: np.ndarray, src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> None:
    values = memoryview(log_sums)
    for source, target, weight in zip(*map(memoryview, (src, dst, weights))):
        low, high = sorted((values[target], values[source] + weight))
        values[target] = high + math.log1p(math.exp(low - high))


class Segmenter:
    """Trie-based segmenter. The vocabulary must include a piece for every single byte."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._children = np.zeros(
            (len(nodes), _END_OF_SPAN + 1), np.min_scalar_type(len(nodes))
        )
        parents, symbols = zip(
            *((nodes[prefix[:-1]], prefix[-1]) for prefix in prefixes[1:])
        )
        self._children[parents, symbols] = np.arange(1, len(nodes))
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._is_gap = np.ones(1 << 16, bool)
        self._is_gap[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = False

    def spans(self, texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded spans and return them with the index of each text's first span.

        Texts are normalized to match the vocabulary: lowercase, with a single space before each word.
        """
        encoded = [f" {' '.join(text.lower().split())}".encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_starts = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.pad(
            self._is_gap[data[:-1].astype(np.uint16) << 8 | data[1:]], 1
        )
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        spans = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return spans.dictionary_encode(), np.searchsorted(offsets, text_starts[:-1])

    def lattice(self, spans: pa.Array) -> Lattice:
        """Build the lattice by traversing the trie from every position, vectorized across spans."""
        span_bytes = spans.to_pylist()
        ends = np.cumsum(list(map(len, span_bytes)), dtype=np.int32)
        symbols = np.insert(
            np.frombuffer(b"".join(span_bytes), np.uint8).astype(np.uint16),
            ends,
            _END_OF_SPAN,
        )
        last_nodes = ends + np.arange(len(ends), dtype=np.int32)
        first_nodes = np.insert(last_nodes[:-1] + 1, 0, 0)
        edges, starts = [], first_nodes
        while len(starts) >= MIN_VECTORIZED_SPANS:
            edges += self._pieces_from(starts, symbols)
            starts = starts[symbols.take(starts + 1) != _END_OF_SPAN] + 1
        remaining = np.concatenate(
            [
                starts[:0],
                *map(
                    np.arange, starts, last_nodes[np.searchsorted(last_nodes, starts)]
                ),
            ]
        )
        tail = np.hstack(
            [np.empty((3, 0), np.int32), *self._pieces_from(remaining, symbols)],
            dtype=np.int32,
        )
        return Lattice(
            first_nodes, last_nodes, edges, tuple(tail[:, np.argsort(tail[0])])
        )

    def _pieces_from(self, starts: np.ndarray, symbols: np.ndarray) -> Iterator[Edges]:
        """Yield the outgoing edges of the given positions, one batch per piece length."""
        src = starts
        dst = starts
        nodes = np.zeros(len(starts), np.intp)
        while len(src):
            nodes = self._children[nodes, symbols.take(dst)]
            active = np.flatnonzero(nodes)
            src = src[active]
            dst = dst[active] + 1
            nodes = nodes[active]
            piece_ids = self._piece_at.take(nodes)
            matches = np.flatnonzero(piece_ids >= 0)
            yield src[matches], dst[matches], piece_ids[matches]
