"""An LSH forest for maximum inner product search over one shard of vectors.

Each tree is a sorted array of hashes, with one bit per random hyperplane (Bawa et al., 2005).
Vectors are augmented with a coordinate that equalizes their norms, so that a larger inner product
means a smaller angle (Neyshabur and Srebro, 2015). A search stops once any better neighbour would
have been found with the target probability (Aumüller et al., 2019).
"""

from collections.abc import Iterator
from math import cos, inf, pi
from typing import NamedTuple

import numpy as np

from cellmeter.llm.arrays import lengths_to_offsets, expand_ranges, chunk_by_size

BITS = 32

_QUERY_BATCH_SIZE = 64
_ENTRY_BATCH_SIZE = 1 << 18
# Prefixes of up to this many bits use a lookup table instead of binary search.
_DIRECTORY_BITS = 12


class _ScoredCandidates(NamedTuple):
    rows: np.ndarray
    cosines: np.ndarray


class LSHForest:
    """An index of non-zero vectors with unique ids. ``compared`` counts candidates scored so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self.compared = 0
        self._ids, self._vectors = ids, vectors
        norms = _stable_l2_norms(vectors)
        self._points = (vectors / norms.max()).astype(np.float32)
        shape = (trees, vectors.shape[1] + 1, BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        hashes = self._hash(self._points, np.sqrt(1 - (norms / norms.max()) ** 2))
        order = np.argsort(hashes, axis=1)
        # Each hash is prefixed with its tree index, so all trees form one sorted array.
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()
        prefixes = self._strings >> BITS - _DIRECTORY_BITS
        self._directory = lengths_to_offsets(
            np.bincount(prefixes, minlength=trees << _DIRECTORY_BITS)
        )

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, sure: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and inner products for each query's top ``k`` matches.

        Each of the true top ``sure`` neighbours is included with probability at least ``recall``.
        A query never matches its own id, and ties are broken by smallest id.
        """
        unit_queries = (queries / _stable_l2_norms(queries)[:, None]).astype(np.float32)
        results = []
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            candidates = self._candidates(
                ids[batch], unit_queries[batch], k, sure, recall
            )
            results += [
                self._best(query, scored, k)
                for query, scored in zip(queries[batch], candidates)
            ]
        neighbour_ids, scores = zip(*results)
        return np.repeat(ids, list(map(len, neighbour_ids))), *map(
            np.concatenate, (neighbour_ids, scores)
        )

    def _candidates(
        self,
        ids: np.ndarray,
        unit_queries: np.ndarray,
        k: int,
        sure: int,
        recall: float,
    ) -> list[list[_ScoredCandidates]]:
        """Collect candidates from each tree's longest prefix match, then widen the search.

        Prefixes are shortened one bit at a time, synchronously across all trees.
        """
        hashes = self._hash(unit_queries, np.zeros(len(ids)))
        low = np.searchsorted(self._strings, hashes)
        high = low.copy()
        match_lengths = self._longest_matches(hashes, low)

        seen = (ids[:, None] == self._ids).ravel()
        active = np.ones(len(ids), bool)
        candidates = [
            [_ScoredCandidates(np.empty(0, np.int64), np.empty(0, np.float32))]
            for _ in ids
        ]
        top_cosines = np.full((len(ids), k), -inf, np.float32)
        for depth in range(match_lengths.max(), -1, -1):
            _, query_indices = probes = np.nonzero((match_lengths >= depth) & active)
            prefix = hashes[probes] >> BITS - depth
            new_low, new_high = (
                self._start_of(prefix + step, depth) for step in (0, 1)
            )
            starts = np.concatenate([new_low, high[probes]])
            counts = np.concatenate([low[probes] - new_low, new_high - high[probes]])
            low[probes], high[probes] = new_low, new_high

            for query_index, rows in self._unseen_rows(
                np.tile(query_indices, 2), starts, counts, seen
            ):
                cosines = self._points.take(rows, axis=0) @ unit_queries[query_index]
                candidates[query_index].append(_ScoredCandidates(rows, cosines))
                top_cosines[query_index] = np.sort(
                    np.concatenate([top_cosines[query_index], cosines])
                )[-k:]
            threshold = self._sure_cosine(depth, recall)
            active &= (top_cosines[:, -sure] < threshold) | (top_cosines[:, 0] == -inf)
            if not active.any():
                break
        return candidates

    def _best(
        self, query: np.ndarray, candidates: list[_ScoredCandidates], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k``, rescoring in float64 every candidate that rounding could put there."""
        rows, cosines = map(np.concatenate, zip(*candidates))
        self.compared += len(rows)
        if len(rows) > k:
            tolerance = (len(query) + 4) * np.finfo(np.float32).eps
            rows = rows[cosines >= np.partition(cosines, -k)[-k] - tolerance]
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _hash(self, points: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        """Hash the points augmented with ``extra_coordinate``, returning one row per tree."""
        points = np.column_stack([points, extra_coordinate.astype(np.float32)])
        hashes = [
            np.packbits(points @ planes > 0).view(">u4") for planes in self._planes
        ]
        return np.array(hashes, np.int64) | np.arange(len(hashes))[:, None] << BITS

    def _longest_matches(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the length of each hash's longest prefix match in its tree.

        Trees are sorted, so only the entries adjacent to the insertion point need checking.
        """
        before, after = (
            self._strings.take(positions + step, mode="clip") for step in (-1, 0)
        )
        return BITS - np.frexp(np.minimum(hashes ^ before, hashes ^ after))[1]

    def _start_of(self, prefixes: np.ndarray, depth: int) -> np.ndarray:
        if depth <= _DIRECTORY_BITS:
            return self._directory[prefixes << _DIRECTORY_BITS - depth]
        return np.searchsorted(self._strings, prefixes << BITS - depth)

    def _unseen_rows(
        self,
        query_indices: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        seen: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return each query's unseen rows in the given index ranges and mark them as seen."""
        unseen_pairs = [np.empty(0, np.int32)]
        for start, end in chunk_by_size(counts, _ENTRY_BATCH_SIZE):
            batch = slice(start, end)
            pairs = np.repeat(
                (query_indices[batch] * len(self._ids)).astype(np.int32), counts[batch]
            )
            pairs += self._rows[expand_ranges(starts[batch], counts[batch])]
            unseen_pairs.append(pairs[~seen[pairs]])
            seen[unseen_pairs[-1]] = True
        pairs = np.sort(np.concatenate(unseen_pairs))
        pair_queries, rows = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(self._ids)
        )
        group_starts = np.flatnonzero(np.diff(pair_queries, prepend=-1))
        return zip(pair_queries[group_starts], np.split(rows, group_starts[1:]))

    def _sure_cosine(self, depth: int, recall: float) -> float:
        """Return the minimum cosine for a ``depth``-bit match in some tree with probability ``recall``."""
        if depth == 0:
            return -inf
        bit_collision_prob = (1 - (1 - recall) ** (1 / len(self._planes))) ** (
            1 / depth
        )
        return cos(pi * (1 - bit_collision_prob))


def _stable_l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms without overflow or underflow."""
    return np.hypot.reduce(abs(vectors), axis=1)
