"""Incremental nearest-centroid assignment using norm-of-sum bounds (Newling and Fleuret, 2016).

Each subvector stores its distance to its assigned centroid (upper bound) and to the second nearest
one (lower bound), along with the iteration in which each was computed. All previous codebooks are
retained, so a bound is loosened only by the centroids' net displacement since that iteration. A
centroid that moves away and back does not loosen it, whereas cumulative drift would keep growing.

Points and centroids are integers, so every distance that decides an assignment is exact.
"""

from collections.abc import Sequence

import numpy as np

# Bounds are stored in single precision. This margin is several times their rounding error.
_TOLERANCE_FACTOR = 1 + 1e-6


def subvector_record_dtype(width: int, component_dtype: np.dtype) -> np.dtype:
    """Return the structured dtype of the per-subvector state stored between iterations."""
    return np.dtype(
        [
            ("point", component_dtype, (width,)),
            ("code", np.uint8),
            ("upper", np.float32),
            ("upper_round", np.uint8),
            ("lower", np.float32),
            ("lower_round", np.uint8),
        ]
    )


class CodebookHistory:
    """The codebooks of all iterations so far, each indexed by subspace, centroid and dimension."""

    def __init__(self, codebooks: Sequence[np.ndarray]):
        self.latest = codebooks[-1]
        self._round = len(codebooks) - 1
        # Per iteration, subspace and centroid: its net displacement and the maximum of the others'.
        self._moved = np.linalg.norm(np.stack(codebooks) - self.latest, axis=-1)
        sorted_displacements = np.sort(np.pad(self._moved, [(0, 0), (0, 0), (1, 0)]))
        second_largest = sorted_displacements[..., -2:-1]
        largest = sorted_displacements[..., -1:]
        self._others_moved = np.where(self._moved == largest, second_largest, largest)

    def assign(self, records: np.ndarray) -> int:
        """Assign each subvector to its nearest centroid in the latest codebook, in place.

        ``records`` is a matrix of ``subvector_record_dtype``, indexed by vector and subspace. Ties
        go to the lower index. New records have zero bounds, so they are never pruned. Returns the
        number of subvectors that had to be compared with every centroid.
        """
        subspaces = np.arange(records.shape[1])
        own_displacement = self._moved[
            records["upper_round"], subspaces, records["code"]
        ]
        max_other_displacement = self._others_moved[
            records["lower_round"], subspaces, records["code"]
        ]
        needs_scan = (
            records["upper"] + own_displacement + max_other_displacement
        ) * _TOLERANCE_FACTOR >= records["lower"]

        candidates = np.nonzero(needs_scan)
        assigned_centroids = self.latest[candidates[1], records["code"][candidates]]
        records["upper"][candidates] = np.sqrt(
            _squared_distances(records["point"][candidates], assigned_centroids)
        )
        records["upper_round"][candidates] = self._round
        needs_scan &= (
            records["upper"] + max_other_displacement
        ) * _TOLERANCE_FACTOR >= records["lower"]

        for subspace in subspaces:
            self._rescan(
                records[:, subspace],
                np.flatnonzero(needs_scan[:, subspace]),
                self.latest[subspace],
            )
        return int(needs_scan.sum())

    def errors(self, records: np.ndarray) -> np.ndarray:
        """Return each vector's quantization error: the squared distance to its centroids."""
        centroids = self.latest[np.arange(records.shape[1]), records["code"]]
        return _squared_distances(records["point"], centroids).sum(axis=1)

    def totals(self, records: np.ndarray) -> np.ndarray:
        """Return the sum of assigned points, followed by their count, per subspace and centroid."""
        n_subspaces, n_centroids, width = self.latest.shape
        totals = np.zeros((n_subspaces, n_centroids, width + 1), np.int64)
        points_with_count = np.pad(
            records["point"], [(0, 0), (0, 0), (0, 1)], constant_values=1
        )
        np.add.at(
            totals,
            (np.arange(n_subspaces), records["code"]),
            points_with_count.astype(np.int64),
        )
        return totals

    def _rescan(
        self, records: np.ndarray, rows: np.ndarray, centroids: np.ndarray
    ) -> None:
        points = records["point"][rows].astype(np.int64)
        squared_distances = np.stack(
            [_squared_distances(points, centroid) for centroid in centroids], axis=1
        )
        # Pad with infinity because a single-centroid codebook has no second nearest centroid.
        padded_distances = np.pad(
            np.sqrt(squared_distances), [(0, 0), (0, 1)], constant_values=np.inf
        )
        records["code"][rows] = squared_distances.argmin(axis=1)
        records["upper"][rows], records["lower"][rows] = np.partition(
            padded_distances, 1
        )[:, :2].T
        records["lower_round"][rows] = self._round


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    differences = points - centroids
    return np.einsum("...i,...i", differences, differences)
