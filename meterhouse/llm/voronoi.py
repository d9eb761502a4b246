"""Jaccard similarity join within one bounded region (after Jacox and Samet, TODS 2008).

Pivots partition a region into Voronoi cells. A set is replicated to each neighbouring cell that
the triangle inequality cannot rule out, so any two similar sets share at least one cell. Sets in
the same connected component share a label and are not compared again, so a tight cluster of
near-duplicates costs one pass instead of one per member.
"""

from fractions import Fraction

import numpy as np

from meterhouse.llm.support.arrays import parent_indices

NUM_PIVOTS = 16
# Only partition a region if that reduces the candidate pairs to at most this fraction.
WORTHWHILE_SHARE = 0.9
# Widen the boundary windows by this tolerance so that floating-point error cannot drop a set.
ROUNDING_MARGIN = 1e-9


class Region:
    """Labelled sets whose comparisons link similar pairs and merge their components.

    Set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``. A merged component takes the label of its
    lowest-indexed set. ``every_link`` disables merging so that no similar pair is skipped.
    """

    def __init__(
        self,
        elements: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        similarity: Fraction,
        every_link: bool = False,
    ):
        self.sizes = np.diff(bounds)
        self.similarity = similarity
        self.every_link = every_link
        self._links = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self._given_labels = labels
        _, first_indices, component_ids = np.unique(
            labels, return_index=True, return_inverse=True
        )
        self._leader = first_indices[component_ids]

        # Allocate bits only to elements in multiple sets; no others can be in an intersection.
        _, element_ids, set_counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = (set_counts > 1)[element_ids]
        word, bit = np.divmod(
            (np.cumsum(set_counts > 1) - 1)[element_ids[is_shared]], 64
        )
        self._bits = np.zeros((len(labels), word.max(initial=0) + 1), np.uint64)
        flat_indices = parent_indices(bounds)[is_shared] * self._bits.shape[1] + word
        np.add.at(
            self._bits.ravel(), flat_indices, np.uint64(1) << bit.astype(np.uint64)
        )

    @property
    def labels(self) -> np.ndarray:
        """The component label of each set, given the links found so far."""
        return self._given_labels[self._leader]

    def links(self) -> tuple[np.ndarray, ...]:
        """Return the two set indices and the similarity of each link found so far."""
        return tuple(map(np.concatenate, zip(*self._links)))

    def compare(self, pivot: int, candidates: np.ndarray) -> np.ndarray:
        """Return exact Jaccard distances from the pivot to the candidates, linking similar ones."""
        words = np.flatnonzero(self._bits[pivot])
        shared_bits = self._bits[candidates[:, None], words] & self._bits[pivot, words]
        intersection_sizes = np.bitwise_count(shared_bits).sum(axis=1, dtype=np.int64)
        union_sizes = self.sizes[pivot] + self.sizes[candidates] - intersection_sizes
        is_similar = (
            intersection_sizes * self.similarity.denominator
            >= union_sizes * self.similarity.numerator
        )
        jaccard = intersection_sizes / union_sizes
        linked = np.flatnonzero(
            is_similar & (self._leader[candidates] != self._leader[pivot])
        )
        if len(linked):
            roots, first_indices = np.unique(
                self._leader[candidates[linked]], return_index=True
            )
            linked = linked[first_indices]
            self._links.append(
                (np.full(len(linked), pivot), candidates[linked], jaccard[linked])
            )
            if not self.every_link:
                roots = np.append(roots, self._leader[pivot])
                self._leader[np.isin(self._leader, roots)] = roots.min()
        return 1 - jaccard

    def cells(self, pivots: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Compare the members with the pivots and return a cell-by-member assignment mask.

        Most sets are disjoint from every pivot and would lie on every boundary. Cell 0 is
        therefore an outer cell whose virtual pivot is at a fixed distance from all sets. Among
        pivots closer to each other than that distance, only the first gets a cell.
        """
        radius = float(1 - self.similarity)
        outer_distance = (1 + radius) / 2
        distances = [np.full(len(members), outer_distance)]
        sites = []
        for pivot in pivots:
            pivot_distances = self.compare(pivot, pivots)
            member_distances = self.compare(pivot, members)
            if (pivot_distances[np.isin(pivots, sites)] >= outer_distance).all():
                distances.append(member_distances)
                sites.append(pivot)

        # Assign each set to its nearest pivot and to lower-numbered cells whose window covers it.
        # Moving by one radius can shift both real distances, but not the virtual one.
        distances, cell_ids = np.array(distances), np.arange(len(distances))[:, None]
        windows = np.where(cell_ids == 0, radius, 2 * radius) + ROUNDING_MARGIN
        return (distances <= distances.min(axis=0) + windows) & (
            cell_ids <= distances.argmin(axis=0)
        )

    def join(self) -> None:
        """Link all similar sets, partitioning recursively while that reduces comparisons."""
        rng = np.random.default_rng(0)
        pending = [np.arange(len(self.sizes))]
        while pending:
            members = pending.pop()
            pivot_candidates = self._strays(members)
            if len(pivot_candidates) > 2 * NUM_PIVOTS:
                cells = self.cells(
                    rng.choice(pivot_candidates, NUM_PIVOTS, replace=False), members
                )
                if (cells.sum(axis=1) ** 2).sum() <= WORTHWHILE_SHARE * len(
                    members
                ) ** 2:
                    pending.extend(members[mask] for mask in cells if mask.sum() > 1)
                    continue
            self._sweep(members)

    def _strays(self, members: np.ndarray) -> np.ndarray:
        """Return the members outside the largest component. Every missing link involves one."""
        roots = self._leader[members]
        return members[roots != np.bincount(roots).argmax()]

    def _sweep(self, members: np.ndarray) -> None:
        for pivot in self._strays(members):
            members = members[members != pivot]
            candidates = members[self._leader[members] != self._leader[pivot]]
            if len(candidates):
                self.compare(pivot, candidates)
