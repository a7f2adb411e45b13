"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006). Any two similar sets are guaranteed to share a signature.

Sets are assigned to bands by size. Within a band, the Jaccard threshold bounds the Hamming distance between two sets.
The feature domain is partitioned into enough groups that at least one holds at most `omitted` differing features, and
each group is partitioned into `cells`. A signature hashes a set's features in all but `omitted` cells of a group. Every
such subset of cells is enumerated, so at least one contains no differing features.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from volute.llm.arrays import mix64, sizes_to_offsets, parent_indices_and_positions

# Wider bands assign fewer sets to two bands but need more groups. This ratio roughly minimises the signature count.
_BAND_RATIO = Fraction(3, 2)
# The group count is based on the maximum Hamming distance times this factor, plus a margin. Similar sets then share
# redundant signatures, so each set can drop its most frequent ones.
_SURPLUS, _EXTRA = 1.1, 5


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for sets of 64-bit hashes."""

    threshold: Fraction
    cells: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.omitted < self.cells):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and some cell must be left in a signature."
            )

    def signatures(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of flattened sets and the set index of each signature. Empty sets have no signatures.

        Signatures are generated for a set's own band, and for the next band if a similar set could fall in it. The
        lowest bit of a signature is the parity of its band.
        """
        sizes = np.diff(offsets)
        own_bands, upper_bands = self._bands(sizes)
        results = []
        for bands, mask in (
            (own_bands, sizes > 0),
            (upper_bands, upper_bands > own_bands),
        ):
            selected = np.flatnonzero(mask)
            signatures, set_indices = self._sign(
                features[np.repeat(mask, sizes)], sizes[selected], bands[selected]
            )
            results.append((signatures, selected[set_indices]))
        signatures, set_indices = map(np.concatenate, zip(*results))
        return signatures, set_indices

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many signatures each set can drop and still share one with every similar set.

        Row 0 holds the counts for even bands and row 1 for odd bands.
        """
        redundant = np.zeros((2, len(sizes)), np.int64)
        # Matching signatures per group, indexed by the number of cells that differ.
        matching = np.array(
            [
                math.comb(self.cells - n_diff, self.cells - self.omitted)
                for n_diff in range(self.cells + 1)
            ]
        )
        for bands in self._bands(sizes):
            n_groups = self._groups(bands)
            # In the worst case, the differing features are spread evenly across the groups.
            base, extra = np.divmod(self._most_differences(sizes, bands), n_groups)
            redundant[bands % 2, np.arange(len(sizes))] = (
                (n_groups - extra) * matching[base] + extra * matching[base + 1] - 1
            )
        return redundant

    def _sign(
        self, features: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_groups = self._groups(bands)
        cell_indices = (features >> np.uint64(33)).view(np.int64) * np.repeat(
            n_groups * self.cells, sizes
        ) >> 31
        cell_hashes = np.zeros(n_groups.sum() * self.cells, np.uint64)
        np.add.at(
            cell_hashes,
            cell_indices
            + np.repeat(sizes_to_offsets(n_groups)[:-1] * self.cells, sizes),
            features,
        )

        set_indices, group_indices = parent_indices_and_positions(n_groups)
        group_seeds = mix64(bands[set_indices] << 40 | group_indices)
        parity = (bands[set_indices] % 2).astype(np.uint64)
        subsets = list(combinations(range(self.cells), self.cells - self.omitted))
        signatures = [
            mix64(
                sum(
                    (cell_hashes[cell :: self.cells] for cell in subset),
                    group_seeds + np.uint64(subset_index),
                )
            )
            for subset_index, subset in enumerate(subsets)
        ]
        return (np.array(signatures) << np.uint64(1) | parity).ravel(), np.tile(
            set_indices, len(subsets)
        )

    def _tops(self) -> np.ndarray:
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31 / self.threshold:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / self.threshold))
            )
        return np.array(upper_bounds)

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _bands(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._tops(), [sizes, self._largest_partner(sizes)])

    def _most_differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        combined_sizes = sizes + np.minimum(
            self._largest_partner(sizes), self._tops()[bands]
        )
        return combined_sizes * max_diff_ratio.numerator // max_diff_ratio.denominator

    def _groups(self, bands: np.ndarray) -> np.ndarray:
        max_distances = self._most_differences(self._tops()[bands], bands)
        return np.ceil((_SURPLUS * max_distances + _EXTRA) / (self.omitted + 1)).astype(
            np.int64
        )
