"""Shingle sets and their MinHash signatures, using one-permutation hashing with optimal densification."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from atrium.llm.arrays import hash_rows, sizes_to_run_ids, run_start_mask
from atrium.llm.words import NON_SPACES, Words


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text. Set ``i`` is ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        hashes, offsets = Words.of(texts, NON_SPACES).shingles(shingle_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.append(run_start_mask(hashes), True)
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first)
        return cls(
            hashes[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return one MinHash signature per set. The per-bin collision probability equals the Jaccard similarity.

        The hash space is split into ``n_bins`` ranges, each keeping its minimum value. An empty bin probes
        other bins, in an order determined only by its index, and copies the first non-empty one
        (Shrivastava, 2017). An empty set has an all-zero signature.
        """
        cells = sizes_to_run_ids(self.sizes) * n_bins + (
            (self.hashes >> 32) * n_bins >> 32
        ).view(np.int64)
        min_indices = np.flatnonzero(run_start_mask(cells))
        values = np.zeros(len(self.sizes) * n_bins, np.uint64)
        filled = np.zeros(len(self.sizes) * n_bins, bool)
        values[cells[min_indices]], filled[cells[min_indices]] = (
            self.hashes[min_indices],
            True,
        )

        empty_cells = np.flatnonzero(~filled & np.repeat(self.sizes > 0, n_bins))
        bins = empty_cells % n_bins
        all_bins = np.arange(n_bins)
        for attempt in count():
            if not len(empty_cells):
                break
            probe_bins = (hash_rows(all_bins + attempt * n_bins) % n_bins).view(
                np.int64
            )
            source_cells = empty_cells + (probe_bins - all_bins)[bins]
            found = filled[source_cells]
            values[empty_cells[found]] = values[source_cells[found]]
            empty_cells = empty_cells[~found]
            bins = bins[~found]
        return values.reshape(-1, n_bins)

    def band_keys(self, n_bands: int, bins_per_band: int) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        banded = self.signatures(n_bands * bins_per_band).reshape(
            -1, bins_per_band, n_bands
        )
        band_ids = np.broadcast_to(np.arange(n_bands), (len(banded), n_bands))
        return hash_rows(band_ids, *banded.transpose(1, 0, 2)).view(np.int64)
