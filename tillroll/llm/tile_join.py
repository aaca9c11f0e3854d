"""Per-tile similarity join of shingle sets: a size filter, a prefix filter per ordering, then exact verification."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges, rebatch_by_group
from tillroll.llm.shingles import mix64

LINK_SCHEMA = "a long, b long, jaccard double"


def join_tiles(
    share: Fraction,
    hash_orders: int,
    every_link: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield pairs within each ``tile`` with Jaccard similarity of at least ``share``. Input must be sorted by tile.

    Each row has a ``node``, its ``shingles`` (rarest first) and its current connected component ``label``. ``reach``
    is the largest candidate set size to consider in this tile. Only rows flagged as ``probe`` search for matches.
    """
    pairs: list[tuple[int, int, float]] = []
    for tile in rebatch_by_group(batches, "tile", 1):
        pairs.extend(_find_similar_pairs(tile, share, hash_orders, every_link))
        if len(pairs) > 10_000:
            yield _to_record_batch(pairs)
            pairs = []
    if pairs:
        yield _to_record_batch(pairs)


def _to_record_batch(pairs: list[tuple[int, int, float]]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*pairs, strict=True)), ["a", "b", "jaccard"])


class _PackedSets:
    """Sets of integers below ``universe``, stored in one flat array with offsets."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray, universe: int) -> None:
        self._values = values
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        self._marks = np.zeros(universe, bool)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the size of the probe set's intersection with each candidate set."""
        probe_values = self._values[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[candidates]
        self._marks[probe_values] = True
        hits = self._marks[
            self._values[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marks[probe_values] = False
        return np.diff(lengths_to_offsets(hits)[lengths_to_offsets(sizes)])


def _find_similar_pairs(
    tile: pa.RecordBatch, share: Fraction, hash_orders: int, every_link: bool
) -> Iterator[tuple]:
    nodes, max_sizes, labels = (
        tile[name].to_numpy().copy() for name in ("node", "reach", "label")
    )
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    shingles, codes, counts = np.unique(
        tile["shingles"].flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    sets = _PackedSets(codes, sizes, len(shingles))
    prefixes = _build_prefixes(
        shingles.view(np.uint64), codes, sizes, share, hash_orders
    )
    shared_counts = np.diff(
        lengths_to_offsets(counts[codes] > 1)[lengths_to_offsets(sizes)]
    )

    def meets_threshold(overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return (
            overlaps * (share.numerator + share.denominator)
            >= total_sizes * share.numerator
        )

    is_pending = np.ones(len(tile), bool)
    is_probe = tile["probe"].to_numpy(zero_copy_only=False)
    probe_order = np.argsort(sizes - shared_counts)
    for probe in probe_order[is_probe[probe_order]]:
        is_pending[probe] = False
        is_eligible = (sizes <= max_sizes[probe]) & (sizes[probe] <= max_sizes)
        is_eligible &= meets_threshold(
            np.minimum(shared_counts, shared_counts[probe]), sizes + sizes[probe]
        )
        candidates = np.flatnonzero(
            is_pending & is_eligible & (labels != labels[probe])
        )
        if not len(candidates):
            continue
        for prefix_sets in prefixes:
            candidates = candidates[prefix_sets.overlaps(probe, candidates) > 0]
        overlaps, totals = (
            sets.overlaps(probe, candidates),
            sizes[candidates] + sizes[probe],
        )
        matches = np.flatnonzero(meets_threshold(overlaps, totals))
        if not every_link:
            merged_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, merged_labels)], matches = (
                labels[probe],
                matches[first_indices],
            )
        for node, jaccard in zip(
            nodes[candidates[matches]],
            (overlaps / (totals - overlaps))[matches],
            strict=True,
        ):
            yield int(max(nodes[probe], node)), int(min(nodes[probe], node)), float(
                jaccard
            )


def _build_prefixes(
    shingles: np.ndarray,
    codes: np.ndarray,
    sizes: np.ndarray,
    share: Fraction,
    hash_orders: int,
) -> list[_PackedSets]:
    """Build the set prefixes for the input ordering and for each of the ``hash_orders`` hash orderings."""
    lengths = sizes * (share.denominator - share.numerator) // share.denominator + 1
    prefix_indices = concat_ranges(lengths_to_offsets(sizes)[:-1], lengths)
    set_keys = np.repeat(np.arange(len(sizes)) << 32, sizes)
    orderings = [codes]
    for seed in range(hash_orders):
        ranks = np.argsort(np.argsort(mix64(shingles + np.uint64(seed))))
        orderings.append(np.sort(set_keys | ranks[codes]) & 0xFFFFFFFF)
    return [
        _PackedSets(values[prefix_indices], lengths, len(shingles))
        for values in orderings
    ]
