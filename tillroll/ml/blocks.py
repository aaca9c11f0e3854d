"""Executor-side operations on blocks of training rows, used when fitting large datasets.

A block is a dict of arrays with one column per training row: ``bins`` holds the bin indices by feature, ``draws`` a
subsample bitmask with one bit per upcoming tree, ``sign`` the label as -1 or +1, and ``margin`` the cumulative output
of the trees so far. In addition, ``squares`` holds the sum of squared residuals for each leaf of the latest tree.
"""

import gc
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2**15

Block = dict[str, np.ndarray]
# A tree's internal nodes, parents first, as (node index, left child index, feature, split). The split is either the
# last bin that goes left or a mask of the bins that go right. The right child directly follows the left child.
Routes = Sequence[tuple[int, int, int, int | np.ndarray]]


def residual_scale(num_rows: int) -> int:
    """Return the fixed-point scale for residuals. Summing integers makes results independent of block partitioning.

    Squared residuals are at most 16. A block's sum must be exact as a double, and the overall sum must fit in 63 bits.
    """
    return min(2**53 // BLOCK_ROWS, 2 ** (63 - num_rows.bit_length())) // 16


def pack(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``values``, ``draws`` and ``label`` into blocks, yielding one row per pickled ``block``."""
    for table in _rebatch(batches):
        values, subsample_flags = (
            table[name]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(table), -1)
            for name in ("values", "draws")
        )
        bins = [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, values.T, strict=True)
        ]
        block = {
            "bins": np.array(bins, np.min_scalar_type(max(map(len, thresholds)))),
            "draws": np.packbits(subsample_flags, axis=1, bitorder="little").T.copy(),
            "sign": (2 * table["label"].to_numpy() - 1).astype(np.int8),
            "margin": np.zeros(len(table)),
            "squares": np.zeros(1, np.int64),
        }
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def add_tree(
    number: int, routes: Routes, steps: np.ndarray, scale: int, block: Block
) -> Block:
    """Apply tree ``number`` to a block, adding each row's leaf value from ``steps`` to its margin."""
    leaf_ids = _route_rows_to_nodes(routes, block["bins"]).astype(np.intp)
    squared_residuals = np.rint(
        _compute_residuals(number, block["sign"], block["margin"]) ** 2 * scale
    ) * _subsample_mask(number, block)
    return {
        **block,
        "draws": block["draws"][1:] if number % 8 == 7 else block["draws"],
        "margin": block["margin"] + steps.take(leaf_ids),
        "squares": np.bincount(leaf_ids, squared_residuals, len(steps)).astype(
            np.int64
        ),
    }


def level_sums(
    number: int,
    routes: Routes,
    nodes: Sequence[int],
    starts: np.ndarray,
    scale: int,
    blocks: Iterable[Block],
) -> Iterator[list[np.ndarray]]:
    """Aggregate residual statistics across blocks for the given nodes of tree ``number``.

    Yields a list of three arrays. The first is a histogram per node of row counts and residual sums, with the bins
    of all features concatenated at the offsets in ``starts``. The second is the sum of squared residuals per node,
    and the third is the total of the previous tree's ``squares``.
    """
    _exclude_modules_from_gc()
    shape = len(nodes), starts[-1], 2
    histograms = np.zeros(shape, np.int64)
    sum_squares = np.zeros(len(nodes), np.int64)
    prev_sum_squares = 0
    # Store the count in the real part and the residual in the imaginary part to sum both in one pass per feature.
    sums = np.empty(len(nodes) * starts[-1], complex)
    for block in blocks:
        node_ids, is_sampled = _route_rows_to_nodes(
            routes, block["bins"]
        ), _subsample_mask(number, block)
        node_rows = [np.flatnonzero((node_ids == node) & is_sampled) for node in nodes]
        row_indices = np.concatenate(node_rows)
        slots = np.repeat(np.arange(len(nodes)), list(map(len, node_rows)))
        residuals = _compute_residuals(
            number, block["sign"].take(row_indices), block["margin"].take(row_indices)
        )
        weights = 1 + 1j * np.rint(residuals * scale)
        node_offsets = slots * starts[-1]
        sums.fill(0)
        for bins, start in zip(block["bins"], starts[:-1], strict=True):
            np.add.at(sums[start:], node_offsets + bins.take(row_indices), weights)
        histograms += sums.view(float).reshape(shape).astype(np.int64)
        sum_squares += np.bincount(
            slots, np.rint(residuals**2 * scale), len(nodes)
        ).astype(np.int64)
        prev_sum_squares = prev_sum_squares + block["squares"]
    yield [histograms.transpose(0, 2, 1), sum_squares, prev_sum_squares]


def add_sums(
    some: Sequence[np.ndarray], others: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Merge two results of ``level_sums``."""
    return list(map(np.add, some, others))


def _compute_residuals(number: int, sign: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Return the signed label for the first tree, and the negative gradient of the log loss for later trees."""
    sign = sign.astype(float)
    return 4 * sign / (1 + np.exp(2 * sign * margin)) if number else sign


def _subsample_mask(number: int, block: Block) -> np.ndarray:
    return block["draws"][0] & (1 << number % 8) > 0


def _route_rows_to_nodes(routes: Routes, bins: np.ndarray) -> np.ndarray:
    """Return each row's node index. Vectorized byte comparisons are much cheaper than per-row split lookups."""
    node_ids = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(routes)))
    for parent, left, feature, split in routes:
        is_right = (
            bins[feature] > split
            if isinstance(split, int)
            else split.take(bins[feature])
        )
        node_ids += (node_ids == parent).view(np.uint8) * (
            is_right.view(np.uint8) + node_ids.dtype.type(left - parent)
        )
    return node_ids


def _exclude_modules_from_gc() -> None:
    """Freeze live objects: workers run GC after every task, and scanning all modules takes longer than a short task."""
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            chunk = batch.slice(start, BLOCK_ROWS)
            if buffered_rows + len(chunk) > BLOCK_ROWS:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(chunk)
            buffered_rows += len(chunk)
    if buffer:
        yield pa.Table.from_batches(buffer)
