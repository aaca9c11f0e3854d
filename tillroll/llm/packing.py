"""Bin-pack documents into as few training sequences as possible, splitting only those longer than one sequence.

Pieces are sorted by length and assigned round-robin to groups of bounded size, so each group has the length
distribution of the whole corpus. Each task packs its group with best fit, then refines the result with local search:
pieces are moved, or swapped one-for-one or two-for-one, between underfull sequences whenever that increases the sum of
squared fills. This concentrates tokens in the fuller sequences until some of the others are empty.
"""

import heapq
import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import binary_array, split_batches_by_bytes, concat_ranges
from tillroll.llm.tasks import map_batches
from tillroll.llm.tokens import BATCH_BYTES, make_encoder_factory
from tillroll.operators.windows import sliced_window, sum_before
from tillroll.runtime.scratch import write_and_reload

SEQUENCE_TOKENS = 1024

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Restart the search from a random order if a group's bin count exceeds the lower bound by more than this factor.
_PACKING_TOLERANCE = 1.005


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``capacity``. A null or empty text yields
    just ``eos_id``. Rows with a null or duplicate ``doc_id`` are processed normally, and empty input returns no rows.
    """
    encoder_factory = make_encoder_factory(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            ids, offsets = encoder.ids(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            sizes = np.diff(offsets) + 1
            counts = -(-sizes // capacity)
            row_idx = np.repeat(np.arange(len(sizes)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            ends = sizes[row_idx] - (counts[row_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(ids, 4 * np.append(0, np.cumsum(lengths))),
                }
            )

    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"), tokenize_batches, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_size: int = 32_768
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Each ``length`` must be between 1 and ``capacity``. The search uses only lengths, at most ``group_size`` per task.
    Other columns, such as token ids, are shuffled once to join with the assignments; full-length pieces skip that
    shuffle. Ties on length are broken by a hash of the other columns, and duplicate rows each get their own position.
    Empty input returns no rows.
    """
    rows = write_and_reload(
        pieces.drop("sequence_id", "offset")
        .select(col("length").cast("long"), struct("*").alias("piece"))
        .withColumns(
            {"draw": xxhash64("piece"), "number": monotonically_increasing_id()}
        ),
        "pieces",
    )
    length = col("length")
    is_valid = coalesce(length.between(1, capacity), lit(False))
    n_short, n_invalid = rows.agg(
        count_if(length < capacity), count_if(~is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        sequence_ids, offsets = assign_bins(group["length"].to_numpy(), capacity)
        sequence_ids += group["group"][0].as_py() * group_size
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    short = rows.filter(length < capacity)
    order_cols = ["length", "draw", "number"]
    assignments = (
        sliced_window(short.select(order_cols), [], order_cols, rank=sum_before(lit(1)))
        .withColumn("group", col("rank") % max(1, math.ceil(n_short / group_size)))
        .drop("draw")
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    full = rows.filter(length == capacity).withColumns(
        {"sequence_id": -1 - col("number"), "offset": lit(0)}
    )
    return (
        short.join(assignments.hint("merge"), "number")
        .unionByName(full)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``offsets`` and ``doc_ids``, in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, "pieces.offset", "pieces.doc_id")
    )
    return sequences.toDF("sequence_id", "ids", "offsets", "doc_ids")


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of each piece in a group."""
    bins = improve_packing(
        pack_best_fit(sorted(lengths.tolist(), reverse=True), capacity), capacity
    )
    if len(bins) > _PACKING_TOLERANCE * math.ceil(lengths.sum() / capacity):
        # Best-fit decreasing can leave bins of similar lengths with no useful swaps. A random restart avoids that.
        shuffled = np.random.default_rng(0).permutation(lengths).tolist()
        bins = min(
            bins, improve_packing(pack_best_fit(shuffled, capacity), capacity), key=len
        )
    sorted_assignments = sorted(
        (length, bin_id, offset)
        for bin_id, items in enumerate(bins)
        for length, offset in zip(items, accumulate(items, initial=0), strict=False)
    )
    assignments = np.empty((len(lengths), 3), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = sorted_assignments
    return assignments[:, 1].copy(), assignments[:, 2].copy()


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each length, in input order, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in lengths:
        best_idx = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(best_idx)
            if best_idx < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(length)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bins


def improve_packing(bins: Sequence[Sequence[int]], capacity: int) -> list[list[int]]:
    """Move and swap pieces until no step increases the sum of squared fills, then return the non-empty bins."""
    index = _BinExchangeIndex(bins, capacity)
    improved = True
    while improved:
        improved, exhausted = False, set()
        for bin_id in sorted(
            range(len(bins)), key=lambda bin_id: -sum(index.bins[bin_id])
        ):
            while (
                0 < sum(items := index.bins[bin_id]) < capacity
                and items not in exhausted
            ):
                if index.top_up(bin_id):
                    improved = True
                else:
                    exhausted.add(items)
    return [list(items) for items in index.bins if items]


class _BinExchangeIndex:
    """Bins stored as sorted tuples, with an index of the one- and two-piece subsets of underfull bins.

    Moving ``d`` tokens from a bin of fill ``b`` to one of fill ``a`` increases the sum of squares by ``2d(a + d - b)``.
    For a given subset total, the best donor is therefore the emptiest bin with such a subset, which avoids a pairwise
    search over bins.
    """

    def __init__(self, bins: Sequence[Sequence[int]], capacity: int) -> None:
        self.bins: list[tuple[int, ...]] = [()] * len(bins)
        self._capacity = capacity
        self._versions = [0] * len(bins)
        # Indexed by [subset size - 1][subset total]: a min-heap of candidates and a lower bound on their bin fills.
        self._offers: list[list[list]] = [
            [[] for _ in range(capacity + 1)] for _ in range(2)
        ]
        self._least_fill = np.full((2, capacity + 1), capacity)
        for bin_id, items in enumerate(bins):
            self._refill(bin_id, items)

    def top_up(self, bin_id: int) -> bool:
        """Apply the highest-gain exchange that adds tokens to this bin. Return False if none has a positive gain."""
        items = self.bins[bin_id]
        fill = sum(items)
        subsets = [(), *_exchange_subsets(items)]
        deltas = np.arange(1, self._capacity - fill + 1)
        totals = np.array([sum(subset) for subset in subsets])[:, None] + deltas
        gains = deltas * (fill + deltas - self._least_fill[:, totals])
        gains[1, [len(subset) != 1 for subset in subsets]] = 0
        while True:
            best = size_idx, row, column = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best] <= 0:
                return False
            candidate = self._best_offer(size_idx, totals[row, column], bin_id)
            gain = (
                deltas[column] * (fill + deltas[column] - candidate[0])
                if candidate
                else 0
            )
            if gain == gains[best]:
                _, donor_id, _, incoming = candidate
                self._refill(
                    donor_id,
                    _apply_exchange(self.bins[donor_id], incoming, subsets[row]),
                )
                self._refill(bin_id, _apply_exchange(items, subsets[row], incoming))
                return True
            gains[best] = gain

    def _refill(self, bin_id: int, items: Sequence[int]) -> None:
        self.bins[bin_id] = items = tuple(sorted(items, reverse=True))
        self._versions[bin_id] += 1
        if (fill := sum(items)) < self._capacity:
            for subset in _exchange_subsets(items):
                size_idx, total = len(subset) - 1, sum(subset)
                heapq.heappush(
                    self._offers[size_idx][total],
                    (fill, bin_id, self._versions[bin_id], subset),
                )
                self._least_fill[size_idx, total] = self._offers[size_idx][total][0][0]

    def _best_offer(self, size_idx: int, total: int, target_id: int) -> tuple | None:
        """Return the candidate from the emptiest bin other than ``target_id``, lazily deleting stale heap entries."""
        heap, skipped = self._offers[size_idx][total], []
        while heap and (
            (is_stale := heap[0][2] != self._versions[heap[0][1]])
            or heap[0][1] == target_id
        ):
            candidate = heapq.heappop(heap)
            if not is_stale:
                skipped.append(candidate)
        best = heap[0] if heap else None
        for candidate in skipped:
            heapq.heappush(heap, candidate)
        self._least_fill[size_idx, total] = heap[0][0] if heap else self._capacity
        return best


def _exchange_subsets(items: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Return the distinct one- and two-piece subsets of a bin."""
    lengths = sorted(set(items))
    pairs = [
        (a, b)
        for a, b in combinations_with_replacement(lengths, 2)
        if a != b or items.count(a) > 1
    ]
    return [(length,) for length in lengths] + pairs


def _apply_exchange(
    items: Sequence[int], outgoing: Sequence[int], incoming: Sequence[int]
) -> list[int]:
    remaining = list(items)
    for length in outgoing:
        remaining.remove(length)
    return [*remaining, *incoming]
