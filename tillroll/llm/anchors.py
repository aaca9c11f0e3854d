"""Split texts into overlapping fragments so that identical substrings fall in fragments with the same anchor.

A window is any ``length`` consecutive bytes of a text. Its anchor (minimizer) is the quarter-length n-gram with the
lowest hash, taking the leftmost on ties, so identical windows have the same anchor at the same offset. A fragment
spans the consecutive windows that share one anchor occurrence, and every window belongs to exactly one fragment.
"""

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import lengths_to_offsets, run_starts, to_text_buffer

# `lead` is the anchor's byte offset in the fragment. `echoes` counts the omitted duplicates that directly follow it.
FRAGMENT_SCHEMA = "struct<anchor: long, start: int, lead: int, size: int, echoes: int>"

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_BITS = 20


def compute_fragments(column: pa.Array, length: int) -> pa.ListArray:
    """Return the fragments of each text in order. Texts shorter than one window have no fragments."""
    data, offsets = to_text_buffer(column)
    first_windows, anchor_positions, anchors = _find_anchor_runs(data, length)
    # Anchors were selected over the concatenated texts, so drop windows that cross a text boundary.
    text_ids = np.searchsorted(offsets, anchor_positions, "right") - 1
    ends = np.minimum(
        np.append(first_windows, len(data))[1:] - 1 + length, offsets[text_ids + 1]
    )
    starts = np.maximum(first_windows, offsets[text_ids])
    has_full_window = ends - starts >= length
    text_ids, anchors, starts, leads, sizes = (
        values[has_full_window]
        for values in (
            text_ids,
            anchors,
            starts,
            anchor_positions - starts,
            ends - starts,
        )
    )

    deduped_indices = np.flatnonzero(
        ~_equals_previous_fragment(
            data, starts, sizes, run_starts(text_ids, anchors, leads, sizes)
        )
    )
    int_fields = {"start": starts - offsets[text_ids], "lead": leads, "size": sizes}
    fragments = pa.record_batch(
        {
            "anchor": anchors[deduped_indices],
            **{
                name: values[deduped_indices].astype(np.int32)
                for name, values in int_fields.items()
            },
            "echoes": (np.diff(deduped_indices, append=len(starts)) - 1).astype(
                np.int32
            ),
        }
    )
    list_offsets = np.searchsorted(text_ids[deduped_indices], np.arange(len(offsets)))
    return pa.ListArray.from_arrays(list_offsets, fragments.to_struct_array())


def _find_anchor_runs(data: np.ndarray, length: int) -> np.ndarray:
    """Return the first window, anchor position and anchor hash of each run of windows that share an anchor."""
    ngram_size = max(1, length // 4)
    ngrams_per_window = length - ngram_size + 1
    buffer_size = _WINDOWS_PER_CHUNK + length
    powers, inverse_powers = (
        np.cumprod(np.full(buffer_size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    inverse_powers *= np.uint64(_HASH_BASE)
    positions = np.arange(buffer_size, dtype=np.uint64)
    prefix_sums = np.zeros(buffer_size, np.uint64)

    runs = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + buffer_size - 1]
        num_ngrams = len(chunk) - ngram_size + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        hashes = (
            prefix_sums[ngram_size : ngram_size + num_ngrams] - prefix_sums[:num_ngrams]
        ) * inverse_powers[:num_ngrams]
        min_keys = hashes >> _POSITION_BITS << _POSITION_BITS | positions[:num_ngrams]
        num_covered = 1
        while num_covered < ngrams_per_window:
            step = min(num_covered, ngrams_per_window - num_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            num_covered = num_covered + step
        first_windows = run_starts(min_keys)
        anchor_positions = (
            min_keys[first_windows] & ((1 << _POSITION_BITS) - 1)
        ).astype(np.int64)
        runs.append(
            np.array(
                [
                    chunk_start + first_windows,
                    chunk_start + anchor_positions,
                    hashes[anchor_positions].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(runs, axis=1)
    return runs[:, run_starts(runs[1])]


def _equals_previous_fragment(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Flag fragments that are byte-identical to the previous one. Periodic text yields one duplicate per period."""
    is_duplicate = np.zeros(len(starts), bool)
    counts = np.diff(group_starts, append=len(starts))
    for first, count in zip(group_starts[counts > 1], counts[counts > 1], strict=True):
        period = starts[first + 1] - starts[first]
        size = sizes[first]
        span = data[starts[first] : starts[first + count - 1] + size]
        mismatches = lengths_to_offsets(span[period:] != span[:-period])
        offsets = period * np.arange(count - 1)
        is_duplicate[first + 1 : first + count] = (
            mismatches[offsets + size] == mismatches[offsets]
        )
    return is_duplicate
