"""Executor-side helpers for processing Arrow text columns as NumPy views in size-limited batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEBIBYTE = 1024 * 1024

_BYTES_PER_ROW = 64
_LOWERCASE_TABLE = bytes(range(256)).lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive part, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(sizes + _BYTES_PER_ROW, max_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so each batch has at most ``max_rows`` rows, or one oversized group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_offsets = np.append(run_starts(pending[key].to_numpy()), len(pending))
        *complete_chunks, last_chunk = slices_by_weight(
            np.diff(group_offsets), max_rows
        )
        yield from (
            pending[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            for chunk in complete_chunks
        )
        pending = pending[group_offsets[last_chunk.start] :]
    if pending is not None:
        yield pending


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(pa.array(offsets, pa.int32()).to_numpy()),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 bytes of multiple texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a ``TextBuffer``, treating nulls as empty strings."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class EncodedWords(NamedTuple):
    """Words dictionary-encoded as indices into ``terms``; text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_words(column: pa.Array, separators: bytes) -> EncodedWords:
    """Split each text on separator bytes, lowercase A-Z and dictionary-encode the resulting words."""
    data, offsets = to_text_buffer(column)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = binary_array(
        raw_bytes.translate(_LOWERCASE_TABLE, separators),
        lengths_to_offsets(inclusive_ends - starts + 1),
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
