"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and longest common prefixes (LCP).

Implements the algorithm of Bauer, Cox and Rosone ("Lightweight algorithms for constructing and inverting the BWT of
string collections", 2013), extended to the LCP array. The strings are laid out in rows and scanned from right to left.
Each step inserts one more suffix of every string at the position given by the last-to-first mapping of the previous
step's BWT symbols, and derives its LCP from a range minimum over the previous LCPs. Suffixes are never compared.

Strings are grouped and aligned so that the matches of interest start in the same column. A symbol is therefore
treated as a (column, group, byte) tuple. All insertions in a step then fall into one new contiguous block of the
append-only BWT and LCP files, so the cost of a step depends on the number of strings rather than the file size.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem

from tillroll.llm.arrays import TextBuffer

# Symbols and LCP values are stored as two bytes each.
MAX_WIDTH = 65_535

_END_MARKER = 0
_ROW_BITS = 24


def build_aligned_columns(strings: TextBuffer, shifts: np.ndarray) -> np.ndarray:
    """Build a (column, string) matrix of symbols (byte + 1), offset by ``shifts`` and padded with end markers."""
    sizes = np.diff(strings.offsets)
    width = int((shifts + sizes).max())
    symbols = np.pad(strings.data, width).astype(np.uint16) + 1
    columns = np.ascontiguousarray(
        sliding_window_view(symbols, width)[strings.offsets[:-1] - shifts + width].T
    )
    ends = shifts + sizes
    for column_index, column in enumerate(columns):
        column *= (shifts <= column_index) & (column_index < ends)
    return columns


def build(
    columns: np.ndarray, group_ids: np.ndarray, bwt_file: BinaryIO, lcp_file: BinaryIO
) -> None:
    """Append each column's BWT symbols and the LCPs of its new suffixes to the files, from right to left.

    ``group_ids`` holds each string's group and must be sorted ascending. End markers never match, even each other.
    """
    string_ids = np.arange(len(group_ids))
    lcp = np.zeros(len(group_ids) + 1, np.uint16)
    same_group = group_ids[1:] == group_ids[:-1]
    base_keys = _base_sort_keys(group_ids)
    for column in columns[::-1]:
        bwt = column[string_ids]
        prev_ranks = _first_to_last_mapping(base_keys, bwt)
        string_ids = string_ids[prev_ranks]
        first_symbols = bwt[prev_ranks]
        is_match = (
            same_group
            & (first_symbols[1:] == first_symbols[:-1])
            & (first_symbols[1:] != _END_MARKER)
        )

        # The LCP of adjacent matching suffixes is 1 + the minimum LCP between the suffixes they extend.
        min_lcp = lcp[prev_ranks[1:]]
        gaps = np.flatnonzero(is_match & (prev_ranks[1:] - prev_ranks[:-1] > 1))
        if len(gaps):
            min_lcp[gaps] = np.minimum.reduceat(
                lcp, np.ravel([prev_ranks[gaps], prev_ranks[gaps + 1]], "F") + 1
            )[::2]
        lcp[1:-1] = (min_lcp + 1) * is_match
        bwt_file.write(bwt.tobytes())
        lcp_file.write(lcp[:-1].tobytes())


def iter_sorted_suffixes(
    width: int, group_ids: np.ndarray, bwt_file: BinaryIO, lcp_file: BinaryIO
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Invert the BWT in one pass over both files, yielding each column's index, suffix array slice and LCPs."""
    string_ids = np.arange(len(group_ids))
    base_keys = _base_sort_keys(group_ids)
    for column_index in reversed(range(width)):
        bwt, lcp = (
            np.frombuffer(file.read(2 * len(group_ids)), np.uint16)
            for file in (bwt_file, lcp_file)
        )
        string_ids = string_ids[_first_to_last_mapping(base_keys, bwt)]
        yield column_index, string_ids, lcp


def find_repeated_columns(
    columns: np.ndarray, group_ids: np.ndarray, length: int, scratch_uri: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's first and last start column of a ``length``-symbol match with another string in its group.

    Both are -1 if there is no match. Temporary BWT and LCP files are written under ``scratch_uri`` and then deleted.
    """
    first_columns = np.full(len(group_ids), -1)
    last_columns = np.full(len(group_ids), -1)
    with _task_temp_dir(scratch_uri) as (fs, path):
        bwt_path = f"{path}/bwt.lz4"
        lcp_path = f"{path}/lcp.lz4"
        with fs.open_output_stream(bwt_path) as bwt_file, fs.open_output_stream(
            lcp_path
        ) as lcp_file:
            build(columns, group_ids, bwt_file, lcp_file)
        with fs.open_input_stream(bwt_path) as bwt_file, fs.open_input_stream(
            lcp_path
        ) as lcp_file:
            for column_index, string_ids, lcp in iter_sorted_suffixes(
                len(columns), group_ids, bwt_file, lcp_file
            ):
                matches_previous = lcp >= length
                matched_ids = string_ids[
                    matches_previous | np.append(matches_previous[1:], False)
                ]
                first_columns[matched_ids] = column_index
                last_columns[matched_ids[last_columns[matched_ids] < 0]] = column_index
    return first_columns, last_columns


def _base_sort_keys(group_ids: np.ndarray) -> np.ndarray:
    """Pack the group ID and row index into sort keys, reserving the bits between them for a symbol."""
    return group_ids.astype(np.int64) << (_ROW_BITS + 9) | np.arange(len(group_ids))


def _first_to_last_mapping(base_keys: np.ndarray, bwt: np.ndarray) -> np.ndarray:
    """Map each new suffix, in sorted order, to the rank of the suffix it extends."""
    return np.sort(base_keys | bwt.astype(np.int64) << _ROW_BITS) & (
        (1 << _ROW_BITS) - 1
    )


@contextmanager
def _task_temp_dir(parent: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory unique to this task attempt and delete it on exit."""
    fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", parent))
    path = f"{path}/{uuid.uuid4().hex}"
    fs.create_dir(path)
    try:
        yield fs, path
    finally:
        fs.delete_dir(path)
